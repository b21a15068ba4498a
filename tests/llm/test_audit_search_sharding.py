"""Filter audit, lexical search and sharding on small made-up tables, odd rows included, against brute force."""

from __future__ import annotations

import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import filter_audit, lexical_search, queries, sharding

SCHEMA = "doc_id long, text string, source string, shard string, part string"


def _text(seed: int) -> str:
    pick = random.Random(seed)
    words = [f"w{int(pick.paretovariate(0.7)) % 500}" for _ in range(pick.choice([3, 40, 60, 200]))]
    if pick.random() < 0.3:
        words = [w.upper() for w in words]
    return " ".join(words) + pick.choice(["", "", " #", "\n"])


ROWS = [(i, _text(i % 70), ["a", "b", None, ""][i % 4], "x", "y") for i in range(150)]
ROWS += [(200, None, "a", "x", "y"), (201, "", "a", "x", "y"), (202, " \n", "b", "x", "y"), (203, "w1 " * 30_000, "b", "x", "y"),
         (204, "é É w1 w2", "b", "x", "y")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 210, 3)] + [(None, 1, 1), (1, None, None), (999, 1, 1)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def _failures(rows):
    first = {}
    for doc_id, text, *_ in sorted(rows):
        first.setdefault(text or "", doc_id)
    for doc_id, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": first[text] < doc_id}
        yield doc_id, source or "", {letter for letter, fails in failed.items() if fails}


def test_filter_audit_matches_brute_force(spark, docs, labels):
    good = {r.doc_id for r in labels.where("quality = 1").collect()}
    toxic = {r.doc_id for r in labels.where("toxic = 1").collect()}
    parts: dict[str, list] = {}
    for doc_id, part, failed in _failures(ROWS):
        parts.setdefault(part, []).append((doc_id, failed))
    expected, by_filter = {}, Counter()
    for part, members in parts.items():
        for order in map("".join, itertools.permutations("ABCDE")):
            for step, letter in enumerate(order, 1):
                removed = {d for d, failed in members if letter in failed and not failed & set(order[:step - 1])}
                kept = sum(not failed & set(order[:step]) for _, failed in members)
                fails = sum(letter in failed for _, failed in members)
                expected[part, order, step] = (kept, len(removed), fails - len(removed), sum(failed == {letter} for _, failed in members),
                                               len(removed & good), len(removed & toxic))
                by_filter[part, letter] += len(removed)
    rows = filter_audit.audit_filters(docs, labels).collect()
    assert len(rows) == len(expected) == 600 * 3
    for r in rows:
        key = r.part, r.filter_order, r.step
        assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) == expected[key]
        assert r.shapley == by_filter[r.part, r.filter_order[r.step - 1]]
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
    assert filter_audit.audit_filters(docs, labels.limit(0)).agg(F.sum("good_lost")).first()[0] == 0


def test_repeated_rows_and_missing_ids_are_no_copies(spark, labels):
    rows = spark.createDataFrame([(5, "t"), (5, "t"), (None, "t"), (7, "t")], "doc_id long, text string").withColumn("source", F.lit("s"))
    failed = filter_audit.failed_filters(rows).collect()
    assert sorted((r.doc_id or 0, r.failed >> 4) for r in failed) == [(0, 0), (5, 0), (5, 0), (7, 1)]


def test_positional_counts_match_a_plain_sum():
    for n in (0, 1, 2, 3, 100, 4097):
        words = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
        assert filter_audit.positional_counts(words).tolist() == [int((words >> b & 1).sum()) for b in range(32)]


def _ranked(rows, items, top=10):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = {d: Counter(terms(t)) for d, t, *_ in rows if terms(t)}
    n_docs, length = len(counts), sum(sum(c.values()) for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    found = {}
    for item, text in items:
        scores = []
        for doc_id, c in counts.items():
            m = 25 + 75 * sum(c.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if c[t])
            if score:
                scores.append((-score, doc_id))
        found[item] = [(i, d, -s) for i, (s, d) in enumerate(sorted(scores)[:top], 1)]
    return found


def test_search_matches_brute_force(spark, docs, monkeypatch):
    items = [("long", _text(3)), ("rare", "w77 W99 w99 É"), ("common", "w1"), ("none", "zzz"), ("empty", " ?"), ("null", None)]
    table = spark.createDataFrame([*items, (None, "w1")], "item_id string, text string")
    expected = {(item, *row) for item, rows in _ranked(ROWS, items).items() for row in rows}
    assert {tuple(r) for r in lexical_search.rank_documents(docs, table).collect()} == expected
    assert {tuple(r) for r in lexical_search.rank_documents(docs, table, block_chars=50).collect()} == expected
    monkeypatch.setattr(lexical_search, "CHUNK_POSTINGS", 50)
    assert {tuple(r) for r in lexical_search.rank_documents(docs, table).collect()} == expected
    assert lexical_search.rank_documents(docs.limit(0), table).count() == 0
    assert lexical_search.rank_documents(docs, table.limit(0)).count() == 0


def test_index_visits_few_strata_for_a_rare_term():
    # 400 strata of one document each; only the shortest texts can win.
    n = 400
    index = lexical_search.StratifiedIndex(np.arange(n), np.arange(100, 100 + n), np.zeros(n, int), np.ones(n, int), np.arange(n))
    index.postings = np.concatenate((index.postings[:40], np.full(n - 40, -1)))  # reading any of these would fail
    assert index.search([(0, 5)], 10)[0].tolist() == list(range(10))


def test_shards_follow_ids_and_grow_into_the_new_one(spark, docs):
    rows = sharding.shard_documents(docs).collect()
    texts = {r[0]: (r[1] or "").encode() for r in ROWS}
    assert len(rows) == len(ROWS)
    for r in rows:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id]))
        assert r.grown_shard in (r.shard, 24)
    slots: dict[int, list] = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    odd = spark.createDataFrame([(None, "a"), (None, "a"), (None, None), (1, "b"), (1, "b")], "doc_id long, text string")
    assert sharding.shard_documents(odd).count() == 5
    assert sharding.shard_documents(odd.limit(0)).count() == 0


def test_draws_follow_the_weights_and_confine_movement(spark):
    tree = {"north": {"n1": {0: 1.0, 1: 3.0}, "n2": {2: 2.0}}, "south": {"s1": {3: 2.0, 4: 0.0}, "s2": {5: 2.0}}}
    heavier = {**tree, "south": {"s1": {3: 2.0, 4: 2.0}, "s2": {5: 2.0}}}
    ids = spark.range(40_000)
    moved = ids.select(sharding.shard_of(F.col("id"), tree).alias("a"), sharding.shard_of(F.col("id"), heavier).alias("b"))
    pairs = {(r.a, r.b): r["count"] for r in moved.groupBy("a", "b").count().collect()}
    sizes = Counter()
    for (a, _), n in pairs.items():
        sizes[a] += n
    assert {s: round(n / 4000) for s, n in sizes.items()} == {0: 1, 1: 3, 2: 2, 3: 2, 5: 2}
    assert all(b in (a, 3, 4, 5) for a, b in pairs)  # nothing moves between or into the shards of the north
    grown = sharding.with_new_shard(sharding.with_new_shard(tree))
    step = ids.select(sharding.shard_of(F.col("id"), sharding.with_new_shard(tree)).alias("a"), sharding.shard_of(F.col("id"), grown).alias("b"))
    assert {r.b for r in step.where("a <> b").distinct().collect()} == {7}


def test_written_shards_hold_every_document(spark, docs, scratch):
    sharding.write_shards(docs, f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.count() == len(ROWS)
    assert back.where(F.col("shard") != sharding.shard_of(F.col("doc_id").cast("string"), sharding.even_tree())).count() == 0


def test_queries_return_their_columns(spark, data_root):
    tables = f"{data_root}/sf0.001"
    assert queries.filter_interactions(spark, tables).columns == [
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    best = queries.best_documents(spark, tables)
    documents = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{tables}/benchmark.parquet").select("item_id", "text").collect()]
    assert {tuple(r) for r in best.collect()} == {(item, *row) for item, rows in _ranked(documents, items).items() for row in rows}
    assert queries.document_shards(spark, tables).count() == len(documents)
