"""What corpus filters remove alone, together and in any order.

Every document becomes one 32-bit word: bit S is set if the document survives
the subset S of the five filters.  Words are counted by bit position with
carry-save adders, which add three words at a time as three columns of bits.
The 32 counts of a part of the corpus answer every question about order and
overlap, without another look at the documents.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.rows import map_rows
from sensorlake.sources.storage import cut_lineage

#: The filters by letter; a document that meets the condition fails.
FILTERS = {
    "A": "fewer than 50 words",
    "B": "distinct words under 65% of all words",
    "C": "capitals A-Z over 5% of all characters",
    "D": "any of # $ % & * |",
    "E": "same text as a document with a smaller id",
}
_SUBSETS = 1 << len(FILTERS)
_NO_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)
_SYMBOL = re.compile(rb"[#$%&*|]")
#: By failed filters (bit 0 is A): the word of the subsets that such a document survives.
SURVIVAL_WORDS = np.array([sum(1 << s for s in range(_SUBSETS) if not s & failed) for failed in range(_SUBSETS)], np.uint32)
COUNTS = "part string, subset int, survivors long, good long, toxic long"


def _own_failures(text: str | None) -> tuple[int, bytes]:
    """Failed filters that the text alone decides, and a digest of the text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()  # bytes split at the six ASCII white-space characters only
    failed = ((len(words) < 50) | (100 * len(set(words)) < 65 * len(words)) << 1
              | (100 * len(data.translate(None, _NO_CAPITALS)) > 5 * len(text or "")) << 2 | bool(_SYMBOL.search(data)) << 3)
    return failed, hashlib.blake2b(data, digest_size=16).digest()


def failed_filters(docs: DataFrame, part: str = "source") -> DataFrame:
    """``doc_id``, ``part`` and ``failed`` (a bit for each filter, A lowest) of every document.

    A null text is empty and a null part an empty string.  Of repeated rows with
    the same id and text, none counts as a copy of the other; nor is a document
    without an id a copy of any.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    own = cut_lineage(map_rows(rows, ["text"], "own int, digest binary", lambda: _own_failures, ["doc_id", "part"]))
    # The first of each text is joined by id and text, so a text that fills a third of the corpus makes no hot key.
    first = own.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return own.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "part", F.when(copy, F.col("own") + 16).otherwise(F.col("own")).alias("failed"))


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carried = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            carried.append((a & b) | (c & (a ^ b)))
            words = np.concatenate((a ^ b ^ c, words[3 * third:]))
        for word in words:
            counts += weight * (int(word) >> np.arange(32) & 1)
        words, weight = np.concatenate(carried) if carried else words[:0], 2 * weight
    return counts


def subset_survivors(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """``COUNTS``: documents of each part that survive each subset of the filters, in all and by label.

    ``good`` counts those labelled with quality 1, ``toxic`` those labelled toxic.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    marked = failures.join(marks, "doc_id", "left").select(
        "part", "failed", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            encoded = batch.column("part").dictionary_encode()
            code, words = encoded.indices.to_numpy(), SURVIVAL_WORDS[batch.column("failed").to_numpy()]
            good, toxic = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("good", "toxic"))
            order = np.argsort(code, kind="stable")
            found = []
            for rows in np.split(order, np.flatnonzero(np.diff(code[order])) + 1):
                found.append(np.stack([positional_counts(words[chosen]) for chosen in (rows, rows[good[rows]], rows[toxic[rows]])]))
            parts = encoded.dictionary.take(pa.array(np.repeat(np.unique(code), _SUBSETS)))
            subsets = pa.array(np.tile(np.arange(_SUBSETS, dtype=np.int32), len(found)))
            yield pa.RecordBatch.from_arrays([parts, subsets, *map(pa.array, np.concatenate(found, axis=1))],
                                             names=["part", "subset", "survivors", "good", "toxic"])

    return marked.mapInArrow(count, COUNTS).groupBy("part", "subset").agg(
        *[F.sum(c).alias(c) for c in ("survivors", "good", "toxic")])


def removals_by_order(survivors: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from the counts of :func:`subset_survivors`.

    ``kept`` and ``removed`` at this step; ``redundant``: fail its filter but were
    removed before; ``unique_fails``: fail its filter only; ``good_lost`` and
    ``toxic_lost``: removed here with that label; ``shapley``: what its filter
    removes, summed over all orders.
    """
    counts = survivors.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("subset", "survivors", "good", "toxic"))).alias("n"))
    orders = ["".join(p) for p in itertools.permutations(FILTERS)]
    steps = counts.select("part", "n", F.explode(F.array(*map(F.lit, orders))).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))

    def bits(letters: str) -> Column:
        return F.expr(f"aggregate(split({letters}, ''), 0, (s, c) -> if(c = '', s, s | shiftleft(1, ascii(c) - ascii('A'))))")

    steps = steps.withColumns({"before": bits("left(filter_order, step - 1)"), "own": bits("substr(filter_order, step, 1)")})
    # A filter comes right after the subset S in |S|! (4 - |S|)! of all orders.
    shapley = F.expr("""aggregate(filter(sequence(0, 31), s -> s & own = 0), 0L, (total, s) ->
        total + array(24, 6, 4, 6, 24)[bit_count(s)] * (n[s].survivors - n[s | own].survivors))""")
    removed = "n[before].survivors - n[before | own].survivors"
    return steps.select(
        "part", "filter_order", "step",
        F.expr("n[before | own].survivors").alias("kept"), F.expr(removed).alias("removed"),
        F.expr(f"n[0].survivors - n[own].survivors - ({removed})").alias("redundant"),
        F.expr("n[31 - own].survivors - n[31].survivors").alias("unique_fails"),
        F.expr("n[before].good - n[before | own].good").alias("good_lost"),
        F.expr("n[before].toxic - n[before | own].toxic").alias("toxic_lost"), shapley.alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Every order of the filters over ``docs``, step by step, for each value of ``part``; an empty table gives no rows."""
    return removals_by_order(subset_survivors(failed_filters(docs, part), labels))
