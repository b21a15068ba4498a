"""Ranked lexical search over a length-stratified index.

Documents whose lengths give the same normaliser form a stratum.  Inside a
stratum a term's impact depends on its frequency alone, so postings lie in runs
of equal frequency and each run's impact is computed once.  The first run of a
term, that of the greatest frequency, bounds what the term can add in the
stratum.  A query visits strata in the order of these bounds and stops when no
further one can reach its best results.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.decontamination import normalised_words
from sensorlake.llm.rows import map_rows
from sensorlake.sources.storage import cut_lineage

TOP = 10
#: Characters of queries that are answered together; more take several passes.
BLOCK_CHARS = 20_000_000
#: Postings that a task indexes at a time.
CHUNK_POSTINGS = 4_000_000
HITS = "item_id string, doc_id long, score long"


class StratifiedIndex:
    """Index of some documents: postings by term, stratum and descending term frequency."""

    def __init__(self, doc_ids: np.ndarray, normalisers: np.ndarray, terms: np.ndarray, frequencies: np.ndarray, owners: np.ndarray):
        self.doc_ids = doc_ids
        self.strata, stratum = np.unique(normalisers, return_inverse=True)
        order = np.lexsort((owners, -frequencies, stratum[owners], terms))
        terms, frequencies, self.postings = terms[order], frequencies[order], owners[order]
        strata = stratum[self.postings]
        new_group = np.diff(terms, prepend=-1).astype(bool) | np.diff(strata, prepend=-1).astype(bool)
        starts = np.flatnonzero(new_group | np.diff(frequencies, prepend=-1).astype(bool))
        # A run: one term, one stratum, one frequency.
        self.run_starts, self.run_sizes = starts, np.diff(starts, append=len(terms))
        self.run_strata, self.run_leads = strata[starts], new_group[starts]
        self.impacts = 1_000_000_000 * frequencies[starts] // (1000 * frequencies[starts] + 8 * self.strata[self.run_strata])
        self.runs = {int(t): (a, b) for t, a, b in _slices(terms[starts])}

    def search(self, query: list[tuple[int, int]], top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``top`` documents for ``query``, (term, weight) pairs; the smaller id wins ties."""
        found = [(self.runs[t], weight) for t, weight in query if t in self.runs and weight]
        if not found:
            return self.doc_ids[:0], self.doc_ids[:0]
        runs = np.concatenate([np.arange(a, b) for (a, b), _ in found])
        gains = np.concatenate([weight * self.impacts[a:b] for (a, b), weight in found])
        strata, leads = self.run_strata[runs], self.run_leads[runs]
        # Sums stay below 2**53, so these floats are exact.
        bounds = np.bincount(strata[leads], gains[leads], len(self.strata))
        visits = np.argsort(-bounds, kind="stable")
        place = np.empty_like(visits)
        place[visits] = np.arange(len(visits))
        by_visit = np.argsort(place[strata], kind="stable")
        runs, gains, turn = runs[by_visit], gains[by_visit], place[strata][by_visit]
        scores, least, visited, step = np.zeros(len(self.doc_ids)), 1.0, 0, 1
        while visited < len(visits) and bounds[visits[visited]] >= least:
            a, b = np.searchsorted(turn, [visited, visited + step])
            sizes = self.run_sizes[runs[a:b]]
            ends = np.cumsum(sizes)
            at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.run_starts[runs[a:b]] - ends + sizes, sizes)
            scores += np.bincount(self.postings[at], np.repeat(gains[a:b], sizes), len(scores))
            if len(scores) > top:
                least = max(1.0, np.partition(scores, -top)[-top])
            visited, step = visited + step, 2 * step
        best = np.flatnonzero(scores >= least)
        best = best[np.lexsort((self.doc_ids[best], -scores[best]))[:top]]
        return self.doc_ids[best], scores[best].astype(np.int64)


def _slices(sorted_values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(value, start, end) of each run of equal values."""
    starts = np.flatnonzero(np.diff(sorted_values, prepend=-1))
    return zip(sorted_values[starts], starts, [*starts[1:], len(sorted_values)])


def _term_counts(docs: DataFrame, codes: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all terms) and ``terms`` with ``tfs`` (those in ``codes``) of every document that has terms."""
    def make():
        def count(text):
            words = normalised_words(text)
            found = Counter(map(codes.get, words))
            found.pop(None, None)
            return len(words), list(found), list(found.values())
        return count

    return map_rows(docs, ["text"], "n long, terms array<int>, tfs array<int>", make, ["doc_id"]).where("n > 0")


def _search_block(docs: DataFrame, queries: dict[str, Counter], top: int) -> DataFrame:
    codes = {term: i for i, term in enumerate(sorted(set().union(*queries.values())))}
    counted = cut_lineage(_term_counts(docs, codes))
    n_docs, length = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # no more than the queries' terms
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in held.items()}
    weighted = {item: [(codes[term], n * weight[codes[term]]) for term, n in terms.items() if codes[term] in weight]
                for item, terms in queries.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answers(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            lists = [rows.column(c).combine_chunks() for c in ("terms", "tfs")]
            terms, frequencies = (column.flatten().to_numpy().astype(np.int64) for column in lists)
            owners = np.repeat(np.arange(rows.num_rows), lists[0].value_lengths().to_numpy())
            index = StratifiedIndex(rows.column("doc_id").to_numpy(), rows.column("m").to_numpy(), terms, frequencies, owners)
            found = [(item, *index.search(query, top)) for item, query in weighted.items()]
            return pa.RecordBatch.from_arrays([
                pa.array([item for item, ids, _ in found for _ in ids], pa.string()),
                pa.array(np.concatenate([ids for _, ids, _ in found]), pa.int64()),
                pa.array(np.concatenate([scores for _, _, scores in found]), pa.int64())], names=["item_id", "doc_id", "score"])

        waiting, postings = [], 0
        for batch in batches:
            waiting.append(batch)
            postings += len(batch.column("terms").flatten())
            if postings > CHUNK_POSTINGS:
                yield answers(waiting)
                waiting, postings = [], 0
        if sum(batch.num_rows for batch in waiting):
            yield answers(waiting)

    normaliser = F.expr(f"25L + (75L * n * {n_docs}L) div {max(1, length)}L").alias("m")
    # By range, a task holds whole strata or, of a large one, a range of its ids.
    strata = (counted.where("doc_id IS NOT NULL AND size(terms) > 0").select("doc_id", normaliser, "terms", "tfs")
              .repartitionByRange("m", "doc_id"))
    return strata.mapInArrow(search, HITS)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``top`` documents of ``docs`` for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A score adds, for each term of the item (repeats included), the term's
    weight times its impact in the document.  Only scores above 0 count; the
    smaller id wins ties.  An item without terms or id, or without a match, has no
    rows; rows of one item id are one query.  Documents without an id count in the
    statistics but are never returned, and a repeated document is found repeatedly.
    """
    usable = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), "text")
    n_blocks = (usable.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    found = None
    for block in range(n_blocks):
        queries: dict[str, Counter] = {}
        for row in usable.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).toLocalIterator():
            queries.setdefault(row.item_id, Counter()).update(normalised_words(row.text))
        if any(queries.values()):
            hits = _search_block(docs, queries, top)
            found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = docs.sparkSession.createDataFrame([], HITS)
    best = [F.desc("score"), F.asc("doc_id")]
    # First within shares of the ids, so that no task sorts what all others found for an item.
    shares = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*best)
    few = found.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*best)))
    return ranked.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
