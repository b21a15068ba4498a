"""Near-duplicate documents: MinHash bands, odd sketches, exact confirmation.

A document is the set of its five-word shingles.  Copies with equal sets count
as one class.  Classes that share a MinHash band are candidates; odd sketches
(MinHash samples folded into a parity bitmap) estimate the similarity of
candidates from the bits that differ, which leaves families of plausible
copies.  Inside a family, full shingle sets decide.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.components import connected_components, link_within_groups
from sensorlake.llm.rows import map_rows
from sensorlake.sources.storage import cut_lineage

SHINGLE_WORDS = 5
#: Linked: intersection at least this percentage of the union.
SIMILARITY = 75
#: 24 bands of 4 samples miss a pair of similarity 0.75 once in 9,000 times, and more similar ones hardly ever.
BANDS, BAND_SAMPLES = 24, 4
SKETCH_BITS = 512
#: Estimated similarity that makes a pair plausible: over four standard errors below the limit.
PLAUSIBLE = 0.55
SKETCHES_PER_BLOCK = 20_000
SHINGLES_PER_BLOCK = 2_000_000

_SAMPLES = BANDS * BAND_SAMPLES
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
SIGNATURE = "n_shingles long, digest binary, bands array<long>, sketch binary"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values (unsigned, one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Shingle sets of texts as sorted 64-bit hashes."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)
        self.is_space = np.isin(np.arange(256), [32, *range(9, 14)])
        self.places = _mixed(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)

    def _prepare(self, n: int) -> None:
        if len(self.powers) < n:
            n = max(n, 1 << 16)
            inverse = pow(_BASE, -1, 1 << 64)
            self.powers = np.multiply.accumulate(np.full(n, _BASE, np.uint64))
            self.inverses = np.multiply.accumulate(np.full(n, inverse, np.uint64))

    def __call__(self, text: str | None) -> np.ndarray:
        """Distinct shingles; a shorter text is one shingle, a text without words none."""
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower() + b" ", np.uint8)
        self._prepare(len(data) + 1)
        edges = np.flatnonzero(np.diff(self.is_space[data], prepend=True))
        if not len(edges):
            return np.zeros(0, np.uint64)
        starts, ends = edges[::2], edges[1::2]
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * self.powers[:len(data)])))
        words = _mixed((total[ends] - total[starts]) * self.inverses[starts])
        width = min(SHINGLE_WORDS, len(words))
        n = len(words) - width + 1
        shingles = sum(words[i:i + n] * self.places[i] for i in range(width))
        return np.unique(_mixed(shingles + np.uint64(width)))


def _signer():
    shingles = Shingler()
    multipliers = _mixed(np.arange(1, _SAMPLES + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    number = np.arange(_SAMPLES, dtype=np.uint64)
    band = np.arange(BANDS, dtype=np.uint64)

    def sign(text):
        found = shingles(text)
        if not len(found):
            return 0, None, [], None
        samples = np.full(_SAMPLES, _MASK, np.uint64)
        for at in range(0, len(found), 4096):
            part = np.multiply.outer(multipliers, found[at:at + 4096])
            np.minimum(samples, part.min(axis=1), out=samples)
        keys = band
        for column in samples.reshape(BANDS, BAND_SAMPLES).T:
            keys = _mixed(keys * np.uint64(_BASE) + column)
        parity = np.bincount(_mixed(samples + number) % np.uint64(SKETCH_BITS), minlength=SKETCH_BITS) & 1
        return (len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                keys.view(np.int64).tolist(), np.packbits(parity.astype(np.uint8)).tobytes())
    return sign


def _plausible(sketches: list[bytes]):
    """Pairs whose sketches differ in no more bits than two sets of similarity ``PLAUSIBLE`` would."""
    bits = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)
    flips = 2 * _SAMPLES * (1 - PLAUSIBLE)
    most = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** flips)
    return lambda i, others: np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1) <= most


def _similar(sets: list[bytes]):
    """Pairs of full shingle sets that reach ``SIMILARITY``."""
    sizes = np.array([len(s) // 8 for s in sets])
    _, shingles = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    held = {"shingles": shingles, "owner": np.repeat(np.arange(len(sets)), sizes), "n": len(sets)}
    marked = np.zeros(len(shingles) and shingles.max() + 1, bool)

    def linked(i, others):
        if 2 * len(others) < held["n"]:  # most are placed: leave their shingles out from now on
            left = np.isin(held["owner"], others)
            held.update(shingles=held["shingles"][left], owner=held["owner"][left], n=len(others))
        own = shingles[starts[i]:starts[i + 1]]
        marked[own] = True
        common = np.bincount(held["owner"][marked[held["shingles"]]], minlength=len(sizes))[others]
        marked[own] = False
        return 100 * common >= SIMILARITY * (sizes[i] + sizes[others] - common)
    return linked


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked at a similarity of 0.75 or more; ``component_id`` is the
    smallest id reachable over links, and that document is ``kept``.  Texts that
    are null or without words are linked with nothing.  A row without an id is
    linked with nothing, has no component and is kept.
    """
    signed = cut_lineage(map_rows(docs, ["text"], SIGNATURE, _signer, ["doc_id"]))
    usable = signed.where("doc_id IS NOT NULL AND digest IS NOT NULL")
    classes = usable.groupBy("digest").agg(F.min("doc_id").alias("node"))
    first = usable.join(classes, "digest").where("doc_id = node").dropDuplicates(["node"])
    first = cut_lineage(first.select("node", "n_shingles", "digest", "bands", "sketch"))

    banded = first.select(F.explode("bands").alias("grp"), "node", F.lit(1).alias("weight"))
    families = connected_components(link_within_groups(
        banded, first.select("node", F.col("sketch").alias("payload")), _plausible, SKETCHES_PER_BLOCK))
    members = families.join(first, "node").select(F.col("component").alias("grp"), "node", F.col("n_shingles").alias("weight"))
    members = cut_lineage(members)

    texts = docs.select(F.col("doc_id").alias("node"), "text").join(members.select("node"), "node", "left_semi")
    sets = map_rows(texts, ["text"], "payload binary", lambda: (lambda s: lambda text: (s(text).tobytes(),))(Shingler()), ["node"])
    found = connected_components(link_within_groups(members, sets, _similar, SHINGLES_PER_BLOCK))

    placed = (first.select("digest", "node").join(found, "node", "left")
              .select("digest", F.coalesce("component", "node").alias("component")))
    component = F.coalesce("component", "doc_id")
    # Texts without words have no digest and nothing to be joined to.
    apart = signed.where("digest IS NULL").select("doc_id", "n_shingles", F.lit(None).cast("long").alias("component"))
    with_words = signed.where("digest IS NOT NULL").join(placed, "digest", "left").select("doc_id", "n_shingles", "component")
    return with_words.unionByName(apart).select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
