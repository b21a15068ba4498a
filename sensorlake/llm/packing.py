"""Hierarchical best-fit packing of tokenised documents into fixed-length sequences.

Documents are tokenised once, cut into pieces no longer than a sequence, and
packed in rounds.  In the first round every task packs its own pieces by best
fit.  Nearly full sequences are final; the rest of them travel on as single
items to fewer tasks, which pack them again.  A round has an eighth of the tasks
before it, but one for every ``CHUNK_ROWS`` pieces left at least.  Rounds end
with a single task, or when larger shares no longer make fewer sequences.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.rows import map_rows
from sensorlake.sources.storage import cut_lineage

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
NEARLY_FULL = 1000
CHUNK_ROWS = 200_000
MERGE = 8
#: Rounds of full tasks go on while they save more than this share of the sequences.
LEAST_SAVING = 0.01
CACHED_CHUNKS = 300_000
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SPECIAL = "<|endoftext|>"
#: The faster encoder fails on about a million white-space characters in a row.
_LONG_SPACE = 100_000


class WordEncoder(dict):
    """Token ids of whole texts, remembering those of frequent words.

    The byte-level tokenizer never joins what stands before a single space with
    what follows it, so a text is the sum of its space-separated parts.  A text
    where that fails (runs of white space, special tokens) is encoded as a whole.
    Values are ids as little-endian unsigned 32-bit bytes.
    """

    def __init__(self, vocabulary: str):
        import tiktoken
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_file(vocabulary)
        # The same merges through a faster encoder: ranks are ids, bytes are spelt as ByteLevel's characters.
        letters = {c: b for b, c in _byte_letters().items()}
        assert set(letters) == set(ByteLevel.alphabet())
        ranks = {bytes(letters[c] for c in token): i for token, i in self.tokenizer.get_vocab().items()
                 if token != _SPECIAL}
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        self.encode = tiktoken.Encoding(
            "words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, part: str) -> bytes | None:
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        if not part or part[0].isspace() or part[-1].isspace():
            ids = None
        elif part[-1] in ".," and part[:-1].isalpha():
            ids = self[part[:-1]] + array("I", self.encode(part[-1])).tobytes()
        else:
            ids = array("I", self.encode(" " + part)).tobytes()
        self[part] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if _SPECIAL in text or len(text) > _LONG_SPACE and re.search(rf"\s{{{_LONG_SPACE}}}", text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        first, *rest = text.split(" ")
        try:
            if not first or first[-1].isspace():
                raise TypeError
            return array("I", self.encode(first)).tobytes() + b"".join(map(self.__getitem__, rest))
        except TypeError:  # a part that has to be read with its neighbours
            return array("I", self.encode(text)).tobytes()


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def token_pieces(docs: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of every document: ``PIECE`` columns.

    A document is its text's ids and an end token; a null text is empty.  Only
    documents longer than ``size`` are cut, into pieces of ``size`` tokens after a
    first one that may be shorter.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    end = array("I", [END_OF_TEXT]).tobytes()

    def make():
        encoder = WordEncoder(vocabulary)

        def pieces(text):
            ids = encoder.ids(text or "") + end
            n = len(ids) // 4
            cuts = [0, *range(n % size or size, n + 1, size)] if n > size else [0, n]
            return ([(a, b - a, zlib.crc32(ids[4 * a:4 * b])) for a, b in zip(cuts, cuts[1:])],)
        return pieces

    cut = map_rows(docs, ["text"], "pieces array<struct<start:long,length:long,ids_crc32:long>>", make, ["doc_id"])
    return cut.select("doc_id", F.posexplode("pieces").alias("piece", "p")).select("doc_id", "piece", "p.*")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, and the fill of each bin: best fit, largest items first."""
    bins, offsets, fills = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64), []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin with r free tokens exists
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(fills)
            fills.append(0)
        bins[item], offsets[item] = chosen, fills[chosen]
        fills[chosen] += size
        left = room - size
        if left:
            with_room[left].append(chosen)
            rooms |= 1 << left
    return bins, offsets, np.array(fills, np.int64)


def _pack_round(pieces: DataFrame, round_number: int, size: int) -> DataFrame:
    """Packs the sequences of ``pieces`` (rows of one sequence stand together) into fuller ones."""
    fields = pieces.schema
    names = fields.names

    def pack(rows: pa.Table, first_id: int) -> tuple[pa.Table, int]:
        column = {n: rows.column(n).to_numpy() for n in ("sequence_id", "offset", "length")}
        _, item = np.unique(column["sequence_id"], return_inverse=True)
        bins, offsets, fills = best_fit(np.bincount(item, column["length"]).astype(np.int64), size)
        new = {"sequence_id": first_id + bins[item], "offset": offsets[item] + column["offset"], "fill": fills[bins[item]]}
        return pa.table({n: new.get(n, rows.column(n)) for n in names}), first_id + len(fills)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = (round_number << 56) + (TaskContext.get().partitionId() << 32)
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            rows = pa.Table.from_batches(held)
            if rows.num_rows > CHUNK_ROWS:
                ids = rows.column("sequence_id").to_numpy()
                whole = int(np.flatnonzero(ids != ids[-1])[-1]) + 1 if (ids != ids[-1]).any() else len(ids)
                packed, next_id = pack(rows.slice(0, whole), next_id)
                yield from packed.to_batches(10_000)
                held = rows.slice(whole).to_batches()
        if held:
            yield from pack(pa.Table.from_batches(held), next_id)[0].to_batches(10_000)

    return pieces.mapInArrow(run, fields)


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each stands in the packed sequences.

    Sequences hold at most ``size`` tokens and have no gaps.  Their numbers are
    unique but not consecutive.  An empty table gives an empty table.
    """
    singles = pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
                            F.col("length").alias("fill"))
    packed = cut_lineage(_pack_round(singles, 1, size))
    full, starts = F.col("fill") >= NEARLY_FULL * size // SEQUENCE_TOKENS, F.col("offset") == 0
    final, tasks, round_number, least, entered = [], packed.rdd.getNumPartitions(), 1, 0, 0
    while tasks > 1:
        rows, left, made = packed.agg(F.count_if(~full), F.count_if(~full & starts), F.count_if(starts)).first()
        if tasks == least and made > (1 - LEAST_SAVING) * entered:
            break
        final.append(packed.where(full))
        least, entered = max(1, -(-rows // CHUNK_ROWS)), left
        tasks, round_number = max(least, -(-tasks // MERGE)), round_number + 1
        rest = packed.where(~full).repartition(tasks, "sequence_id").sortWithinPartitions("sequence_id", "offset")
        packed = cut_lineage(_pack_round(rest, round_number, size))
    for part in final:
        packed = packed.unionByName(part)
    return packed.drop("fill")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's pieces with their places in sequences of at most ``size`` tokens."""
    return pack_pieces(token_pieces(docs, vocabulary, size), size)
