"""Chat formatting with loss masks aligned to token offsets.

A conversation is rendered as a whole and encoded once.  The character spans of
the turns to learn and the offsets of the tokens are both sorted, so a binary
search finds the tokens under each span.  Control strings inside texts are
escaped, and can be restored exactly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sensorlake.llm.rows import map_rows

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
_CONTROL = re.compile(r"<\|(\\*)(turn|text|end|endoftext)\|>")
_ESCAPED = re.compile(r"<\|\\(\\*)(turn|text|end|endoftext)\|>")
_TURN = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END) + "\n", re.S)
FORMATTED = "conv_id long, formatted string, token_ids array<int>, token_ends array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    """``text`` with one more backslash in every control string, so that none is left."""
    return _CONTROL.sub(r"<|\\\1\2|>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<|\1\2|>", text)


def render(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text and the spans to learn, in code points."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role or '')}{TEXT}", escape(text or "")
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a rendered conversation; nulls come back empty."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def learned_text(formatted: str, ends: list[int], mask: list[bool]) -> str:
    """What the masked tokens cover, with control strings restored."""
    parts, start = [], 0
    for is_learned, run in groupby(zip(ends, mask), key=lambda token: token[1]):
        end = max(e for e, _ in run)
        if is_learned:
            parts.append(unescape(formatted[start:end]))
        start = end
    return "".join(parts)


def chat_tokenizer(vocabulary: str):
    """The vocabulary's tokenizer with the control strings as tokens of their own, so no token crosses a turn's edge."""
    from tokenizers import AddedToken, Tokenizer
    from tokenizers.processors import ByteLevel

    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.add_special_tokens([AddedToken(s, normalized=False, special=True) for s in (TURN, TEXT, END)])
    tokenizer.post_processor = ByteLevel(trim_offsets=False)
    return tokenizer


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """True for tokens that lie in one of the sorted ``spans``."""
    mask = np.zeros(len(offsets), bool)
    for start, end in spans:
        if start < end:
            mask[np.searchsorted(offsets[:, 1], start, "right"):np.searchsorted(offsets[:, 0], end, "left")] = True
    return mask


def format_conversations(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per ``conv_id``: the rendered text, its tokens (ids and ends) and the loss mask.

    Turns are ordered by ``turn``, then role and text; repeated turns stay.  Null
    roles and texts are empty.  Turns without a conversation id form one
    conversation.  A task holds one conversation at a time.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    fields = T.StructType.fromDDL(FORMATTED)
    order = ["conv_id", "turn", "role", "text"]
    ordered = turns.select(F.col("conv_id").cast("long").alias("conv_id"), *order[1:]).repartition("conv_id").sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, target, rows = chat_tokenizer(vocabulary), to_arrow_schema(fields), []

        def out():
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), target)], schema=target)

        records = (r for batch in batches for at in range(0, batch.num_rows, 1000)
                   for r in zip(*(batch.slice(at, 1000).column(c).to_pylist() for c in ("conv_id", "role", "text"))))
        for conv_id, group in groupby(records, key=lambda r: r[0]):
            text, spans = render([r[1:] for r in group])
            encoded = tokenizer.encode(text, add_special_tokens=False)
            offsets = np.array(encoded.offsets, np.int64).reshape(-1, 2)
            rows.append((conv_id, text, encoded.ids, offsets[:, 1], loss_mask(offsets, spans)))
            if len(rows) == 100:
                yield out()
                rows = []
        if rows:
            yield out()

    return ordered.mapInArrow(run, fields)


def read_back(formatted: DataFrame) -> DataFrame:
    """``conv_id`` with ``turns`` (role and text) and ``learned`` (text under the mask), from the formatted rows alone."""
    def restore(text, ends, mask):
        return parse(text), learned_text(text, ends, mask)

    return map_rows(formatted, ["formatted", "token_ends", "loss_mask"],
                    "turns array<struct<role:string,text:string>>, learned string", lambda: restore, ["conv_id", "formatted"])
