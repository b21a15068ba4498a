"""Secrets in texts: fixed patterns, and random-looking strings by Markov models.

Two character models of the same order are trained on labelled samples taken
from the corpus itself: strings that the patterns prove to be secrets, and
ordinary identifiers and words.  A string whose log-likelihood ratio per
character is beyond that of ordinary ones is reported as well.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.rows import map_rows
from sensorlake.llm.spans import SpanSet

KINDS = ("assign", "access", "hex", "random")
SAMPLE_ROWS = 20_000
#: Least log-likelihood ratio (nats per character) of a random string.
LEAST_RATIO = 2.0
#: The same without a digit: long names in mixed case reach 2.5, 99 of 100 random strings of 16 letters in mixed case exceed 3.
LEAST_LETTER_RATIO = 3.0
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_IDENTIFIER = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z][A-Za-z0-9_/=+-]{7,}")
#: Digits and letters that alternate this often are no ordinary name; such strings teach neither model.
_MIXED = re.compile(r"(?:[0-9]+[A-Za-z]+){3}")
Span = tuple[int, int, str]


def pattern_secrets(text: str) -> list[Span]:
    """(start, end, kind) of secrets that the patterns find, leftmost first and without overlap within a kind."""
    found = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    return found + [(*m.span(), "hex") for m in _HEX.finditer(text)]


def _ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _shape(c: str) -> str:
    """Characters that behave alike in random strings of any alphabet share a state."""
    return "0" if c.isdigit() else c


def learn_ratios(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[str, float]:
    """Log-likelihood ratio of each character pair: secrets against ordinary identifiers.

    Learns from at most ``sample_rows`` documents, chosen by a hash of the id.
    Pair counts are smoothed towards an even spread, which is what a random
    string has; so the model also works where no secret is known.
    """
    chosen = docs.where("doc_id IS NOT NULL").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id")

    def make():
        def pairs(text):
            text, counts = text or "", {}
            secrets = pattern_secrets(text)
            strings = [(re.split(r"[=:\x20\"']", text[a:b])[-1], True) for a, b, _ in secrets]
            known = {s for s, _ in strings}
            strings += [(m[0], False) for m in _IDENTIFIER.finditer(text) if m[0].split("=")[-1] not in known and not _MIXED.search(m[0])]
            for string, is_secret in strings:
                string = "".join(map(_shape, string))
                for pair in zip(string, string[1:]):
                    key = ("".join(pair), is_secret)
                    counts[key] = counts.get(key, 0) + 1
            return ([(*key, n) for key, n in counts.items()],)
        return pairs

    rows = (map_rows(sample, ["text"], "pairs array<struct<pair:string,secret:boolean,n:long>>", make, [])
            .select(F.inline("pairs")).groupBy("pair", "secret").agg(F.sum("n").alias("n")).collect())
    counts = {(r.pair, r.secret): r.n for r in rows}  # at most the square of the alphabet, twice
    letters = "0abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"
    weight = {c: 10 / 65 if c == "0" else 1 / 65 for c in letters}

    def chances(first: str, secret: bool) -> dict[str, float]:
        prior = 200 if secret else 5
        row = {c: counts.get((first + c, secret), 0) + prior * weight[c] for c in letters}
        total = sum(row.values())
        return {c: n / total for c, n in row.items()}

    ratios = {}
    for first in letters:
        random, ordinary = chances(first, True), chances(first, False)
        ratios |= {first + c: math.log(random[c] / ordinary[c]) for c in letters}
    return ratios


def find_secrets(docs: DataFrame, least_ratio: float = LEAST_RATIO, sample_rows: int = SAMPLE_ROWS,
                 keep: list[str] | None = None, least_letter_ratio: float = LEAST_LETTER_RATIO) -> DataFrame:
    """``docs`` with ``secrets``: structs of start, end (code points, exclusive) and kind, by start.

    Kinds are those of the patterns, and ``random`` for strings of 16 characters
    or more that only the models find; those without a digit must exceed
    ``least_letter_ratio``.  A null or empty text has none.
    """
    ratios = learn_ratios(docs, sample_rows)

    def make():
        def scan(text):
            text = text or ""
            spans = pattern_secrets(text)
            taken = SpanSet(s[:2] for s in spans)
            for m in _CANDIDATE.finditer(text):
                string = "".join(map(_shape, m[0]))
                if string.strip("0+/_=-") == "" or taken.overlaps(*m.span()):
                    continue
                least = least_ratio if "0" in string else least_letter_ratio
                if sum(ratios.get(a + b, 0) for a, b in zip(string, string[1:])) >= least * (len(string) - 1):
                    spans.append((*m.span(), "random"))
                    taken.add(*m.span())
            return (_ordered(spans),)
        return scan

    return map_rows(docs, ["text"], "secrets array<struct<start:int,end:int,kind:string>>", make, keep)
