"""Benchmark decontamination with a generalised suffix automaton.

The benchmark's normalised items become one automaton.  Each document's words
stream through it; the automaton's state tells the longest run of words, ending
at the current word, that occurs in some item.  Where that run covers a window
(``window`` consecutive item words, or a whole shorter item), its words are hit.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.rows import map_rows
from sensorlake.sources.storage import cut_lineage

WINDOW = 13
#: A document is contaminated when hit words make up at least 1 in this many.
COVERAGE = 20
#: Characters of items in one automaton, which takes some 300 MB; a larger benchmark takes several passes.
BLOCK_CHARS = 2_000_000

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
MATCHES = "array<struct<start:int,end:int,item:string>>"


def normalised_words(text: str | None) -> list[bytes]:
    """Words of ``text``: runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton of many word sequences, with the windows to report."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(item, [self.words.setdefault(w, len(self.words)) for w in words]) for item, words in items if words]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        self.shortest = min((min(window, len(codes)) for _, codes in coded), default=0)
        self.windows: dict[int, tuple[int, set[str]]] = {}
        for item, codes in coded:
            size, state, matched = min(window, len(codes)), 0, 0
            for code in codes:
                state, matched = self.next[state][code], matched + 1
                if matched >= size:
                    # The window is the last `size` words; its state lies on the suffix links.
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    matched = size
                    self.windows.setdefault((state, size), set()).add(item)
        self.sizes: dict[int, list[tuple[int, list[str]]]] = {}
        for (state, size), found in self.windows.items():
            self.sizes.setdefault(state, []).append((size, sorted(found, key=str)))
        self.reporting = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.reporting[state] = state if state in self.sizes else self.reporting[self.link[state]]
        del self.windows

    def _add(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, code: int, target: int) -> int:
        clone = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state != -1 and self.next[state].get(code) == target:
            self.next[state][code] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, code: int) -> int:
        target = self.next[last].get(code)
        if target is not None:  # an earlier item has these words already
            return target if self.length[target] == self.length[last] + 1 else self._split(last, code, target)
        new, state = self._add(self.length[last] + 1, 0, {}), last
        while state != -1 and code not in self.next[state]:
            self.next[state][code] = new
            state = self.link[state]
        if state != -1:
            target = self.next[state][code]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, code, target)
        return new

    def matches(self, words: list[bytes]) -> list[tuple[int, int, str]]:
        """(start, end, item) of every window found, in word positions."""
        if not self.shortest or len(words) < self.shortest:
            return []
        codes = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        # No match crosses a word that is in no item: only runs of item words stream through.
        breaks = np.concatenate(([-1], np.flatnonzero(codes < 0), [len(words)]))
        found: list[tuple[int, int, str]] = []
        for i in np.flatnonzero(np.diff(breaks) > self.shortest):
            begin = int(breaks[i]) + 1
            self._stream(codes[begin:breaks[i + 1]].tolist(), begin, found)
        return found

    def _stream(self, codes: list[int], begin: int, found: list[tuple[int, int, str]]) -> None:
        following, link, length, reporting = self.next, self.link, self.length, self.reporting
        state = matched = 0
        for at, code in enumerate(codes, begin + 1):
            while state and code not in following[state]:
                state = link[state]
                matched = length[state]
            if code in following[state]:
                state, matched = following[state][code], matched + 1
            hit = reporting[state] if state else -1
            while hit > 0:
                for size, items in self.sizes[hit]:
                    if size <= matched:
                        found.extend((at - size, at, item) for item in items)
                hit = reporting[link[hit]]


def _plain(match: dict) -> tuple[int, int, str]:
    return match["start"], match["end"], match["item"]


def _merged(matches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start, end in sorted(matches):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    if not spans:
        return text
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      block_chars: int = BLOCK_CHARS, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with every document's overlap with ``benchmark``.

    Adds ``n_words``, ``n_hit`` (words inside any window of an item), ``items``
    (sorted ids of items with such a window) and ``cleaned`` (the text without
    the hit words).  ``keep`` names the columns of ``docs`` to return (default:
    all).  A null text has no words and stays null; items without words are never
    found, and words of items without an id are hit but not listed; repeated
    documents each get a row.  The benchmark is read in blocks of about
    ``block_chars`` characters.  Each block's matches are written before the next
    one starts, so a task or the driver holds one automaton at a time.
    """
    items = benchmark.where(F.col("text").isNotNull()).select(
        F.col("item_id").cast("string").alias("item_id"), "text")
    n_blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    keep = docs.columns if keep is None else keep
    found = docs.withColumn("_matches", F.array().cast(MATCHES))
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        automaton = ItemAutomaton([(r.item_id, normalised_words(r.text)) for r in part.toLocalIterator()], window)

        def scan(automaton=automaton):
            matches = automaton.matches
            return lambda text, earlier: ([*map(_plain, earlier), *matches(normalised_words(text))],)

        def summarise(automaton=automaton):
            matches = automaton.matches

            def overlap(text, earlier):
                words = normalised_words(text)
                all_matches = [*map(_plain, earlier), *matches(words)]
                spans = _merged([m[:2] for m in all_matches])
                return (len(words), sum(end - start for start, end in spans), sorted({m[2] for m in all_matches} - {None}),
                        text and _without(text, spans))
            return overlap

        if block < n_blocks - 1:
            found = cut_lineage(map_rows(found, ["text", "_matches"], f"_matches {MATCHES}", scan))
    return map_rows(found, ["text", "_matches"], "n_words long, n_hit long, items array<string>, cleaned string",
                    summarise, keep)


def contaminated():
    """True where hit words reach the coverage limit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * COVERAGE >= F.col("n_words"))
