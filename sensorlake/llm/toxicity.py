"""Toxicity scores: a learned lexicon matched with spelling errors, weighted by context.

Labelled documents yield the lexicon: words, and stems that toxic words share.
Its trie is intersected with the Levenshtein automaton of distance one, built
state by state as texts need it, so one pass over a word's letters finds exact
and misspelled terms.  Each find is looked at in a window of characters around
it: inside quotation marks it counts as quotation, elsewhere as abuse.  A
logistic model turns the counts into a score.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.rows import held_out, labelled_sample, map_rows

LABELLED_ROWS = 8_000
LEXICON_SIZE = 2_000
STEM_LETTERS = (5, 6, 7, 8)
CONTEXT_CHARS = 80
THRESHOLD = 0.3
CACHED_WORDS = 500_000
_WORD = re.compile(r"[^\W_]+")
_QUOTES = {'"': '"', "“": "”", "„": "“", "«": "»", "‘": "’"}
FEATURES = "exact int, misspelled int, quoted int"


def learn_lexicon(sample: DataFrame, size: int = LEXICON_SIZE) -> list[tuple[str, bool]]:
    """(term, is a stem) found far more often in toxic documents of ``sample``.

    A term is kept if the share of toxic documents that have it is over 20 times
    that of others (both smoothed) and at least 4 toxic documents have it.
    Longer terms that a kept stem covers are left out.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1)))
    stems = F.flatten(F.array(*[F.transform(F.filter("words", lambda w, n=n: F.length(w) > n),
                                            lambda w, n=n: F.concat(F.left(w, F.lit(n)), F.lit("*"))) for n in STEM_LETTERS]))
    terms = (sample.where("text IS NOT NULL AND toxic IS NOT NULL").select("toxic", words.alias("words"))
             .select("toxic", F.explode(F.array_distinct(F.concat("words", stems))).alias("term"))
             .groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
             .where(f"bad >= 4 AND length(term) >= {min(STEM_LETTERS) - 1}"))
    totals = sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    n_bad, n_good = (totals[0] or 0) + 1, (totals[1] or 0) + 1
    ratio = (F.col("bad") / n_bad) / ((F.col("good") + 0.5) / n_good)
    found = [r.term for r in terms.where(ratio > 20).orderBy(F.desc("bad"), F.length("term"), "term").limit(size).collect()]
    kept: set[str] = set()
    for term in sorted(found, key=lambda t: (len(t.rstrip("*")), t)):
        text = term.rstrip("*")
        if not any(text[:n] + "*" in kept for n in range(1, len(text))) and not (term.endswith("*") and text in kept):
            kept.add(term)
    return [(t.rstrip("*"), t.endswith("*")) for t in sorted(kept)]


class FuzzyLexicon(dict):
    """Word -> 0 (not in the lexicon), 1 (a term) or 2 (one edit away from a term).

    Automaton states are sets of (trie node, edits so far).  States and their
    transitions are made when first needed and kept.  Terms under five letters
    allow no edit.
    """

    def __init__(self, terms: list[tuple[str, bool]]):
        super().__init__()
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, bool] = {}
        self.long_enough: set[int] = set()
        for term, is_stem in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children.append({})
                    self.children[node][letter] = len(self.children) - 1
                node = self.children[node][letter]
            self.ends[node] = self.ends.get(node, False) or is_stem
            if len(term) >= 5:
                self.long_enough.add(node)
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.stem: list[int] = []
        self.final: list[int] = []
        self.start = self._state(frozenset([(0, 0)]))

    def _state(self, members: frozenset) -> int:
        if members in self.states:
            return self.states[members]
        ends = [(edits, self.ends[n]) for n, edits in members if n in self.ends and (not edits or n in self.long_enough)]
        self.states[members] = len(self.members)
        self.members.append(members)
        self.moves.append({})
        self.final.append(min((edits + 1 for edits, _ in ends), default=0))
        self.stem.append(min((edits + 1 for edits, is_stem in ends if is_stem), default=0))
        return len(self.members) - 1

    def _move(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}

        def reach(node, edits):
            if edits <= 1 and edits < reached.get(node, 2):
                reached[node] = edits

        for node, edits in self.members[state]:
            for other, child in self.children[node].items():
                if other == letter:
                    reach(child, edits)
                elif not edits:
                    reach(child, 1)  # another letter in its place
                    if letter in self.children[child]:
                        reach(self.children[child][letter], 1)  # a letter left out
            if not edits:
                reach(node, 1)  # a letter too many
        target = self._state(frozenset(reached.items())) if reached else -1
        self.moves[state][letter] = target
        return target

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        state, stem = self.start, 0
        for letter in word:
            following = self.moves[state].get(letter)
            state = self._move(state, letter) if following is None else following
            if state < 0:
                break
            stem = min(stem or 9, self.stem[state] or 9) % 9
            if stem == 1:
                break
        found = stem if state < 0 or stem == 1 else min(stem or 9, self.final[state] or 9) % 9
        self[word] = found
        return found


def _is_quoted(text: str, start: int, end: int) -> bool:
    before, after = text[max(0, start - CONTEXT_CHARS):start], text[end:end + CONTEXT_CHARS]
    for opening, closing in _QUOTES.items():
        at = before.rfind(opening)
        if at < 0 or closing not in after:
            continue
        if opening == closing:
            if before.count(opening) % 2:
                return True
        elif closing not in before[at:]:
            return True
    return False


def with_term_counts(docs: DataFrame, lexicon: list[tuple[str, bool]], keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``exact``, ``misspelled`` and ``quoted``: lexicon terms found in the whole text."""
    def make():
        terms = FuzzyLexicon(lexicon)

        def count(text):
            text = (text or "").lower()
            counts = [0, 0, 0]
            if any(map(terms.__getitem__, _WORD.findall(text))):
                for word in _WORD.finditer(text):
                    if found := terms[word[0]]:
                        counts[2 if _is_quoted(text, *word.span()) else found - 1] += 1
            return tuple(counts)
        return count

    return map_rows(docs, ["text"], FEATURES, make, keep)


def _fit_weights(counts: np.ndarray, toxic: np.ndarray) -> list[float]:
    """Weights of (1, log1p counts) of a ridge logistic model, by Newton steps."""
    x = np.column_stack([np.ones(len(toxic)), np.log1p(counts)])
    weights, ridge = np.zeros(4), np.diag([1e-3, 0.1, 0.1, 0.1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (p - toxic) + ridge @ weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, slope)
    return weights.tolist()


def score_toxicity(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    Learns from at most ``labelled_rows`` labelled documents outside the held-out
    fold: three quarters of them give the lexicon, the rest the weights.  Null and
    empty texts get the score of a text without terms.  Without labels, every
    score is 0.
    """
    known = labels.where("toxic IS NOT NULL").where(~held_out(F.col("doc_id")))
    sample = labelled_sample(docs.select("doc_id", "text"), known, ["toxic"], labelled_rows)
    for_weights = F.pmod(F.xxhash64("doc_id", F.lit("weights")), F.lit(4)) == 0
    lexicon = learn_lexicon(sample.where(~for_weights))
    rows = with_term_counts(sample.where(for_weights), lexicon, ["toxic"]).collect()  # bounded by the sample
    data = np.array([tuple(r) for r in rows], float).reshape(-1, 4)
    weights = _fit_weights(data[:, 1:], data[:, 0]) if len(data) else [-50.0, 0.0, 0.0, 0.0]
    terms = [F.log1p(c) * w for c, w in zip(("exact", "misspelled", "quoted"), weights[1:])]
    score = 1 / (1 + F.exp(-(F.lit(weights[0]) + terms[0] + terms[1] + terms[2])))
    scored = with_term_counts(docs, lexicon, ["doc_id"]).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
