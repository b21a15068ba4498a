"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability in a language is the sum over all ways to cut it into
pieces, found by one forward pass over its letters.  Texts are scored by all of
their words; a word's probabilities are remembered.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.rows import held_out, map_rows

#: Documents that each language is learned from, about.
TRAINING_ROWS = 6_000
CACHED_WORDS = 400_000
WORDS_AT_ONCE = 100_000
#: Remembered words times languages; with many languages fewer words are held.
CACHED_NUMBERS = 16_000_000
#: Letters after which the sums over a word's beginnings are scaled back to 1.
RESCALED_LETTERS = 24
#: Chance of a letter that no piece consists of.
UNKNOWN_LETTER = 1e-7
_LETTERS = re.compile(r"[^\W\d_]+")


def _words(text: str | None) -> list[str]:
    """Runs of letters in lower case.  Characters such as the fraction one half count as letters only beside one."""
    return [w for w in _LETTERS.findall((text or "").lower()) if w.isalpha() or any(map(str.isalpha, w))]


def learn_pieces(docs: DataFrame, vocabulary: str, training_rows: int = TRAINING_ROWS) -> tuple[list[str], dict[str, list[float]]]:
    """Languages and, for every piece seen, its probability in each.

    Learns every language from about ``training_rows`` of its documents outside
    the held-out fold, chosen by a hash of the id, or from all if it has fewer.
    Piece counts are smoothed by a small constant, which also stands for pieces
    that a language never showed.
    """
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL").where(~held_out(F.col("doc_id")))
    # Each language's share of hash values follows from its count, so no task gathers or sorts a language.
    shares = known.groupBy("lang").agg((F.lit(float(training_rows)) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) / float(2**40)
    sample = known.select("doc_id", "text", "lang").join(F.broadcast(shares), "lang").where(place < F.col("share"))

    def make():
        from sentencepiece import SentencePieceProcessor
        pieces = SentencePieceProcessor(model_file=vocabulary)

        cut: dict[str, list[str]] = {}

        def counted(text):
            words, found = Counter(_words(text)), Counter()
            if len(cut) + len(words) > CACHED_WORDS:
                cut.clear()
            new = [word for word in words if word not in cut]
            cut.update(zip(new, pieces.encode(new, out_type=str, num_threads=1)))
            for word, n in words.items():
                for piece in cut[word]:
                    found[piece] += n
            return (list(found.items()),)
        return counted

    counts = (map_rows(sample, ["text"], "pieces array<struct<piece:string,n:long>>", make, ["lang"])
              .select("lang", F.inline("pieces")).groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect())
    languages = sorted({r.lang for r in counts})
    place = {lang: i for i, lang in enumerate(languages)}
    table: dict[str, list[float]] = {}
    for row in counts:  # at most the vocabulary times the languages
        table.setdefault(row.piece, [0.0] * len(languages))[place[row.lang]] += row.n
    totals = [sum(t[i] for t in table.values()) + 0.1 * len(table) for i in range(len(languages))]
    return languages, {p: [(n + 0.1) / total for n, total in zip(ns, totals)] for p, ns in table.items()}


class WordScorer:
    """Log-probabilities of words in each language; ``rows`` maps a known word to its row of ``logs``.

    The pieces form a trie, kept as sorted keys (node, letter), so that many new
    words of one length go through the forward pass together.
    """

    def __init__(self, languages: int, pieces: dict[str, list[float]]):
        self.rows: dict[str, int] = {}
        self.cached = min(CACHED_WORDS, max(1000, CACHED_NUMBERS // max(1, languages)))
        self.at_once = min(WORDS_AT_ONCE, self.cached // 4)
        self.logs = np.zeros((self.cached, languages))
        self.alphabet = {c: i for i, c in enumerate(sorted(set("".join(pieces))), 1)}
        self.width = len(self.alphabet) + 1
        self.longest = max(map(len, pieces), default=1)
        nodes = {"": 0}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        self.chances = np.array([pieces.get(prefix, [0.0] * languages) for prefix in nodes])
        edges = sorted((nodes[p[:-1]] * self.width + self.alphabet[p[-1]], node) for p, node in nodes.items() if p)
        self.edges, self.targets = np.array([*edges, (np.iinfo(np.int64).max, 0)], np.int64).T.copy()

    def _forward(self, words: list[str]) -> np.ndarray:
        """Log-probabilities of ``words``, all of the same length, summed over their segmentations."""
        n = len(words[0]) + 1
        letters = np.array([[self.alphabet.get(c, 0) for c in "▁" + word] for word in words])
        # Only the positions within reach of the longest piece are held: position p in row p % reach.
        reach = self.longest + 1
        forward, scale = np.zeros((reach, len(words), self.logs.shape[1])), np.zeros((len(words), self.logs.shape[1]))
        forward[0] = 1
        for start in range(n):
            now = start % reach
            if start and start % RESCALED_LETTERS == 0:  # long words would fall below the smallest float
                scale += np.log(forward[now])
                forward /= forward[now].copy()
            alive, nodes = np.arange(len(words)), np.zeros(len(words), np.int64)
            for end in range(start + 1, min(n, start + self.longest) + 1):
                keys = nodes * self.width + letters[alive, end - 1]
                at = np.searchsorted(self.edges, keys)
                found = self.edges[at] == keys
                alive, nodes = alive[found], self.targets[at[found]]
                if end == start + 1:  # a letter that is no piece still has a small chance
                    chances = np.zeros(forward.shape[1:])
                    chances[alive] = self.chances[nodes]
                    chances[~chances.any(axis=1)] = UNKNOWN_LETTER
                    forward[end % reach] += forward[now] * chances
                else:
                    forward[end % reach, alive] += forward[now, alive] * self.chances[nodes]
                if not len(alive):
                    break
            forward[now] = 0
        return np.log(forward[n % reach]) + scale

    def _learn(self, words: set[str]) -> None:
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        for same in by_length.values():
            first = len(self.rows)
            self.logs[first:first + len(same)] = self._forward(same)
            self.rows.update(zip(same, range(first, first + len(same))))

    def score(self, texts: list[list[str]]) -> np.ndarray:
        """Summed log-probabilities of the words of each text."""
        words, owners = list(chain.from_iterable(texts)), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        total = np.zeros((len(texts), self.logs.shape[1]))
        for at in range(0, len(words), self.at_once):
            part = words[at:at + self.at_once]
            new = set(part).difference(self.rows)
            if len(self.rows) + len(new) > self.cached:
                self.rows.clear()
                new = set(part)
            self._learn(new)
            logs = self.logs[np.fromiter(map(self.rows.__getitem__, part), np.int64, len(part))]
            for language, column in enumerate(logs.T):
                total[:, language] += np.bincount(owners[at:at + self.at_once], column, len(texts))
        return total


def identify_language(docs: DataFrame, vocabulary: str | None = None, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` for every row of ``docs``.

    ``score`` is the language's posterior probability, between 0 and 1, with the
    evidence of n words counted as that of the square root of n, as words of a text depend on each other.  A text that is null or has no letter, and any
    text if there is nothing to learn from, is ``und`` with score 0.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    languages, pieces = learn_pieces(docs, vocabulary, training_rows)

    def make():
        scorer = WordScorer(len(languages), pieces)

        def predict(texts):
            if not languages:
                return [("und", 0.0)] * len(texts)
            texts = [_words(text) for text in texts]
            return [best_language(logs, len(words)) if words else ("und", 0.0)
                    for logs, words in zip(scorer.score(texts), texts)]

        def best_language(logs, n_words):
            best = int(logs.argmax())
            return languages[best], float(1 / np.exp((logs - logs[best]) / math.sqrt(n_words)).sum())
        return predict

    return (map_rows(docs, ["text"], "lang_pred string, score double", make, ["doc_id"], by_slice=True)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))
