"""Personal data in texts: fixed patterns, and boosted trees over further candidates.

Generators with high recall propose spans that may overlap: groups of digits,
account numbers, spelt-out addresses.  Gradient-boosted trees judge each from
its format and the words around it.  The cutoff is calibrated on examples the
trees have not seen.
"""

from __future__ import annotations

import random
import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.rows import map_rows
from sensorlake.llm.spans import SpanSet

KINDS = ("email", "ip", "card", "phone", "private")
PRECISION = 0.98
CONTEXT_CHARS = 30
Span = tuple[int, int, str]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_GENERATORS = (
    re.compile(r"(?<![\w.+(-])[(+]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,18}(?![\w])"),
    re.compile(r"(?<![\w-])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)"),
    re.compile(r"(?<![\w.+-])[\w.+-]{1,64}\x20?[\[(]at[\])]\x20?[\w-]{1,64}(?:\x20?(?:[\[(]dot[\])]|\.)\x20?[\w-]{1,64})+"),
)


def passes_luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [d * 2 - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Addresses around each @, in time linear in the text."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            found.append((start, done, "email"))
        at = text.find("@", done)
    return found


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of the fixed patterns, leftmost first and without overlap within a kind."""
    found = _emails(text)
    if _DIGIT.search(text):
        found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m[0]) if m.end() - m.start() >= 13 else ""
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*m.span(), "card"))
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(re.findall("[0-9]", m[0])) <= 15]
    return found


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans that could be personal data; they may overlap."""
    has_digit, has_at = _DIGIT.search(text), "at)" in text or "at]" in text
    return [m.span() for i, pattern in enumerate(_GENERATORS) if (has_at if i == 2 else has_digit) for m in pattern.finditer(text)]


#: Words before a span that speak for or against personal data.
CONTEXT_WORDS = {
    "contact": "phone tel telephone call mobile cell fax whatsapp sms contact reach mail email write",
    "identity": "ssn social security passport id identity licence license national tax born patient",
    "bank": "iban account bank card credit debit payment transfer",
    "other": "order version isbn issue page invoice ref model part no serial build item score population total lot year date",
}
_CONTEXT_KIND = {word: i for i, words in enumerate(CONTEXT_WORDS.values()) for word in words.split()}


def features(text: str, start: int, end: int) -> list[float]:
    """Format of the span and what stands around it."""
    span, before = text[start:end], text[max(0, start - CONTEXT_CHARS):start]
    groups = re.findall("[0-9]+", span)
    context = [0.0] * len(CONTEXT_WORDS)
    for word in re.findall(r"[a-z]+", before.lower()):
        if word in _CONTEXT_KIND:
            context[_CONTEXT_KIND[word]] = 1.0
    lengths = [len(g) for g in groups] + [0] * 4
    return [
        float(sum(lengths)), float(len(groups)), *map(float, lengths[:4]), float(sum(c.isalpha() for c in span)),
        float(span.count("-")), float(span.count("/")), float(span.count(".")), float(span.count(" ")), float("(" in span),
        float(span[:1] == "+"), float("at" in span), float(before.rstrip()[-1:] in tuple("$€£#")), *context,
    ]


def labelled_examples(n: int = 3000, seed: int = 11) -> list[tuple[str, int, int, float]]:
    """Made-up texts with a span and whether it is personal data, for training."""
    pick = random.Random(seed)
    context = {k: v.split() for k, v in CONTEXT_WORDS.items()}

    def digits(pattern):
        return re.sub("9", lambda _: str(pick.randint(0, 9)), pattern)

    personal = {
        "contact": ["(999) 999-9999", "999-999-9999", "999.999.9999", "0999 9999999", "099 999 99 99", "0999/9999999",
                    "99 99 99 99 99", "ann.lee (at) mail (dot) example", "j.roe[at]post.example"],
        "identity": ["999-99-9999", "999 99 9999", "999999999"],
        "bank": ["DE99 9999 9999 9999 9999 99", "FR9999999999999999999999999", "ES99 9999 9999 9999 9999 9999", "9999 9999 9999"],
    }
    neutral = ["2099-99-99", "99/99/2099", "99.99.2099", "9999999", "99999999", "9999999999", "999.999.999", "1999-2099",
               "978-9-99-999999-9", "9 999 999", "99-99999-99", "999 999 999", "9.9.99.9999", "99999-9999", "999-9999-999", "9999999999999", "9999999999999999"]
    examples = []
    for _ in range(n):
        is_personal = pick.random() < 0.5
        kind = pick.choice(list(personal)) if is_personal else "other"
        span = digits(pick.choice(personal[kind] if is_personal else neutral))
        named = pick.random() < (0.7 if "-" in span or "(" in span or kind == "bank" else 1.0) if is_personal else pick.random() < 0.6
        before = f"the {pick.choice(context[kind])}{pick.choice(['', ':', ' is'])} " if named else pick.choice(["and ", "of the ", "in ", ""])
        examples.append((before + span + pick.choice(["", " and", ".", ", then"]), len(before), len(before) + len(span), float(is_personal)))
    return examples


def train(spark: SparkSession, examples: list[tuple[str, int, int, float]]) -> tuple[list, float]:
    """Boosted trees as nested tuples, and the least score with ``PRECISION`` on a third of the examples left out."""
    rows = [(Vectors.dense(features(*example[:3])), example[3]) for example in examples]
    n = len(rows) * 2 // 3
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=1).fit(
        spark.createDataFrame(rows[:n], ["features", "label"]).coalesce(1))

    def plain(node):
        if node.subtreeDepth() == 0:
            return node.prediction()
        return node.split().featureIndex(), node.split().threshold(), plain(node.leftChild()), plain(node.rightChild())

    trees = [(weight, plain(tree._java_obj.rootNode())) for weight, tree in zip(model.treeWeights, model.trees)]
    scored = sorted(((score(trees, vector), label) for vector, label in rows[n:]), reverse=True)
    cutoff, right = 0.0, 0.0
    for i, (value, label) in enumerate(scored, 1):
        right += label
        if right >= PRECISION * i and value > 0:
            cutoff = value
    return trees, cutoff or (scored[0][0] if scored else 0.0)


def score(trees: list, vector) -> float:
    total = 0.0
    for weight, node in trees:
        while isinstance(node, tuple):
            node = node[2] if vector[node[0]] <= node[1] else node[3]
        total += weight * node
    return total


def find_personal_data(docs: DataFrame, examples: list[tuple[str, int, int, float]] | None = None,
                       keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``personal``: structs of start, end (code points, exclusive) and kind, by kind and start.

    Pattern spans always stay.  A candidate that overlaps none of them is added as
    ``private`` if the trees score it above the calibrated cutoff; of overlapping
    ones the best.  A null or empty text has none.
    """
    trees, cutoff = train(docs.sparkSession, examples or labelled_examples())

    def make():
        def scan(text):
            text = text or ""
            spans = sorted(pattern_spans(text), key=lambda s: (KINDS.index(s[2]), s[0]))
            taken, more = SpanSet(s[:2] for s in spans), []
            judged = sorted(((score(trees, features(text, a, b)), a, b) for a, b in candidates(text)), reverse=True)
            for value, start, end in judged:
                if value < cutoff:
                    break
                if not taken.overlaps(start, end):
                    taken.add(start, end)
                    more.append((start, end, "private"))
            return (spans + sorted(more),)
        return scan

    return map_rows(docs, ["text"], "personal array<struct<start:int,end:int,kind:string>>", make, keep)


def redact(text: str | None, spans: list[dict]) -> str | None:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            parts += [text[at:span["start"]], f"[{span['kind'].upper()}]"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]]) if parts else text


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced in ``text``; all other columns and texts stay as they are."""
    found = find_personal_data(docs)
    redacted = map_rows(found, ["text", "personal"], "_redacted string", lambda: lambda text, spans: (redact(text, spans),))
    return redacted.withColumn("text", F.col("_redacted")).select(*docs.columns)
