"""Quality rules whose cutoffs are risk-controlled on labelled documents.

Fixed base rules reject very short and very repetitive texts.  Further rules
compare one metric with a cutoff each.  A cutoff is used only if labelled good
documents prove it safe: in its stratum (language), the exact binomial test must
show that it rejects fewer than ``max_loss`` of all good documents, at an error
probability of ``risk`` over all strata and rules together.

Everything runs as column expressions; no text leaves the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.sources.storage import cut_lineage, fresh_dir

WINDOW = 8  # words; a power of two
MAX_LOSS = 0.01
RISK = 0.05
#: Candidate cutoffs of each metric, loosest first.  A text above the chosen one is rejected.
CUTOFFS = {
    "symbols_per_word": (2.0, 1.0, 0.5, 0.25, 0.1),
    "duplicate_lines": (0.5, 0.3, 0.2, 0.1),
    "repeated_words": (0.25, 0.2, 0.15, 0.1),
    "mean_word_chars": (30.0, 20.0, 15.0),
}
METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Columns that exist while texts are judged.
_WORKING = ["_words", "_lines", "_hashes", "_windows", "_pairs", "_stratum", *(f"max_{m}" for m in CUTOFFS)]
_SPACE = r"[\x20\x09-\x0D]+"


def _repeated_words(windows: str) -> Column:
    """Words inside windows that occur more than once, from the sorted (hash, position) pairs."""
    return F.expr(f"""
        aggregate(
          sort_array(transform(
            filter({windows}, (w, i) -> w.h = get({windows}, i - 1).h OR w.h = get({windows}, i + 1).h),
            w -> w.i)),
          named_struct('n', 0L, 'last', {-WINDOW}L),
          (a, i) -> named_struct('n', a.n + least({WINDOW}L, i - a.last), 'last', i),
          a -> a.n)""")


def with_base_metrics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``.

    Columns of these names in ``docs`` are replaced.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.withColumns({
        "_words": F.array_remove(F.split(text, _SPACE), ""),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    })
    counted = split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
    }).drop("_words", "_lines")
    for width in (1, 2, 4):  # hashes of 2, 4 and 8 consecutive words
        counted = counted.withColumn("_hashes", F.zip_with(
            "_hashes", F.slice("_hashes", width + 1, F.size("_hashes")), lambda a, b: F.xxhash64(a, b)))
    counted = counted.withColumn("_windows", F.slice("_hashes", 1, F.greatest(F.size("_hashes") - WINDOW + 1, F.lit(0))))
    # Only texts with a repeated window pay for sorting their windows.
    paired = counted.withColumn("_pairs", F.expr("""
        CASE WHEN size(array_distinct(_windows)) < size(_windows)
        THEN sort_array(transform(_windows, (h, i) -> named_struct('h', h, 'i', CAST(i AS BIGINT))))
        END""")).drop("_windows", "_hashes")
    repeated = F.coalesce(_repeated_words("_pairs"), F.lit(0)).alias("n_repeat_words")
    # The one-element generator is a barrier: filters on a metric stay above it and don't compute it again.
    return paired.select(*[c for c in docs.columns if c not in METRICS],
                         F.inline(F.array(F.struct(*METRICS[:-1], repeated))))


def base_failed() -> Column:
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _metrics() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_lines": F.col("n_dup_lines") / words,
        "repeated_words": F.col("n_repeat_words") / words,
        "mean_word_chars": F.col("word_chars") / words,
    }


def _allowed(n: Column, share: float, risk: Column) -> Column:
    """Most rejections among ``n`` good documents that still prove a loss under ``share``; -1 if none do.

    The largest k with P(Binomial(n, share) <= k) <= risk, summing exact terms.
    Where the mean is large, the sum starts ten deviations below it: what lies
    further down adds less than 1e-20.
    """
    def log_factorial(x: str) -> str:  # Stirling's series, used for x > 100 only
        return f"({x} * ln({x}) - {x} + ln(2 * pi() * {x}) / 2 + 1 / (12D * {x}))"

    step = math.log(share / (1 - share))
    mean = f"(n * {share!r}D)"
    low = f"if({mean} > 400, CAST({mean} - 10 * sqrt({mean}) AS BIGINT), 0L)"
    log_p = (f"if(low = 0, n * {math.log1p(-share)!r}D, {log_factorial('n')} - {log_factorial('low')} - "
             f"{log_factorial('(n - low)')} + low * {math.log(share)!r}D + (n - low) * {math.log1p(-share)!r}D)")
    log_p = log_p.replace("low", f"({low})")
    state = "named_struct('log_p', {0}, 'sum', {1}, 'k', {2})"
    first = state.format(f"CAST({log_p} AS DOUBLE)", "CAST(0 AS DOUBLE)", "-1L")
    follow = state.format(f"a.log_p + ln((n - j) / (j + 1D)) + {step!r}D", "a.sum + exp(a.log_p)",
                          "if(a.sum + exp(a.log_p) <= risk, j, a.k)")
    # Beyond the mean the sum is near a half, so the search ends there.
    allowed = F.expr(f"aggregate(sequence({low}, least(n - 1, CAST({mean} AS BIGINT))), {first}, "
                     f"(a, j) -> {follow}, a -> a.k)")
    return F.when(n > 0, allowed).otherwise(F.lit(-1))


def fit_cutoffs(measured: DataFrame, labels: DataFrame, max_loss: float = MAX_LOSS, risk: float = RISK) -> DataFrame:
    """One row per stratum with the cutoff of every metric, null where none is proven safe.

    ``measured`` are documents with their base metrics, see :func:`with_base_metrics`.
    Counts over all labelled documents, so a rare language gets its cutoffs too.
    Each (stratum, rule) gets an equal share of ``risk``; within a rule, cutoffs
    are tested from the loosest on and the last one before the first failure is
    taken, which needs no further correction.
    """
    # Only metrics meet the labels, so no text is shuffled.
    good = measured.select("doc_id", "lang", *METRICS).where(~base_failed()).join(labels.where("quality = 1").select("doc_id"), "doc_id")
    metrics = _metrics()
    losses = {f"{m}_{i}": F.count_if(metrics[m] > c) for m, cuts in CUTOFFS.items() for i, c in enumerate(cuts)}
    strata = good.groupBy(F.coalesce("lang", F.lit("")).alias("stratum")).agg(
        F.count("*").alias("n"), *[v.alias(k) for k, v in losses.items()])
    strata = cut_lineage(strata)
    tested = strata.withColumn("risk", F.lit(risk / max(1, strata.count() * len(CUTOFFS))))
    tested = tested.withColumn("allowed", _allowed(F.col("n"), max_loss, F.col("risk")))
    chosen = []
    for metric, cuts in CUTOFFS.items():
        cutoff = F.lit(None).cast("double")
        for i in reversed(range(len(cuts))):
            cutoff = F.when(F.col(f"{metric}_{i}") <= F.col("allowed"), F.coalesce(cutoff, F.lit(cuts[i])))
        chosen.append(cutoff.alias(f"max_{metric}"))
    return tested.select("stratum", *chosen)


def judge_quality(docs: DataFrame, labels: DataFrame, **fit) -> DataFrame:
    """``docs`` with the base metrics, ``base_failed`` and ``kept``.

    Every input column stays (one named like a result is replaced).  Null and
    empty texts fail the base rules.  Without labels, or in a language with too
    few good documents to prove a cutoff, only the base rules reject.
    """
    clashing = {c: f"{c} (input)" for c in docs.columns if c in _WORKING}
    if clashing:
        judged = judge_quality(docs.withColumnsRenamed(clashing), labels, **fit)
        return judged.withColumnsRenamed({new: old for old, new in clashing.items()})
    # Metrics are most of the work: they are written once, for the cutoffs and for the verdicts.
    counted, path = with_base_metrics(docs.drop("base_failed", "kept")), fresh_dir(docs.sparkSession, "measured")
    counted.write.parquet(path)
    measured = docs.sparkSession.read.schema(counted.schema).parquet(path)
    cutoffs = fit_cutoffs(measured, labels, **fit)
    judged = measured.withColumn("_stratum", F.coalesce("lang", F.lit("")))
    # A row per language, so broadcasting is safe and no text is shuffled.
    judged = judged.join(F.broadcast(cutoffs.withColumnRenamed("stratum", "_stratum")), "_stratum", "left")
    exceeds = F.lit(False)
    for metric, value in _metrics().items():
        exceeds = exceeds | F.coalesce(value > F.col(f"max_{metric}"), F.lit(False))
    return (judged.withColumn("base_failed", base_failed()).withColumn("kept", ~(F.col("base_failed") | exceeds))
            .drop("_stratum", *[f"max_{m}" for m in CUTOFFS]))
