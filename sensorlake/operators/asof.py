"""As-of lookups: for each probe, the greatest event value at or before its time.

Spark has no as-of join, and a range join (probe time >= event time on the same
key) multiplies every probe by the key's whole history.  Instead time is cut
into buckets (an hour by default):

* events are reduced to one maximum per (key, bucket), and a running maximum
  over each key's buckets gives, for every bucket, the maximum of all *earlier*
  buckets (one row per key and non-empty bucket: bounded by the time span, not
  by the data);
* inside a bucket, probes and that bucket's events of the same key are sorted
  together and a running maximum is read at each probe.

Both windows hold at most one key's bucket, so no task ever holds a whole key,
however hot.  The answer is the greater of the two parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import floor_div
from ..sources.storage import cut_lineage


def as_of_max(
    events: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    event_time: str,
    probe_time: str,
    value: str | Column,
    out: str = "as_of",
    bucket_seconds: int = 3600,
) -> DataFrame:
    """``probes`` with column ``out`` = max of ``events.value`` over events with equal ``keys`` and time <= probe time.

    ``value`` may be any orderable column (a struct for latest-row semantics);
    null when no event qualifies.
    """
    keys = list(keys)
    # Events and probes are each read twice below; materialise their narrow
    # projections once in the shared checkpoint folder.
    ev = cut_lineage(
        events.select(
            *keys,
            F.col(event_time).alias("_t"),
            (F.col(value) if isinstance(value, str) else value).alias("_v"),
        ).withColumn("_bkt", _bucket(F.col("_t"), bucket_seconds))
    )
    pr = cut_lineage(
        probes.select("*", F.col(probe_time).alias("_t")).withColumn("_bkt", _bucket(F.col("_t"), bucket_seconds))
    )

    # Maximum of all buckets before each probe bucket, per key.
    per_bucket = ev.groupBy(*keys, "_bkt").agg(F.max("_v").alias("_dv"))
    probe_buckets = pr.select(*keys, "_bkt").distinct()
    marks = per_bucket.select(*keys, "_bkt", "_dv").unionByName(
        probe_buckets.select(*keys, "_bkt", F.lit(None).cast(per_bucket.schema["_dv"].dataType).alias("_dv"))
    )
    before = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    prefix = (
        marks.groupBy(*keys, "_bkt")
        .agg(F.max("_dv").alias("_dv"))
        .select(*keys, "_bkt", F.max("_dv").over(before).alias("_prev"))
    )

    # Running maximum inside each (key, bucket): events sort before probes at equal times.
    # The probes' other columns travel along, so nothing has to be joined back.
    carried = [c for c in probes.columns if c not in keys]
    ev_rows = ev.select(
        *keys, "_bkt", "_t", F.lit(0).alias("_kind"), "_v",
        *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in carried],
    )
    pr_rows = pr.select(
        *keys, "_bkt", "_t", F.lit(1).alias("_kind"),
        F.lit(None).cast(ev.schema["_v"].dataType).alias("_v"),
        *carried,
    )
    running = Window.partitionBy(*keys, "_bkt").orderBy("_t", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = (
        ev_rows.unionByName(pr_rows)
        .select("*", F.max("_v").over(running).alias("_in"))
        .where(F.col("_kind") == 1)
        .drop("_v", "_kind")
    )
    # Merged, not broadcast: there is a row for every key and bucket, many more than Spark expects.
    return within.join(prefix.hint("merge"), [*keys, "_bkt"], "left").select(*probes.columns, F.greatest("_in", "_prev").alias(out))


def _bucket(ts: Column, seconds: int) -> Column:
    return floor_div(F.unix_micros(ts), seconds * 1_000_000)
