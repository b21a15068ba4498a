"""Removes old rows from live tables while feeds write to them and reports read them.

Cleanup has two steps.  First what must stay is written and takes the place of
all it stands for, in one switch: no reader sees a half-cleaned table, and a stop
at any point changes no latest reading.  Folders that are no longer read go
later, when every reader that may have begun with them has had time to finish.

Only folders made by the same process are removed; the others are returned, for
whoever looks after the storage.  The feed's own state table is looked after by
the feed, see :func:`sensorlake.streaming.feed.remove_covered_batches`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import SECONDS_PER_DAY
from ..schemas import SERIES
from ..sources.batches import committed_batches, covered_by, day_folders, kept_root, kept_version, read_batches, write_kept
from ..sources.storage import GRACE_SECONDS, cut_lineage, remove_made
from ..sources.tables import read_partitioned, settled_versions

EXPIRED = "environmentName string, event_date date, rows_before long, rows_kept long, rows_removed long"


def expired_latest(rows: DataFrame, cutoff: date) -> DataFrame:
    """Of the rows dated before ``cutoff``, the latest of every series that has no later one; other columns are kept.

    ``rows`` have an ``event_date``, the UTC date of ``timestamp``.
    """
    series = F.struct(*SERIES).alias("series")  # one column, so that a null device equals itself
    rest = [c for c in rows.columns if c not in (*SERIES, "timestamp", "value")]
    old = (rows.where(F.col("event_date") < F.lit(cutoff)).groupBy(series)
           .agg(F.max(F.struct("timestamp", "value", *rest)).alias("latest")))
    # Any reading from the cutoff on is later; only names are read of those.
    start = (cutoff - date(1970, 1, 1)).days * SECONDS_PER_DAY
    active = rows.where(F.col("timestamp") >= start).select(series).distinct()
    return old.join(active, "series", "left_anti").select("series.*", "latest.*").select(*rows.columns)


def expire_before(spark: SparkSession, root: str, table: str, schema: T.StructType, cutoff: date) -> DataFrame:
    """Expire the rows of ``table`` dated before ``cutoff``, but for the latest of each series; see :func:`read_batches`.

    Returns the rows before and after for every environment and expired date.
    Batches that are committed meanwhile stay whole.  Rows without a date never expire.
    """
    batches = committed_batches(spark, root)
    if not batches:
        return spark.createDataFrame([], EXPIRED)
    upto, (_, _, before) = max(batches), kept_version(spark, root, table)
    cutoff = max(cutoff, date.fromisoformat(before)) if before else cutoff
    rows = read_batches(spark, root, table, schema, upto)
    key = ["environmentName", "event_date"]
    counts = cut_lineage(rows.where(F.col("event_date") < F.lit(cutoff)).groupBy(*key).agg(F.count("*").alias("rows_before")))
    kept = write_kept(expired_latest(rows, cutoff), root, table, upto, cutoff.isoformat())
    left = read_partitioned(spark, kept, schema).groupBy(*key).agg(F.count("*").alias("rows_kept"))
    report = counts.join(left, key, "left").withColumn("rows_kept", F.coalesce("rows_kept", F.lit(0)))
    return cut_lineage(report.withColumn("rows_removed", F.col("rows_before") - F.col("rows_kept")))


def remove_expired(spark: SparkSession, root: str, table: str, grace_seconds: float = GRACE_SECONDS) -> list[str]:
    """Free the space of expired days of ``table``; returns the folders that may go but were made by other runs."""
    settled = settled_versions(spark, kept_root(root, table), grace_seconds)
    if not settled:
        return []
    upto, before = covered_by(settled[0])
    unread = [folder for last, day, folder in day_folders(spark, root, table) if last <= upto and day < before]
    return remove_made(spark, [*unread, *settled[1:]])
