"""Latest-value operators: the core of the state table and of every report.

The latest row of a series is the one with the greatest ``(timestamp, value)``:
a newer device time wins, and on equal times the greater value wins, with a null
value lowest and NaN highest (Spark's ordering of doubles).  Taking the maximum
of that struct is associative and commutative, so it aggregates partially on
the map side, replays and duplicates change nothing, and any split of the input
(micro-batches, days, files) merges to the same answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import SECONDS_PER_DAY, portable_timestamp, floor_div
from ..schemas import READING_COLUMNS, SERIES
from ..sources.storage import cut_lineage

WINDOW_SECONDS = 300


def latest_struct(ts: str = "timestamp", value: str = "value") -> Column:
    """Aggregate: the greatest (timestamp, value) pair of the group."""
    return F.max(F.struct(F.col(ts).alias("timestamp"), F.col(value).alias("value")))


def latest_per_series(readings: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """One row per group of ``keys`` (the series by default) holding its latest value and timestamp.

    A null key is its own group.  One hash shuffle on the keys, after a
    map-side partial aggregate that already reduces each task to one row per series.
    """
    return (
        readings.groupBy(*keys)
        .agg(latest_struct().alias("_latest"))
        .select(*keys, "_latest.value", "_latest.timestamp")
    )


def merge_snapshots(a: DataFrame, b: DataFrame) -> DataFrame:
    """Upsert two latest-per-series tables (or any readings): the newer row of each series wins."""
    cols = READING_COLUMNS
    return latest_per_series(a.select(*cols).unionByName(b.select(*cols)))


def latest_per_window(readings: DataFrame, size_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Last-value downsampling: latest row per epoch-aligned window and series.

    Windows are half-open ``[start, start + size)`` in UTC over the device time
    read as epoch seconds; a bound outside the years 1 to 9999 is null.  Columns:
    window_start, window_end, the series, value, timestamp.
    """
    def bound(number: Column) -> Column:
        return portable_timestamp(F.try_multiply(number, F.lit(size_seconds).cast("long")))

    # Grouped by the window's number: unlike its bounds, that exists for every 64-bit timestamp.
    return (
        readings.withColumn("_window", floor_div(F.col("timestamp"), size_seconds))
        .groupBy("_window", *SERIES)
        .agg(latest_struct().alias("_latest"))
        .select(
            bound(F.col("_window")).alias("window_start"),
            bound(F.col("_window") + 1).alias("window_end"),
            *SERIES,
            "_latest.value",
            "_latest.timestamp",
        )
    )


def daily_last_values(readings: DataFrame) -> DataFrame:
    """Latest row per UTC day (of device time) and series."""
    return latest_per_window(readings, SECONDS_PER_DAY)


def resolve_window_rows(state_rows: DataFrame) -> DataFrame:
    """Collapse an appended windowed state table to one row per window and series."""
    return (
        state_rows.groupBy(F.col("window.start").alias("window_start"), *SERIES)
        .agg(F.max("window.end").alias("window_end"), latest_struct().alias("_latest"))
        .select("window_start", "window_end", *SERIES, "_latest.value", "_latest.timestamp")
    )


def expire_readings(readings: DataFrame, cutoff: int) -> DataFrame:
    """Drop history older than ``cutoff`` but keep each series' latest row.

    Rows at or after the cutoff stay as they are (repeats included); a series
    whose rows are all older keeps one copy of its latest row.  The latest row of
    every series is therefore unchanged, so no report changes.
    """
    recent = readings.where(F.col("timestamp") >= F.lit(cutoff)).select(*READING_COLUMNS)
    expired_latest = (
        latest_per_series(readings.select(*READING_COLUMNS))
        .where(F.col("timestamp") < F.lit(cutoff))
        .select(*READING_COLUMNS)
    )
    return recent.unionByName(expired_latest)


def environment_snapshot(readings: DataFrame, environment: str) -> DataFrame:
    """Latest reading of every (device, metric) in one environment, matched exactly.

    The equality filter is pushed into the Parquet scan (and prunes partitions
    of a table partitioned by environment).
    """
    return latest_per_series(readings.where(F.col("environmentName") == F.lit(environment)))


def closing_state_by_day(readings: DataFrame, day_col: str = "day") -> DataFrame:
    """Latest row of every series as known at the end of each day.

    ``readings`` carries a DATE column ``day_col`` (the day a reading became
    known).  Days run from the earliest to the latest day present; a series
    appears from its first day and stays.  Work per series is bounded by the
    number of days, not by the number of readings: readings are first reduced to
    one row per series and day, then a running maximum runs over the days.
    """
    # One row per series and day, materialised once: the day range and the grid
    # both read it.
    daily = cut_lineage(readings.groupBy(*SERIES, day_col).agg(latest_struct().alias("_d")))
    bounds = daily.agg(F.max(day_col).alias("_last")).first()
    if bounds is None or bounds["_last"] is None:
        return daily.select(
            F.col(day_col).alias("day"), *SERIES,
            F.col("_d.value").alias("value"), F.col("_d.timestamp").alias("timestamp"),
        )
    last_day = F.lit(bounds["_last"])
    first = daily.groupBy(*SERIES).agg(F.min(day_col).alias("_first"))
    grid = first.select(*SERIES, F.explode(F.sequence("_first", last_day)).alias(day_col))
    dense = grid.join(daily, [*SERIES, day_col], "left")
    running = Window.partitionBy(*SERIES).orderBy(day_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return dense.select(
        F.col(day_col).alias("day"), *SERIES, F.max("_d").over(running).alias("_c")
    ).select("day", *SERIES, "_c.value", "_c.timestamp")
