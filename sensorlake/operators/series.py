"""Per-series analysis: inventory, send intervals, outages, silence and novelty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import SERIES
from .sequences import neighbour_pairs


def series_inventory(readings: DataFrame) -> DataFrame:
    """Records (resent copies included) and device-time range of every series."""
    return readings.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def series_gaps(readings: DataFrame, min_gap_seconds: int = 21600) -> DataFrame:
    """Silences longer than ``min_gap_seconds`` between consecutive distinct timestamps of a series.

    ``gap_seconds`` is null for a gap too long for 64 bits.
    """
    pairs = neighbour_pairs(readings, SERIES, "timestamp")
    return pairs.select(
        *SERIES,
        F.col("lower").alias("gap_start"),
        F.col("upper").alias("gap_end"),
        F.try_subtract("upper", "lower").alias("gap_seconds"),
    ).where(F.col("gap_seconds").isNull() | (F.col("gap_seconds") > F.lit(min_gap_seconds)))


def series_send_interval(readings: DataFrame) -> DataFrame:
    """Number of gaps and exact median gap between consecutive distinct timestamps of each series.

    The median aggregate keeps a count per distinct gap length, so its memory
    follows the variety of gaps, not the number of readings.
    """
    pairs = neighbour_pairs(readings, SERIES, "timestamp")
    # Only a gap too long for 64 bits is subtracted as doubles.
    gap = F.coalesce(F.try_subtract("upper", "lower").cast("double"), F.col("upper").cast("double") - F.col("lower"))
    return pairs.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("gaps"), F.median(gap).alias("median_gap_seconds"),
    )


def stale_series(readings: DataFrame, as_of: int, max_silence_seconds: int = 86400) -> DataFrame:
    """Series whose newest timestamp is older than ``as_of - max_silence_seconds``."""
    return (
        readings.groupBy(*SERIES)
        .agg(F.max("timestamp").alias("last_timestamp"))
        .where(F.col("last_timestamp") < F.lit(as_of - max_silence_seconds))
        .select(*SERIES, "last_timestamp", F.try_subtract(F.lit(as_of).cast("long"), "last_timestamp").alias("silent_seconds"))
    )


def new_series(readings: DataFrame, archive: DataFrame) -> DataFrame:
    """Series of ``readings`` with no row in ``archive`` (exact names; a null archive device matches nothing).

    Both sides are reduced to one row per series before the anti-join.
    """
    seen = readings.groupBy(*SERIES).agg(
        F.min("timestamp").alias("first_timestamp"),
        F.min("recordTime").alias("first_seen"),
    )
    archived = archive.where(F.col("deviceName").isNotNull()).select(*SERIES).distinct()
    return seen.join(archived, list(SERIES), "left_anti")
