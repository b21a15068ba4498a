"""Sensors against their peers: other devices that measure the same metric in the same environment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import SECONDS_PER_DAY, floor_div, plain_seconds
from ..schemas import SERIES
from ..sources.storage import cut_lineage
from .history import is_finite
from .ranking import rank_within


def peer_comparison(readings: DataFrame, min_peers: int = 2) -> DataFrame:
    """Per series: the mean of its daily means and the mean of the medians that its peers showed on the same days.

    Only days count on which at least ``min_peers`` other devices have a daily
    mean; a series without one has no row.  Values that are not finite and devices
    without a name are left out, exactly repeated rows count once, and timestamps
    finer than seconds are turned into seconds.

    The median of the others lies next to the middle of all daily means, so a
    device needs three of them, not those of all its peers.
    """
    group = ["environmentName", "metric", "day"]
    daily = (
        readings.where(is_finite(F.col("value")) & (F.col("deviceName") != "")).select(*SERIES, "value", "timestamp").distinct()
        .groupBy(*SERIES, floor_div(plain_seconds(F.col("timestamp")), SECONDS_PER_DAY).alias("day"))
        .agg(F.mean("value").alias("mean"))
    )
    ranked = cut_lineage(rank_within(daily, group, ["mean", "deviceName"]))
    sizes = ranked.groupBy(*group).agg((F.max("rank") - 1).alias("others")).where(F.col("others") >= min_peers)
    # Places of the two middle ones among the others (the same one, if their number is odd).
    lower, upper = F.expr("(others + 1) div 2"), F.expr("others div 2 + 1")
    middle = (ranked.join(sizes, group).where(F.col("rank").between(lower, upper + 1)).groupBy(*group, "others")
              .agg(F.map_from_entries(F.collect_list(F.struct("rank", "mean"))).alias("middle")))

    def mean_at(place: Column) -> Column:
        # Among the others, those that follow the device itself have moved up by one.
        return F.col("middle")[place + F.when(place >= F.col("rank"), 1).otherwise(0)]

    compared = ranked.join(middle, group).withColumn("peers", (mean_at(lower) + mean_at(upper)) / 2)
    return compared.groupBy(*SERIES).agg(
        F.count("*").alias("compared_days"), F.mean("mean").alias("mean_value"), F.mean("peers").alias("peer_value"))
