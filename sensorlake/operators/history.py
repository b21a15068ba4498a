"""What each series showed over time: periods of unchanged value and time-weighted daily means.

Both need a reading's neighbour in time.  A window over a whole series would put
a busy one into a single task, so rows are grouped by series and UTC day, and the
days of a series are joined up through one summary row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import SECONDS_PER_DAY, floor_div, plain_seconds
from ..schemas import SERIES
from ..sources.storage import cut_lineage


def is_finite(value: Column) -> Column:
    return F.abs(value) < F.lit(float("inf"))


def hour_start(second: Column) -> Column:
    """Epoch seconds of the start of the UTC hour; null where 64 bits cannot hold it."""
    return F.try_multiply(floor_div(second, 3600), F.lit(3600).cast("long"))


def _greatest_by_time(readings: DataFrame, time: Column) -> DataFrame:
    """One row per series and time with the greatest value, and the day it falls in.

    The series is one column, so that a null device equals itself in joins.
    """
    rows = readings.groupBy(F.struct(*SERIES).alias("series"), time.alias("at")).agg(F.max("value").alias("value"))
    return rows.withColumn("day", floor_div(F.col("at"), SECONDS_PER_DAY))


def status_history(readings: DataFrame) -> DataFrame:
    """Periods in which a series kept its value, in timestamp order.

    ``valid_to`` is the start of the next period, null for the last one;
    ``readings`` counts distinct timestamps.  Null equals null and NaN equals NaN.
    """
    in_day = Window.partitionBy("series", "day").orderBy("at")
    marked = (
        _greatest_by_time(readings, F.col("timestamp"))
        .withColumn("previous", F.lag(F.struct("value")).over(in_day))
        .withColumn("changed", F.col("previous").isNotNull() & ~F.col("previous.value").eqNullSafe(F.col("value")))
        .withColumn("changes", F.sum(F.col("changed").cast("long")).over(in_day))
    )
    # One row for each stretch of equal values in a day.  Both uses below read these, not the sorted readings.
    rows = cut_lineage(marked.groupBy("series", "day", "changes").agg(
        F.min("at").alias("at"), F.max("value").alias("value"), F.count(F.lit(1)).alias("readings")))
    by_day = Window.partitionBy("series").orderBy("day")
    days = (
        rows.groupBy("series", "day")
        .agg(F.min(F.struct("at", "value")).alias("first"), F.max(F.struct("at", "value")).alias("last"),
             F.max("changes").alias("day_changes"))
        .withColumn("previous_last", F.lag("last").over(by_day))
        .withColumn("opens", F.col("previous_last").isNull() | ~F.col("previous_last.value").eqNullSafe(F.col("first.value")))
        # Number of the period that holds the day's first row.
        .withColumn("number", F.sum(F.col("opens").cast("long")).over(by_day)
                    + F.sum("day_changes").over(by_day) - F.col("day_changes"))
        .select("series", "day", "opens", "number")
    )
    number = F.col("number") + F.col("changes")
    own = F.struct(number.alias("period"), F.col("at").alias("valid_from"), F.lit(None).cast("long").alias("valid_to"),
                   F.col("value").alias("value"), F.col("readings").alias("readings"))
    # A period's first row also ends the period before it.
    ends_previous = F.struct((number - 1).alias("period"), F.lit(None).cast("long").alias("valid_from"),
                             F.col("at").alias("valid_to"), F.lit(None).cast("double").alias("value"), F.lit(0).cast("long").alias("readings"))
    starts = ((F.col("changes") > 0) | F.col("opens")) & (number > 1)
    return (
        rows.join(days, ["series", "day"])
        .select("series", F.inline(F.when(starts, F.array(own, ends_previous)).otherwise(F.array(own))))
        .groupBy("series", "period")
        .agg(F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"),
             F.max("value").alias("value"), F.sum("readings").alias("readings"))
        .select("series.*", "valid_from", "valid_to", "value", "readings")
    )


def time_weighted_daily_means(readings: DataFrame, max_hold: int = SECONDS_PER_DAY) -> DataFrame:
    """Per series and UTC day: the mean, least and greatest value, weighted by how long each held.

    A value holds until the series' next reading, at most ``max_hold`` seconds
    (no more than a day).  Values that are not finite are left out; timestamps
    finer than seconds are turned into seconds.
    """
    if not 0 < max_hold <= SECONDS_PER_DAY:
        raise ValueError("max_hold must be between 1 second and a day")
    rows = cut_lineage(_greatest_by_time(readings.where(is_finite(F.col("value"))), plain_seconds(F.col("timestamp"))))
    # The first reading of a day ends the last value of the day before; a longer silence exceeds max_hold.
    next_day = rows.groupBy("series", "day").agg(F.min("at").alias("at")).select(
        "series", "at", F.lit(None).cast("double").alias("value"), (F.col("day") - 1).alias("day"))
    following = F.lead("at").over(Window.partitionBy("series", "day").orderBy("at"))
    held = (
        rows.unionByName(next_day)
        .withColumn("until", F.least(following, F.col("at") + max_hold))
        .where(F.col("value").isNotNull())
        .withColumn("day", F.explode(F.sequence("day", floor_div(F.col("until") - 1, SECONDS_PER_DAY))))
        .withColumn("day_start", F.try_multiply("day", F.lit(SECONDS_PER_DAY).cast("long")))  # null for the lowest day only
        .withColumn("seconds", F.least("until", F.col("day_start") + SECONDS_PER_DAY) - F.greatest("at", "day_start"))
    )
    return (
        held.groupBy("series", "day_start")
        .agg(F.sum("seconds").alias("covered_seconds"), F.min("value").alias("min_value"),
             (F.sum(F.col("value") * F.col("seconds")) / F.sum("seconds")).alias("mean_value"),
             F.max("value").alias("max_value"))
        .select("series.*", "day_start", "covered_seconds", "min_value", "mean_value", "max_value")
    )


def hourly_metric_rollup(readings: DataFrame) -> DataFrame:
    """Per environment, metric and UTC hour: devices, distinct readings, and their least, mean and greatest value.

    Resent copies count once and values that are not finite are left out.
    Readings are summed up per device first, so a busy environment spreads over tasks.
    """
    second = plain_seconds(F.col("timestamp"))
    per_device = (
        readings.where(is_finite(F.col("value"))).select(*SERIES, "value", "timestamp").distinct()
        .groupBy("environmentName", "metric", hour_start(second).alias("hour_start"), "deviceName")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"),
             F.min("value").alias("least"), F.max("value").alias("most"))
    )
    return per_device.groupBy("environmentName", "metric", "hour_start").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("n").alias("readings"), F.min("least").alias("min_value"),
        (F.sum("total") / F.sum("n")).alias("mean_value"), F.max("most").alias("max_value"),
    )


def anomalous_readings(readings: DataFrame, history: DataFrame, max_deviations: float = 3.0) -> DataFrame:
    """Distinct readings further than ``max_deviations`` standard deviations from their series' mean in ``history``.

    Repeated rows of ``history`` count once.  A series with fewer than two
    different finite values there has no baseline, and its readings are left out.
    """
    baseline = (
        history.where(is_finite(F.col("value"))).select(*SERIES, "value", "timestamp").distinct()
        .groupBy(*SERIES)
        .agg(F.mean("value").alias("baseline_mean"), F.stddev_samp("value").alias("baseline_deviation"),
             (F.min("value") < F.max("value")).alias("varies"))
        .where("varies").drop("varies")
    )
    z = F.try_divide(F.col("value") - F.col("baseline_mean"), F.col("baseline_deviation"))
    # Merged, not broadcast: Spark takes decoded readings for much smaller than they are and would send all of them to the driver.
    return (
        readings.where(is_finite(F.col("value"))).join(baseline.hint("merge"), list(SERIES))
        .withColumn("z_score", z)
        .where((F.abs("z_score") > max_deviations) & ~F.isnan("z_score"))
        .groupBy(*SERIES, "value", "timestamp", "baseline_mean", "baseline_deviation", "z_score")
        .agg(F.min("recordTime").alias("first_seen"))
    )
