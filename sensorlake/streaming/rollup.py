"""Hourly figures for dashboards, kept current as readings arrive.

Readings are counted once, however often they are resent, and the hours to which
a micro-batch added one are published anew.  An hour that only got copies, or
nothing, is not written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import plain_seconds
from ..operators import decode
from ..operators.history import hour_start, is_finite
from ..schemas import READING_COLUMNS
from ..sources.batches import append_batch, read_batches
from .feed import _default_state_store, start_stateful

HOUR = ("environmentName", "metric", "hour_start")
_TABLE = "hours"
FIGURES = (T.StructType().add("environmentName", "string").add("metric", "string").add("hour_start", "long")
           .add("readings", "long").add("min_value", "double").add("mean_value", "double").add("max_value", "double")
           .add("changedAt", "timestamp"))


def start_rollup(
    envelopes: DataFrame, root: str, checkpoint: str, on_invalid: str = decode.FAIL, copies_within: str | None = None,
    available_now: bool = False, interval: str | None = None,
) -> StreamingQuery:
    """Start publishing the hours that change to the table under ``root``; see :func:`read_hours` and :func:`read_revisions`.

    The stream remembers every reading it has counted.  With ``copies_within``
    (say, "30 days") it forgets those that reached the bus longer ago, which bounds
    its state; a copy that comes even later then counts again.
    """
    _default_state_store(envelopes.sparkSession)
    value = F.when(F.col("value") == 0, F.lit(0.0)).otherwise(F.col("value"))  # -0.0 is the same reading
    readings = decode.valid_readings(envelopes, on_invalid).where(is_finite(F.col("value"))).withColumn("value", value)
    if copies_within:
        counted = readings.withWatermark("recordTime", copies_within).dropDuplicatesWithinWatermark(READING_COLUMNS)
    else:
        counted = readings.dropDuplicates(READING_COLUMNS)
    hours = counted.groupBy("environmentName", "metric", hour_start(plain_seconds(F.col("timestamp"))).alias("hour_start")).agg(
        F.count("*").alias("readings"), F.min("value").alias("min_value"), F.mean("value").alias("mean_value"),
        F.max("value").alias("max_value"), F.max("recordTime").alias("changedAt"))

    def publish(batch: DataFrame, number: int) -> None:
        append_batch(batch.sparkSession, root, number, {_TABLE: (batch, ())})

    writer = hours.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return start_stateful(envelopes.sparkSession, writer, available_now, interval)


def read_hours(spark: SparkSession, root: str) -> DataFrame:
    """Current figures of every hour."""
    figures = [c for c in FIGURES.names if c not in HOUR]
    newest = read_batches(spark, root, _TABLE, FIGURES).groupBy(*HOUR).agg(F.max(F.struct(*figures)).alias("newest"))
    return newest.select(*HOUR, "newest.*")


def read_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Everything published so far; ``revision`` counts from 1 for each hour."""
    # Every revision has more readings than the one before.
    order = Window.partitionBy(*HOUR).orderBy("readings")
    return read_batches(spark, root, _TABLE, FIGURES).withColumn("revision", F.row_number().over(order))
