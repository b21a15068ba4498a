"""Move topics to a bus with other partitions, keyed by what their payloads say."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import ENVELOPE
from .decode import classify_readings, classify_requests
from .encode import message_key
from .ranking import rank_within

_POSITION = ["timestamp", "source_partition", "source_offset"]


def _keyed(classified: DataFrame, payload: str, time: str, *names: str) -> DataFrame:
    return classified.where("reason IS NULL").select(
        message_key(*names).alias("key"), F.col(payload).alias("value"), "topic", F.col(time).alias("timestamp"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))


def rekeyed_messages(readings: DataFrame, requests: DataFrame, partitions: int) -> DataFrame:
    """Valid records of both topics as envelope records with new keys and positions, and where each came from.

    Records with equal keys share a partition and keep their order.  Offsets run
    from 0 without gaps; they are numbered in ranges, so a busy partition is not
    sorted by one task.
    """
    return rekeyed_records(classify_readings(readings), requests, partitions)


def rekeyed_records(readings: DataFrame, requests: DataFrame, partitions: int) -> DataFrame:
    """Like :func:`rekeyed_messages`, with readings that :func:`classify_readings` has decoded."""
    records = _keyed(readings, "payload", "recordTime", "environmentName", "deviceName").unionByName(
        _keyed(classify_requests(requests), "value", "requestedAt", "environmentName"))
    placed = records.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
    numbered = rank_within(placed, ["topic", "partition"], _POSITION)
    return (numbered.withColumn("offset", F.col("rank") - 1).withColumn("timestampType", F.lit(0))
            .select(*ENVELOPE.fieldNames(), "source_partition", "source_offset"))
