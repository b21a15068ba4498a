"""Starts the latest-value feed from a snapshot, and repairs its table from its checkpoint.

A snapshot is a table of latest readings with the topic positions that it
reaches.  A feed without a checkpoint takes it as its first input and reads the
topic from those positions only.  Positions may lie before what the readings
cover, never after: a reading that counts twice changes nothing.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import decode
from ..schemas import READING_COLUMNS, SERIES
from ..sources.storage import cut_lineage, made_here
from ..sources.tables import new_version_path
from .feed import read_state, start_latest_feed
from .ingest import append_state

_POSITIONS = "_positions"  # hidden from readers of the snapshot's readings


def positions_at(records: DataFrame, instant: datetime) -> dict[int, int]:
    """By partition of a topic: the lowest offset stored at or after ``instant``, or the one after the last."""
    first = F.min(F.when(F.col("timestamp") >= F.lit(instant), F.col("offset")))
    found = records.groupBy("partition").agg(F.coalesce(first, F.max("offset") + 1).alias("offset"))
    return {row.partition: row.offset for row in found.collect()}  # one row for each partition of the topic


def from_positions(positions: Mapping[int, int]) -> Column:
    """True for records at or after ``positions``, and for partitions without one; files of older records are skipped."""
    later = ~F.col("partition").isin(list(positions))
    for partition, offset in positions.items():
        later = later | ((F.col("partition") == partition) & (F.col("offset") >= offset))
    return later


def kafka_offsets(topic: str, positions: Mapping[int, int]) -> str:
    """``positions`` as the option ``startingOffsets`` of a Kafka source."""
    return json.dumps({topic: {str(partition): offset for partition, offset in positions.items()}})


def write_snapshot(latest: DataFrame, positions: Mapping[int, int], root: str) -> str:
    """Write latest readings and the topic positions they reach as a new snapshot under ``root``; returns its path."""
    path = made_here(new_version_path(root, "snapshot"))
    rows = latest.sparkSession.createDataFrame(list(positions.items()), "partition int, offset long")
    rows.coalesce(1).write.parquet(f"{path}/{_POSITIONS}")
    # Written last, the readings complete the snapshot.
    latest.select(*READING_COLUMNS).write.mode("append").parquet(path)
    return path


def read_positions(spark: SparkSession, snapshot: str) -> dict[int, int]:
    return {row.partition: row.offset for row in spark.read.parquet(f"{snapshot}/{_POSITIONS}").collect()}


def start_from_snapshot(
    envelopes: DataFrame, snapshot: str, state_root: str, checkpoint: str, on_invalid: str = decode.FAIL,
    available_now: bool = False, interval: str | None = None, by_environment: bool = True,
) -> StreamingQuery:
    """Start the latest-value feed with a new checkpoint from ``snapshot`` and the positions stored with it.

    ``envelopes`` is the whole topic, or a Kafka source with :func:`kafka_offsets`.
    Later starts take the same arguments and go on from the checkpoint; the
    snapshot must stay as long as the checkpoint does.
    """
    later = envelopes.where(from_positions(read_positions(envelopes.sparkSession, snapshot)))
    return start_latest_feed(later, state_root, checkpoint, on_invalid, available_now, interval, snapshot=snapshot, by_environment=by_environment)


def lost_rows(spark: SparkSession, state_root: str, checkpoint: str) -> DataFrame:
    """Series whose latest reading in the state table is missing or is not the one that its feed remembers.

    ``value`` and ``timestamp`` come from the feed's checkpoint, ``table_value``
    and ``table_timestamp`` from the table.
    """
    remembered = spark.read.format("statestore").load(checkpoint).select("key.*", "value.max.value", "value.max.timestamp")
    table = read_state(spark, state_root).select(
        *SERIES, F.col("value").alias("table_value"), F.col("timestamp").alias("table_timestamp"))
    same = F.col("timestamp").eqNullSafe(F.col("table_timestamp")) & F.col("value").eqNullSafe(F.col("table_value"))
    return remembered.join(table, list(SERIES), "left").where(~same)


def restore_state(spark: SparkSession, state_root: str, checkpoint: str, by_environment: bool = True) -> DataFrame:
    """Append what :func:`lost_rows` finds to the state table and return it.  No topic is read; a second run finds nothing.

    To be run while the feed rests, with ``by_environment`` as the feed has it.
    """
    lost = cut_lineage(lost_rows(spark, state_root, checkpoint))
    newest = spark.read.format("state-metadata").load(checkpoint).agg(F.max("maxBatchId")).first()[0]
    if not lost.isEmpty():
        # The newest batch is never covered by a compacted base, so readers see the rows at once.
        append_state(lost.select(*READING_COLUMNS), state_root, newest, again=True, by_environment=by_environment)
    return lost
