"""Locations of the tables a deployment reads, and their decoded forms.

A *tables folder* holds one Parquet dataset per table, named after it:
the landed topics ``reading_feed``, ``request_feed`` and ``reply_feed`` (envelope
schema), the ``reading_archive`` and the windowed ``state_snapshot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import decode as D
from ..sources import read_readings, read_state_snapshot, read_topic

READING_FEED = "reading_feed"
REQUEST_FEED = "request_feed"
REPLY_FEED = "reply_feed"
READING_ARCHIVE = "reading_archive"
STATE_SNAPSHOT = "state_snapshot"
SPREAD_CONF = "spark.sensorlake.spreadTopicsTo"


def location(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread_to(spark: SparkSession) -> int | None:
    """Tasks to deal landed records to before decoding, if the session asks for it in ``SPREAD_CONF``."""
    tasks = spark.conf.get(SPREAD_CONF, None)
    return int(tasks) if tasks else None


def reading_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, location(tables_dir, READING_FEED), spread_to(spark))


def request_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, location(tables_dir, REQUEST_FEED), spread_to(spark))


def reply_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, location(tables_dir, REPLY_FEED), spread_to(spark))


def all_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        reading_feed(spark, tables_dir)
        .unionByName(request_feed(spark, tables_dir))
        .unionByName(reply_feed(spark, tables_dir))
    )


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_readings(spark, location(tables_dir, READING_ARCHIVE))


def state_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_state_snapshot(spark, location(tables_dir, STATE_SNAPSHOT))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings of the feed with partition, offset and recordTime."""
    return D.valid_readings(reading_feed(spark, tables_dir), D.SKIP)


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests (the empty environment included)."""
    return D.decode_requests(request_feed(spark, tables_dir))


def replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies with a string cid, each item checked and typed."""
    return D.decode_replies(reply_feed(spark, tables_dir))
