"""Message-bus topics as DataFrames, in batch or as streams.

Production reads a Kafka topic (``format="kafka"`` with the usual
``kafka.bootstrap.servers`` / ``subscribe`` options).  Landed topic data (a
Parquet directory or file with the envelope schema) reads the same way, which is
how backfills, replays and tests run.  The schema is always fixed, never inferred.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import ENVELOPE

READINGS_TOPIC = "sensor-readings"
REQUESTS_TOPIC = "sensor-report-requests"
REPLIES_TOPIC = "sensor-reports"


def read_topic(spark: SparkSession, location: str, spread_to: int | None = None) -> DataFrame:
    """All records of a landed topic (Parquet, envelope schema) as a batch DataFrame.

    ``spread_to`` deals the records round-robin to that many tasks before
    decoding, for landed files with too few row groups to split well.
    """
    records = spark.read.schema(ENVELOPE).parquet(location)
    return records.repartition(spread_to) if spread_to else records


def land_messages(messages: DataFrame, location: str, topic: str) -> None:
    """Write keyed ``messages`` (key, value) as a landed topic with all envelope columns.

    Each writing task is a partition of the topic with offsets from 0.
    """
    in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # the lower bits count a task's rows
    columns = {"topic": F.lit(topic), "partition": F.spark_partition_id(), "offset": in_task,
               "timestamp": F.current_timestamp(), "timestampType": F.lit(0)}
    messages.select("key", "value", *[c.alias(name) for name, c in columns.items()]).write.parquet(location)


def publish_messages(messages: DataFrame, servers: str, topic: str) -> None:
    """Send keyed ``messages`` (key, value) to a Kafka topic (needs the Kafka connector)."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def read_kafka(spark: SparkSession, servers: str, topic: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """All records of a Kafka topic, earliest to latest, as a batch DataFrame."""
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in ENVELOPE.fields])


def _is_file(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def _stream_location(spark: SparkSession, location: str) -> str:
    # A file stream source watches a directory.  A single landed file is
    # addressed by a one-match glob so the source lists exactly that file.
    if _is_file(spark, location):
        return location[:-1] + "[" + location[-1] + "]"
    return location


def stream_topic(
    spark: SparkSession,
    location: str,
    max_files_per_trigger: int | None = None,
    spread_to: int | None = None,
) -> DataFrame:
    """A landed topic (Parquet files with the envelope schema) as a stream from its earliest file.

    ``spread_to`` spreads each micro-batch round-robin over that many tasks, for
    landed folders whose files are too few or too large to split well.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(_stream_location(spark, location))
    return stream.repartition(spread_to) if spread_to else stream


def stream_kafka(
    spark: SparkSession, servers: str, topic: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """A Kafka topic as a stream from its earliest offset (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in ENVELOPE.fields])
