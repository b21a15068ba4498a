"""Streaming feed jobs over the readings topic.

* :func:`start_latest_feed` keeps the latest reading of every series.  A
  streaming aggregation holds one state row per series (checkpointed with the
  offsets); each micro-batch appends the series rows it changed to a Parquet
  state table partitioned by environment.  Readers resolve the appended rows
  with the same latest-row rule, so a replayed batch changes nothing, and the
  table is readable while the feed runs.  Nothing is ever overwritten.
* :func:`start_quarantine` writes records that are not valid readings to a
  quarantine table (exactly once, through the file sink's commit log).
* :func:`start_archive` archives every valid reading as append-only Parquet
  partitioned by environment and event date.
* :func:`start_window_feed` runs the windowed last-value feed with a watermark,
  in complete, update or append mode.

Every job takes an envelope stream (Kafka or landed Parquet, see
:mod:`sensorlake.sources.topics`) and a checkpoint folder per query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import event_time, utc_day_of_seconds
from ..operators import decode
from ..operators.latest import latest_per_window, latest_struct
from ..schemas import READING, READING_COLUMNS, SERIES
from ..sources.storage import GRACE_SECONDS, exists, file_system, made_here, remove_made
from ..sources.tables import (
    current_version,
    read_partition_folders,
    read_partitioned,
    settled_versions,
    with_folder_names,
    write_version,
)

# A state-table row: the reading plus the micro-batch that appended it.
STATE_TABLE_ROW = T.StructType(list(READING.fields) + [T.StructField("batch_id", T.LongType())])
# A row of the windowed feed's output.
WINDOW_ROW = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
                           *READING.fields])
WINDOW_SIZE = "5 minutes"
WATERMARK_DELAY = "5 minutes"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


PARTITIONS_CONF = "spark.sql.shuffle.partitions"
LEAST_STATE_PARTITIONS = 8


def start_stateful(spark: SparkSession, writer, available_now: bool, interval: str | None) -> StreamingQuery:
    """Start a query that keeps state, in no more partitions than the application has cores.

    Every micro-batch opens and saves the state of each partition, however few rows
    came, so further ones only cost time.  A restarted query keeps the number
    recorded in its checkpoint, and the session keeps its own setting.
    """
    asked = spark.conf.get(PARTITIONS_CONF)
    # Executors may still be joining, so a few partitions are always allowed.
    useful = max(LEAST_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    spark.conf.set(PARTITIONS_CONF, str(min(int(asked), useful)))
    try:
        return _trigger(writer, available_now, interval).start()
    finally:
        spark.conf.set(PARTITIONS_CONF, asked)


STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, checkpoints incrementally).

    Must be set before a query's first start; the choice is then fixed by its checkpoint.
    """
    spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def _default_state_store(spark: SparkSession) -> None:
    # One state row per series can reach millions of rows; while the session still
    # uses Spark's default heap-backed provider, keep the state in RocksDB instead.
    # A restarted query keeps the provider recorded in its checkpoint.
    current = spark.conf.get(STATE_PROVIDER_CONF, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        use_rocksdb_state(spark)


def _append_batch(path_root: str, partition_by: tuple[str, ...], after: Callable[[int], object] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        # One folder per micro-batch, append only.  A batch re-run after a failure
        # appends the same rows again, which readers absorb: they keep the
        # greatest row per key, so a copy changes nothing and nothing is deleted.
        out = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        folder = f"{path_root}/batch_id={batch_id}"
        if not exists(batch.sparkSession, folder):
            made_here(folder)
        if partition_by:
            # By range, a task holds few environments and a large environment spans several tasks:
            # at most one file per task and environment border.  The range bounds need a second read.
            # The rows are few but the folders many: without a number, one task would write all.
            tasks = batch.sparkSession.sparkContext.defaultParallelism
            out = with_folder_names(out).persist()
            try:
                (out.repartitionByRange(tasks, *partition_by, *[c for c in SERIES if c not in partition_by])
                 .write.mode("append").partitionBy("batch_id", *partition_by).parquet(path_root))
            finally:
                out.unpersist()
        else:
            out.write.mode("append").partitionBy("batch_id").parquet(path_root)
        if after:
            after(batch_id)

    return write


def start_latest_feed(
    envelopes: DataFrame,
    state_root: str,
    checkpoint: str,
    on_invalid: str = decode.FAIL,
    available_now: bool = False,
    interval: str | None = None,
    view: str | None = None,
    snapshot: str | None = None,
    compact_every: int | None = None,
    by_environment: bool = True,
) -> StreamingQuery:
    """Start the feed that keeps the latest reading of every series in ``state_root``.

    ``on_invalid="fail"`` (the default) stops the query on the first bad payload;
    ``"skip"`` leaves bad payloads to :func:`start_quarantine`.  Late readings always
    count: the aggregation has no watermark, and its state is one row per series.
    After every micro-batch the feed brings ``view`` up to date, see :func:`register_state_view`.
    With ``compact_every``, it compacts the table after that many micro-batches and
    removes what is covered, so the table does not grow with the time that it runs.
    ``snapshot`` is a folder of readings that count as well, see :mod:`sensorlake.streaming.resume`.
    With ``by_environment=False``, a micro-batch adds a few files instead of a folder for
    each environment: much faster to write and to read whole, but a reader of one
    environment opens them all.  A table keeps the layout it began with.
    """
    spark = envelopes.sparkSession
    _default_state_store(spark)

    def look_after(number: int) -> None:
        if compact_every and (number + 1) % compact_every == 0:
            compact_state(spark, state_root)
            remove_covered_batches(spark, state_root)
        if view:
            register_state_view(spark, state_root, view)

    readings = decode.valid_readings(envelopes, on_invalid)
    if snapshot:
        readings = readings.select(*READING_COLUMNS).unionByName(spark.readStream.schema(READING).parquet(snapshot))
    latest = (
        readings.groupBy(*SERIES)
        .agg(latest_struct().alias("_latest"))
        .select(*SERIES, "_latest.value", "_latest.timestamp")
    )
    writer = (
        latest.writeStream.outputMode("update")
        .foreachBatch(_append_batch(state_root, ("environmentName",) if by_environment else (), look_after))
        .option("checkpointLocation", checkpoint)
    )
    return start_stateful(spark, writer, available_now, interval)


COMPACTED = "_compacted"
_COVERS = "-upto-"


def _compacted_base(spark: SparkSession, state_root: str) -> tuple[str | None, int]:
    """The newest complete compacted version of the state table and the last batch it covers."""
    version = current_version(spark, f"{state_root}/{COMPACTED}")
    if version is None:
        return None, -1
    return version, int(version.rsplit(_COVERS, 1)[1])


def read_state(spark: SparkSession, state_root: str, environments: list[str] | None = None) -> DataFrame:
    """Latest row per series from the state table, optionally for some environments only.

    The table is the newest compacted base (if any) plus the micro-batch folders
    appended after the batch it covers.  Only those folders are listed and read,
    and the environment filter prunes partitions inside them, so a read touches
    only the base and the recent folders of the environments it needs, however
    long the feed has run.
    """
    base, covered = _compacted_base(spark, state_root)
    rows = read_partition_folders(spark, state_root, STATE_TABLE_ROW, "batch_id", covered).select(*READING_COLUMNS)
    if base is not None:
        rows = rows.unionByName(read_partitioned(spark, base, READING))
    if environments is not None:
        rows = rows.where(F.col("environmentName").isin(environments))
    return (
        rows.groupBy(*SERIES)
        .agg(latest_struct().alias("_latest"))
        .select(*SERIES, "_latest.value", "_latest.timestamp")
    )


def state_written_at(spark: SparkSession, state_root: str) -> float | None:
    """Epoch seconds of the newest file that a feed appended to the state table; None before the first."""
    path, fs = file_system(spark, state_root)
    batches = [s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith("batch_id=")] if fs.exists(path) else []
    if not batches:
        return None
    files = fs.listFiles(max(batches, key=lambda p: int(p.getName().split("=")[1])), True)
    return files.next().getModificationTime() / 1000 if files.hasNext() else None


def register_state_view(spark: SparkSession, state_root: str, name: str = "sensor_state") -> None:
    """Expose the state table to SQL as ``global_temp.<name>``, one row per series, in all sessions of the application.

    It may be registered before the feed first starts, and is then empty.  A
    feed started with ``view=name`` keeps it up to date, without further calls.
    """
    read_state(spark, state_root).createOrReplaceGlobalTempView(name)


def compact_state(spark: SparkSession, state_root: str) -> str | None:
    """Fold the appended micro-batch folders into a new compacted base of the state table.

    The base covers every batch below the newest one present: micro-batches run
    one after another, so all earlier folders are complete even while the feed
    keeps running.  It is written as a new version and becomes visible only once
    complete; nothing is deleted, and readers skip covered folders by partition.
    Returns the new version, or None when there is nothing new to fold in.
    """
    _, covered = _compacted_base(spark, state_root)
    batches = read_partition_folders(spark, state_root, STATE_TABLE_ROW, "batch_id", covered)
    newest = batches.agg(F.max("batch_id")).first()[0]
    if newest is None or newest - 1 <= covered:
        return None
    upto = newest - 1
    base, _ = _compacted_base(spark, state_root)
    rows = batches.where(F.col("batch_id") <= F.lit(upto)).select(*READING_COLUMNS)
    if base is not None:
        rows = rows.unionByName(read_partitioned(spark, base, READING))
    compacted = (
        rows.groupBy(*SERIES)
        .agg(latest_struct().alias("_latest"))
        .select(*SERIES, "_latest.value", "_latest.timestamp")
    )
    return write_version(compacted, f"{state_root}/{COMPACTED}", ("environmentName",), label=f"upto-{upto}")


def remove_covered_batches(spark: SparkSession, state_root: str, grace_seconds: float = GRACE_SECONDS) -> list[str]:
    """Free the space of a state table's batches that a compacted base covers, and of older bases.

    Returns the folders that may go but were made by other runs.
    """
    settled = settled_versions(spark, f"{state_root}/{COMPACTED}", grace_seconds)
    if not settled:
        return []
    covered = int(settled[0].rsplit(_COVERS, 1)[1])
    path, fs = file_system(spark, state_root)
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    batches = [n for n in names if n.startswith("batch_id=") and int(n.split("=")[1]) <= covered]
    return remove_made(spark, [*(f"{state_root}/{n}" for n in batches), *settled[1:]])


def start_quarantine(
    envelopes: DataFrame,
    quarantine_root: str,
    checkpoint: str,
    rejects: Callable[[DataFrame], DataFrame] = decode.reading_rejects,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the query that appends records that are not valid readings to ``quarantine_root``.

    For a topic of requests, ``rejects`` is :func:`sensorlake.operators.decode.request_rejects`.
    """
    writer = (
        rejects(envelopes).writeStream.format("parquet")
        .outputMode("append")
        .option("path", quarantine_root)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def start_archive(
    envelopes: DataFrame,
    archive_root: str,
    checkpoint: str,
    on_invalid: str = decode.FAIL,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the append-only archive of every valid reading, partitioned by environment and date.

    Rows are distributed by ranges of environment, date and series: a task
    writes few folders, and a busy environment is written by as many tasks as
    its share of the rows.  The file sink commits
    each batch's files in its metadata log, so a restart neither loses nor
    duplicates files.
    """
    rows = with_folder_names(decode.valid_readings(envelopes, on_invalid).select(
        *READING_COLUMNS, utc_day_of_seconds(F.col("timestamp")).alias("event_date")
    ))
    writer = (
        rows.repartitionByRange("environmentName", "event_date", "deviceName", "metric", "timestamp")
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("environmentName", "event_date")
        .option("path", archive_root)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def windowed_latest(readings: DataFrame, size: str = WINDOW_SIZE, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Latest row per window and series of readings no later than ``delay``; event time is never past bus time."""
    earliest = F.least(event_time(F.col("timestamp")), "recordTime")
    timed = readings.withColumn("event_time", earliest).withWatermark("event_time", delay)
    return (
        timed.groupBy(F.window("event_time", size).alias("window"), *SERIES)
        .agg(latest_struct().alias("_latest"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *SERIES,
            "_latest.value",
            "_latest.timestamp",
        )
    )


def start_window_feed(
    envelopes: DataFrame,
    output_root: str,
    checkpoint: str,
    mode: str = "complete",
    size: str = WINDOW_SIZE,
    delay: str = WATERMARK_DELAY,
    on_invalid: str = decode.FAIL,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the windowed last-value feed.

    * ``complete``: every batch appends the windows it changed; late rows always
      count, and state grows with history.
    * ``update``: every batch appends the windows it changed; rows of windows
      already behind the watermark are dropped and their state is evicted.
    * ``append``: a window's final rows are appended once the watermark passes
      its end.

    Update and append mode window a reading by the earlier of its device time and
    its time on the bus, so that a clock that runs ahead, or counts milliseconds,
    cannot close the windows of others.  Complete mode takes device time as given.
    """
    readings = decode.valid_readings(envelopes, on_invalid)
    if mode == "complete":
        # Windows counted in whole seconds: every timestamp has one.
        timed = readings.withColumn("event_time", event_time(F.col("timestamp"))).withWatermark("event_time", delay)
        rows = latest_per_window(timed)
    else:
        rows = windowed_latest(readings, size, delay)
    if mode in ("complete", "update"):
        # Windows grouped by their number are not subject to the watermark, so complete mode drops nothing.
        writer = rows.writeStream.outputMode("update").foreachBatch(_append_batch(output_root, ()))
    elif mode == "append":
        writer = rows.writeStream.outputMode("append").format("parquet").option("path", output_root)
    else:
        raise ValueError("mode must be complete, update or append")
    writer = writer.option("checkpointLocation", checkpoint)
    return start_stateful(envelopes.sparkSession, writer, available_now, interval)


def read_window_output(spark: SparkSession, output_root: str, mode: str) -> DataFrame:
    """The windowed table a :func:`start_window_feed` query published, one row per window and series.

    Complete and update mode: the appended changes resolved with the latest-row
    rule.  Append mode: the finalized rows.
    """
    rows = read_partitioned(spark, output_root, WINDOW_ROW)
    if mode == "complete":
        return latest_per_window(rows)
    if mode == "append":
        return rows
    return (
        rows.groupBy("window_start", *SERIES)
        .agg(F.max("window_end").alias("window_end"), latest_struct().alias("_latest"))
        .select("window_start", "window_end", *SERIES, "_latest.value", "_latest.timestamp")
    )
