"""Jobs over a tables folder: streaming feeds, table rewrites and message publishing.

Each job writes what a deployment would write (state tables, archives, reply
folders, new table versions) under a fresh folder of the session's shared
working folder, runs its streams to the end of the available input
(``availableNow``), and returns the table it produced, read back with its fixed
schema.  In production the same ``start_*`` functions run continuously against
Kafka with their own checkpoint folders.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, LongType, StringType, StructField, StructType

from ..functions.time import utc_day_of_seconds, utc_day_of_timestamp
from ..operators import decode, encode, latest, repair, reports
from ..operators.names import preferred_names, rename_environments
from ..operators.replies import replay_replies, reply_differences
from ..operators.republish import rekeyed_records
from ..schemas import ARCHIVE_ROW, ENVELOPE, ITEMS, READING, READING_COLUMNS, SERIES, STATE_ROW
from ..sources import fresh_dir, read_current, read_partitioned, read_readings, read_topic, stream_topic, write_version
from ..sources.batches import append_batch, read_batches
from ..sources.storage import cut_lineage
from ..sources.topics import READINGS_TOPIC, REQUESTS_TOPIC, land_messages
from ..streaming import cleanup, compaction, ingest, resume, rollup
from ..streaming import feed as feed_jobs
from ..streaming import report as report_jobs
from ..streaming.progress import ProgressLog
from ..streaming.replay import replay_daily
from . import tables as T
from .batch import (
    KEYED_REPLIES_CTE,
    LATEST_ROWS_CTE,
    NO_ITEMS,
    REPORT_ITEMS_CTE,
    REQUEST_REPORTS_SQL,
    REQUESTS_AND_REPLIES_CTE,
    SECONDS_OF_TIMESTAMP_SQL,
    VALID_READINGS_CTE,
    WHITE_SPACE,
)

RETENTION_CUTOFF = 1777593600  # 2026-05-01 00:00 UTC
CLEANUP_CUTOFF = date(2026, 5, 1)
SNAPSHOT_TIME = datetime(2026, 5, 11, tzinfo=timezone.utc)
# Partitions per topic of the bus that topics are moved to.
WIDER_BUS_PARTITIONS = 48
# Micro-batches in which the archive to be compacted is filled.
ARRIVALS = 8

VIEW_BY_DAY = (StructType().add("day", "date").add("environmentName", "string")
               .add("series", "long").add("newest_timestamp", "long"))
# Mended records: readable as a topic, with the reading and the names of its mended fields.
RETURNED = StructType(list(ENVELOPE.fields)).add("reading", READING).add("repaired", ArrayType(StringType()))
UNIFIED = StructType(list(READING.fields)).add("original_names", ArrayType(StringType()))
REPLAYED = (StructType().add("partition", "integer").add("offset", "long").add("cid", "string")
            .add("environmentName", "string").add("items", ITEMS))
MOVED = StructType(list(ENVELOPE.fields)).add("source_partition", "integer").add("source_offset", "long")


def _topic_stream(spark: SparkSession, location: str) -> DataFrame:
    return stream_topic(spark, location, spread_to=T.spread_to(spark))


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def run_latest_feed(spark: SparkSession, feed_location: str, root: str, by_environment: bool = True) -> str:
    """Run the latest-value feed and its quarantine over all available records; returns the state root."""
    state_root = f"{root}/state"
    q1 = feed_jobs.start_latest_feed(
        _topic_stream(spark, feed_location), state_root, f"{root}/checkpoints/feed",
        on_invalid=decode.SKIP, available_now=True, by_environment=by_environment
    )
    q2 = feed_jobs.start_quarantine(
        _topic_stream(spark, feed_location), f"{root}/quarantine", f"{root}/checkpoints/quarantine", available_now=True
    )
    _await(q1, q2)
    return state_root


def feed_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming feed: the state table of the latest reading of every series, read back."""
    root = fresh_dir(spark, "feed-latest")
    state_root = run_latest_feed(spark, T.location(tables_dir, T.READING_FEED), root)
    return feed_jobs.read_state(spark, state_root).select(*READING_COLUMNS)


def feed_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per second and core that the latest-value feed sustains, per micro-batch, from its own progress reports."""
    root = fresh_dir(spark, "throughput")
    with ProgressLog(spark) as log:
        query = feed_jobs.start_latest_feed(
            _topic_stream(spark, T.location(tables_dir, T.READING_FEED)), f"{root}/state", f"{root}/checkpoint",
            on_invalid=decode.SKIP, available_now=True,
        )
        _await(query)
        measured = log.of(query)
    cores = spark.sparkContext.defaultParallelism
    return measured.withColumn("records_per_second_and_core", F.try_divide("records", F.col("seconds") * cores))


def live_state_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a SQL view of the feed's state shows after each day: series and newest timestamp of every environment.

    The view is registered once, before the feed first runs.
    """
    root = fresh_dir(spark, "live-view")
    view = f"sensor_state_{root.rsplit('-', 1)[1]}"
    feed_jobs.register_state_view(spark, f"{root}/state", view)

    def look(day) -> None:
        shown = spark.sql("SELECT environmentName, count(*) AS series, max(timestamp) AS newest_timestamp "
                          f"FROM global_temp.{view} GROUP BY environmentName")
        shown.select(F.lit(day).alias("day"), "*").write.mode("append").parquet(f"{root}/seen")

    # A day without valid records changes nothing in the view, and is not looked at.
    records = decode.classify_readings(T.reading_feed(spark, tables_dir)).where("reason IS NULL").select(
        "key", F.col("payload").alias("value"), "topic", "partition", "offset",
        F.col("recordTime").alias("timestamp"), F.lit(0).alias("timestampType"))
    try:
        replay_daily(records, root, lambda stream: feed_jobs.start_latest_feed(
            stream, f"{root}/state", f"{root}/checkpoint", available_now=True, view=view, by_environment=False), look)
    finally:
        spark.catalog.dropGlobalTempView(view)
    return read_partitioned(spark, f"{root}/seen", VIEW_BY_DAY)


def report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming report service: the readings are taken in first, then every request is answered from their state table."""
    root = fresh_dir(spark, "report-service")
    _await(ingest.start_ingest(_topic_stream(spark, T.location(tables_dir, T.READING_FEED)), root, f"{root}/checkpoints/readings",
                               available_now=True, history=False))
    state_root = f"{root}/{ingest.STATE}"
    requests = T.location(tables_dir, T.REQUEST_FEED)
    q1 = report_jobs.start_report_service(
        _topic_stream(spark, requests), state_root, f"{root}/replies", f"{root}/checkpoints/reports", available_now=True,
    )
    q2 = feed_jobs.start_quarantine(
        _topic_stream(spark, requests), f"{root}/bad-requests", f"{root}/checkpoints/bad-requests",
        rejects=decode.request_rejects, available_now=True,
    )
    _await(q1, q2)
    return report_jobs.read_replies(spark, f"{root}/replies")


def missed_replies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that never got a reply, each answered once with the latest readings of its environment."""
    sent = f"{fresh_dir(spark, 'missed-replies')}/replies"
    missed = report_jobs.answer_missed(T.requests(spark, tables_dir), T.replies(spark, tables_dir), T.readings(spark, tables_dir), sent)
    if missed.isEmpty():
        return missed.select("cid", "environmentName", "firstRequestedAt", reports.empty_items().alias("items"))
    return missed.select("cid", "environmentName", "firstRequestedAt").join(
        report_jobs.read_replies(spark, sent).select("cid", "items"), "cid")


def reply_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All past replies made anew from the readings of their time and kept as a table; returns how they differ from the old."""
    root = fresh_dir(spark, "reply-replay")
    replies = T.replies(spark, tables_dir)
    write_version(replay_replies(replies, T.readings(spark, tables_dir)), root)
    return reply_differences(read_current(spark, root, REPLAYED), replies).drop("environmentName")


def feed_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windowed feed in complete mode: last value per 5-minute window and series, published as a table."""
    root = fresh_dir(spark, "window-feed")
    q = feed_jobs.start_window_feed(
        _topic_stream(spark, T.location(tables_dir, T.READING_FEED)),
        f"{root}/windows", f"{root}/checkpoints/windows", mode="complete",
        on_invalid=decode.SKIP, available_now=True,
    )
    _await(q)
    return feed_jobs.read_window_output(spark, f"{root}/windows", "complete")


def _replayed_windows(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    root = fresh_dir(spark, f"window-{mode}")
    replay_daily(T.reading_feed(spark, tables_dir), root, lambda stream: feed_jobs.start_window_feed(
        stream, f"{root}/windows", f"{root}/checkpoints", mode=mode, on_invalid=decode.SKIP, available_now=True))
    return feed_jobs.read_window_output(spark, f"{root}/windows", mode)


def windowed_latest_update_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last value per 5-minute window and series as the readings arrive day by day; readings of closed windows are dropped."""
    return _replayed_windows(spark, tables_dir, "update")


def closed_windows_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final rows of every 5-minute window that the watermark has closed, as the readings arrive day by day."""
    return _replayed_windows(spark, tables_dir, "append")


def live_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly figures published as the readings arrive day by day: for each day the hours that it changed."""
    root = fresh_dir(spark, "rollup")
    replay_daily(T.reading_feed(spark, tables_dir), root, lambda stream: rollup.start_rollup(
        stream, f"{root}/table", f"{root}/checkpoint", decode.SKIP, available_now=True))
    return rollup.read_revisions(spark, f"{root}/table").select(
        utc_day_of_timestamp(F.col("changedAt")).alias("day"), *rollup.HOUR, "revision",
        "readings", "min_value", "mean_value", "max_value")


def archive_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every valid reading by environment and event date; read back with the fixed schema."""
    root = fresh_dir(spark, "archive")
    q = feed_jobs.start_archive(
        _topic_stream(spark, T.location(tables_dir, T.READING_FEED)),
        f"{root}/archive", f"{root}/checkpoints/archive",
        on_invalid=decode.SKIP, available_now=True,
    )
    _await(q)
    return read_partitioned(spark, f"{root}/archive", ARCHIVE_ROW)


def retention_job(spark: SparkSession, tables_dir: str, cutoff: int = RETENTION_CUTOFF) -> DataFrame:
    """Expire archive history before ``cutoff`` into a new table version, keeping each series' latest row."""
    root = fresh_dir(spark, "retention")
    kept = latest.expire_readings(T.archive(spark, tables_dir), cutoff)
    write_version(kept, root, ("environmentName",), label="retention")
    return read_current(spark, root, READING)


def ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive, state and quarantine filled from one pass over the readings topic; returns the ledger of its records."""
    root = fresh_dir(spark, "ingest")
    _await(ingest.start_ingest(_topic_stream(spark, T.location(tables_dir, T.READING_FEED)), root, f"{root}/checkpoint",
                               available_now=True))
    return ingest.read_ledger(spark, root)


def archive_compaction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed days of an archive, which a running ingest left in many small files, compacted; returns rows and files of each day.

    A day is closed when the bus has reached a later one.
    """
    root = fresh_dir(spark, "archive-compaction")
    records = T.reading_feed(spark, tables_dir)
    records.repartitionByRange(ARRIVALS, "timestamp").write.parquet(f"{root}/landing")
    # Each arrival is one file and so one task; its records are dealt out before they are decoded.
    arrivals = stream_topic(spark, f"{root}/landing", max_files_per_trigger=1, spread_to=spark.sparkContext.defaultParallelism)
    _await(ingest.start_ingest(arrivals, f"{root}/tables", f"{root}/checkpoint", available_now=True))
    today = records.agg(utc_day_of_timestamp(F.max("timestamp"))).first()[0] or date.min
    done = compaction.compact_days(spark, f"{root}/tables", ingest.ARCHIVE, ingest.ARCHIVED, today, loose_files=1)
    compaction.remove_compacted(spark, f"{root}/tables", ingest.ARCHIVE, grace_seconds=0)  # nobody else reads this table
    return done


def feed_resume_job(spark: SparkSession, tables_dir: str, snapshot_time: datetime = SNAPSHOT_TIME) -> DataFrame:
    """State of a feed that started anew from a snapshot, with what the snapshot held and how many readings came after it.

    An earlier feed, which had read the topic up to ``snapshot_time``, left the snapshot.
    """
    root = fresh_dir(spark, "feed-resume")
    topic, records = T.location(tables_dir, T.READING_FEED), T.reading_feed(spark, tables_dir)
    positions = resume.positions_at(records, snapshot_time)
    later = resume.from_positions(positions)
    _await(feed_jobs.start_latest_feed(_topic_stream(spark, topic).where(~later), f"{root}/earlier", f"{root}/checkpoints/earlier",
                                       decode.SKIP, available_now=True, by_environment=False))
    snapshot = resume.write_snapshot(feed_jobs.read_state(spark, f"{root}/earlier"), positions, f"{root}/snapshots")
    _await(resume.start_from_snapshot(_topic_stream(spark, topic), snapshot, f"{root}/state", f"{root}/checkpoints/feed",
                                      decode.SKIP, available_now=True, by_environment=False))
    before = spark.read.schema(READING).parquet(snapshot).select(*SERIES, F.col("timestamp").alias("snapshot_timestamp"))
    resumed = decode.valid_readings(records.where(later), decode.SKIP).groupBy(*SERIES).agg(F.count("*").alias("resumed_readings"))
    return feed_jobs.read_state(spark, f"{root}/state").join(before, list(SERIES), "left").join(
        resumed, list(SERIES), "left").fillna(0, "resumed_readings")


def live_cleanup_job(spark: SparkSession, tables_dir: str, cutoff: date = CLEANUP_CUTOFF) -> DataFrame:
    """Live archive and state tables cleaned of rows before ``cutoff`` but for latest readings, counted by environment and day."""
    root = fresh_dir(spark, "cleanup")
    live = {"archive": (T.archive(spark, tables_dir), READING), "state": (T.state_snapshot(spark, tables_dir), STATE_ROW)}
    dated = utc_day_of_seconds(F.col("timestamp"))
    # Whole days expire, so environments get no folders of their own.
    append_batch(spark, root, 0, {name: (rows.withColumn("event_date", dated), ("event_date",)) for name, (rows, _) in live.items()})
    reports = []
    for name, (_, schema) in live.items():
        schema = StructType([*schema.fields, StructField("event_date", DateType())])
        reports.append(cleanup.expire_before(spark, root, name, schema, cutoff).select(F.lit(name).alias("source"), "*"))
        cleanup.remove_expired(spark, root, name, grace_seconds=0)  # nobody else reads these tables
    return reports[0].unionByName(reports[1])


def unify_environments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive and state with one name for all spellings of an environment; returns the state with the old names.

    The map of names, the archive and the state are written to a new location
    and can be read once all three are complete.
    """
    root = fresh_dir(spark, "unified")
    T.readings(spark, tables_dir).select(*READING_COLUMNS).write.parquet(f"{root}/decoded")  # decoded once for three passes
    readings = read_readings(spark, f"{root}/decoded").unionByName(T.archive(spark, tables_dir))
    names = cut_lineage(preferred_names(readings))
    archive = rename_environments(readings, names).withColumn("event_date", utc_day_of_seconds(F.col("timestamp")))
    state = archive.groupBy(*SERIES).agg(
        latest.latest_struct().alias("latest"), F.sort_array(F.collect_set("originalName")).alias("original_names"))
    append_batch(spark, root, 0, {
        "names": (names, ()),
        # Sorted into files by environment; a folder for each and every day would hold a few rows only.
        "archive": (archive, ("event_date",)),
        "state": (state.select(*SERIES, "latest.value", "latest.timestamp", "original_names"), ()),
    })
    return read_batches(spark, root, "state", UNIFIED)


def state_compaction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the appended state table to one row per series into a new version."""
    root = fresh_dir(spark, "compaction")
    compacted = latest.latest_per_series(T.state_snapshot(spark, tables_dir)).select(*READING_COLUMNS)
    write_version(compacted, root, ("environmentName",), label="compacted")
    return read_current(spark, root, READING)


def rebuild_state_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the latest-per-series state table from the whole archive."""
    root = fresh_dir(spark, "rebuild")
    rebuilt = latest.latest_per_series(T.archive(spark, tables_dir)).select(*READING_COLUMNS)
    write_version(rebuilt, root, ("environmentName",), label="rebuilt")
    return read_current(spark, root, READING)


def merge_state_with_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the state table and the archive into one latest-per-series table version."""
    root = fresh_dir(spark, "merge")
    state = T.state_snapshot(spark, tables_dir).select(*READING_COLUMNS)
    merged = latest.merge_snapshots(state, T.archive(spark, tables_dir)).select(*READING_COLUMNS)
    write_version(merged, root, ("environmentName",), label="merged")
    return read_current(spark, root, READING)


def archive_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with all timestamps in seconds and no repeated rows, as a new version that readers see once complete."""
    root = fresh_dir(spark, "archive-repair")
    repaired = repair.repair_archive(T.archive(spark, tables_dir))
    write_version(repaired, root, ("environmentName", "event_date"), label="repaired")
    return read_current(spark, root, StructType([*ARCHIVE_ROW.fields, StructField("copies", LongType())]))


def return_mended(spark: SparkSession, quarantine_root: str, returned_root: str) -> None:
    """Move quarantined records that can be mended to the topic folder ``returned_root``; the rest stay in quarantine.

    A record that is there already is not returned again, so runs may be repeated, also after a failure.
    """
    position = ["partition", "offset"]
    waiting = read_current(spark, quarantine_root, ENVELOPE)
    before = read_partitioned(spark, returned_root, RETURNED).select(*position)
    mended = repair.mend_rejects(waiting).join(before, position, "left_anti")
    kept = ["topic", *position, "timestampType", "reading", "repaired"]
    messages = encode.encode_readings(
        mended.select(*kept, F.col("timestamp").alias("sent_at"), "reading.*"), *kept, "sent_at")
    messages.withColumnRenamed("sent_at", "timestamp").write.mode("append").parquet(returned_root)
    returned = read_partitioned(spark, returned_root, RETURNED).select(*position)
    write_version(waiting.join(returned, position, "left_anti").select(*ENVELOPE.fieldNames()), quarantine_root)


def recover_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined readings records whose content is still clear, mended and returned to the readings."""
    root = fresh_dir(spark, "recover-rejects")
    records = T.reading_feed(spark, tables_dir)
    write_version(decode.rejected_records(records), f"{root}/quarantine")
    return_mended(spark, f"{root}/quarantine", f"{root}/returned")
    return read_partitioned(spark, f"{root}/returned", RETURNED).select("partition", "offset", "reading.*", "repaired")


def republish_topics_job(spark: SparkSession, tables_dir: str, partitions: int = WIDER_BUS_PARTITIONS) -> DataFrame:
    """Readings and requests moved to topics with more partitions under correct keys, with every record's old position.

    Each topic gets a folder of envelope records that the feed and the report
    service can read; records that are not valid go to quarantine tables.
    """
    root = fresh_dir(spark, "republish")
    requests = T.request_feed(spark, tables_dir)
    # Decoded once for the quarantine and the new topic, whose ranges need a second read.
    decoded = decode.classify_readings(T.reading_feed(spark, tables_dir)).select(
        "payload", "topic", "partition", "offset", "recordTime", "reason", "environmentName", "deviceName")
    decoded.write.parquet(f"{root}/decoded")
    readings = spark.read.schema(decoded.schema).parquet(f"{root}/decoded")
    decode.quarantined(readings).write.parquet(f"{root}/rejected-readings")
    decode.request_rejects(requests).write.parquet(f"{root}/rejected-requests")
    moved = rekeyed_records(readings, requests, partitions)
    moved.withColumn("folder", F.col("topic")).write.partitionBy("folder").parquet(f"{root}/topics")
    return read_partitioned(spark, f"{root}/topics", MOVED).select(
        "topic", "source_partition", "source_offset", "key", "value", "timestamp", "partition", "offset")


def upsert_day(spark: SparkSession, root: str, arrivals: DataFrame, day: date) -> bool:
    """Commit one day's latest readings on top of the state under ``root``; False if the day is there already.

    Only what arrived is written; :func:`daily_state` lets the newer row of each series win.
    It reads whole days, so environments get no folders of their own.
    """
    return append_batch(spark, root, day.toordinal(), {"state": (latest.latest_per_series(arrivals), ())})


def daily_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest row of every series as of the last committed day."""
    return latest.latest_per_series(read_batches(spark, root, "state", READING)).select(*READING_COLUMNS)


def incremental_daily_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start from the archive's latest rows, then fold in each UTC arrival day of valid readings in order."""
    root = fresh_dir(spark, "daily-upsert")
    append_batch(spark, f"{root}/state", 0, {"state": (latest.latest_per_series(T.archive(spark, tables_dir)), ())})
    # Stage the arrivals once, partitioned by day, so each day's merge reads one partition.
    arrivals_root = f"{root}/arrivals"
    rows = T.readings(spark, tables_dir).withColumn("day", utc_day_of_timestamp(F.col("recordTime")))
    rows.select(*READING_COLUMNS, "day").write.partitionBy("day").parquet(arrivals_root)
    staged = spark.read.schema(StructType([*READING.fields, StructField("day", DateType())])).parquet(arrivals_root)
    days = [r[0] for r in staged.select("day").distinct().orderBy("day").collect()]
    for day in days:
        upsert_day(spark, f"{root}/state", staged.where(F.col("day") == F.lit(day)), day)
    return daily_state(spark, f"{root}/state")


def backfill_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived readings republished as keyed reading messages in a folder of the envelope layout."""
    root = fresh_dir(spark, "backfill")
    rows = T.archive(spark, tables_dir).where(F.col("deviceName").isNotNull() & F.col("value").isNotNull())
    land_messages(encode.encode_readings(rows), f"{root}/messages", READINGS_TOPIC)
    return read_topic(spark, f"{root}/messages").select("key", "value")


def publish_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests re-encoded as keyed request messages in a folder of the envelope layout."""
    root = fresh_dir(spark, "publish-requests")
    land_messages(encode.encode_requests(T.requests(spark, tables_dir)), f"{root}/messages", REQUESTS_TOPIC)
    return read_topic(spark, f"{root}/messages").select("key", "value")


def reply_consumer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client side: reply messages decoded and flattened to one row per item."""
    return decode.flatten_replies(T.replies(spark, tables_dir))


# --- the same results stated in SQL --------------------------------------------
# DuckDB dialect, over the tables registered as views under their own names.  The
# latest row of a series is the first by ``timestamp DESC, value DESC NULLS LAST``
# (NaN sorts above every number, as in Spark); a null device is its own group.

# The report service answers exactly as the batch statement of every request does once all
# readings are in.
REPORT_JOB_SQL = REQUEST_REPORTS_SQL

# Latest row of every series in the whole archive.
REBUILD_STATE_FROM_ARCHIVE_SQL = """
SELECT environmentName, deviceName, metric, value, "timestamp"
FROM reading_archive
QUALIFY row_number() OVER (PARTITION BY environmentName, deviceName, metric
                           ORDER BY "timestamp" DESC, value DESC NULLS LAST) = 1
"""

# Latest row of every series over the state table (windows dropped) and the archive.
MERGE_STATE_WITH_ARCHIVE_SQL = """
SELECT environmentName, deviceName, metric, value, "timestamp"
FROM (SELECT environmentName, deviceName, metric, value, "timestamp" FROM state_snapshot
      UNION ALL
      SELECT environmentName, deviceName, metric, value, "timestamp" FROM reading_archive)
QUALIFY row_number() OVER (PARTITION BY environmentName, deviceName, metric
                           ORDER BY "timestamp" DESC, value DESC NULLS LAST) = 1
"""

# The state table compacted to one row per series.
STATE_COMPACTION_SQL = """
SELECT environmentName, deviceName, metric, value, "timestamp"
FROM state_snapshot
QUALIFY row_number() OVER (PARTITION BY environmentName, deviceName, metric
                           ORDER BY "timestamp" DESC, value DESC NULLS LAST) = 1
"""

# Archive rows at or after 2026-05-01 plus the latest row of each series with none after it.
RETENTION_SQL = """
SELECT environmentName, deviceName, metric, value, "timestamp"
FROM reading_archive WHERE "timestamp" >= 1777593600
UNION ALL
SELECT environmentName, deviceName, metric, value, "timestamp"
FROM (SELECT * FROM reading_archive
      QUALIFY row_number() OVER (PARTITION BY environmentName, deviceName, metric
                                 ORDER BY "timestamp" DESC, value DESC NULLS LAST) = 1)
WHERE "timestamp" < 1777593600
"""

# Distinct archive rows with timestamps in seconds.
ARCHIVE_REPAIR_SQL = f"""
SELECT environmentName, deviceName, metric, value, t AS "timestamp",
       CAST(make_timestamp(t * 1000000) AS DATE) AS event_date, count(*) AS copies
FROM (SELECT *, {SECONDS_OF_TIMESTAMP_SQL} AS t FROM reading_archive) GROUP BY environmentName, deviceName, metric, value, t
"""

# Archive and state rows dated before 2026-05-01, and those that stay: the latest of a series without a later row.
LIVE_CLEANUP_SQL = """
WITH live AS (SELECT 'archive' AS source, environmentName, deviceName, metric, value, "timestamp" FROM reading_archive
              UNION ALL SELECT 'state', environmentName, deviceName, metric, value, "timestamp" FROM state_snapshot),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source, environmentName, deviceName, metric
                                        ORDER BY "timestamp" DESC, value DESC NULLS LAST) AS place FROM live)
SELECT source, environmentName, CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS event_date, count(*) AS rows_before,
       count(*) FILTER (place = 1) AS rows_kept, count(*) FILTER (place > 1) AS rows_removed
FROM ranked WHERE "timestamp" BETWEEN -62135596800 AND 1777593599 GROUP BY ALL
"""

# Records by partition and day, and what became of them.
INGEST_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT f."partition", CAST(f."timestamp" AS DATE) AS day, count(*) AS records, count(r.metric) AS archived,
       count(*) - count(r.metric) AS quarantined,
       count(DISTINCT (r.environmentName, r.deviceName, r.metric)) FILTER (r.metric IS NOT NULL) AS series
FROM reading_feed f LEFT JOIN readings r USING ("partition", "offset") GROUP BY ALL
"""

# Valid readings of each device day before the last day on the bus.
CLOSED_DAYS_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS event_date, count(*) AS "rows" FROM readings
WHERE "timestamp" BETWEEN -62135596800 AND epoch((SELECT CAST(max("timestamp") AS DATE) FROM reading_feed)) - 1 GROUP BY ALL
"""

# Latest readings, with those below the positions of 2026-05-11 and the number of readings from there on.
FEED_RESUME_SQL = f"""
WITH {VALID_READINGS_CTE}, {LATEST_ROWS_CTE},
positions AS (SELECT "partition", coalesce(min("offset") FILTER ("timestamp" >= TIMESTAMP '2026-05-11'), max("offset") + 1) AS "first"
              FROM reading_feed GROUP BY "partition"),
counted AS (SELECT environmentName, deviceName, metric, max("timestamp") FILTER ("offset" < "first") AS snapshot_timestamp,
                   count(*) FILTER ("offset" >= "first") AS resumed_readings
            FROM readings JOIN positions USING ("partition") GROUP BY ALL)
SELECT * FROM latest JOIN counted USING (environmentName, deviceName, metric)
"""

# Requested cids without a reply, with the latest readings of their environment.
MISSED_REPLIES_SQL = f"""
WITH {VALID_READINGS_CTE}, {REQUESTS_AND_REPLIES_CTE}, {LATEST_ROWS_CTE}, {REPORT_ITEMS_CTE}
SELECT cid, q.environmentName, firstRequestedAt, coalesce(i.items, {NO_ITEMS}) AS items
FROM requests q LEFT JOIN report_items i ON i.environmentName = q.environmentName
WHERE NOT EXISTS (SELECT 1 FROM rp WHERE rp.cid = q.cid)
"""

# Latest readings of feed and archive under the commonest spelling of each environment.
UNIFY_ENVIRONMENTS_SQL = f"""
WITH {VALID_READINGS_CTE},
every AS (SELECT environmentName AS old, deviceName, metric, value, "timestamp" FROM readings
          UNION ALL SELECT environmentName, deviceName, metric, value, "timestamp" FROM reading_archive),
spellings AS (SELECT old, count(*) AS n, lower(regexp_replace(old, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')) AS plain
              FROM every GROUP BY old),
names AS (SELECT old, first_value(old) OVER (PARTITION BY plain ORDER BY n DESC, old) AS environmentName FROM spellings),
ranked AS (SELECT *, row_number() OVER (PARTITION BY environmentName, deviceName, metric
                                        ORDER BY "timestamp" DESC, value DESC NULLS LAST) AS place
           FROM every JOIN names USING (old))
SELECT environmentName, deviceName, metric, max(value) FILTER (place = 1) AS value, max("timestamp") AS "timestamp",
       list_sort(list(DISTINCT old)) AS original_names
FROM ranked GROUP BY environmentName, deviceName, metric
"""

# Every reply against the newest reading of each series of its environment by the time it was sent.
REPLY_REPLAY_SQL = f"""
WITH {VALID_READINGS_CTE}, {KEYED_REPLIES_CTE},
whole AS (SELECT * FROM replies WHERE key_environment <> '' AND len(list_filter(items, lambda e: NOT coalesce(
            json_type(e, '$.environmentName') = 'VARCHAR' AND json_type(e, '$.deviceName') = 'VARCHAR'
            AND json_type(e, '$.metric') = 'VARCHAR' AND json_type(e, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND json_type(e, '$.timestamp') IN ('BIGINT', 'UBIGINT'), false))) = 0),
new AS (SELECT p."partition", p."offset", environmentName, deviceName, metric, max("timestamp") AS new_time
        FROM whole p JOIN readings ON environmentName = key_environment AND busTime <= repliedAt
        WHERE deviceName <> '' GROUP BY ALL),
old AS (SELECT "partition", "offset", e ->> '$.environmentName' AS environmentName, e ->> '$.deviceName' AS deviceName,
               e ->> '$.metric' AS metric, max(CAST(e ->> '$.timestamp' AS BIGINT)) AS old_time
        FROM (SELECT "partition", "offset", unnest(items) AS e FROM whole) GROUP BY ALL),
matched AS (SELECT * FROM new FULL JOIN old USING ("partition", "offset", environmentName, deviceName, metric))
SELECT p."partition", p."offset", p.cid, count(new_time) AS new_items,
       count(*) FILTER (new_time IS NOT NULL AND old_time IS NULL) AS added,
       count(*) FILTER (new_time IS NULL AND old_time IS NOT NULL) AS dropped,
       count(*) FILTER (new_time > old_time) AS newer, count(*) FILTER (new_time < old_time) AS older
FROM whole p LEFT JOIN matched m ON m."partition" = p."partition" AND m."offset" = p."offset" GROUP BY ALL
"""

# Per day on the bus, the hours to which it added readings, with their figures over all days until then.
LIVE_ROLLUP_SQL = f"""
WITH {VALID_READINGS_CTE},
counted AS (SELECT environmentName, metric, value, ({SECONDS_OF_TIMESTAMP_SQL}) // 3600 * 3600 AS hour_start,
                   CAST(min(busTime) AS DATE) AS day
            FROM readings WHERE isfinite(value) GROUP BY environmentName, deviceName, metric, value, "timestamp"),
changed AS (SELECT day, environmentName, metric, hour_start,
                   row_number() OVER (PARTITION BY environmentName, metric, hour_start ORDER BY day) AS revision
            FROM (SELECT DISTINCT day, environmentName, metric, hour_start FROM counted))
SELECT h.day, h.environmentName, h.metric, h.hour_start, revision, count(*) AS readings, min(value), avg(value), max(value)
FROM changed h JOIN counted c ON c.environmentName = h.environmentName AND c.metric = h.metric
                             AND c.hour_start = h.hour_start AND c.day <= h.day
GROUP BY ALL
"""
