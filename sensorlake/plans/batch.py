"""Batch queries over a tables folder.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame built
from the shared operators; nothing is collected.  Parameters that a deployment
would vary (environment, time range, cutoff, thresholds) are module constants
and keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_day_of_timestamp
from ..operators import archive, bus, decode, history, latest, peers, quality, repair, replies, reports, series
from ..schemas import READING_COLUMNS, SERIES
from ..sources import fresh_dir
from . import tables as T

# Environment and device-time range of the archive scan and snapshot examples.
SNAPSHOT_ENVIRONMENT = "hq plant floor"
RANGE_FROM = 1777075200  # 2026-04-25 00:00 UTC, inclusive
RANGE_TO = 1777248000  # 2026-04-27 00:00 UTC, exclusive
# End of the observed period, for silence checks.
STALE_AS_OF = 1779062400  # 2026-05-18 00:00 UTC
# Largest number of items one report message should carry.
MAX_REPORT_ITEMS = 50


# --- decoding and quarantine -------------------------------------------------

def decode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid reading record as a typed row, keyed by partition and offset."""
    return decode.decode_readings(T.reading_feed(spark, tables_dir), decode.SKIP)


def _quarantined(rejects: DataFrame, name: str) -> DataFrame:
    """``rejects`` written as a quarantine table and read back."""
    path = f"{fresh_dir(rejects.sparkSession, name)}/table"
    rejects.write.parquet(path)
    return rejects.sparkSession.read.schema(rejects.schema).parquet(path)


def reading_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings-topic records that are not valid readings, with the reason and raw payload."""
    return _quarantined(decode.reading_rejects(T.reading_feed(spark, tables_dir)), "rejected-readings")


def request_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request records that cannot be answered, with the reason and raw payload."""
    return _quarantined(decode.request_rejects(T.request_feed(spark, tables_dir)), "rejected-requests")


def decode_reading_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Environment and device from every readings-topic key."""
    return decode.decode_reading_keys(T.reading_feed(spark, tables_dir))


def decode_request_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Environment from every request-topic key."""
    return decode.decode_request_keys(T.request_feed(spark, tables_dir))


def deduplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct valid reading with its number of copies and first arrival."""
    return quality.deduplicate_readings(T.readings(spark, tables_dir))


# --- latest values, snapshots and state tables -------------------------------

def environment_snapshot(spark: SparkSession, tables_dir: str, environment: str = SNAPSHOT_ENVIRONMENT) -> DataFrame:
    """Latest archived reading of every device and metric in one environment."""
    return latest.environment_snapshot(T.archive(spark, tables_dir), environment).select(*READING_COLUMNS)


def archive_range_scan(
    spark: SparkSession, tables_dir: str,
    environment: str = SNAPSHOT_ENVIRONMENT, start: int = RANGE_FROM, end: int = RANGE_TO,
) -> DataFrame:
    """One environment's archived rows with ``start <= timestamp < end``, unchanged."""
    return archive.archive_range(T.archive(spark, tables_dir), environment, start, end)


def state_window_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The appended state table resolved to one row per window and series."""
    return latest.resolve_window_rows(T.state_snapshot(spark, tables_dir))


def daily_last_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last value per UTC day (device time) and series."""
    return latest.daily_last_values(T.readings(spark, tables_dir))


def windowed_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last value per 5-minute window and series over all valid readings (late rows included)."""
    return latest.latest_per_window(T.readings(spark, tables_dir), latest.WINDOW_SECONDS)


def daily_closing_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest reading of every series as known at the end of each UTC day of arrival."""
    rows = T.readings(spark, tables_dir).withColumn("day", utc_day_of_timestamp(F.col("recordTime")))
    return latest.closing_state_by_day(rows, "day")


# --- reports -----------------------------------------------------------------

def all_environment_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report per environment with the latest reading of each reportable series."""
    return reports.all_environment_reports(T.readings(spark, tables_dir))


def report_chunks(spark: SparkSession, tables_dir: str, max_items: int = MAX_REPORT_ITEMS) -> DataFrame:
    """Each environment's report in numbered chunks of at most ``max_items`` items."""
    return reports.report_chunks(T.readings(spark, tables_dir), max_items)


def oversized_reports(spark: SparkSession, tables_dir: str, max_items: int = MAX_REPORT_ITEMS) -> DataFrame:
    """Environments whose report would exceed ``max_items`` items."""
    return reports.oversized_reports(T.readings(spark, tables_dir), max_items)


def flat_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests joined flat to the latest rows of their environment, sentinel rows for no match."""
    state = latest.latest_per_series(T.readings(spark, tables_dir))
    return reports.flat_report_rows(T.requests(spark, tables_dir), state)


def reports_for_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the report service: every valid request answered from all readings."""
    requests = T.requests(spark, tables_dir)
    state = latest.latest_per_series(reports.of_environments(T.readings(spark, tables_dir), requests))
    answered = reports.assemble_reports(requests, state)
    return answered.select(
        F.col("partition").alias("request_partition"),
        F.col("offset").alias("request_offset"),
        "cid", "environmentName", "items",
    )


def as_of_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request answered only with readings that had arrived by its time."""
    return reports.as_of_reports(T.requests(spark, tables_dir), T.readings(spark, tables_dir))


# --- series analysis ---------------------------------------------------------

def series_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and device-time range of every series in the feed."""
    return series.series_inventory(T.readings(spark, tables_dir))


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences over six hours between consecutive readings of a series."""
    return series.series_gaps(T.readings(spark, tables_dir))


def series_send_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median gap between consecutive distinct timestamps of each series."""
    return series.series_send_interval(T.readings(spark, tables_dir))


def stale_series(spark: SparkSession, tables_dir: str, as_of: int = STALE_AS_OF) -> DataFrame:
    """Series (feed and archive) silent for more than a day at ``as_of``."""
    feed = T.readings(spark, tables_dir).select(*SERIES, "timestamp")
    hist = T.archive(spark, tables_dir).select(*SERIES, "timestamp")
    return series.stale_series(feed.unionByName(hist), as_of)


def new_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series reporting in the feed that never appear in the archive."""
    return series.new_series(T.readings(spark, tables_dir), T.archive(spark, tables_dir))


def status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of unchanged value of every series, over archive and feed: what held at any time."""
    feed = T.readings(spark, tables_dir).select(*READING_COLUMNS)
    return history.status_history(feed.unionByName(T.archive(spark, tables_dir)))


def time_weighted_daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean, least and greatest value of each archived series, weighted by how long each value held."""
    return history.time_weighted_daily_means(T.archive(spark, tables_dir))


def hourly_metric_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly chart data: least, mean and greatest value of every metric in each environment."""
    return history.hourly_metric_rollup(T.readings(spark, tables_dir))


def sensor_peer_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived sensor beside the median of the others that measure the same metric in its environment."""
    return peers.peer_comparison(T.archive(spark, tables_dir))


def anomalous_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than three standard deviations from what their series showed in the archive."""
    return history.anomalous_readings(T.readings(spark, tables_dir), T.archive(spark, tables_dir))


# --- data quality ------------------------------------------------------------

def state_archive_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series whose latest rows differ between the state table and the archive, or that one of them lacks."""
    return repair.compare_latest(T.state_snapshot(spark, tables_dir), T.archive(spark, tables_dir))


def timestamp_unit_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices sending millisecond timestamps."""
    return quality.timestamp_unit_anomalies(T.readings(spark, tables_dir))


def clock_skew_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose clocks run more than ten minutes ahead of the bus."""
    return quality.clock_skew_devices(T.readings(spark, tables_dir))


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Environment names differing only in case or surrounding white space."""
    return quality.name_variants(T.readings(spark, tables_dir))


def payload_extra_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level payload fields outside the reading schema."""
    return quality.payload_extra_fields(T.reading_feed(spark, tables_dir))


def key_payload_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reading records whose key would shard them wrongly."""
    return quality.key_payload_mismatch(decode.classify_readings(T.reading_feed(spark, tables_dir)))


def late_arrivals_by_environment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of readings reaching the bus over five minutes late, per environment."""
    return quality.late_arrivals_by_environment(T.readings(spark, tables_dir))


def feed_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate arrival-lag quantiles per environment."""
    return quality.feed_lag_quantiles(T.readings(spark, tables_dir))


def busiest_environments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 environments by valid reading records."""
    return quality.busiest_environments(T.readings(spark, tables_dir))


def approx_series_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of series per environment."""
    return quality.approx_series_count(T.readings(spark, tables_dir))


# --- the bus -------------------------------------------------------------------

def partition_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, offsets and the resume position."""
    return bus.partition_progress(T.all_topics(spark, tables_dir))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset ranges per topic partition."""
    return bus.offset_gaps(T.all_topics(spark, tables_dir))


# --- requests and replies ----------------------------------------------------

def request_reply_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests matched to replies by cid, with latency."""
    return replies.request_reply_match(T.requests(spark, tables_dir), T.replies(spark, tables_dir))


def reply_sla_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of requests answered within one minute."""
    return replies.reply_sla_daily(T.requests(spark, tables_dir), T.replies(spark, tables_dir))


def reply_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily reply-latency quantiles."""
    return replies.reply_latency_quantiles(T.requests(spark, tables_dir), T.replies(spark, tables_dir))


def unanswered_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested cids that never got a reply."""
    return replies.unanswered_requests(T.requests(spark, tables_dir), T.replies(spark, tables_dir))


def duplicate_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cids answered more than once."""
    return replies.duplicate_replies(T.replies(spark, tables_dir))


def orphan_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies whose cid matches no request."""
    return replies.orphan_replies(T.requests(spark, tables_dir), T.replies(spark, tables_dir))


def cross_environment_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies carrying items of another environment than their key's."""
    return replies.cross_environment_replies(T.replies(spark, tables_dir))


def reply_freshness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each replied item against the newest reading that had arrived when the reply was sent."""
    items = decode.reported_readings(T.replies(spark, tables_dir))
    return replies.reply_freshness_audit(items, T.readings(spark, tables_dir))


def report_freshness_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reply, seconds since the newest reading of its environment that had reached the bus."""
    return replies.report_freshness_lag(T.replies(spark, tables_dir), T.readings(spark, tables_dir))


# --- the same results stated in SQL --------------------------------------------
# DuckDB dialect, over the tables registered as views under their own names.  The
# latest row of a series is the first by ``timestamp DESC, value DESC NULLS LAST``
# (NaN sorts above every number, as in Spark); a null device is its own group.

# Latest archived row of every (device, metric) in "hq plant floor".
ENVIRONMENT_SNAPSHOT_SQL = """
SELECT environmentName, deviceName, metric, value, "timestamp"
FROM reading_archive
WHERE environmentName = 'hq plant floor'
QUALIFY row_number() OVER (PARTITION BY deviceName, metric
                           ORDER BY "timestamp" DESC, value DESC NULLS LAST) = 1
"""

# Archived rows of "hq plant floor" from 2026-04-25 (inclusive) to 2026-04-27 (exclusive).
ARCHIVE_RANGE_SCAN_SQL = """
SELECT environmentName, deviceName, metric, value, "timestamp"
FROM reading_archive
WHERE environmentName = 'hq plant floor' AND "timestamp" >= 1777075200 AND "timestamp" < 1777248000
"""

# The state table resolved to one row per window start and series.
STATE_WINDOW_ROWS_SQL = """
SELECT "window"."start" AS window_start,
       max("window"."end") OVER (PARTITION BY "window"."start", environmentName, deviceName, metric) AS window_end,
       environmentName, deviceName, metric, value, "timestamp"
FROM state_snapshot
QUALIFY row_number() OVER (PARTITION BY "window"."start", environmentName, deviceName, metric
                           ORDER BY "timestamp" DESC, value DESC NULLS LAST) = 1
"""

_ALL_TOPICS = """
(SELECT topic, "partition", "offset", "timestamp" FROM reading_feed
 UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM request_feed
 UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM reply_feed)
"""

# Records, offset range, resume position and newest time per topic partition.
PARTITION_PROGRESS_SQL = f"""
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") + 1 AS next_offset, max("timestamp") AS max_time
FROM {_ALL_TOPICS}
GROUP BY topic, "partition"
"""

# Missing offset ranges between consecutive distinct offsets of each topic partition.
OFFSET_GAPS_SQL = f"""
SELECT topic, "partition", prev + 1 AS gap_from, "offset" - 1 AS gap_to, "offset" - prev - 1 AS missing
FROM (SELECT topic, "partition", "offset",
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM {_ALL_TOPICS}))
WHERE "offset" - prev > 1
"""

# --- the same decoding rules stated in SQL -------------------------------------
#
# A payload or key is usable when it is non-empty UTF-8 holding one JSON object;
# a field counts only with the right JSON type (a JSON null counts as absent).
# DuckDB's JSON reader also takes a trailing comma inside an object, which the
# decoders reject; the tables carry no such record.

def _utf8_text(column: str) -> str:
    return f"CASE WHEN {column} IS NOT NULL AND octet_length({column}) > 0 THEN TRY(decode({column})) END"


def _json_object(text: str) -> str:
    return f"CASE WHEN TRY(json_type({text})) = 'OBJECT' THEN {text} END"


def _string_field(obj: str, name: str) -> str:
    return f"CASE WHEN json_type({obj}, '$.{name}') = 'VARCHAR' THEN {obj} ->> '$.{name}' END"


# Environment and device from every readings-topic key.
DECODE_READING_KEYS_SQL = f"""
SELECT "partition", "offset",
       {_string_field("k", "environmentName")} AS environmentName,
       {_string_field("k", "deviceName")} AS deviceName
FROM (SELECT "partition", "offset", {_json_object("t")} AS k
      FROM (SELECT "partition", "offset", {_utf8_text("key")} AS t FROM reading_feed))
"""

# Environment from every request-topic key.
DECODE_REQUEST_KEYS_SQL = f"""
SELECT "partition", "offset", {_string_field("k", "environmentName")} AS environmentName
FROM (SELECT "partition", "offset", {_json_object("t")} AS k
      FROM (SELECT "partition", "offset", {_utf8_text("key")} AS t FROM request_feed))
"""

# Valid readings: three string names, a numeric value, an integer timestamp that fits in 64 bits;
# the raw bus key rides along for the key checks.
VALID_READINGS_CTE = f"""
readings AS (
  SELECT "partition", "offset", busTime, rawKey,
         j ->> '$.environmentName' AS environmentName, j ->> '$.deviceName' AS deviceName,
         j ->> '$.metric' AS metric, CAST(j ->> '$.value' AS DOUBLE) AS value,
         CAST(j ->> '$.timestamp' AS BIGINT) AS "timestamp"
  FROM (SELECT "partition", "offset", busTime, rawKey, {_json_object("t")} AS j
        FROM (SELECT "partition", "offset", "timestamp" AS busTime, key AS rawKey, {_utf8_text("value")} AS t
              FROM reading_feed))
  WHERE json_type(j, '$.environmentName') = 'VARCHAR' AND json_type(j, '$.deviceName') = 'VARCHAR'
    AND json_type(j, '$.metric') = 'VARCHAR' AND json_type(j, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND (json_type(j, '$.timestamp') = 'BIGINT'
         OR (json_type(j, '$.timestamp') = 'UBIGINT' AND TRY_CAST(j ->> '$.timestamp' AS BIGINT) IS NOT NULL)))
"""

# Every valid reading record as a typed row.
DECODE_READINGS_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT "partition", "offset", environmentName, deviceName, metric, value, "timestamp" FROM readings
"""

# One row per distinct valid reading with its copies and first bus time.
DEDUPLICATE_READINGS_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT environmentName, deviceName, metric, value, "timestamp", count(*) AS copies, min(busTime) AS first_offset_time
FROM readings GROUP BY environmentName, deviceName, metric, value, "timestamp"
"""

# Records and device-time range of every series.
SERIES_INVENTORY_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT environmentName, deviceName, metric, count(*) AS records,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM readings GROUP BY environmentName, deviceName, metric
"""

# Series of the feed that the archive never saw.
NEW_SERIES_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT environmentName, deviceName, metric, min("timestamp") AS first_timestamp, min(busTime) AS first_seen
FROM readings r
WHERE NOT EXISTS (SELECT 1 FROM reading_archive a
                  WHERE a.environmentName = r.environmentName AND a.deviceName = r.deviceName AND a.metric = r.metric)
GROUP BY environmentName, deviceName, metric
"""

# Series of feed and archive whose newest reading is over a day older than the end of the period.
STALE_SERIES_SQL = f"""
WITH {VALID_READINGS_CTE},
everything AS (SELECT environmentName, deviceName, metric, "timestamp" FROM readings
               UNION ALL SELECT environmentName, deviceName, metric, "timestamp" FROM reading_archive)
SELECT environmentName, deviceName, metric, max("timestamp") AS last_timestamp,
       {STALE_AS_OF} - max("timestamp") AS silent_seconds
FROM everything GROUP BY environmentName, deviceName, metric
HAVING max("timestamp") < {STALE_AS_OF} - 86400
"""

# Per environment, the share of second-resolution readings that reached the bus over five minutes late.
LATE_ARRIVALS_BY_ENVIRONMENT_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT environmentName, count(*) AS records,
       count(*) FILTER (WHERE epoch(busTime) - "timestamp" > 300) AS late,
       count(*) FILTER (WHERE epoch(busTime) - "timestamp" > 300) / count(*) AS late_share
FROM readings WHERE "timestamp" <= 100000000000 GROUP BY environmentName
"""

# The ten environments with the most valid reading records.
BUSIEST_ENVIRONMENTS_SQL = f"""
WITH {VALID_READINGS_CTE},
per_env AS (SELECT environmentName, count(*) AS records FROM readings GROUP BY environmentName),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY records DESC, environmentName) AS INTEGER) AS rank,
                  environmentName, records, records / sum(records) OVER () AS share
           FROM per_env)
SELECT rank, environmentName, records, share FROM ranked WHERE rank <= 10
"""

# Valid requests (string environmentName and cid) and replies (string cid), then
# requests grouped by cid (non-empty environment, first record wins) and replies by cid.
REQUESTS_AND_REPLIES_CTE = f"""
rq AS (SELECT "partition", "offset", requestedAt, j ->> '$.cid' AS cid, j ->> '$.environmentName' AS environmentName
       FROM (SELECT "partition", "offset", "timestamp" AS requestedAt,
                    {_json_object(_utf8_text("value"))} AS j FROM request_feed)
       WHERE json_type(j, '$.cid') = 'VARCHAR' AND json_type(j, '$.environmentName') = 'VARCHAR'),
rp AS (SELECT "partition", "offset", repliedAt, j ->> '$.cid' AS cid
       FROM (SELECT "partition", "offset", "timestamp" AS repliedAt,
                    {_json_object(_utf8_text("value"))} AS j FROM reply_feed)
       WHERE json_type(j, '$.cid') = 'VARCHAR'),
requests AS (SELECT cid, arg_min(environmentName, (requestedAt, "partition", "offset")) AS environmentName,
                    min(requestedAt) AS firstRequestedAt, count(*) AS requests
             FROM rq WHERE environmentName <> '' GROUP BY cid),
replied AS (SELECT cid, count(*) AS replies, min(repliedAt) AS firstRepliedAt FROM rp GROUP BY cid)
"""

# Requested cids with their replies and first-reply latency in whole milliseconds.
REQUEST_REPLY_MATCH_SQL = f"""
WITH {REQUESTS_AND_REPLIES_CTE}
SELECT q.cid, q.environmentName, q.firstRequestedAt, q.requests, coalesce(r.replies, 0) AS replies,
       r.firstRepliedAt,
       CAST(floor((epoch_us(r.firstRepliedAt) - epoch_us(q.firstRequestedAt)) / 1000) AS BIGINT) AS latency_ms
FROM requests q LEFT JOIN replied r ON q.cid = r.cid
"""

# Per UTC day of the first request: requests, answered, and answered within 60 seconds.
REPLY_SLA_DAILY_SQL = f"""
WITH {REQUESTS_AND_REPLIES_CTE},
timed AS (SELECT q.firstRequestedAt, r.cid AS answered_cid,
                 epoch_us(r.firstRepliedAt) - epoch_us(q.firstRequestedAt) <= 60000000 AS within
          FROM requests q LEFT JOIN replied r ON q.cid = r.cid)
SELECT CAST(firstRequestedAt AS DATE) AS day, count(*) AS requests, count(answered_cid) AS answered,
       count(*) FILTER (WHERE within) AS within_60s, count(*) FILTER (WHERE within) / count(*) AS share_within
FROM timed GROUP BY CAST(firstRequestedAt AS DATE)
"""

# Requested cids without any reply.
UNANSWERED_REQUESTS_SQL = f"""
WITH {REQUESTS_AND_REPLIES_CTE}
SELECT cid, environmentName, firstRequestedAt FROM requests q
WHERE NOT EXISTS (SELECT 1 FROM rp WHERE rp.cid = q.cid)
"""

# Cids answered at least twice.
DUPLICATE_REPLIES_SQL = f"""
WITH {REQUESTS_AND_REPLIES_CTE}
SELECT cid, count(*) AS replies, min(repliedAt) AS firstRepliedAt, max(repliedAt) AS lastRepliedAt
FROM rp GROUP BY cid HAVING count(*) >= 2
"""

# Replies whose cid no valid request carries.
ORPHAN_REPLIES_SQL = f"""
WITH {REQUESTS_AND_REPLIES_CTE}
SELECT "partition", "offset", cid, repliedAt FROM rp
WHERE NOT EXISTS (SELECT 1 FROM rq WHERE rq.cid = rp.cid)
"""


# --- reading-level checks stated in SQL ---------------------------------------

# Devices whose second-resolution readings carry a device time over ten minutes past the bus time.
CLOCK_SKEW_DEVICES_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT environmentName, deviceName, count(*) AS records, max(lead) AS max_lead_seconds
FROM (SELECT environmentName, deviceName,
             "timestamp" - CAST(floor(epoch_us(busTime) / 1000000) AS BIGINT) AS lead
      FROM readings WHERE "timestamp" <= 100000000000)
WHERE lead > 600
GROUP BY environmentName, deviceName
"""

# Devices sending timestamps too large to be epoch seconds.
TIMESTAMP_UNIT_ANOMALIES_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT environmentName, deviceName, count(*) AS records,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM readings WHERE "timestamp" > 100000000000
GROUP BY environmentName, deviceName
"""

# Valid reading records whose bus key is missing, unreadable or names another device.
KEY_PAYLOAD_MISMATCH_SQL = f"""
WITH {VALID_READINGS_CTE},
keyed AS (SELECT *, {_json_object("kt")} AS k
          FROM (SELECT *, {_utf8_text("rawKey")} AS kt FROM readings))
SELECT "partition", "offset",
       CASE WHEN rawKey IS NULL OR octet_length(rawKey) = 0 THEN 'no_key'
            WHEN k IS NULL OR coalesce(json_type(k, '$.environmentName'), '') <> 'VARCHAR'
                 OR coalesce(json_type(k, '$.deviceName'), '') <> 'VARCHAR' THEN 'bad_key'
            WHEN k ->> '$.environmentName' <> environmentName OR k ->> '$.deviceName' <> deviceName
                 THEN 'mismatch' END AS reason
FROM keyed WHERE reason IS NOT NULL
"""

_SERIES_STEPS_CTE = f"""
{VALID_READINGS_CTE},
steps AS (SELECT environmentName, deviceName, metric, "timestamp",
                 lag("timestamp") OVER (PARTITION BY environmentName, deviceName, metric ORDER BY "timestamp") AS prev
          FROM (SELECT DISTINCT environmentName, deviceName, metric, "timestamp" FROM readings))
"""

# Silences of over six hours between neighbouring distinct timestamps of a series.
SERIES_GAPS_SQL = f"""
WITH {_SERIES_STEPS_CTE}
SELECT environmentName, deviceName, metric, prev AS gap_start, "timestamp" AS gap_end, "timestamp" - prev AS gap_seconds
FROM steps WHERE "timestamp" - prev > 21600
"""

# Median step between neighbouring distinct timestamps of each series.
SERIES_SEND_INTERVAL_SQL = f"""
WITH {_SERIES_STEPS_CTE}
SELECT environmentName, deviceName, metric, count(*) AS gaps, median("timestamp" - prev) AS median_gap_seconds
FROM steps WHERE prev IS NOT NULL
GROUP BY environmentName, deviceName, metric
"""

# Environments with more series than one report message holds.
OVERSIZED_REPORTS_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT environmentName, count(DISTINCT (deviceName, metric)) AS item_count
FROM readings WHERE environmentName <> '' AND deviceName <> ''
GROUP BY environmentName
HAVING count(DISTINCT (deviceName, metric)) > {MAX_REPORT_ITEMS}
"""

# Top-level fields outside the reading schema in any JSON-object payload, valid reading or not.
PAYLOAD_EXTRA_FIELDS_SQL = f"""
WITH objects AS (SELECT row_number() OVER () AS record, "timestamp" AS busTime,
                        {_json_object(_utf8_text("value"))} AS j
                 FROM reading_feed),
fields AS (SELECT DISTINCT record, busTime, unnest(json_keys(j)) AS field FROM objects WHERE j IS NOT NULL)
SELECT field, count(*) AS records, min(busTime) AS first_seen
FROM fields
WHERE field NOT IN ('environmentName', 'deviceName', 'metric', 'value', 'timestamp')
GROUP BY field
"""

# Replies with an environment in their key, a cid and an array of items of any kind.
KEYED_REPLIES_CTE = f"""
replies AS (
  SELECT "partition", "offset", repliedAt, j ->> '$.cid' AS cid, {_string_field("k", "environmentName")} AS key_environment,
         json_extract(j, '$.items[*]') AS items
  FROM (SELECT "partition", "offset", "timestamp" AS repliedAt, {_json_object(_utf8_text("value"))} AS j,
               {_json_object(_utf8_text("key"))} AS k
        FROM reply_feed)
  WHERE json_type(j, '$.cid') = 'VARCHAR' AND json_type(k, '$.environmentName') = 'VARCHAR'
    AND json_type(j, '$.items') = 'ARRAY')
"""

# Replies carrying items of an environment other than the one in their key.
CROSS_ENVIRONMENT_REPLIES_SQL = f"""
WITH {KEYED_REPLIES_CTE}
SELECT "partition", "offset", cid, key_environment, foreign_items
FROM (SELECT *, len(list_filter(items, lambda e: json_type(e, '$.environmentName') IS DISTINCT FROM 'VARCHAR'
                                                 OR (e ->> '$.environmentName') <> key_environment)) AS foreign_items
      FROM replies WHERE len(list_filter(items, lambda e: json_type(e) <> 'OBJECT')) = 0)
WHERE foreign_items > 0
"""

# Per reply with a string environment in its key: the newest valid reading of that environment
# on the bus at or before the reply time, and the lag in exact seconds.
REPORT_FRESHNESS_LAG_SQL = f"""
WITH {VALID_READINGS_CTE},
rp AS (
  SELECT "partition", "offset", j ->> '$.cid' AS cid, {_string_field("k", "environmentName")} AS environmentName,
         repliedAt
  FROM (SELECT "partition", "offset", "timestamp" AS repliedAt, {_json_object(_utf8_text("value"))} AS j,
               {_json_object(_utf8_text("key"))} AS k
        FROM reply_feed)
  WHERE json_type(j, '$.cid') = 'VARCHAR' AND json_type(k, '$.environmentName') = 'VARCHAR'),
newest AS (
  SELECT rp.*, (SELECT max(r.busTime) FROM readings r
                WHERE r.environmentName = rp.environmentName AND r.busTime <= rp.repliedAt) AS newestReadingAt
  FROM rp)
SELECT "partition", "offset", cid, environmentName, repliedAt, newestReadingAt,
       (epoch_us(repliedAt) - epoch_us(newestReadingAt)) / 1e6 AS lag_seconds
FROM newest
"""

# Latest row of every series: greatest timestamp, then greatest value (NaN above every number, null lowest).
LATEST_ROWS_CTE = """
latest AS (SELECT environmentName, deviceName, metric, value, "timestamp" FROM readings
           QUALIFY row_number() OVER (PARTITION BY environmentName, deviceName, metric
                                      ORDER BY "timestamp" DESC, value DESC NULLS LAST) = 1)
"""

# Every valid request met by the latest row of each series of its environment; a sentinel row when none.
FLAT_REPORT_ROWS_SQL = f"""
WITH {VALID_READINGS_CTE}, {REQUESTS_AND_REPLIES_CTE}, {LATEST_ROWS_CTE}
SELECT q."partition" AS request_partition, q."offset" AS request_offset, q.cid, q.requestedAt, q.environmentName,
       coalesce(l.deviceName, '') AS deviceName, coalesce(l.metric, '') AS metric,
       CASE WHEN l.environmentName IS NULL THEN CAST(-9223372036854775808 AS BIGINT) ELSE l."timestamp" END
           AS "timestamp",
       CASE WHEN l.environmentName IS NULL THEN -1.7976931348623157e308 ELSE l.value END AS value
FROM rq q LEFT JOIN latest l ON l.environmentName = q.environmentName
"""

# For each UTC day of arrival, the latest row of every series among the readings that arrived by its end.
DAILY_CLOSING_STATE_SQL = f"""
WITH {VALID_READINGS_CTE},
days AS (SELECT CAST(unnest(generate_series(min(CAST(busTime AS DATE)), max(CAST(busTime AS DATE)),
                                            INTERVAL 1 DAY)) AS DATE) AS day
         FROM readings)
SELECT d.day, r.environmentName, r.deviceName, r.metric, r.value, r."timestamp"
FROM days d JOIN readings r ON CAST(r.busTime AS DATE) <= d.day
QUALIFY row_number() OVER (PARTITION BY d.day, r.environmentName, r.deviceName, r.metric
                           ORDER BY r."timestamp" DESC, r.value DESC NULLS LAST) = 1
"""


# Unicode white space as RE2 can state it: separators plus the ASCII controls and NEL.
WHITE_SPACE = r"[\p{Z}\t\n\x0B\f\r\x{85}]"

# Environment names equal once surrounding white space is removed and case is lowered.  DuckDB
# lower-cases U+0130 to one code point where Spark gives two; no table holds that letter.
NAME_VARIANTS_SQL = f"""
WITH {VALID_READINGS_CTE},
spellings AS (SELECT environmentName, count(*) AS n FROM readings GROUP BY environmentName)
SELECT lower(regexp_replace(environmentName, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')) AS normalized,
       list_sort(list(environmentName)) AS spellings, sum(n) AS records
FROM spellings
GROUP BY normalized
HAVING count(*) >= 2
"""


# --- reports stated in SQL ------------------------------------------------------

_ITEMS_TYPE = 'STRUCT(environmentName VARCHAR, deviceName VARCHAR, metric VARCHAR, value DOUBLE, "timestamp" BIGINT)[]'
NO_ITEMS = f"CAST([] AS {_ITEMS_TYPE})"


def _item(alias: str) -> str:
    return (f'struct_pack(environmentName := {alias}.environmentName, deviceName := {alias}.deviceName, '
            f'metric := {alias}.metric, value := {alias}.value, "timestamp" := {alias}."timestamp")')


# Per non-empty environment, the latest row of each series with a device name, in device then metric order.
REPORT_ITEMS_CTE = f"""
report_items AS (SELECT environmentName, list({_item("l")} ORDER BY l.deviceName, l.metric) AS items
                 FROM latest l WHERE environmentName <> '' AND deviceName <> ''
                 GROUP BY environmentName)
"""

# One report per non-empty environment of the valid readings.
ALL_ENVIRONMENT_REPORTS_SQL = f"""
WITH {VALID_READINGS_CTE}, {LATEST_ROWS_CTE}, {REPORT_ITEMS_CTE}
SELECT e.environmentName, CAST(len(coalesce(i.items, {NO_ITEMS})) AS INTEGER) AS item_count,
       coalesce(i.items, {NO_ITEMS}) AS items
FROM (SELECT DISTINCT environmentName FROM readings WHERE environmentName <> '') e
LEFT JOIN report_items i ON i.environmentName = e.environmentName
"""

# Each environment's report items numbered in order and cut into chunks of at most MAX_REPORT_ITEMS.
REPORT_CHUNKS_SQL = f"""
WITH {VALID_READINGS_CTE}, {LATEST_ROWS_CTE},
numbered AS (SELECT *,
                    CAST((row_number() OVER (PARTITION BY environmentName ORDER BY deviceName, metric) - 1)
                         // {MAX_REPORT_ITEMS} AS INTEGER) AS chunk,
                    count(*) OVER (PARTITION BY environmentName) AS n
             FROM latest WHERE environmentName <> '' AND deviceName <> ''),
chunked AS (SELECT environmentName, chunk,
                   CAST((max(n) + {MAX_REPORT_ITEMS - 1}) // {MAX_REPORT_ITEMS} AS INTEGER) AS chunks,
                   list({_item("numbered")} ORDER BY deviceName, metric) AS items
            FROM numbered GROUP BY environmentName, chunk)
SELECT environmentName, chunk, chunks, items FROM chunked
UNION ALL
SELECT DISTINCT environmentName, 0, 1, {NO_ITEMS} FROM readings
WHERE environmentName <> '' AND environmentName NOT IN (SELECT environmentName FROM chunked)
"""

# Every valid request with a non-empty environment answered from the latest of all valid readings.
REQUEST_REPORTS_SQL = f"""
WITH {VALID_READINGS_CTE}, {REQUESTS_AND_REPLIES_CTE}, {LATEST_ROWS_CTE}, {REPORT_ITEMS_CTE}
SELECT q."partition" AS request_partition, q."offset" AS request_offset, q.cid, q.environmentName,
       coalesce(i.items, {NO_ITEMS}) AS items
FROM rq q LEFT JOIN report_items i ON i.environmentName = q.environmentName
WHERE q.environmentName <> ''
"""

# Every such request answered only from the readings on the bus at or before its own bus time.
AS_OF_REPORTS_SQL = f"""
WITH {VALID_READINGS_CTE}, {REQUESTS_AND_REPLIES_CTE},
seen AS (SELECT q."partition" AS rp, q."offset" AS ro, r.*
         FROM rq q JOIN readings r ON r.environmentName = q.environmentName AND r.busTime <= q.requestedAt
         WHERE q.environmentName <> '' AND r.deviceName <> ''
         QUALIFY row_number() OVER (PARTITION BY q."partition", q."offset", r.deviceName, r.metric
                                    ORDER BY r."timestamp" DESC, r.value DESC NULLS LAST) = 1),
items AS (SELECT rp, ro, list({_item("seen")} ORDER BY deviceName, metric) AS items FROM seen GROUP BY rp, ro)
SELECT q."partition" AS request_partition, q."offset" AS request_offset, q.cid, q.environmentName, q.requestedAt,
       coalesce(i.items, {NO_ITEMS}) AS items
FROM rq q LEFT JOIN items i ON i.rp = q."partition" AND i.ro = q."offset"
WHERE q.environmentName <> ''
"""

# Seconds of a device timestamp that may count milliseconds or finer.
SECONDS_OF_TIMESTAMP_SQL = """CASE WHEN "timestamp" <= 100000000000 THEN "timestamp"
                   WHEN "timestamp" // 1000 <= 100000000000 THEN "timestamp" // 1000
                   WHEN "timestamp" // 1000000 <= 100000000000 THEN "timestamp" // 1000000
                   ELSE "timestamp" // 1000000000 END"""

# Runs of equal values in the order of a series' timestamps.
STATUS_HISTORY_SQL = f"""
WITH {VALID_READINGS_CTE},
greatest_by_time AS (
  SELECT environmentName, deviceName, metric, "timestamp" AS t, max(value) AS v
  FROM (SELECT environmentName, deviceName, metric, value, "timestamp" FROM readings
        UNION ALL SELECT environmentName, deviceName, metric, value, "timestamp" FROM reading_archive)
  GROUP BY ALL),
marked AS (
  SELECT *, CASE WHEN row_number() OVER s = 1 OR v IS DISTINCT FROM lag(v) OVER s THEN 1 ELSE 0 END AS starts
  FROM greatest_by_time WINDOW s AS (PARTITION BY environmentName, deviceName, metric ORDER BY t)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY environmentName, deviceName, metric ORDER BY t) AS n FROM marked),
periods AS (
  SELECT environmentName, deviceName, metric, n, min(t) AS valid_from, any_value(v) AS value, count(*) AS readings
  FROM numbered GROUP BY environmentName, deviceName, metric, n)
SELECT environmentName, deviceName, metric, valid_from,
       lead(valid_from) OVER (PARTITION BY environmentName, deviceName, metric ORDER BY n) AS valid_to, value, readings
FROM periods
"""

# Each archived value spread over the days in which it holds, for a day at most.
TIME_WEIGHTED_DAILY_MEANS_SQL = f"""
WITH values_by_second AS (
  SELECT environmentName, deviceName, metric, {SECONDS_OF_TIMESTAMP_SQL} AS t, max(value) AS v
  FROM reading_archive WHERE isfinite(value) GROUP BY ALL),
held AS (
  SELECT *, least(t + 86400, coalesce(lead(t) OVER (PARTITION BY environmentName, deviceName, metric ORDER BY t), t + 86400)) AS e
  FROM values_by_second),
days AS (SELECT *, unnest(range(t - t % 86400, e, 86400)) AS day_start FROM held),
parts AS (SELECT *, least(e, day_start + 86400) - greatest(t, day_start) AS s FROM days)
SELECT environmentName, deviceName, metric, day_start, CAST(sum(s) AS BIGINT) AS covered_seconds,
       min(v) AS min_value, sum(v * s) / sum(s) AS mean_value, max(v) AS max_value
FROM parts GROUP BY environmentName, deviceName, metric, day_start
"""

# Distinct finite readings by environment, metric and hour.
HOURLY_METRIC_ROLLUP_SQL = f"""
WITH {VALID_READINGS_CTE},
counted AS (SELECT DISTINCT environmentName, deviceName, metric, value, "timestamp" FROM readings WHERE isfinite(value))
SELECT environmentName, metric, ({SECONDS_OF_TIMESTAMP_SQL}) // 3600 * 3600 AS hour_start, count(DISTINCT deviceName) AS devices,
       count(*) AS readings, min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
FROM counted GROUP BY ALL
"""

# Readings more than three standard deviations from the mean of their series' archive.
ANOMALOUS_READINGS_SQL = f"""
WITH {VALID_READINGS_CTE},
baseline AS (
  SELECT environmentName, deviceName, metric, avg(value) AS m, stddev_samp(value) AS s
  FROM (SELECT DISTINCT * FROM reading_archive WHERE isfinite(value))
  GROUP BY environmentName, deviceName, metric HAVING min(value) < max(value))
SELECT environmentName, deviceName, metric, value, "timestamp", m, s, (value - m) / s AS z_score, min(busTime) AS first_seen
FROM readings JOIN baseline USING (environmentName, deviceName, metric)
WHERE isfinite(value) AND abs((value - m) / s) > 3
GROUP BY ALL
"""

# Latest rows of every series in both tables, side by side where they differ.
STATE_ARCHIVE_AUDIT_SQL = """
WITH s AS (SELECT environmentName, deviceName, metric, "timestamp" AS t, value AS v FROM state_snapshot
           QUALIFY row_number() OVER (PARTITION BY environmentName, deviceName, metric ORDER BY t DESC, v DESC NULLS LAST) = 1),
a AS (SELECT environmentName, deviceName, metric, "timestamp" AS t, value AS v FROM reading_archive
      QUALIFY row_number() OVER (PARTITION BY environmentName, deviceName, metric ORDER BY t DESC, v DESC NULLS LAST) = 1)
SELECT coalesce(s.environmentName, a.environmentName), coalesce(s.deviceName, a.deviceName), coalesce(s.metric, a.metric),
       CASE WHEN s.t IS NULL THEN 'state_missing' WHEN a.t IS NULL THEN 'archive_missing'
            WHEN s.t < a.t THEN 'state_behind' WHEN s.t > a.t THEN 'state_ahead' ELSE 'value_differs' END AS status,
       s.t AS state_timestamp, s.v AS state_value, a.t AS archive_timestamp, a.v AS archive_value
FROM s FULL JOIN a ON s.environmentName = a.environmentName AND s.metric = a.metric
                  AND s.deviceName IS NOT DISTINCT FROM a.deviceName
WHERE s.t IS DISTINCT FROM a.t OR s.v IS DISTINCT FROM a.v
"""

# Sensors against the median of the others with the same metric in their environment, day by day.
SENSOR_PEER_CHECK_SQL = f"""
WITH daily AS (
  SELECT environmentName, deviceName, metric, t // 86400 AS day, avg(value) AS mean
  FROM (SELECT DISTINCT *, {SECONDS_OF_TIMESTAMP_SQL} AS t FROM reading_archive WHERE isfinite(value) AND deviceName <> '')
  GROUP BY ALL),
compared AS (
  SELECT d.environmentName, d.deviceName, d.metric, d.day, d.mean, median(o.mean) AS peers
  FROM daily d JOIN daily o ON o.environmentName = d.environmentName AND o.metric = d.metric AND o.day = d.day
                           AND o.deviceName <> d.deviceName
  GROUP BY ALL HAVING count(*) >= 2)
SELECT environmentName, deviceName, metric, count(*) AS compared_days, avg(mean) AS mean_value, avg(peers) AS peer_value
FROM compared GROUP BY ALL
"""
