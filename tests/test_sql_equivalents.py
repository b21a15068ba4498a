"""Queries against the same results stated in SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

from datetime import datetime, timezone

import duckdb
import pytest

from sensorlake.plans import batch, jobs

from .helpers import bag

TABLES = ("reading_feed", "request_feed", "reply_feed", "reading_archive", "state_snapshot")

CASES = [
    (batch.environment_snapshot, batch.ENVIRONMENT_SNAPSHOT_SQL),
    (batch.archive_range_scan, batch.ARCHIVE_RANGE_SCAN_SQL),
    (jobs.rebuild_state_from_archive, jobs.REBUILD_STATE_FROM_ARCHIVE_SQL),
    (jobs.merge_state_with_archive, jobs.MERGE_STATE_WITH_ARCHIVE_SQL),
    (jobs.state_compaction_job, jobs.STATE_COMPACTION_SQL),
    (batch.state_window_rows, batch.STATE_WINDOW_ROWS_SQL),
    (jobs.retention_job, jobs.RETENTION_SQL),
    (batch.partition_progress, batch.PARTITION_PROGRESS_SQL),
    (batch.offset_gaps, batch.OFFSET_GAPS_SQL),
    (batch.decode_reading_keys, batch.DECODE_READING_KEYS_SQL),
    (batch.decode_request_keys, batch.DECODE_REQUEST_KEYS_SQL),
    (batch.decode_readings, batch.DECODE_READINGS_SQL),
    (batch.deduplicate_readings, batch.DEDUPLICATE_READINGS_SQL),
    (batch.series_inventory, batch.SERIES_INVENTORY_SQL),
    (batch.new_series, batch.NEW_SERIES_SQL),
    (batch.stale_series, batch.STALE_SERIES_SQL),
    (batch.late_arrivals_by_environment, batch.LATE_ARRIVALS_BY_ENVIRONMENT_SQL),
    (batch.busiest_environments, batch.BUSIEST_ENVIRONMENTS_SQL),
    (batch.request_reply_match, batch.REQUEST_REPLY_MATCH_SQL),
    (batch.reply_sla_daily, batch.REPLY_SLA_DAILY_SQL),
    (batch.unanswered_requests, batch.UNANSWERED_REQUESTS_SQL),
    (batch.duplicate_replies, batch.DUPLICATE_REPLIES_SQL),
    (batch.orphan_replies, batch.ORPHAN_REPLIES_SQL),
    (batch.clock_skew_devices, batch.CLOCK_SKEW_DEVICES_SQL),
    (batch.timestamp_unit_anomalies, batch.TIMESTAMP_UNIT_ANOMALIES_SQL),
    (batch.key_payload_mismatch, batch.KEY_PAYLOAD_MISMATCH_SQL),
    (batch.series_gaps, batch.SERIES_GAPS_SQL),
    (batch.series_send_interval, batch.SERIES_SEND_INTERVAL_SQL),
    (batch.oversized_reports, batch.OVERSIZED_REPORTS_SQL),
    (batch.report_freshness_lag, batch.REPORT_FRESHNESS_LAG_SQL),
    (batch.payload_extra_fields, batch.PAYLOAD_EXTRA_FIELDS_SQL),
    (batch.cross_environment_replies, batch.CROSS_ENVIRONMENT_REPLIES_SQL),
    (batch.flat_report_rows, batch.FLAT_REPORT_ROWS_SQL),
    (batch.daily_closing_state, batch.DAILY_CLOSING_STATE_SQL),
    (batch.name_variants, batch.NAME_VARIANTS_SQL),
    (batch.all_environment_reports, batch.ALL_ENVIRONMENT_REPORTS_SQL),
    (batch.report_chunks, batch.REPORT_CHUNKS_SQL),
    (batch.reports_for_requests, batch.REQUEST_REPORTS_SQL),
    (batch.as_of_reports, batch.AS_OF_REPORTS_SQL),
    (jobs.report_job, jobs.REPORT_JOB_SQL),
    (batch.status_history, batch.STATUS_HISTORY_SQL),
    (batch.state_archive_audit, batch.STATE_ARCHIVE_AUDIT_SQL),
    (jobs.archive_repair_job, jobs.ARCHIVE_REPAIR_SQL),
    (jobs.ingest_job, jobs.INGEST_SQL),
    (jobs.feed_resume_job, jobs.FEED_RESUME_SQL),
    (jobs.live_cleanup_job, jobs.LIVE_CLEANUP_SQL),
    (jobs.missed_replies_job, jobs.MISSED_REPLIES_SQL),
    (jobs.unify_environments_job, jobs.UNIFY_ENVIRONMENTS_SQL),
    (jobs.reply_replay_job, jobs.REPLY_REPLAY_SQL),
]

# Means and deviations depend on the order of summation in their last digits.
ROUNDED_CASES = [
    (batch.time_weighted_daily_means, batch.TIME_WEIGHTED_DAILY_MEANS_SQL),
    (batch.hourly_metric_rollup, batch.HOURLY_METRIC_ROLLUP_SQL),
    (batch.anomalous_readings, batch.ANOMALOUS_READINGS_SQL),
    (batch.sensor_peer_check, batch.SENSOR_PEER_CHECK_SQL),
]


def _utc_naive(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def run_sql(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return [tuple(_utc_naive(v) for v in row) for row in con.execute(sql).fetchall()]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_its_sql(spark, tables_dir, query, sql):
    assert bag(query(spark, tables_dir).collect()) == bag(run_sql(tables_dir, sql))


def _ordered(rows):
    return sorted((tuple(row) for row in rows), key=lambda row: (str([v for v in row if not isinstance(v, float)]), row[3]))


@pytest.mark.parametrize("query,sql", ROUNDED_CASES, ids=[c[0].__name__ for c in ROUNDED_CASES])
def test_query_matches_its_sql_but_for_rounding(spark, tables_dir, query, sql):
    found, stated = _ordered(query(spark, tables_dir).collect()), _ordered(run_sql(tables_dir, sql))
    assert found and len(found) == len(stated)
    for row, expected in zip(found, stated):
        assert row == tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in expected)
