"""Ingest, cleanup, resumed feeds, repairs and rollups on made-up readings: what stops, repeats and late arrivals change."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import pytest

from sensorlake.operators import decode, peers, replies, reports
from sensorlake.plans import jobs
from sensorlake.schemas import ENVELOPE
from sensorlake.sources import read_topic, stream_topic, tables
from sensorlake.sources.storage import remove_made
from sensorlake.streaming import cleanup, feed, report, resume, rollup
from sensorlake.streaming.replay import replay_daily

from .helpers import bag
from .test_sql_equivalents import run_sql
from .test_streaming import T0, _land, _reading, _request, _run_feed

DAY = 86400


def test_compaction_job_covers_all_closed_days(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    found = {r.event_date: (r.rows, r.files, r.loose_files) for r in jobs.archive_compaction_job(spark, tables_dir).collect()}
    stated = dict(run_sql(tables_dir, jobs.CLOSED_DAYS_SQL))
    assert {day: rows for day, (rows, _, _) in found.items()} == stated
    assert sum(files for _, files, _ in found.values()) < sum(loose for _, _, loose in found.values())


def test_only_folders_of_this_process_are_removed(spark, scratch):
    spark.range(1).write.parquet(f"{scratch}/theirs")
    assert remove_made(spark, [f"{scratch}/theirs"]) == [f"{scratch}/theirs"]
    assert spark.read.parquet(f"{scratch}/theirs").count() == 1


def test_covered_batches_of_the_state_go_and_reads_stay(spark, scratch):
    for i in range(4):
        _land(spark, f"{scratch}/landing", [_reading("e", f"d{i % 2}", "m", float(i), i, i)])
        _run_feed(spark, f"{scratch}/landing", scratch)
    root = f"{scratch}/state"
    feed.compact_state(spark, root)
    expected = bag([("e", "d0", "m", 2.0, 2), ("e", "d1", "m", 3.0, 3)])
    begun = feed.read_state(spark, root)
    assert feed.remove_covered_batches(spark, root) == []
    assert spark.read.parquet(root).select("batch_id").distinct().count() == 4
    feed.remove_covered_batches(spark, root, grace_seconds=0)
    assert [r.batch_id for r in spark.read.parquet(root).select("batch_id").distinct().collect()] == [3]
    assert bag(begun.collect()) == bag(feed.read_state(spark, root).collect()) == expected


def test_feed_compacts_its_own_table(spark, scratch, monkeypatch):
    monkeypatch.setattr(feed.remove_covered_batches, "__defaults__", (0,))
    for i in range(5):
        _land(spark, f"{scratch}/landing", [_reading("e", f"d{i}", "m", float(i), i, i)])
    feed.start_latest_feed(stream_topic(spark, f"{scratch}/landing", max_files_per_trigger=1), f"{scratch}/state", f"{scratch}/ck",
                           available_now=True, compact_every=2).awaitTermination()
    assert feed.read_state(spark, f"{scratch}/state").count() == 5
    assert {r.batch_id for r in spark.read.parquet(f"{scratch}/state").select("batch_id").distinct().collect()} == {3, 4}


def test_feed_resumes_from_a_snapshot_without_old_records(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, landing, [_reading("e", "a", "m", 1.0, 100, 0), _reading("e", "b", "m", 1.0, 100, 1)])
    _run_feed(spark, landing, f"{scratch}/old")
    _land(spark, landing, [_reading("e", "a", "m", 2.0, 50, 2), _reading("e", "b", "m", 2.0, 200, 3)])
    positions = resume.positions_at(read_topic(spark, landing), T0 + timedelta(seconds=2))
    assert positions == {0: 2}
    assert resume.positions_at(read_topic(spark, landing), T0 + timedelta(days=9)) == {0: 4}
    assert resume.kafka_offsets("t", positions) == '{"t": {"0": 2}}'
    snapshot = resume.write_snapshot(feed.read_state(spark, f"{scratch}/old/state"), positions, f"{scratch}/snapshots")

    def run():
        query = resume.start_from_snapshot(stream_topic(spark, landing), snapshot, f"{scratch}/state", f"{scratch}/ck", available_now=True)
        query.awaitTermination()
        return bag(feed.read_state(spark, f"{scratch}/state").collect())

    assert run() == bag([("e", "a", "m", 1.0, 100), ("e", "b", "m", 2.0, 200)])
    _land(spark, landing, [_reading("e", "c", "m", 3.0, 1, 4)])
    assert run() == bag([("e", "a", "m", 1.0, 100), ("e", "b", "m", 2.0, 200), ("e", "c", "m", 3.0, 1)])
    # The positions reach the files, so that row groups of older records are skipped.
    plan = read_topic(spark, landing).where(resume.from_positions(positions))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(offset,2)" in plan.replace(" ", "")


def test_lost_state_comes_back_from_the_checkpoint(spark, scratch):
    landing = f"{scratch}/landing"
    for i in range(3):
        _land(spark, landing, [_reading("e", f"d{i}", "m", float("nan"), i, 2 * i), _reading("e", "all", "m", float(i), i, 2 * i + 1)])
        _run_feed(spark, landing, scratch)
    whole = bag(feed.read_state(spark, f"{scratch}/state").collect())
    damaged = f"{scratch}/damaged"  # the table without its second batch and without the newest row of "all"
    spark.read.parquet(f"{scratch}/state").where("batch_id <> 1 AND NOT (batch_id = 2 AND deviceName = 'all')").write.partitionBy(
        "batch_id", "environmentName").parquet(damaged)
    lost = resume.restore_state(spark, damaged, f"{scratch}/ck")
    assert bag(lost.select("deviceName", "timestamp", "table_timestamp").collect()) == bag([("d1", 1, None), ("all", 2, 0)])
    assert bag(feed.read_state(spark, damaged).collect()) == whole
    assert resume.restore_state(spark, damaged, f"{scratch}/ck").collect() == []


def test_state_without_environment_folders_is_read_and_restored(spark, scratch):
    _land(spark, f"{scratch}/landing", [_reading(f"~kept-{i}", "d", "m", float(i), i, i) for i in range(20)])
    feed.start_latest_feed(stream_topic(spark, f"{scratch}/landing"), f"{scratch}/state", f"{scratch}/ck", available_now=True,
                           view="plain_state", by_environment=False).awaitTermination()
    assert _files(f"{scratch}/state") and not list(Path(f"{scratch}/state").rglob("environmentName=*"))
    assert spark.table("global_temp.plain_state").count() == 20
    whole = bag(feed.read_state(spark, f"{scratch}/state").collect())
    damaged = f"{scratch}/damaged"
    spark.read.parquet(f"{scratch}/state").where("deviceName = 'd' AND timestamp <> 7").write.partitionBy("batch_id").parquet(damaged)
    assert [r.timestamp for r in resume.restore_state(spark, damaged, f"{scratch}/ck", by_environment=False).collect()] == [7]
    assert bag(feed.read_state(spark, damaged).collect()) == whole


def test_resumed_feed_makes_no_folder_for_each_environment(spark, scratch, monkeypatch, data_root):
    monkeypatch.setattr(jobs, "fresh_dir", lambda spark, label: f"{scratch}/{label}")
    assert jobs.feed_resume_job(spark, f"{data_root}/sf0.001").count() > 0
    assert _files(scratch) and not list(Path(scratch).rglob("environmentName=*"))


def test_rollup_publishes_changed_hours_only(spark, scratch):
    def run(*rows):
        _land(spark, f"{scratch}/landing", list(rows))
        for within in (None, "30 days"):
            rollup.start_rollup(stream_topic(spark, f"{scratch}/landing"), f"{scratch}/{within}", f"{scratch}/ck-{within}",
                                copies_within=within, available_now=True).awaitTermination()
        found = [{(r.hour_start, r.revision, r.readings, r.mean_value) for r in rollup.read_revisions(spark, f"{scratch}/{w}").collect()}
                 for w in (None, "30 days")]
        assert found[0] == found[1]
        return found[0]

    first = {(0, 1, 1, 0.0), (3600, 1, 1, 4.0)}
    assert run(_reading("e", "a", "m", 0.0, 5, 0), _reading("e", "a", "m", 4.0, 3600, 1), _reading("e", "a", "m", float("nan"), 9, 2)) == first
    assert run(_reading("e", "a", "m", -0.0, 5, 3)) == first  # a copy
    assert run(_reading("e", "b", "m", 2.0, 6, 4)) == first | {(0, 2, 2, 1.0)}  # a late one
    assert {(r.hour_start, r.readings) for r in rollup.read_hours(spark, f"{scratch}/None").collect()} == {(0, 2), (3600, 1)}


def test_rollup_job_matches_its_sql(spark, data_root):
    tables = f"{data_root}/sf0.001"
    found = {tuple(r)[:6]: tuple(r)[6:] for r in jobs.live_rollup_job(spark, tables).collect()}
    stated = {row[:6]: row[6:] for row in run_sql(tables, jobs.LIVE_ROLLUP_SQL)}
    assert found.keys() == stated.keys()
    assert all(found[k] == pytest.approx(stated[k]) for k in found)


def test_missed_requests_are_answered_once(spark, scratch):
    requests = decode.decode_requests(spark.createDataFrame(
        [_request("hall", "c1", 5, T0), _request("hall", "c1", 6, T0), _request("hall", "c2", 7, T0), _request("", "c3", 8, T0),
         _request("empty", "c4", 9, T0)], ENVELOPE))
    sent = spark.createDataFrame([(None, b'{"cid": "c2"}', "sensor-reports", 0, 0, T0, 0)], ENVELOPE)
    readings = decode.valid_readings(spark.createDataFrame([_reading("hall", "d", "m", 1.0, 5, 0)], ENVELOPE))

    def answer():
        return sorted(r.cid for r in report.answer_missed(requests, decode.decode_replies(sent), readings, f"{scratch}/sent").collect())

    assert answer() == ["c1", "c4"]
    assert answer() == []
    written = {r.cid: (r.request_offset, len(r["items"])) for r in report.read_replies(spark, f"{scratch}/sent").collect()}
    assert written == {"c1": (5, 1), "c4": (9, 0)}


def test_service_watch_marks_slow_batches(spark, scratch):
    _land(spark, f"{scratch}/landing", [_reading("hall", "d", "m", 1.0, 5, 0)])
    _run_feed(spark, f"{scratch}/landing", scratch)
    now = spark.sql("SELECT current_timestamp()").first()[0].astimezone()
    assert report.read_watch(spark, f"{scratch}/watch").collect() == []
    for requests in ([_request("hall", "c1", 0, now)], [_request("hall", "c2", 1, T0), _request("hall", "c3", 2, now)], [_request("", "c4", 3, T0)]):
        _land(spark, f"{scratch}/requests", requests)
        report.start_report_service(stream_topic(spark, f"{scratch}/requests"), f"{scratch}/state", f"{scratch}/replies",
                                    f"{scratch}/ck-r", available_now=True, watch_root=f"{scratch}/watch").awaitTermination()
    rows = report.read_watch(spark, f"{scratch}/watch").orderBy("batch_id").collect()
    assert [(r.batch_id, r.replies, r.slow) for r in rows] == [(0, 1, False), (1, 2, True)]
    assert all(0 <= r.state_age_seconds < 600 for r in rows)


def test_peers_need_two_others_with_a_finite_value(spark):
    rows = [("e", d, "m", v, 5) for d, v in (("a", 1.0), ("b", 2.0), ("c", 10.0), ("", 99.0), ("nan", float("nan")), (None, 7.0))]
    rows += [("e", "a", "m", 1.0, 5), ("e", "a", "m", 3.0, 5 * 10**12), ("e", "a", "other", 1.0, 5), ("e", "b", "other", 1.0, 5)]
    found = peers.peer_comparison(spark.createDataFrame(rows, "environmentName string, deviceName string, metric string, value double, timestamp long"))
    assert {tuple(r)[1:] for r in found.collect()} == {("a", "m", 1, 1.0, 6.0), ("b", "m", 1, 2.0, 5.5), ("c", "m", 1, 10.0, 1.5)}


def test_replayed_reply_without_items_still_has_a_row(spark):
    key, value = b'{"environmentName": "hall"}', b'{"cid": "c", "items": []}'
    old = decode.decode_replies(spark.createDataFrame([(key, value, "sensor-reports", 3, 4, T0, 0)], ENVELOPE))
    later = decode.valid_readings(spark.createDataFrame([_reading("hall", "d", "m", 1.0, 5, 60)], ENVELOPE))
    found = replies.reply_differences(replies.replay_replies(old, later), old).collect()
    assert [tuple(r) for r in found] == [(3, 4, "c", 0, 0, 0, 0, 0)]


def test_bucketed_state_is_not_shuffled_for_reports(spark, scratch):
    _land(spark, f"{scratch}/landing", [_reading(f"hall {i % 3}", f"d{i}", "m", float(i), i, i) for i in range(9)])
    state = _run_feed(spark, f"{scratch}/landing", scratch)
    table = tables.bucketed_state(state, "made_up_state", f"{scratch}/bucketed", buckets=4)
    requests = decode.decode_requests(spark.createDataFrame([_request(f"hall {i % 4}", f"c{i}", i, T0) for i in range(8)], ENVELOPE))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        answered = reports.assemble_reports(requests, table)
        plan = answered._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1  # the requests
        assert bag(answered.collect()) == bag(reports.assemble_reports(requests, state).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP TABLE made_up_state")


def test_daily_upsert_writes_no_folder_for_each_environment(spark, scratch):
    day = date(2026, 5, 1)
    arrivals = spark.range(50).selectExpr("concat('e', id) AS environmentName", "'d' AS deviceName", "'m' AS metric",
                                          "CAST(id AS DOUBLE) AS value", "id AS timestamp").coalesce(1)
    assert jobs.upsert_day(spark, scratch, arrivals, day)
    assert not jobs.upsert_day(spark, scratch, arrivals, day)
    assert len(list(Path(scratch).rglob("*.parquet"))) <= 8
    assert jobs.daily_state(spark, scratch).count() == 50


def _files(root, pattern="*.parquet"):
    return [p for p in Path(root).rglob(pattern) if p.is_file()]


def test_cleanup_makes_no_folder_for_each_environment(spark, scratch, monkeypatch, data_root):
    monkeypatch.setattr(jobs, "fresh_dir", lambda spark, label: f"{scratch}/{label}")
    assert jobs.live_cleanup_job(spark, f"{data_root}/sf0.001").count() > 0
    assert _files(scratch) and not list(Path(scratch).rglob("environmentName=*"))


def test_unified_tables_have_no_folder_for_each_environment(spark, scratch, monkeypatch, data_root):
    monkeypatch.setattr(jobs, "fresh_dir", lambda spark, label: f"{scratch}/{label}")
    assert jobs.unify_environments_job(spark, f"{data_root}/sf0.001").count() > 0
    assert _files(scratch) and not list(Path(scratch).rglob("environmentName=*"))


def test_replayed_days_are_dealt_out_before_decoding(spark, scratch):
    _land(spark, f"{scratch}/topic", [_reading("e", "d", "m", 1.0, 1_700_000_000, 0)])
    plans = []

    def start(stream):
        plans.append(stream._jdf.queryExecution().logical().toString())
        return feed.start_archive(stream, f"{scratch}/archive", f"{scratch}/ck", available_now=True)

    replay_daily(read_topic(spark, f"{scratch}/topic"), f"{scratch}/replay", start)
    assert plans and all("Repartition" in plan for plan in plans)
