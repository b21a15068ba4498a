"""Streaming jobs run as real file streams: results equal the batch rules, across splits and restarts."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import decode, latest
from sensorlake.plans import batch
from sensorlake.schemas import ARCHIVE_ROW, ENVELOPE
from sensorlake.sources import read_partitioned, read_topic, stream_topic
from sensorlake.streaming import feed, report, rollup

from .helpers import bag

T0 = datetime(2026, 5, 1, tzinfo=timezone.utc)


def _land(spark, folder, rows):
    """Append envelope rows as one new file in ``folder`` (one file = one micro-batch)."""
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(folder)


def _reading(env, dev, metric, value, ts, offset):
    payload = json.dumps({"environmentName": env, "deviceName": dev, "metric": metric, "value": value, "timestamp": ts})
    return (None, payload.encode(), "sensor-readings", 0, offset, T0 + timedelta(seconds=offset), 0)


def _request(env, cid, offset, at):
    return (None, json.dumps({"environmentName": env, "cid": cid}).encode(), "sensor-report-requests", 0, offset, at, 0)


def _run_feed(spark, landing, root):
    q = feed.start_latest_feed(stream_topic(spark, landing, max_files_per_trigger=1), f"{root}/state",
                               f"{root}/ck", on_invalid="skip", available_now=True)
    q.awaitTermination()
    return feed.read_state(spark, f"{root}/state")


def test_feed_equals_batch_whatever_the_split(spark, tables_dir, scratch):
    envelopes = read_topic(spark, f"{tables_dir}/reading_feed.parquet")
    landing = f"{scratch}/landing"
    # Land the topic as several files, replaying a slice twice (resent batch).
    for part in range(3):
        envelopes.where(F.col("offset") % 3 == part).coalesce(1).write.mode("append").parquet(landing)
    envelopes.where(F.col("offset") % 3 == 0).coalesce(1).write.mode("append").parquet(landing)
    state = _run_feed(spark, landing, scratch)
    expected = latest.latest_per_series(decode.decode_readings(envelopes, "skip")).collect()
    assert bag(state.collect()) == bag(expected)


def test_feed_restart_keeps_state(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, landing, [_reading("e", "a", "m", 1.0, 100, 0)])
    _run_feed(spark, landing, scratch)
    # Stop, then more data arrives: an older reading of a and a new series b.
    _land(spark, landing, [_reading("e", "a", "m", 2.0, 50, 1), _reading("e", "b", "m", 7.0, 7, 2)])
    state = _run_feed(spark, landing, scratch)
    assert bag(state.collect()) == bag([("e", "a", "m", 1.0, 100), ("e", "b", "m", 7.0, 7)])


def test_report_service_sees_fresh_state(spark, scratch):
    readings, requests = f"{scratch}/readings", f"{scratch}/requests"
    _land(spark, readings, [_reading("north hall", "probe", "co2", 410.5, 100, 0),
                            _reading("south hall", "probe", "co2", 388.0, 100, 1)])
    _run_feed(spark, readings, scratch)
    _land(spark, requests, [_request("north hall", "cid-1", 0, T0), _request("north hall", "cid-2", 1, T0),
                            _request("south hall", "cid-3", 2, T0), _request("", "cid-4", 3, T0),
                            _request("unknown hall", "cid-5", 4, T0)])

    def serve():
        q = report.start_report_service(stream_topic(spark, requests, max_files_per_trigger=1), f"{scratch}/state",
                                        f"{scratch}/replies", f"{scratch}/ck-reports", available_now=True)
        q.awaitTermination()
        return {r["cid"]: [tuple(i) for i in r["items"]] for r in report.read_replies(spark, f"{scratch}/replies").collect()}

    got = serve()
    assert got == {
        "cid-1": [("north hall", "probe", "co2", 410.5, 100)],
        "cid-2": [("north hall", "probe", "co2", 410.5, 100)],
        "cid-3": [("south hall", "probe", "co2", 388.0, 100)],
        "cid-5": [],
    }
    # A newer reading arrives, then a second request: it sees the newer value.
    _land(spark, readings, [_reading("north hall", "probe", "co2", 402.25, 200, 2)])
    _run_feed(spark, readings, scratch)
    _land(spark, requests, [_request("north hall", "cid-6", 5, T0)])
    assert serve()["cid-6"] == [("north hall", "probe", "co2", 402.25, 200)]


def test_archive_keeps_names_as_strings(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, landing, [_reading("007", "d", "m", 1.0, 100, 0), _reading("7", "d", "m", 2.0, 100, 1),
                           _reading("", "d", "m", 3.0, 100, 2), _reading("e", "", "m", 4.0, 10**12 * 400, 3)])
    q = feed.start_archive(stream_topic(spark, landing), f"{scratch}/archive", f"{scratch}/ck", available_now=True)
    q.awaitTermination()

    rows = read_partitioned(spark, f"{scratch}/archive", ARCHIVE_ROW).collect()
    got = {(r["environmentName"], r["deviceName"], r["value"], r["event_date"]) for r in rows}
    day = datetime(1970, 1, 1).date() + timedelta(days=100 // 86400)
    assert got == {("007", "d", 1.0, day), ("7", "d", 2.0, day), ("", "d", 3.0, day), ("e", "", 4.0, None)}


def test_feed_job_equals_batch_latest(spark, tables_dir):
    from sensorlake.plans import jobs

    streamed = jobs.feed_latest_job(spark, tables_dir)
    expected = latest.latest_per_series(batch.decode_readings(spark, tables_dir))
    assert bag(streamed.collect()) == bag(expected.collect())


def test_report_job_equals_batch_reports(spark, tables_dir):
    from sensorlake.plans import jobs

    streamed = jobs.report_job(spark, tables_dir)
    expected = batch.reports_for_requests(spark, tables_dir)
    assert bag(streamed.collect()) == bag(expected.collect())


def test_archive_range_reads_only_selected_partitions(spark, scratch):
    from sensorlake.operators.archive import archive_range

    landing = f"{scratch}/landing"
    _land(spark, landing, [_reading("hq", "d", "m", 1.0, 86400 * 3 + 5, 0), _reading("hq", "d", "m", 2.0, 86400 * 9, 1),
                           _reading("lab", "d", "m", 3.0, 86400 * 3 + 7, 2)])
    q = feed.start_archive(stream_topic(spark, landing), f"{scratch}/archive", f"{scratch}/ck", available_now=True)
    q.awaitTermination()
    rows = archive_range(read_partitioned(spark, f"{scratch}/archive", ARCHIVE_ROW), "hq", 86400 * 3, 86400 * 4)
    assert [r["value"] for r in rows.collect()] == [1.0]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "environmentName" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "event_date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_compaction_keeps_reads_equal_and_prunes_covered_batches(spark, scratch):
    landing = f"{scratch}/landing"
    rows = [("e", "a", "m", 1.0, 100), ("e", "a", "m", 3.0, 300), ("e", "b", "m", 2.0, 50),
            ("f", "a", "m", 5.0, 10), ("e", "a", "m", 2.0, 200), ("f", "c", "m", 9.0, 90)]
    for i, r in enumerate(rows[:3]):
        _land(spark, landing, [_reading(*r, i)])
    _run_feed(spark, landing, scratch)
    root = f"{scratch}/state"
    first = feed.compact_state(spark, root)
    assert first is not None and first.endswith("-upto-1")
    assert bag(feed.read_state(spark, root).collect()) == bag(
        [("e", "a", "m", 3.0, 300), ("e", "b", "m", 2.0, 50)])
    for i, r in enumerate(rows[3:], start=3):
        _land(spark, landing, [_reading(*r, i)])
    _run_feed(spark, landing, scratch)
    assert feed.compact_state(spark, root).endswith("-upto-4")
    expected = bag([("e", "a", "m", 3.0, 300), ("e", "b", "m", 2.0, 50), ("f", "a", "m", 5.0, 10), ("f", "c", "m", 9.0, 90)])
    assert bag(feed.read_state(spark, root).collect()) == expected
    assert bag(feed.read_state(spark, root, ["f"]).collect()) == bag([("f", "a", "m", 5.0, 10), ("f", "c", "m", 9.0, 90)])
    # Covered batch folders are not even listed: only the base and newer folders are read.
    files = feed.read_state(spark, root).inputFiles()
    assert files and all("/_compacted/" in f or "/batch_id=5/" in f for f in files)


def test_any_environment_name_survives_the_tables(spark, scratch):
    names = ["n" * 300, "ü" * 120, "", "a\0b", "~kept-1", "__HIVE_DEFAULT_PARTITION__", "a/b=c%41", " x ", "7"]
    landing = f"{scratch}/landing"
    _land(spark, landing, [_reading(n, "d", "m", float(i), 100, i) for i, n in enumerate(names)])
    expected = bag([(n, "d", "m", float(i), 100) for i, n in enumerate(names)])
    assert bag(_run_feed(spark, landing, scratch).collect()) == expected
    _land(spark, landing, [_reading("late", "d", "m", 1.0, 1, 99)])
    _run_feed(spark, landing, scratch)
    assert feed.compact_state(spark, f"{scratch}/state")
    late = bag([("late", "d", "m", 1.0, 1)])
    assert bag(feed.read_state(spark, f"{scratch}/state").collect()) == expected + late
    assert [r.value for r in feed.read_state(spark, f"{scratch}/state", ["n" * 300]).collect()] == [0.0]
    feed.start_archive(stream_topic(spark, landing), f"{scratch}/archive", f"{scratch}/ck-a", available_now=True).awaitTermination()
    archived = read_partitioned(spark, f"{scratch}/archive", ARCHIVE_ROW).drop("event_date")
    assert bag(archived.collect()) == expected + late


def test_windowed_feeds_of_an_empty_topic_are_empty(spark, scratch):
    _land(spark, f"{scratch}/landing", [])
    for mode in ("complete", "update", "append"):
        feed.start_window_feed(stream_topic(spark, f"{scratch}/landing"), f"{scratch}/{mode}", f"{scratch}/ck-{mode}",
                               mode=mode, available_now=True).awaitTermination()
        assert feed.read_window_output(spark, f"{scratch}/{mode}", mode).collect() == []


@pytest.mark.parametrize("start", [
    feed.start_window_feed,
    rollup.start_rollup,
    feed.start_latest_feed,
])
def test_state_has_no_more_partitions_than_cores_can_use(spark, scratch, start):
    asked = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        _land(spark, f"{scratch}/landing", [_reading("e", "a", "m", 1.0, 5, 0)])
        query = start(stream_topic(spark, f"{scratch}/landing"), f"{scratch}/table", f"{scratch}/ck", available_now=True)
        query.awaitTermination()
        partitions = {s["numShufflePartitions"] for p in query.recentProgress for s in json.loads(p.json)["stateOperators"]}
        assert partitions == {max(8, spark.sparkContext.defaultParallelism)}
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", asked)
