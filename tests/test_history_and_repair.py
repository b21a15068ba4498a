"""History, repair and republishing on small made-up readings, against answers stated by hand."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from sensorlake.operators import decode, history, repair, republish
from sensorlake.operators.republish import rekeyed_messages
from sensorlake.plans import jobs
from sensorlake.schemas import ENVELOPE, READING
from sensorlake.sources import read_current, write_version
from sensorlake.streaming import feed

from .helpers import bag

NOON = datetime(2026, 5, 1, 12, tzinfo=timezone.utc)
DAY = 86400


def _readings(spark, *rows):
    return spark.createDataFrame([("lab", device, "co2", value, at) for device, value, at in rows], READING)


def _records(spark, *rows, topic="readings"):
    """Made-up bus records of (key, value) objects or texts."""
    encoded = [[part if part is None else (part if isinstance(part, str) else json.dumps(part)).encode() for part in row] for row in rows]
    return spark.createDataFrame(
        [(k, v, topic, 0, n, NOON + timedelta(seconds=n), 0) for n, (k, v) in enumerate(encoded)], ENVELOPE)


def test_periods_run_on_over_days_and_close_where_the_value_changes(spark):
    nan = float("nan")
    rows = _readings(spark, ("a", 1.0, 10), ("a", 1.0, DAY + 5), ("a", 1.0, 4 * DAY), ("a", 2.0, 4 * DAY + 1), ("a", 1.0, 9 * DAY),
                     ("a", 0.5, 10), (None, None, 7), (None, None, DAY), (None, nan, 2 * DAY), (None, nan, 2 * DAY + 1))
    found = history.status_history(rows).select("deviceName", "valid_from", "valid_to", "value", "readings")
    assert bag(found.collect()) == bag([
        ("a", 10, 4 * DAY + 1, 1.0, 3), ("a", 4 * DAY + 1, 9 * DAY, 2.0, 1), ("a", 9 * DAY, None, 1.0, 1),
        (None, 7, 2 * DAY, None, 2), (None, 2 * DAY, None, nan, 2)])


def test_history_sorts_readings_once(spark):
    found = history.status_history(_readings(spark, ("a", 1.0, 10), ("a", 2.0, 20)))
    # What is left works on stretches of equal values; only the days of a series are put in order.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Window [") <= 2


def test_values_count_for_as_long_as_they_hold(spark):
    rows = _readings(spark, ("a", 10.0, DAY - 100), ("a", 20.0, DAY + 300), ("a", None, DAY + 400), ("b", 1.0, 5_000_000 * DAY))
    found = history.time_weighted_daily_means(rows).where("deviceName = 'a'")
    assert bag(found.select("day_start", "covered_seconds", "min_value", "mean_value", "max_value").collect()) == bag([
        (0, 100, 10.0, 10.0, 10.0),
        (DAY, DAY, 10.0, (300 * 10.0 + (DAY - 300) * 20.0) / DAY, 20.0),
        (2 * DAY, 300, 20.0, 20.0, 20.0)])


def test_only_unambiguous_rejects_are_mended_and_only_once(spark, scratch):
    good = {"environmentName": "lab", "deviceName": "d", "metric": "co2", "value": 1, "timestamp": 5}
    key = {"environmentName": "lab", "deviceName": "d"}
    without_names = {"metric": "co2", "value": "-1.5e1", "timestamp": -5.5}
    records = _records(
        spark, (key, good), (key, without_names), (None, without_names), (key, good | {"value": " 1"}), (key, good | {"value": "NaN"}),
        (key, good | {"environmentName": 7}), (key, good | {"deviceName": ""}), (key, good | {"metric": None}),
        (key, good | {"deviceName": None}), (key, "no object"), (key, None))
    write_version(decode.rejected_records(records), f"{scratch}/quarantine")
    for _ in range(2):
        jobs.return_mended(spark, f"{scratch}/quarantine", f"{scratch}/returned")
        returned = spark.read.parquet(f"{scratch}/returned")
        assert bag(returned.select("offset", "reading", "repaired").collect()) == bag([
            (1, ("lab", "d", "co2", -15.0, -6), ["environmentName", "deviceName", "value", "timestamp"]),
            (8, ("lab", "d", "co2", 1.0, 5), ["deviceName"])])
        waiting = read_current(spark, f"{scratch}/quarantine", ENVELOPE)
        assert {r.offset for r in waiting.select("offset").collect()} == {2, 3, 4, 5, 7, 9, 10}
    # The feed can read them as its topic.
    again = decode.valid_readings(spark.read.schema(ENVELOPE).parquet(f"{scratch}/returned"))
    assert again.count() == 2


def test_moved_messages_keep_their_order_and_leave_no_gap(spark):
    def reading(n):
        return {"environmentName": "lab", "deviceName": f"d{n % 5}", "metric": "co2", "value": n, "timestamp": n}

    readings = _records(spark, *[(None, reading(n)) for n in range(40)], (None, "no object"))
    requests = _records(spark, (None, {"environmentName": 'a "b"', "cid": "1"}), (None, {"cid": "2"}), topic="requests")
    moved = rekeyed_messages(readings, requests, 3).collect()
    assert len(moved) == 41
    places = {}
    for row in sorted(moved, key=lambda r: r.offset):
        places.setdefault((row.topic, row.partition), []).append(row)
    for rows in places.values():
        assert [r.offset for r in rows] == list(range(len(rows)))
        assert rows == sorted(rows, key=lambda r: (r.timestamp, r.source_partition, r.source_offset))
    assert len({(r.key, r.partition) for r in moved}) == len({r.key for r in moved}) == 6
    assert [bytes(r.key) for r in moved if r.topic == "requests"] == [b'{"environmentName":"a \\"b\\""}']


def test_republishing_decodes_readings_once(spark, data_root, monkeypatch):
    decoded, classify = [], decode.classify_readings

    def noted(envelopes):
        decoded.append(envelopes)
        return classify(envelopes)

    monkeypatch.setattr(decode, "classify_readings", noted)
    monkeypatch.setattr(republish, "classify_readings", noted)
    assert jobs.republish_topics_job(spark, f"{data_root}/sf0.001").count() > 0
    assert len(decoded) == 1


def test_two_tables_with_the_same_latest_rows_do_not_differ(spark):
    one = _readings(spark, ("a", 1.0, 5), ("a", 2.0, 4), (None, float("nan"), 1), ("b", None, 1), ("c", 0.0, 1))
    other = _readings(spark, ("a", 1.0, 5), ("a", 1.0, 5), (None, float("nan"), 1), ("b", None, 1), ("c", -0.0, 1))
    assert repair.compare_latest(one, other).count() == 0
    found = repair.compare_latest(one, _readings(spark, ("a", 3.0, 5), ("c", 0.0, 2), ("d", 1.0, 1), (None, 1.0, 0)))
    assert {(r.deviceName, r.status) for r in found.collect()} == {
        ("a", "value_differs"), ("b", "archive_missing"), ("c", "state_behind"), ("d", "state_missing"), (None, "state_ahead")}


def test_a_view_registered_once_follows_the_feed(spark, scratch):
    feed.register_state_view(spark, f"{scratch}/state", "followed_state")
    query = "SELECT deviceName, value FROM global_temp.followed_state"
    assert spark.sql(query).count() == 0
    for value in (1.0, 2.0):
        record = {"environmentName": "lab", "deviceName": "d", "metric": "co2", "value": value, "timestamp": int(value)}
        _records(spark, (None, record)).write.mode("append").parquet(f"{scratch}/topic")
        stream = spark.readStream.schema(ENVELOPE).parquet(f"{scratch}/topic")
        feed.start_latest_feed(stream, f"{scratch}/state", f"{scratch}/checkpoint", available_now=True, view="followed_state").awaitTermination()
        assert bag(spark.sql(query).collect()) == bag([("d", value)])
    spark.catalog.dropGlobalTempView("followed_state")


def test_a_busy_day_of_the_archive_is_written_by_several_tasks(spark, scratch):
    rows = [(None, {"environmentName": "lab", "deviceName": f"d{n}", "metric": "co2", "value": n, "timestamp": n}) for n in range(400)]
    _records(spark, *rows).write.parquet(f"{scratch}/topic")
    stream = spark.readStream.schema(ENVELOPE).parquet(f"{scratch}/topic")
    small_writes = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(small_writes, "false")  # 400 rows would be joined into one task
    try:
        feed.start_archive(stream, f"{scratch}/archive", f"{scratch}/checkpoint", available_now=True).awaitTermination()
    finally:
        spark.conf.unset(small_writes)
    written = spark.read.parquet(f"{scratch}/archive")
    assert written.count() == 400 and 1 < written.select(F.input_file_name()).distinct().count() <= 8
