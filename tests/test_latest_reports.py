"""Latest-value and report operators: rules, identities and the edge cases of the data model."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from sensorlake.operators import latest, reports
from sensorlake.plans import batch

from . import oracle
from .helpers import bag, norm

READING_DDL = "environmentName string, deviceName string, metric string, value double, timestamp long"
REQUEST_DDL = "partition int, offset long, requestedAt timestamp, cid string, environmentName string"
T0 = datetime(2026, 5, 1, tzinfo=timezone.utc)


def _readings(spark, rows):
    return spark.createDataFrame(rows, READING_DDL)


def _requests(spark, rows):
    return spark.createDataFrame([(i, i, T0, cid, env) for i, (cid, env) in enumerate(rows)], REQUEST_DDL)


def _latest_bag(df):
    return bag(latest.latest_per_series(df).select("environmentName", "deviceName", "metric", "value", "timestamp").collect())


def test_request_reports_match_rules(spark, tables_dir):
    expected = oracle.reports(
        oracle.requests(oracle.load(tables_dir, "request_feed")),
        oracle.readings(oracle.load(tables_dir, "reading_feed")),
    )
    got = {
        (r["request_partition"], r["request_offset"]): (r["cid"], r["environmentName"], [tuple(i) for i in r["items"]])
        for r in batch.reports_for_requests(spark, tables_dir).collect()
    }
    assert norm(sorted(got.items())) == norm(sorted(expected.items()))


def test_newer_reading_wins(spark):
    df = _readings(spark, [("dairy", "shelf", "lux", 120.5, 1000), ("dairy", "shelf", "lux", 118.0, 1001)])
    assert _latest_bag(df) == bag([("dairy", "shelf", "lux", 118.0, 1001)])


def test_ties_take_greatest_value_with_null_lowest_nan_highest(spark):
    a = _readings(spark, [("e", "d", "m", 2.0, 5), ("e", "d", "m", 3.0, 5)])
    b = _readings(spark, [("e", "d", "m", 3.0, 5), ("e", "d", "m", 2.0, 5)])
    assert _latest_bag(a) == _latest_bag(b) == bag([("e", "d", "m", 3.0, 5)])
    c = _readings(spark, [("e", "d", "m", None, 5), ("e", "d", "m", -1.0, 5), ("e", "d", "m", float("nan"), 5)])
    assert _latest_bag(c) == bag([("e", "d", "m", float("nan"), 5)])
    d = _readings(spark, [("e", "d", "m", None, 5), ("e", "d", "m", -1.0, 5)])
    assert _latest_bag(d) == bag([("e", "d", "m", -1.0, 5)])


def test_window_edges(spark):
    df = _readings(spark, [("e", "d", "m", 1.0, 1200), ("e", "d", "m", 2.0, 1499), ("e", "d", "m", 3.0, 1500)])
    rows = latest.latest_per_window(df, 300).select(F.unix_seconds("window_start"), "timestamp").collect()
    assert sorted(tuple(r) for r in rows) == [(1200, 1499), (1500, 1500)]


def test_window_then_latest_equals_latest(spark, tables_dir):
    rows = batch.decode_readings(spark, tables_dir).drop("partition", "offset")
    windows = latest.latest_per_window(rows, 86400).select("environmentName", "deviceName", "metric", "value", "timestamp")
    assert _latest_bag(windows) == _latest_bag(rows)


def test_merge_law(spark, tables_dir):
    rows = batch.decode_readings(spark, tables_dir).drop("partition", "offset")
    x = rows.where(F.col("timestamp") % 2 == 0)
    y = rows.where(F.col("timestamp") % 2 == 1)
    merged = latest.merge_snapshots(latest.latest_per_series(x), latest.latest_per_series(y))
    assert bag(merged.collect()) == _latest_bag(x.unionByName(y))


def test_concurrent_requests_get_their_own_environment(spark):
    state = latest.latest_per_series(
        _readings(spark, [("dairy", "shelf", "lux", 120.5, 1), ("bakery", "shelf", "lux", 118.0, 1),
                          ("dairy", "", "lux", 9.0, 1)])
    )
    reqs = _requests(spark, [("cid-1", "dairy"), ("cid-2", "dairy"), ("cid-3", "bakery"), ("cid-4", "attic"), ("cid-5", "")])
    got = {r["cid"]: [tuple(i) for i in r["items"]] for r in reports.assemble_reports(reqs, state).collect()}
    assert got == {
        "cid-1": [("dairy", "shelf", "lux", 120.5, 1)],
        "cid-2": [("dairy", "shelf", "lux", 120.5, 1)],
        "cid-3": [("bakery", "shelf", "lux", 118.0, 1)],
        "cid-4": [],
    }


def test_flat_rows_use_sentinels(spark):
    state = latest.latest_per_series(_readings(spark, [("dairy", "shelf", "lux", 0.5, 7)]))
    reqs = _requests(spark, [("cid-1", "dairy"), ("cid-2", "nowhere")])
    rows = {r["cid"]: r for r in reports.flat_report_rows(reqs, state).collect()}
    assert (rows["cid-1"]["deviceName"], rows["cid-1"]["value"]) == ("shelf", 0.5)
    miss = rows["cid-2"]
    assert (miss["deviceName"], miss["metric"], miss["value"], miss["timestamp"]) == (
        "", "", -1.7976931348623157e308, -9223372036854775808
    )


def test_retention_keeps_latest_of_expired_series(spark):
    df = _readings(spark, [("e", "old", "m", 1.0, 10), ("e", "old", "m", 2.0, 20), ("e", "new", "m", 3.0, 10),
                           ("e", "new", "m", 4.0, 100), ("e", "new", "m", 4.0, 100)])
    kept = latest.expire_readings(df, 50)
    assert bag(kept.collect()) == bag([("e", "old", "m", 2.0, 20), ("e", "new", "m", 4.0, 100), ("e", "new", "m", 4.0, 100)])
    assert _latest_bag(kept) == _latest_bag(df)


def test_report_chunks_cover_all_items(spark, tables_dir):
    chunks = batch.report_chunks(spark, tables_dir, max_items=3).collect()
    whole = {r["environmentName"]: [tuple(i) for i in r["items"]] for r in batch.all_environment_reports(spark, tables_dir).collect()}
    joined = {}
    for r in sorted(chunks, key=lambda r: (r["environmentName"], r["chunk"])):
        assert len(r["items"]) <= 3
        joined.setdefault(r["environmentName"], []).extend(tuple(i) for i in r["items"])
        assert r["chunks"] == max(1, -(-len(whole[r["environmentName"]]) // 3))
    assert norm(sorted(joined.items())) == norm(sorted(whole.items()))


def test_as_of_reports_match_brute_force(spark, tables_dir):
    reqs = oracle.requests(oracle.load(tables_dir, "request_feed"))
    rows = oracle.readings(oracle.load(tables_dir, "reading_feed"))
    expected = {}
    for q in reqs:
        if q["environmentName"] == "":
            continue
        seen = [r for r in rows if r["environmentName"] == q["environmentName"] and r["recordTime"] <= q["requestedAt"]]
        items = [(e, d, m, v, t) for (e, d, m), (t, v) in oracle.latest(seen).items() if d != ""]
        items.sort(key=lambda it: (it[1].encode(), it[2].encode()))
        expected[(q["partition"], q["offset"])] = items
    got = {(r["request_partition"], r["request_offset"]): [tuple(i) for i in r["items"]]
           for r in batch.as_of_reports(spark, tables_dir).collect()}
    assert norm(sorted(got.items())) == norm(sorted(expected.items()))


def test_daily_closing_state_matches_brute_force(spark, tables_dir):
    rows = oracle.readings(oracle.load(tables_dir, "reading_feed"))
    days = sorted({oracle.utc_day(r["recordTime"]) for r in rows})
    expected = set()
    for day in days:
        known = [r for r in rows if oracle.utc_day(r["recordTime"]) <= day]
        for (e, d, m), (t, v) in oracle.latest(known).items():
            expected.add(norm((day, e, d, m, v, t)))
    got = {norm(tuple(r)) for r in batch.daily_closing_state(spark, tables_dir).collect()}
    assert got == expected


def test_rank_within_matches_sorting(spark):
    from sensorlake.operators.ranking import rank_within

    # Made-up keys: one large group and several small ones, in no order.
    rows = [("big", f"d{i % 97:03d}", f"m{i:05d}") for i in range(3000)] + [("small", "x", f"m{i}") for i in range(5)]
    df = spark.createDataFrame(rows, "g string, a string, b string")
    got = {(r["g"], r["a"], r["b"]): r["rank"] for r in rank_within(df, ["g"], ["a", "b"], partitions=7).collect()}
    for g in ("big", "small"):
        ordered = sorted((k for k in got if k[0] == g), key=lambda k: (k[1], k[2]))
        assert [got[k] for k in ordered] == list(range(1, len(ordered) + 1))
