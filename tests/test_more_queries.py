"""The remaining registered queries against brute-force Python over the same tables."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from sensorlake.plans import batch, jobs

from . import oracle
from .helpers import bag

SERIES = ("environmentName", "deviceName", "metric")
FIELDS = ("environmentName", "deviceName", "metric", "value", "timestamp")


def _feed(tables_dir):
    return oracle.readings(oracle.load(tables_dir, "reading_feed"))


def _key(raw, names):
    reason, obj = oracle.parse_object(raw)
    if reason is not None:
        return tuple(None for _ in names)
    return tuple(obj.get(n) if isinstance(obj.get(n), str) else None for n in names)


def test_key_decoders(spark, tables_dir):
    feed = oracle.load(tables_dir, "reading_feed")
    assert bag(batch.decode_reading_keys(spark, tables_dir).collect()) == bag(
        (r["partition"], r["offset"], *_key(r["key"], ("environmentName", "deviceName"))) for r in feed)
    reqs = oracle.load(tables_dir, "request_feed")
    assert bag(batch.decode_request_keys(spark, tables_dir).collect()) == bag(
        (r["partition"], r["offset"], *_key(r["key"], ("environmentName",))) for r in reqs)


def test_publish_requests_round_trip(spark, tables_dir):
    reqs = oracle.requests(oracle.load(tables_dir, "request_feed"))
    got = [(json.loads(bytes(r["key"])), json.loads(bytes(r["value"])))
           for r in jobs.publish_requests_job(spark, tables_dir).collect()]
    expected = [({"environmentName": q["environmentName"]}, {"environmentName": q["environmentName"], "cid": q["cid"]})
                for q in reqs]
    assert sorted(map(json.dumps, got)) == sorted(map(json.dumps, expected))


def test_reply_consumer(spark, tables_dir):
    expected = []
    for r in oracle.load(tables_dir, "reply_feed"):
        reason, obj = oracle.parse_object(r["value"])
        if reason or not isinstance(obj.get("cid"), str):
            continue
        items = obj.get("items")
        if not isinstance(items, list) or any(not isinstance(i, dict) or oracle.check_object(i)[0] for i in items):
            continue
        env = _key(r["key"], ("environmentName",))[0]
        base = (r["partition"], r["offset"], r["timestamp"].replace(tzinfo=None), env, obj["cid"])
        if not items:
            expected.append((*base, None, None, None, None, None, None))
        for i, it in enumerate(items):
            v = it.get("value")
            expected.append((*base, i, it.get("environmentName"), it.get("deviceName"), it.get("metric"),
                             None if v is None else float(v), it.get("timestamp")))
    assert bag(jobs.reply_consumer_job(spark, tables_dir).collect()) == bag(expected)


def test_archive_job(spark, tables_dir):
    expected = []
    for r in _feed(tables_dir):
        day = r["timestamp"] // 86400
        date = None if day > 2932896 else (__import__("datetime").date(1970, 1, 1) + timedelta(days=day))
        expected.append((*(r[k] for k in FIELDS), date))
    assert bag(jobs.archive_readings_job(spark, tables_dir).collect()) == bag(expected)


def _windows(rows, size):
    groups = defaultdict(list)
    for r in rows:
        groups[(r["timestamp"] // size * size, *(r[k] for k in SERIES))].append(r)
    out = []
    for (ws, e, d, m), rs in groups.items():
        (t, v), = oracle.latest(rs).values()
        out.append((_in_calendar(ws), _in_calendar(ws + size), e, d, m, v, t))
    return bag(out)


def _in_calendar(seconds):
    """Window bounds after the year 9999 are null (no table has any before the year 1)."""
    return seconds if seconds < 253_402_300_800 else None


def _as_seconds(df):
    return df.select(F.unix_seconds("window_start"), F.unix_seconds("window_end"), *SERIES, "value", "timestamp")


def test_windows(spark, tables_dir):
    rows = _feed(tables_dir)
    assert bag(_as_seconds(batch.daily_last_values(spark, tables_dir)).collect()) == _windows(rows, 86400)
    five = _windows(rows, 300)
    assert bag(_as_seconds(batch.windowed_latest(spark, tables_dir)).collect()) == five
    assert bag(_as_seconds(jobs.feed_window_job(spark, tables_dir)).collect()) == five


def test_stale_and_new_series(spark, tables_dir):
    feed = _feed(tables_dir)
    arch = oracle.load(tables_dir, "reading_archive")
    last = {}
    for r in feed + arch:
        k = tuple(r[c] for c in SERIES)
        last[k] = max(last.get(k, r["timestamp"]), r["timestamp"])
    as_of = 1779062400
    assert bag(batch.stale_series(spark, tables_dir).collect()) == bag(
        (*k, t, as_of - t) for k, t in last.items() if t < as_of - 86400)
    archived = {tuple(r[c] for c in SERIES) for r in arch if r["deviceName"] is not None}
    first = {}
    for r in feed:
        k = tuple(r[c] for c in SERIES)
        if k in archived:
            continue
        ft, fs = first.get(k, (r["timestamp"], r["recordTime"]))
        first[k] = (min(ft, r["timestamp"]), min(fs, r["recordTime"]))
    assert bag(batch.new_series(spark, tables_dir).collect()) == bag(
        (*k, t, s.replace(tzinfo=None)) for k, (t, s) in first.items())


def test_oversized_reports(spark, tables_dir):
    series = defaultdict(set)
    for r in _feed(tables_dir):
        if r["environmentName"] != "" and r["deviceName"] != "":
            series[r["environmentName"]].add((r["deviceName"], r["metric"]))
    for limit in (50, 3):
        got = batch.oversized_reports(spark, tables_dir, max_items=limit).collect()
        assert bag(got) == bag((e, len(s)) for e, s in series.items() if len(s) > limit)


def test_incremental_daily_upsert(spark, tables_dir):
    union = oracle.load(tables_dir, "reading_archive") + _feed(tables_dir)
    assert bag(jobs.incremental_daily_upsert(spark, tables_dir).collect()) == bag(
        (*k, v, t) for k, (t, v) in oracle.latest(union).items())


def test_sla_and_latency_quantiles(spark, tables_dir):
    reqs = [q for q in oracle.requests(oracle.load(tables_dir, "request_feed")) if q["environmentName"] != ""]
    first = {}
    for q in reqs:
        first[q["cid"]] = min(first.get(q["cid"], q["requestedAt"]), q["requestedAt"])
    replied = {}
    for r in oracle.load(tables_dir, "reply_feed"):
        reason, obj = oracle.parse_object(r["value"])
        if reason is None and isinstance(obj.get("cid"), str):
            replied[obj["cid"]] = min(replied.get(obj["cid"], r["timestamp"]), r["timestamp"])
    days = defaultdict(lambda: [0, 0, 0])
    lat = defaultdict(list)
    for cid, t in first.items():
        d = days[oracle.utc_day(t)]
        d[0] += 1
        if cid in replied:
            d[1] += 1
            gap = replied[cid] - t
            d[2] += gap <= timedelta(seconds=60)
            lat[oracle.utc_day(t)].append(gap // timedelta(milliseconds=1))
    assert bag(batch.reply_sla_daily(spark, tables_dir).collect()) == bag(
        (day, n, a, w, w / n) for day, (n, a, w) in days.items())
    for row in batch.reply_latency_quantiles(spark, tables_dir).collect():
        s = sorted(lat[row["day"]])
        assert row["answered"] == len(s)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(s) if v == row[col]]
            assert ranks and min(abs(k - q * len(s)) for k in ranks) <= 0.01 * len(s) + 1
