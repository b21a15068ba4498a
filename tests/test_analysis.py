"""Series, quality, bus and reply analyses against brute-force Python over the same tables."""

from __future__ import annotations

import json
import math
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from sensorlake.plans import batch, jobs

from . import oracle
from .helpers import bag, norm

SERIES = ("environmentName", "deviceName", "metric")


def _feed(tables_dir):
    return oracle.readings(oracle.load(tables_dir, "reading_feed"))


def _secs(ts):
    return math.floor(ts.timestamp())


def test_series_inventory(spark, tables_dir):
    groups = defaultdict(list)
    for r in _feed(tables_dir):
        groups[tuple(r[k] for k in SERIES)].append(r["timestamp"])
    expected = bag((*k, len(v), min(v), max(v)) for k, v in groups.items())
    assert bag(batch.series_inventory(spark, tables_dir).collect()) == expected


def test_series_gaps_and_intervals(spark, tables_dir):
    pairs = oracle.neighbour_gaps(_feed(tables_dir))
    gaps = bag((e, d, m, a, b, b - a) for e, d, m, a, b in pairs if b - a > 21600)
    assert bag(batch.series_gaps(spark, tables_dir).collect()) == gaps
    per = defaultdict(list)
    for e, d, m, a, b in pairs:
        per[(e, d, m)].append(b - a)
    intervals = bag((*k, len(v), float(statistics.median(v))) for k, v in per.items())
    assert bag(batch.series_send_interval(spark, tables_dir).collect()) == intervals


def test_offset_gaps_and_progress(spark, tables_dir):
    rows = []
    for t in ("reading_feed", "request_feed", "reply_feed"):
        rows += oracle.load(tables_dir, t)
    pairs = oracle.neighbour_gaps(rows, ("topic", "partition"), "offset")
    expected = bag((t, p, a + 1, b - 1, b - a - 1) for t, p, a, b in pairs if b - a > 1)
    assert bag(batch.offset_gaps(spark, tables_dir).collect()) == expected
    groups = defaultdict(list)
    for r in rows:
        groups[(r["topic"], r["partition"])].append(r)
    progress = bag(
        (t, p, len(g), min(x["offset"] for x in g), max(x["offset"] for x in g), max(x["offset"] for x in g) + 1,
         max(x["timestamp"] for x in g).replace(tzinfo=None))
        for (t, p), g in groups.items()
    )
    assert bag(batch.partition_progress(spark, tables_dir).collect()) == progress


def test_deduplicate(spark, tables_dir):
    groups = defaultdict(list)
    for r in _feed(tables_dir):
        groups[norm(tuple(r[k] for k in oracle_fields()))].append(r["recordTime"].replace(tzinfo=None))
    expected = Counter({(*k, len(v), min(v)): 1 for k, v in groups.items()})
    assert bag(batch.deduplicate_readings(spark, tables_dir).collect()) == expected


def oracle_fields():
    return ("environmentName", "deviceName", "metric", "value", "timestamp")


def test_device_checks(spark, tables_dir):
    rows = _feed(tables_dir)
    ms = defaultdict(list)
    skew = defaultdict(list)
    late = defaultdict(lambda: [0, 0])
    for r in rows:
        dev = (r["environmentName"], r["deviceName"])
        if r["timestamp"] > 100_000_000_000:
            ms[dev].append(r["timestamp"])
            continue
        lead = r["timestamp"] - _secs(r["recordTime"])
        if lead > 600:
            skew[dev].append(lead)
        e = late[r["environmentName"]]
        e[0] += 1
        e[1] += (r["recordTime"].timestamp() - r["timestamp"]) > 300
    assert bag(batch.timestamp_unit_anomalies(spark, tables_dir).collect()) == bag(
        (*k, len(v), min(v), max(v)) for k, v in ms.items())
    assert bag(batch.clock_skew_devices(spark, tables_dir).collect()) == bag((*k, len(v), max(v)) for k, v in skew.items())
    assert bag(batch.late_arrivals_by_environment(spark, tables_dir).collect()) == bag(
        (k, n, lt, lt / n) for k, (n, lt) in late.items())


def test_name_variants_and_busiest(spark, tables_dir):
    rows = _feed(tables_dir)
    spell = defaultdict(Counter)
    for r in rows:
        spell[r["environmentName"].strip().lower()][r["environmentName"]] += 1
    expected = bag((k, sorted(c, key=lambda s: s.encode("utf-32-be")), sum(c.values())) for k, c in spell.items() if len(c) >= 2)
    assert bag(batch.name_variants(spark, tables_dir).collect()) == expected
    counts = Counter(r["environmentName"] for r in rows)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-32-be")))[:10]
    total = sum(counts.values())
    assert [tuple(r) for r in batch.busiest_environments(spark, tables_dir).orderBy("rank").collect()] == [
        (i + 1, e, n, n / total) for i, (e, n) in enumerate(ranked)]


def test_payload_extra_fields(spark, tables_dir):
    seen = defaultdict(list)
    for r in oracle.load(tables_dir, "reading_feed"):
        reason, obj = oracle.parse_object(r["value"])
        if reason is None:
            for k in set(obj) - set(oracle_fields()):
                seen[k].append(r["timestamp"].replace(tzinfo=None))
    assert bag(batch.payload_extra_fields(spark, tables_dir).collect()) == bag((k, len(v), min(v)) for k, v in seen.items())


def test_key_payload_mismatch(spark, tables_dir):
    expected = []
    for r in oracle.load(tables_dir, "reading_feed"):
        reason, obj = oracle.check(r["value"], oracle.READING_SPEC)
        if reason is not None:
            continue
        kreason, key = oracle.check(r["key"], (("environmentName", "string"), ("deviceName", "string")))
        if r["key"] is None or len(r["key"]) == 0:
            expected.append((r["partition"], r["offset"], "no_key"))
        elif kreason is not None:
            expected.append((r["partition"], r["offset"], "bad_key"))
        elif (key["environmentName"], key["deviceName"]) != (obj["environmentName"], obj["deviceName"]):
            expected.append((r["partition"], r["offset"], "mismatch"))
    assert bag(batch.key_payload_mismatch(spark, tables_dir).collect()) == bag(expected)


def _requested(tables_dir):
    reqs = [q for q in oracle.requests(oracle.load(tables_dir, "request_feed")) if q["environmentName"] != ""]
    by_cid = {}
    for q in sorted(reqs, key=lambda q: (q["requestedAt"], q["partition"], q["offset"])):
        c = by_cid.setdefault(q["cid"], {"env": q["environmentName"], "first": q["requestedAt"], "n": 0})
        c["n"] += 1
    return by_cid


def _replies(tables_dir):
    out = []
    for r in oracle.load(tables_dir, "reply_feed"):
        reason, obj = oracle.parse_object(r["value"])
        if reason is None and isinstance(obj.get("cid"), str):
            out.append((r, obj))
    return out


def test_request_reply_audits(spark, tables_dir):
    cids = _requested(tables_dir)
    reps = defaultdict(list)
    for r, obj in _replies(tables_dir):
        reps[obj["cid"]].append(r["timestamp"])
    expected = []
    for cid, c in cids.items():
        first_reply = min(reps[cid]) if reps[cid] else None
        lat = None if first_reply is None else (first_reply - c["first"]) // __import__("datetime").timedelta(milliseconds=1)
        expected.append((cid, c["env"], c["first"].replace(tzinfo=None), c["n"], len(reps[cid]),
                         first_reply.replace(tzinfo=None) if first_reply else None, lat))
    assert bag(batch.request_reply_match(spark, tables_dir).collect()) == bag(expected)
    assert bag(batch.unanswered_requests(spark, tables_dir).collect()) == bag(
        (cid, c["env"], c["first"].replace(tzinfo=None)) for cid, c in cids.items() if not reps[cid])
    assert bag(batch.duplicate_replies(spark, tables_dir).collect()) == bag(
        (cid, len(v), min(v).replace(tzinfo=None), max(v).replace(tzinfo=None)) for cid, v in reps.items() if len(v) >= 2)
    all_cids = {q["cid"] for q in oracle.requests(oracle.load(tables_dir, "request_feed"))}
    assert bag(batch.orphan_replies(spark, tables_dir).collect()) == bag(
        (r["partition"], r["offset"], obj["cid"], r["timestamp"].replace(tzinfo=None))
        for r, obj in _replies(tables_dir) if obj["cid"] not in all_cids)


def test_cross_environment_and_freshness(spark, tables_dir):
    readings = _feed(tables_dir)
    cross, fresh = [], []
    for r, obj in _replies(tables_dir):
        items = obj.get("items")
        if not isinstance(items, list):
            continue
        kreason, key = oracle.check(r["key"], (("environmentName", "string"),))
        if kreason is None and all(isinstance(i, dict) for i in items):
            foreign = sum(1 for i in items if i.get("environmentName") != key["environmentName"])
            if foreign:
                cross.append((r["partition"], r["offset"], obj["cid"], key["environmentName"], foreign))
        for idx, it in enumerate(items):
            if not isinstance(it, dict) or oracle.check_object(it)[0]:
                continue
            series = tuple(it.get(k) for k in SERIES)
            seen = [x["timestamp"] for x in readings if tuple(x[k] for k in SERIES) == series and x["recordTime"] <= r["timestamp"]]
            latest_ts = max(seen) if seen else None
            ts = it.get("timestamp")
            fresh.append((r["partition"], r["offset"], idx, *series, ts, latest_ts,
                          None if latest_ts is None or ts is None else latest_ts - ts))
    assert bag(batch.cross_environment_replies(spark, tables_dir).collect()) == bag(cross)
    assert bag(batch.reply_freshness_audit(spark, tables_dir).collect()) == bag(fresh)


def test_sketches_are_within_bounds(spark, tables_dir):
    rows = _feed(tables_dir)
    pairs = defaultdict(set)
    lags = defaultdict(list)
    for r in rows:
        if r["environmentName"] != "":
            pairs[r["environmentName"]].add((r["deviceName"], r["metric"]))
        if r["timestamp"] <= 100_000_000_000:
            lags[r["environmentName"]].append(r["recordTime"].timestamp() - r["timestamp"])
    for row in batch.approx_series_count(spark, tables_dir).collect():
        exact = len(pairs[row["environmentName"]])
        assert row["series_estimate"] == exact if exact < 100 else abs(row["series_estimate"] - exact) <= 0.05 * exact
    for row in batch.feed_lag_quantiles(spark, tables_dir).collect():
        s = sorted(lags[row["environmentName"]])
        n = len(s)
        assert row["records"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(s) if v == row[col]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_archive_queries(spark, tables_dir):
    arch = oracle.load(tables_dir, "reading_archive")
    scan = [(r["environmentName"], r["deviceName"], r["metric"], r["value"], r["timestamp"]) for r in arch
            if r["environmentName"] == "hq plant floor" and 1777075200 <= r["timestamp"] < 1777248000]
    assert bag(batch.archive_range_scan(spark, tables_dir).collect()) == bag(scan)
    snap = oracle.latest([r for r in arch if r["environmentName"] == "hq plant floor"])
    assert bag(batch.environment_snapshot(spark, tables_dir).collect()) == bag((*k, v, t) for k, (t, v) in snap.items())
    whole = oracle.latest(arch)
    assert bag(jobs.rebuild_state_from_archive(spark, tables_dir).collect()) == bag((*k, v, t) for k, (t, v) in whole.items())
    kept = [r.asDict() for r in jobs.retention_job(spark, tables_dir).collect()]
    expired = [(r["environmentName"], r["deviceName"], r["metric"], r["value"], r["timestamp"]) for r in arch
               if r["timestamp"] >= 1777593600]
    expired += [(*k, v, t) for k, (t, v) in whole.items() if t < 1777593600]
    assert bag(tuple(r.values()) for r in kept) == bag(expired)
    # Retention never changes the latest row of a series.
    assert oracle.latest(kept).keys() == whole.keys()
    assert norm(sorted(oracle.latest(kept).items(), key=str)) == norm(sorted(whole.items(), key=str))


def test_state_queries(spark, tables_dir):
    state = oracle.load(tables_dir, "state_snapshot")
    arch = oracle.load(tables_dir, "reading_archive")
    assert bag(jobs.state_compaction_job(spark, tables_dir).collect()) == bag(
        (*k, v, t) for k, (t, v) in oracle.latest(state).items())
    assert bag(jobs.merge_state_with_archive(spark, tables_dir).collect()) == bag(
        (*k, v, t) for k, (t, v) in oracle.latest(state + arch).items())
    windows = defaultdict(list)
    for r in state:
        windows[(r["window"]["start"], *(r[k] for k in SERIES))].append(r)
    expected = []
    for (ws, e, d, m), rs in windows.items():
        (t, v), = oracle.latest(rs).values()
        expected.append((ws.replace(tzinfo=None), max(x["window"]["end"] for x in rs).replace(tzinfo=None), e, d, m, v, t))
    assert bag(batch.state_window_rows(spark, tables_dir).collect()) == bag(expected)


def test_backfill_round_trip(spark, tables_dir):
    arch = [r for r in oracle.load(tables_dir, "reading_archive") if r["deviceName"] is not None and r["value"] is not None]
    got = []
    for row in jobs.backfill_readings_job(spark, tables_dir).collect():
        reason, obj = oracle.check(bytes(row["value"]), oracle.READING_SPEC)
        assert reason is None
        key = json.loads(bytes(row["key"]).decode())
        assert key == {"environmentName": obj["environmentName"], "deviceName": obj["deviceName"]}
        got.append(tuple(obj[k] for k in oracle_fields()))
    assert bag(got) == bag(tuple(r[k] for k in oracle_fields()) for r in arch)


def test_series_estimate_bounds_on_large_environments(spark):
    from sensorlake.operators.quality import approx_series_count

    # Made-up environments with known numbers of distinct (device, metric) pairs.
    sizes = {"e1": 1, "e99": 99, "e150": 150, "e2k": 2000, "e20k": 20000}
    parts = [
        spark.range(n * 3).select(
            F.lit(env).alias("environmentName"),
            F.concat(F.lit("dev-"), (F.col("id") % n).cast("string")).alias("deviceName"),
            F.lit("m").alias("metric"),
        )
        for env, n in sizes.items()
    ]
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    got = {r["environmentName"]: r["series_estimate"] for r in approx_series_count(df).collect()}
    for env, n in sizes.items():
        assert got[env] == n if n < 100 else abs(got[env] - n) <= 0.05 * n


def test_report_freshness_lag(spark, tables_dir):
    arrivals = defaultdict(list)
    for x in _feed(tables_dir):
        arrivals[x["environmentName"]].append(x["recordTime"])
    expected = []
    for r, obj in _replies(tables_dir):
        kreason, key = oracle.check(r["key"], (("environmentName", "string"),))
        if kreason is not None:
            continue
        env = key["environmentName"]
        seen = [t for t in arrivals[env] if t <= r["timestamp"]]
        newest = max(seen) if seen else None
        lag = None if newest is None else (r["timestamp"] - newest) / timedelta(microseconds=1) / 1_000_000
        expected.append((r["partition"], r["offset"], obj["cid"], env, r["timestamp"].replace(tzinfo=None),
                         None if newest is None else newest.replace(tzinfo=None), lag))
    assert any(row[6] is not None for row in expected)
    assert bag(batch.report_freshness_lag(spark, tables_dir).collect()) == bag(expected)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_anomalies_send_no_readings_to_the_driver(spark, tables_dir):
    assert "Broadcast" not in _plan(batch.anomalous_readings(spark, tables_dir))


def test_freshness_audit_sends_no_readings_to_the_driver(spark, tables_dir):
    assert "Broadcast" not in _plan(batch.reply_freshness_audit(spark, tables_dir))


def test_freshness_lag_sends_no_readings_to_the_driver(spark, tables_dir):
    assert "Broadcast" not in _plan(batch.report_freshness_lag(spark, tables_dir))
