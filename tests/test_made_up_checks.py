"""Data-quality checks on small made-up tables built to trigger each rule, against hand-stated answers.

The given tables hold no clock-skewed device, no cross-environment reply and no
environment over the report limit, so these checks are exercised here on
tables written by the test, and their SQL statements are held to the same answers.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sensorlake.plans import batch

from .helpers import bag
from .test_sql_equivalents import TABLES, run_sql

T0 = datetime(2026, 5, 1, 12, 0, 0, tzinfo=timezone.utc)
BUS_EPOCH = int(T0.timestamp())
VARIANTS = ["dock", "\u3000Dock", "DOCK\u2028", "\tdock "]


def _encoded(obj):
    return None if obj is None else (obj if isinstance(obj, bytes) else json.dumps(obj).encode())


def _record(topic, offset, payload, key=None, at=T0):
    return {"key": _encoded(key), "value": _encoded(payload), "topic": topic, "partition": 0, "offset": offset,
            "timestamp": at, "timestampType": 0}


def _reading(env, dev, metric, ts, value=1.0):
    return {"environmentName": env, "deviceName": dev, "metric": metric, "value": value, "timestamp": ts}


def _write_tables(folder, data_root, feeds):
    """Write the given records per table; every other table is written empty, with the shared schema."""
    template = os.path.join(data_root, "sf0.001")
    for name in TABLES:
        schema = pq.read_schema(os.path.join(template, f"{name}.parquet"))
        rows = feeds.get(name, [])
        table = pa.Table.from_pylist(rows, schema=schema) if rows else schema.empty_table()
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def made_up_dir(tmp_path_factory, data_root):
    # All names, keys and payloads below are made up for the test.
    readings = []
    off = iter(range(10_000))

    def add(payload, key=None, at=T0):
        readings.append(_record("sensor-readings", next(off), payload, key, at))

    # Clock skew: bus time T0 (and T0 + 0.9 s, which rounds down to T0's second).
    add(_reading("plant", "fast", "temp", BUS_EPOCH + 601), {"environmentName": "plant", "deviceName": "fast"})
    add(_reading("plant", "fast", "temp", BUS_EPOCH + 900), {"environmentName": "plant", "deviceName": "fast"},
        at=T0 + timedelta(milliseconds=900))
    add(_reading("plant", "fast", "temp", BUS_EPOCH + 900), {"environmentName": "plant", "deviceName": "fast"},
        at=T0 + timedelta(milliseconds=900))
    add(_reading("plant", "edge", "temp", BUS_EPOCH + 600), {"environmentName": "plant", "deviceName": "edge"})
    add(_reading("plant", "milli", "temp", (BUS_EPOCH + 3600) * 1000), {"environmentName": "plant", "deviceName": "milli"})
    add(_reading("Plant", "fast", "temp", BUS_EPOCH + 601.5))
    add({"environmentName": "plant", "deviceName": "nots", "metric": "temp", "value": 1.0})
    # Key checks: a missing key, a key that is not JSON, and a key naming another device.
    add(_reading("yard", "a", "load", BUS_EPOCH - 10))
    add(_reading("yard", "a", "load", BUS_EPOCH - 9), b"not json")
    add(_reading("yard", "a", "load", BUS_EPOCH - 8), {"environmentName": "yard", "deviceName": "b"})
    # Report size: "big" has 51 devices, one sent twice, plus a series with an empty device
    # name that does not count (53 rows, 51 counted); "edge" has exactly 50 series.
    for i in range(51):
        add(_reading("big", f"d{i:02d}", "m", BUS_EPOCH - 100))
    add(_reading("big", "d00", "m", BUS_EPOCH - 99))
    add(_reading("big", "", "m", BUS_EPOCH - 100))
    for i in range(50):
        add(_reading("edge", "d", f"m{i:02d}", BUS_EPOCH - 100))

    # Name variants: an ideographic space, a line separator, a tab and a space around differently
    # cased names; a zero-width space is not white space, so "dock\u200b" stays apart.
    for name in VARIANTS + ["dock\u200b"]:
        add(_reading(name, "n", "m", BUS_EPOCH - 50), {"environmentName": name, "deviceName": "n"})

    replies = []
    roff = iter(range(1_000))

    def reply(key, items, cid="c"):
        replies.append(_record("sensor-replies", next(roff), {"cid": cid, "items": items}, key))

    def item(env):
        return _reading(env, "d", "m", BUS_EPOCH)

    no_env = {k: v for k, v in _reading("x", "d", "m", BUS_EPOCH).items() if k != "environmentName"}
    reply({"environmentName": "plant"}, [item("plant"), item("yard"), no_env, item("Plant")], cid="mixed")
    reply({"environmentName": "plant"}, [item("plant")], cid="clean")
    reply({"environmentName": "plant"}, [], cid="empty")
    reply({"environmentName": "plant"}, [item("yard"), "not an object"], cid="bad-items")
    reply({"deviceName": "plant"}, [item("yard")], cid="no-key-environment")
    reply({"environmentName": "yard"}, [item("plant")], cid="foreign-only")

    folder = str(tmp_path_factory.mktemp("made-up-tables"))
    return _write_tables(folder, data_root, {"reading_feed": readings, "reply_feed": replies})


def _both(spark, folder, query, sql):
    got = bag(query(spark, folder).collect())
    assert got == bag(run_sql(folder, sql))
    return got


def test_clock_skew_devices(spark, made_up_dir):
    got = _both(spark, made_up_dir, batch.clock_skew_devices, batch.CLOCK_SKEW_DEVICES_SQL)
    # "edge" leads by exactly 600 s (not over ten minutes), "milli" sends milliseconds, "nots"
    # has no timestamp and the float timestamp of "Plant" is not an integer.
    assert got == bag([("plant", "fast", 3, 900)])


def test_timestamp_unit_anomalies(spark, made_up_dir):
    got = _both(spark, made_up_dir, batch.timestamp_unit_anomalies, batch.TIMESTAMP_UNIT_ANOMALIES_SQL)
    ms = (BUS_EPOCH + 3600) * 1000
    assert got == bag([("plant", "milli", 1, ms, ms)])


def test_key_payload_mismatch(spark, made_up_dir):
    got = _both(spark, made_up_dir, batch.key_payload_mismatch, batch.KEY_PAYLOAD_MISMATCH_SQL)
    reasons = sorted(r for *_, r in got.elements())
    assert reasons.count("no_key") == 1 + 51 + 1 + 1 + 50
    assert reasons.count("bad_key") == 1
    assert reasons.count("mismatch") == 1


def test_oversized_reports(spark, made_up_dir):
    got = _both(spark, made_up_dir, batch.oversized_reports, batch.OVERSIZED_REPORTS_SQL)
    assert got == bag([("big", 51)])


def test_cross_environment_replies(spark, made_up_dir):
    got = _both(spark, made_up_dir, batch.cross_environment_replies, batch.CROSS_ENVIRONMENT_REPLIES_SQL)
    # "mixed": the yard item, the item without environment and the differently cased one are foreign.
    assert got == bag([(0, 0, "mixed", "plant", 3), (0, 5, "foreign-only", "yard", 1)])


def test_report_chunks_split_at_the_limit(spark, made_up_dir):
    got = _both(spark, made_up_dir, batch.report_chunks, batch.REPORT_CHUNKS_SQL)
    shape = {(env, chunk): (chunks, [(i[1], i[2]) for i in items]) for env, chunk, chunks, items in got.elements()}
    big = [(f"d{i:02d}", "m") for i in range(51)]
    assert shape[("big", 0)] == (2, big[:50])
    assert shape[("big", 1)] == (2, big[50:])
    assert shape[("edge", 0)] == (1, [("d", f"m{i:02d}") for i in range(50)])
    assert ("edge", 1) not in shape


def test_name_variants_ignore_unicode_white_space_and_case(spark, made_up_dir):
    got = _both(spark, made_up_dir, batch.name_variants, batch.NAME_VARIANTS_SQL)
    assert got == bag([("dock", sorted(VARIANTS), 4)])
