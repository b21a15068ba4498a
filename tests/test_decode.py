"""Decoders and quarantine against the brute-force rules, on real and made-up payloads."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from sensorlake.operators import decode, encode
from sensorlake.operators.replies import cross_environment_replies
from sensorlake.plans import batch
from sensorlake.schemas import ENVELOPE
from sensorlake.sources import read_topic
from sensorlake.sources.topics import land_messages

from . import oracle
from .helpers import bag


def _envelopes(spark, payloads, keys=None):
    rows = []
    for i, p in enumerate(payloads):
        k = keys[i] if keys else None
        rows.append((k, p, "sensor-readings", 0, i, None, 0))
    return spark.createDataFrame(rows, ENVELOPE)


def test_decode_readings_matches_rules(spark, tables_dir):
    feed = oracle.load(tables_dir, "reading_feed")
    expected = bag(
        (r["partition"], r["offset"], r["environmentName"], r["deviceName"], r["metric"], r["value"], r["timestamp"])
        for r in oracle.readings(feed)
    )
    got = bag(batch.decode_readings(spark, tables_dir).collect())
    assert got == expected


def test_readings_are_decoded_in_one_generated_step(spark):
    plan = decode.valid_readings(_envelopes(spark, [b"{}"]).repartition(2), decode.SKIP)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate ") == 1


def test_fast_decoding_keeps_the_type_rules(spark):
    # Payloads made up for this test: what a typed parse alone would take for valid, or read otherwise.
    good = {"environmentName": '"7"', "deviceName": '""', "metric": '"true"', "value": "-0.0", "timestamp": "5"}

    def payload(**changed):
        return ("{" + ",".join(f'"{k}":{v}' for k, v in (good | changed).items()) + "}").encode()

    cases = [
        (payload(), None), (payload(metric='"]"'), None), (payload(value="NaN"), None),
        (payload(metric="7"), "metric:type"), (payload(deviceName="true"), "deviceName:type"),
        (payload(environmentName='{"a":1}'), "environmentName:type"), (payload(value='"NaN"'), "value:type"),
        (payload(timestamp="5.0"), "timestamp:type"), (payload(timestamp="null"), "timestamp:missing"),
        (payload()[:-1] + b',"timestamp":"x"}', "timestamp:type"),
        (payload() + b"," + payload(), "not_json"), (payload() + b'],"value":[' + payload(), "not_json"),
        (payload(metric='"m"').replace(b'"m"', b'"\xff"'), "not_json"),
    ]
    rows = decode.classify_readings(_envelopes(spark, [p for p, _ in cases])).orderBy("offset").collect()
    assert [r["reason"] for r in rows] == [reason for _, reason in cases]
    assert (rows[0]["environmentName"], rows[0]["deviceName"], str(rows[0]["value"]), rows[0]["timestamp"]) == ("7", "", "0.0", 5)


def test_reading_rejects_match_rules(spark, tables_dir):
    feed = oracle.load(tables_dir, "reading_feed")
    expected = bag(oracle.rejects(feed))
    got = bag(batch.reading_rejects(spark, tables_dir).collect())
    assert got == expected


def test_request_rejects_match_rules(spark, tables_dir):
    feed = oracle.load(tables_dir, "request_feed")
    expected = bag(oracle.rejects(feed, oracle.REQUEST_SPEC))
    got = bag(batch.request_rejects(spark, tables_dir).collect())
    assert got == expected


def test_bad_payload_reasons(spark):
    # Made-up payloads covering each rejection rule.
    good = {"environmentName": "e", "deviceName": "d", "metric": "m", "value": 52, "timestamp": 1700000000}
    cases = [
        (None, "empty"),
        (b"", "empty"),
        (b"{oops", "not_json"),
        (b"[1, 2]", "not_json"),
        (b"\xc3\x28", "not_json"),
        (json.dumps(good).replace('"', "'").encode(), "not_json"),
        (json.dumps(good).encode() + b" trailing", "not_json"),
        (json.dumps(good).encode() * 2, "not_json"),
        (json.dumps(good).encode() + b"," + json.dumps(good).encode(), "not_json"),
        (json.dumps({**good, "value": "52"}).encode(), "value:type"),
        (json.dumps({k: v for k, v in good.items() if k != "value"}).encode(), "value:missing"),
        (json.dumps({**good, "value": None}).encode(), "value:missing"),
        (json.dumps({**good, "timestamp": 1.5}).encode(), "timestamp:type"),
        (json.dumps({**good, "deviceName": 7}).encode(), "deviceName:type"),
        (json.dumps({k: v for k, v in good.items() if k != "environmentName"}).encode(), "environmentName:missing"),
        (json.dumps({**good, "x": 2}).encode(), None),
        (b'{"environmentName":"e","deviceName":"","metric":"m","value":NaN,"timestamp":5}', None),
    ]
    df = decode.classify_readings(_envelopes(spark, [c[0] for c in cases]))
    got = {r["offset"]: r["reason"] for r in df.select("offset", "reason").collect()}
    assert got == {i: c[1] for i, c in enumerate(cases)}


def test_integer_value_becomes_double(spark):
    sample = b'{"environmentName":"greenhouse 4","deviceName":"north probe","metric":"soil","value":17,"timestamp":1771234567}'
    row = decode.decode_readings(_envelopes(spark, [sample])).first()
    assert row["value"] == 17.0 and isinstance(row["value"], float)
    assert row["timestamp"] == 1771234567


def test_fail_mode_raises(spark):
    df = decode.decode_readings(_envelopes(spark, [b"{oops"]), on_invalid=decode.FAIL)
    try:
        df.collect()
    except Exception as e:
        assert "invalid reading" in str(e)
    else:
        raise AssertionError("a bad payload must stop the decoder in fail mode")


def test_reading_round_trip(spark):
    rows = [("barn 2", "loft probe", "dust", 31.75, 1770001111),
            ("e", "d", "m", float("nan"), 1), ("café", "客厅 x", "t", -3.0, 2)]
    df = spark.createDataFrame(rows, "environmentName string, deviceName string, metric string, value double, timestamp long")
    msgs = encode.encode_readings(df).select(
        F.col("key"), F.col("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    back = decode.decode_readings(msgs).drop("partition", "offset")
    assert bag(back.collect()) == bag(rows)
    keys = decode.decode_reading_keys(msgs).select("environmentName", "deviceName")
    assert bag(keys.collect()) == bag((r[0], r[1]) for r in rows)


def test_reply_items_are_checked_one_by_one(spark):
    good = {"environmentName": "7", "deviceName": "d", "metric": "m", "value": 5, "timestamp": 9}
    row = ("7", "d", "m", 5.0, 9)
    lists = [
        [good, good],
        [],
        [good, {"environmentName": "7"}],
        [None, good],
        ["text", good],
        [{**good, "value": "5"}, {**good, "timestamp": 1.5}, good],
        [{**good, "environmentName": 7}, good],
        {"0": good},
    ]
    values = [json.dumps({"cid": "c", "items": items}).encode() for items in lists]
    replies = decode.decode_replies(_envelopes(spark, values).withColumn("key", F.lit(b'{"environmentName":"7"}')))
    fields = ["offset", "item_index", "environmentName", "deviceName", "metric", "value", "timestamp"]
    whole = decode.flatten_replies(replies).select(fields)
    assert bag(whole.collect()) == bag([(0, 0, *row), (0, 1, *row), (1, *[None] * 6)])
    readings = decode.reported_readings(replies).select(fields)
    assert bag(readings.collect()) == bag(
        [(0, 0, *row), (0, 1, *row), (2, 0, *row), (3, 1, *row), (4, 1, *row), (5, 2, *row), (6, 1, *row)])
    # A number is not the environment's name, and a missing name is not either.
    foreign = cross_environment_replies(replies).select("offset", "foreign_items")
    assert bag(foreign.collect()) == bag([(6, 1)])


def test_landed_messages_read_as_a_topic(spark, scratch):
    rows = [(f"e{i % 3}", "d", "m", float(i), i) for i in range(50)]
    df = spark.createDataFrame(rows, "environmentName string, deviceName string, metric string, value double, timestamp long")
    land_messages(encode.encode_readings(df.repartition(3)), f"{scratch}/topic", "readings")
    records = read_topic(spark, f"{scratch}/topic")
    assert records.dropna(subset=["topic", "partition", "offset", "timestamp", "timestampType"]).count() == 50
    assert records.select("partition", "offset").distinct().count() == 50
    assert bag(decode.decode_readings(records).drop("partition", "offset").collect()) == bag(rows)


def test_a_payload_cannot_close_the_parser_s_wrapper(spark):
    # Made-up payloads that go on after the reading as if they knew how it is parsed.
    good = '{"environmentName":"e","deviceName":"d","metric":"m","value":52,"timestamp":1700000000}'
    bad = ['],"z":[0', '],"end":1}', '] , "z" : [0', f'],"value":[{good}', "]}", f",{good}", " x"]
    fine = [good, good[:-1] + ',"x":["a"],"y":NaN}', good[:-1] + r',"x":"],\"z\":[0"}']
    rows = decode.classify_readings(_envelopes(spark, [p.encode() for p in [*(good + b for b in bad), "1],\"value\":[" + good, *fine]]))
    assert [r.reason for r in rows.orderBy("offset").collect()] == ["not_json"] * (len(bad) + 1) + [None] * len(fine)
    cids = ['{"environmentName":"e","cid":"c"}' + end for end in ("", '],"z":[0')]
    assert [r.cid for r in decode.decode_requests(_envelopes(spark, [c.encode() for c in cids])).collect()] == ["c"]
    keys = decode.decode_reading_keys(_envelopes(spark, [None], [b'{"environmentName":"e","deviceName":"d"}],"z":[0']))
    assert keys.first().environmentName is None


def test_a_payload_is_checked_once_however_many_fields_are(spark):
    # The plan names the search for a closed wrapper once per time that it runs on a record.
    readings = decode.valid_readings(_envelopes(spark, [b"{}"]), decode.SKIP)
    assert readings._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1
