"""The windowed feed with clocks that run ahead and counts in other units."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sensorlake.operators import decode, history, latest, quality, series
from sensorlake.schemas import ARCHIVE_ROW
from sensorlake.sources import read_partitioned, read_topic, stream_topic
from sensorlake.streaming import feed
from sensorlake.streaming.replay import replay_daily

START = 1_777_000_200  # a made-up bus time, on a window border


def _land(spark, folder, rows):
    """One file of made-up records: (offset, bus second, device timestamp, value)."""
    records = [(
        b'{"environmentName":"e","deviceName":"d"}',
        json.dumps({"environmentName": "e", "deviceName": "d", "metric": "m", "value": value, "timestamp": stamp}).encode(),
        "sensor-readings", 0, offset, dt.datetime.fromtimestamp(START + bus), 0) for offset, bus, stamp, value in rows]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    spark.createDataFrame(records, schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("mode", ["complete", "update", "append"])
def test_no_reading_is_lost_for_its_size(spark, scratch, mode):
    _land(spark, f"{scratch}/in", [(0, 0, START, 1.0), (1, 10, (START + 10) * 1000, 2.0), (2, 20, (START + 20) * 10**6, 3.0)])
    _land(spark, f"{scratch}/in", [(3, 900, START + 900, 4.0)])  # not late: the big counts closed nothing
    _land(spark, f"{scratch}/in", [(4, 1800, START + 30, 5.0)])  # late in update and append mode
    _land(spark, f"{scratch}/in", [(5, 9000, START + 9000, 6.0)])
    feed.start_window_feed(stream_topic(spark, f"{scratch}/in", max_files_per_trigger=1), f"{scratch}/out",
                           f"{scratch}/ck", mode=mode, on_invalid="skip", available_now=True).awaitTermination()
    rows = feed.read_window_output(spark, f"{scratch}/out", mode).selectExpr(
        "unix_seconds(window_start)", "value", "timestamp").collect()
    found = {tuple(r) for r in rows}
    if mode == "complete":
        assert {r[1] for r in found} == {5.0, 2.0, 3.0, 4.0, 6.0}
        assert sum(r[0] is None for r in found) == 2
        assert spark.read.parquet(f"{scratch}/out").count() == 6  # each batch wrote the windows it changed
    else:
        expected = {(START, 3.0, (START + 20) * 10**6), (START + 900, 4.0, START + 900)}
        assert found - {(START + 9000, 6.0, START + 9000)} == expected


def test_state_batches_write_few_files(spark, scratch):
    rows = spark.range(4000).selectExpr(
        "concat('e', id % 40) AS environmentName", "concat('d', id) AS deviceName", "'m' AS metric", "1D AS value", "id AS timestamp").repartition(8)
    feed._append_batch(f"{scratch}/state", ("environmentName",))(rows, 0)
    files = spark.read.parquet(f"{scratch}/state").inputFiles()
    assert len(files) <= 40 + 8
    assert spark.read.parquet(f"{scratch}/state").count() == 4000


@pytest.mark.parametrize("mode", ["update", "append"])
def test_daily_replay_drops_readings_of_closed_windows(spark, scratch, mode):
    day = 86400
    _land(spark, f"{scratch}/in", [
        (0, 0, START, 1.0), (1, 60, START + 60, 2.0), (2, day, START + day, 3.0),
        (3, 2 * day, START + 120, 9.0),  # two days late: its window is closed
        (4, 2 * day, START + 2 * day, 4.0), (5, 3 * day, START + 3 * day, 5.0)])
    replay_daily(read_topic(spark, f"{scratch}/in"), scratch, lambda stream: feed.start_window_feed(
        stream, f"{scratch}/out", f"{scratch}/ck", mode=mode, available_now=True))
    rows = feed.read_window_output(spark, f"{scratch}/out", mode).selectExpr("unix_seconds(window_start)", "value").collect()
    expected = {(START, 2.0), (START + day, 3.0), (START + 2 * day, 4.0), (START + 3 * day, 5.0)}
    # The last window is still open in append mode.
    assert sorted(map(tuple, rows)) == sorted(expected - ({(START + 3 * day, 5.0)} if mode == "append" else set()))


def test_every_64_bit_timestamp_passes(spark, scratch):
    lowest, highest = -2**63, 2**63 - 1
    stamps = [lowest, lowest + 1, -1, 0, 300, highest - 1, highest]
    _land(spark, f"{scratch}/reading_feed.parquet", [(i, i, stamp, float(i)) for i, stamp in enumerate(stamps)])
    envelopes = read_topic(spark, f"{scratch}/reading_feed.parquet")
    readings = decode.valid_readings(envelopes)
    assert {r.timestamp for r in latest.latest_per_window(readings).collect()} == {lowest + 1, -1, 0, 300, highest}
    assert latest.daily_last_values(readings).count() == 4
    gaps = {(r.gap_start, r.gap_end): r.gap_seconds for r in series.series_gaps(readings).collect()}
    assert gaps == {(lowest + 1, -1): -lowest - 2, (300, highest - 1): highest - 301}
    wide = readings.where(f"timestamp in ({lowest + 1}, {highest})")  # a silence too long for 64 bits
    assert [r.gap_seconds for r in series.series_gaps(wide).collect()] == [None]
    assert series.series_send_interval(wide).first().median_gap_seconds == 2.0**64
    assert history.status_history(readings).count() == len(stamps)
    assert sum(r.readings for r in history.hourly_metric_rollup(readings).collect()) == len(stamps)
    assert quality.clock_skew_devices(readings).collect() == []

    def stream():
        return stream_topic(spark, f"{scratch}/reading_feed.parquet")

    feed.start_archive(stream(), f"{scratch}/archive", f"{scratch}/ck-a", available_now=True).awaitTermination()
    assert read_partitioned(spark, f"{scratch}/archive", ARCHIVE_ROW).count() == len(stamps)
    for mode in ("complete", "update"):
        feed.start_window_feed(stream(), f"{scratch}/{mode}", f"{scratch}/ck-{mode}", mode=mode, available_now=True).awaitTermination()
        assert feed.read_window_output(spark, f"{scratch}/{mode}", mode).count() > 0
