"""The report service: answer each report request from the current state table.

Requests stream from the requests topic.  Every micro-batch re-reads the state
table (a static Parquet side would go stale), restricted by partition to the
environments the batch asks for, reduces it to one item list per environment,
joins it to the batch's requests and writes one reply per request.  Replies are
appended per micro-batch; a batch re-run after a failure answers its requests
again (delivery is at-least-once, as on the bus; clients match replies by
``cid``), and :func:`read_replies` keeps the latest reply of each request.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import decode, encode, reports
from ..operators.latest import latest_per_series
from ..operators.replies import requests_by_cid
from ..schemas import REPORT
from ..sources.storage import cut_lineage, exists
from ..sources.topics import REPLIES_TOPIC
from .feed import _trigger, read_state, state_written_at


REPLY_GOAL_SECONDS = 60
WATCHED = ("batch_id long, sentAt timestamp, replies long, longest_wait_seconds double, mean_wait_seconds double, "
           "state_age_seconds double, slow boolean")


def _seconds_since(instant: float | None) -> float | None:
    return None if instant is None else time.time() - instant


def answer_requests(requests: DataFrame, state_root: str) -> DataFrame:
    """Replies for a batch of decoded requests: request partition/offset, cid, environmentName, items, requestedAt."""
    spark = requests.sparkSession
    wanted = requests.where(F.col("environmentName") != F.lit(""))
    # The semi join keeps requested environments only; Spark prunes the table's partitions by it when they are few.
    state = read_state(spark, state_root).join(wanted.select("environmentName").distinct(), "environmentName", "left_semi")
    answered = reports.assemble_reports(wanted, state)
    return answered.select(
        F.col("partition").alias("request_partition"),
        F.col("offset").alias("request_offset"),
        "cid", "environmentName", "items", "requestedAt",
    )


def reply_records(replies: DataFrame) -> DataFrame:
    """Replies as bus records: key, value, topic, the send time, and the request they answer."""
    return encode.encode_reports(replies, "request_partition", "request_offset").select(
        "key", "value", F.lit(REPLIES_TOPIC).alias("topic"),
        F.current_timestamp().alias("timestamp"),
        "request_partition", "request_offset",
    )


def start_report_service(
    request_envelopes: DataFrame,
    state_root: str,
    replies_root: str | None,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
    kafka_servers: str | None = None,
    kafka_topic: str = REPLIES_TOPIC,
    watch_root: str | None = None,
) -> StreamingQuery:
    """Start the service answering every valid request of ``request_envelopes``.

    Replies go to ``replies_root`` (one folder per micro-batch) and, when
    ``kafka_servers`` is given, to ``kafka_topic`` on that cluster.  With
    ``watch_root``, every micro-batch adds a row to the table there that tells how
    long its requests waited, see :func:`read_watch`.
    """
    requests = decode.decode_requests(request_envelopes)

    def reply(batch: DataFrame, batch_id: int) -> None:
        answers, seen = answer_requests(batch, state_root), Observation()
        if watch_root:
            state_age = _seconds_since(state_written_at(batch.sparkSession, state_root))
            answers = answers.observe(seen, F.count("*").alias("replies"), F.min("requestedAt").alias("first"),
                                      F.mean(F.unix_micros("requestedAt") / 1e6).alias("mean"))
        out = reply_records(answers)
        if kafka_servers and replies_root:
            out = out.persist()
        if replies_root:
            out.write.mode("append").parquet(f"{replies_root}/batch_id={batch_id}")
        if kafka_servers:
            (out.select("key", "value").write.format("kafka")
             .option("kafka.bootstrap.servers", kafka_servers).option("topic", kafka_topic).save())
        if kafka_servers and replies_root:
            out.unpersist()
        if watch_root and (found := seen.get)["replies"]:
            longest = _seconds_since(found["first"].timestamp())
            row = (batch_id, datetime.now(timezone.utc), found["replies"], longest, _seconds_since(found["mean"]), state_age,
                   longest > REPLY_GOAL_SECONDS)
            batch.sparkSession.createDataFrame([row], WATCHED).coalesce(1).write.mode("append").parquet(watch_root)

    writer = requests.writeStream.foreachBatch(reply).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_watch(spark: SparkSession, watch_root: str) -> DataFrame:
    """How the service kept its one-minute goal: a row for every micro-batch that sent replies.

    ``slow`` marks those whose longest wait, from the request's time on the bus
    until all replies were sent, missed the goal.  ``state_age_seconds`` is the time
    since the feed last wrote to the state table (null: never).  A micro-batch that
    was repeated after a failure is listed again.
    """
    return spark.read.schema(WATCHED).parquet(watch_root) if exists(spark, watch_root) else spark.createDataFrame([], WATCHED)


def read_replies(spark, replies_root: str) -> DataFrame:
    """Replies written by the service, one per request (the latest if a batch was replayed).

    Columns: request_partition, request_offset, cid, environmentName, items.
    """
    rows = (
        spark.read.parquet(replies_root)
        .groupBy("request_partition", "request_offset")
        .agg(F.max(F.struct("timestamp", "key", "value")).alias("_r"))
        .select("request_partition", "request_offset", "_r.key", "_r.value")
    )
    key = F.from_json(F.col("key").cast("string"), "environmentName string")
    value = F.from_json(F.col("value").cast("string"), REPORT, {"allowNonNumericNumbers": "true"})
    return rows.select(
        F.col("request_partition").cast("int").alias("request_partition"),
        F.col("request_offset").cast("long").alias("request_offset"),
        value["cid"].alias("cid"),
        key["environmentName"].alias("environmentName"),
        value["items"].alias("items"),
    )


def answer_missed(requests: DataFrame, replies: DataFrame, readings: DataFrame, sent_root: str) -> DataFrame:
    """Answer every requested cid that has no reply, once, from the latest of ``readings``; returns the requests answered.

    ``replies`` are those on the bus.  New replies go to ``sent_root`` (see
    :func:`read_replies`), and what is there already counts as answered.
    """
    spark = requests.sparkSession
    answered = replies.select("cid")
    if exists(spark, sent_root):
        answered = answered.unionByName(read_replies(spark, sent_root).select("cid"))
    missed = cut_lineage(requests_by_cid(requests).join(answered.distinct(), "cid", "left_anti"))
    if not missed.isEmpty():
        latest = latest_per_series(reports.of_environments(reports.reportable(readings), missed))
        new = reports.assemble_reports(missed, latest).withColumnsRenamed(
            {"partition": "request_partition", "offset": "request_offset"})
        reply_records(new).write.mode("append").parquet(sent_root)
    return missed
