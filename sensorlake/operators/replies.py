"""Request/reply audits: matching by correlation id, latency, SLA, isolation, freshness.

Requests and replies are each reduced to one row per correlation id before they
meet, so every join is between two id-keyed tables and never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import floor_div, utc_day_of_timestamp
from ..schemas import SERIES
from .asof import as_of_max
from .reports import as_of_reports

SLA_MICROS = 60 * 1_000_000


def requests_by_cid(requests: DataFrame) -> DataFrame:
    """Valid requests with a non-empty environment, one row per cid.

    firstRequestedAt is the earliest request time; partition, offset and environmentName
    are those of the earliest record (ties: lowest partition, then offset); requests counts records.
    """
    first = F.min(F.struct("requestedAt", "partition", "offset", "environmentName"))
    return (
        requests.where(F.col("environmentName") != F.lit(""))
        .groupBy("cid")
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("requests"))
        .select(
            "cid",
            F.col("_first.environmentName").alias("environmentName"),
            F.col("_first.requestedAt").alias("firstRequestedAt"),
            "requests", "_first.partition", "_first.offset",
        )
    )


def replies_by_cid(replies: DataFrame) -> DataFrame:
    """One row per replied cid: replies, firstRepliedAt, lastRepliedAt."""
    return replies.groupBy("cid").agg(
        F.count(F.lit(1)).alias("replies"),
        F.min("repliedAt").alias("firstRepliedAt"),
        F.max("repliedAt").alias("lastRepliedAt"),
    )


def _latency_ms(replied: str, requested: str):
    return floor_div(F.unix_micros(replied) - F.unix_micros(requested), 1000)


def request_reply_match(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Every requested cid with its reply count, first reply time and latency in milliseconds."""
    joined = requests_by_cid(requests).join(replies_by_cid(replies), "cid", "left")
    return joined.select(
        "cid", "environmentName", "firstRequestedAt", "requests",
        F.coalesce(F.col("replies"), F.lit(0)).alias("replies"),
        "firstRepliedAt",
        _latency_ms("firstRepliedAt", "firstRequestedAt").alias("latency_ms"),
    )


def reply_sla_daily(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Per UTC day of the first request: cids, answered cids, those answered within 60 s, share."""
    m = requests_by_cid(requests).join(replies_by_cid(replies), "cid", "left")
    latency = F.unix_micros("firstRepliedAt") - F.unix_micros("firstRequestedAt")
    return (
        m.groupBy(utc_day_of_timestamp(F.col("firstRequestedAt")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count("firstRepliedAt").alias("answered"),
            F.count(F.when(latency <= F.lit(SLA_MICROS), F.lit(1))).alias("within_60s"),
        )
        .withColumn("share_within", F.col("within_60s") / F.col("requests"))
    )


def reply_latency_quantiles(requests: DataFrame, replies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day of the first request: answered cids and approximate p50, p90, p99 latency (ms)."""
    m = request_reply_match(requests, replies).where(F.col("latency_ms").isNotNull())
    q = F.percentile_approx(F.col("latency_ms").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        m.groupBy(utc_day_of_timestamp(F.col("firstRequestedAt")).alias("day"))
        .agg(F.count(F.lit(1)).alias("answered"), q.alias("_q"))
        .select("day", "answered", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def unanswered_requests(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Requested cids with no reply of the same cid."""
    replied = replies.select("cid").distinct()
    return (
        requests_by_cid(requests)
        .join(replied, "cid", "left_anti")
        .select("cid", "environmentName", "firstRequestedAt")
    )


def duplicate_replies(replies: DataFrame) -> DataFrame:
    """Cids answered more than once."""
    return replies_by_cid(replies).where(F.col("replies") >= 2)


def orphan_replies(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Replies whose cid matches no valid request record of any environment."""
    requested = requests.select("cid").distinct()
    return replies.join(requested, "cid", "left_anti").select("partition", "offset", "cid", "repliedAt")


def cross_environment_replies(replies: DataFrame) -> DataFrame:
    """Replies carrying items whose environment is not exactly the one in the reply key."""
    key_env = F.col("report_environment")
    foreign = F.size(F.filter("items", lambda item: ~item["environmentName"].eqNullSafe(key_env)))
    return (
        replies.where(key_env.isNotNull() & F.forall("items", lambda item: item["is_object"]))
        .select("partition", "offset", "cid", key_env.alias("key_environment"), foreign.cast("long").alias("foreign_items"))
        .where(F.col("foreign_items") > 0)
    )


def reply_freshness_audit(items: DataFrame, readings: DataFrame) -> DataFrame:
    """Each replied item against the newest reading of its series that had arrived by the reply time.

    ``items`` has one row per reported reading; ``readings`` are valid
    readings with their record time.  An as-of lookup per series (see
    :func:`as_of_max`) avoids joining items to whole series histories.
    """
    probes = items.select("partition", "offset", "item_index", *SERIES, "timestamp", "repliedAt")
    # One row per (series, bus time) with its greatest device time: combined
    # map-side, and it bounds each hour bucket of even the hottest series by
    # the clock's resolution rather than by how many copies arrived.  Hour
    # buckets suit per-series keys, which mostly send at most once a minute.
    arrivals = readings.groupBy(*SERIES, "recordTime").agg(F.max("timestamp").alias("timestamp"))
    looked_up = as_of_max(
        arrivals, probes, SERIES, "recordTime", "repliedAt", "timestamp",
        out="latest_timestamp",
    )
    return looked_up.select(
        "partition", "offset", "item_index", *SERIES, "timestamp", "latest_timestamp",
        F.try_subtract("latest_timestamp", "timestamp").alias("behind_seconds"),
    )


def report_freshness_lag(replies: DataFrame, readings: DataFrame) -> DataFrame:
    """Per reply, how old its environment's data on the bus was when the reply was sent.

    ``replies`` are decoded replies; the environment is the one in the reply key
    (replies without one are left out).  ``newestReadingAt`` is the record time
    of the newest valid reading of that environment that had arrived by the
    reply time (an as-of lookup, see :func:`as_of_max`), and ``lag_seconds`` the
    reply time minus it, exact to the microsecond; both null when no reading of
    the environment had arrived.
    """
    probes = replies.where(F.col("report_environment").isNotNull()).select(
        "partition", "offset", "cid", F.col("report_environment").alias("environmentName"), "repliedAt"
    )
    # Only arrival times matter, so readings reduce to distinct (environment,
    # record time) pairs first (combined map-side, hashed on the time as well,
    # so a hot environment spreads).  With minute buckets, each sorted group
    # then holds at most one environment-minute of distinct bus times, bounded
    # by the clock's resolution rather than by how many readings arrived.
    arrivals = readings.select("environmentName", "recordTime").distinct()
    looked_up = as_of_max(
        arrivals, probes, ["environmentName"], "recordTime", "repliedAt", "recordTime",
        out="newestReadingAt", bucket_seconds=60,
    )
    lag_micros = F.unix_micros("repliedAt") - F.unix_micros("newestReadingAt")
    return looked_up.select(
        "partition", "offset", "cid", "environmentName", "repliedAt", "newestReadingAt",
        (lag_micros / F.lit(1_000_000)).alias("lag_seconds"),
    )


def replay_replies(replies: DataFrame, readings: DataFrame) -> DataFrame:
    """Past ``replies`` made anew from the readings that had reached the bus by their time: partition, offset, cid, items.

    Replies without an environment in their key are left out.
    """
    asked = replies.where(F.col("report_environment") != "").select(
        "partition", "offset", "cid", F.col("report_environment").alias("environmentName"), F.col("repliedAt").alias("requestedAt"))
    return as_of_reports(asked, readings).select(
        F.col("request_partition").alias("partition"), F.col("request_offset").alias("offset"), "cid", "environmentName", "items")


def reply_differences(new: DataFrame, replies: DataFrame) -> DataFrame:
    """Per reply made anew: its items, and how many the old reply lacked, had too many, or had with another time.

    Replies of which some item is not a reading are left out.  Items are matched
    by series; the newest counts where a reply repeats one.
    """
    key = ["partition", "offset"]
    old = replies.where(F.forall("items", lambda item: item["is_reading"]))

    def items(rows: DataFrame, column: str) -> DataFrame:
        return rows.select(*key, F.explode("items").alias("item")).select(
            *key, *[f"item.{c}" for c in SERIES], F.col("item.timestamp").alias(column))

    matched = (items(new, "new").unionByName(items(old, "old"), allowMissingColumns=True)
               .groupBy(*key, *SERIES).agg(F.max("new").alias("new"), F.max("old").alias("old")))
    counted = {"new_items": "new IS NOT NULL", "added": "old IS NULL", "dropped": "new IS NULL", "newer": "new > old", "older": "new < old"}
    found = matched.groupBy(*key).agg(*[F.count_if(F.expr(test)).alias(name) for name, test in counted.items()])
    compared = new.select(*key, "cid").join(old.select(*key), key, "left_semi")
    return compared.join(found, key, "left").fillna(0, list(counted))
