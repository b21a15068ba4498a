"""Report operators: answer requests with the latest readings of their environment.

The expensive side of a report is the state (one row per series), so it is
reduced to one row per environment *before* it meets the requests: each
environment's items are nested once and every request of that environment
reuses them.  The join is an equi-join on the environment name; Spark (with
AQE) broadcasts whichever side its statistics prove small and otherwise
shuffles both on the key, splitting a skewed environment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import (
    ITEMS,
    MISSING_DEVICE,
    MISSING_METRIC,
    MISSING_TIMESTAMP,
    MISSING_VALUE,
    READING_COLUMNS,
    SERIES,
)
from ..sources.storage import cut_lineage
from .latest import latest_per_series


def _item_sort_key() -> Column:
    # Sorting structs orders by their first fields, so deviceName, metric lead.
    return F.struct("deviceName", "metric", "environmentName", "value", "timestamp")


def _as_items(sorted_keys: Column) -> Column:
    return F.transform(
        sorted_keys,
        lambda x: F.struct(
            x["environmentName"].alias("environmentName"),
            x["deviceName"].alias("deviceName"),
            x["metric"].alias("metric"),
            x["value"].alias("value"),
            x["timestamp"].alias("timestamp"),
        ),
    )


def reportable(latest: DataFrame) -> DataFrame:
    """Series that may appear in a report: those with a non-empty device name."""
    return latest.where(F.col("deviceName") != F.lit(""))


def of_environments(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """The readings of environments that ``requests`` name; the others are left out before any grouping."""
    return readings.join(requests.select("environmentName").distinct(), "environmentName", "left_semi")


def items_by_environment(latest: DataFrame) -> DataFrame:
    """One row per environment: ``items`` sorted by deviceName then metric, and ``item_count``.

    ``latest`` holds one row per series (see :func:`latest_per_series`).
    """
    return (
        latest.groupBy("environmentName")
        .agg(F.sort_array(F.collect_list(_item_sort_key())).alias("_sorted"))
        .select(
            "environmentName",
            _as_items(F.col("_sorted")).alias("items"),
            F.size("_sorted").cast("int").alias("item_count"),
        )
    )


def empty_items() -> Column:
    return F.array().cast(ITEMS)


def assemble_reports(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """One report per request row with a non-empty environment.

    ``requests`` needs ``environmentName``; its other columns are kept.  Items
    are the reportable latest rows of exactly that environment, sorted, or []
    when there are none.  Requests for the empty environment get no report.
    """
    wanted = requests.where(F.col("environmentName") != F.lit(""))
    by_env = items_by_environment(reportable(latest)).select("environmentName", "items")
    return wanted.join(by_env, "environmentName", "left").withColumn(
        "items", F.coalesce(F.col("items"), empty_items())
    )


def all_environment_reports(readings: DataFrame) -> DataFrame:
    """One report per non-empty environment seen in ``readings``, [] when it has no reportable series."""
    latest = cut_lineage(latest_per_series(readings))
    envs = latest.where(F.col("environmentName") != F.lit("")).select("environmentName").distinct()
    by_env = items_by_environment(reportable(latest))
    return envs.join(by_env, "environmentName", "left").select(
        "environmentName",
        F.coalesce(F.col("item_count"), F.lit(0)).cast("int").alias("item_count"),
        F.coalesce(F.col("items"), empty_items()).alias("items"),
    )


def report_chunks(readings: DataFrame, max_items: int = 50) -> DataFrame:
    """Each environment's report split into numbered chunks of at most ``max_items`` items.

    Items are numbered within their environment by a distributed ranking (see
    :func:`rank_within`), so neither the numbering nor any array ever holds
    more than one chunk of a large environment in one place.  An environment
    without reportable series gives one empty chunk 0 of 1.
    """
    from .ranking import rank_within

    latest = cut_lineage(latest_per_series(readings))
    envs = latest.where(F.col("environmentName") != F.lit("")).select("environmentName").distinct()
    items = reportable(latest).where(F.col("environmentName") != F.lit(""))
    totals = items.groupBy("environmentName").agg(F.count(F.lit(1)).alias("_n"))
    ranked = rank_within(items, ["environmentName"], ["deviceName", "metric"], out="_rank")
    chunks = (
        ranked.withColumn("chunk", F.floor((F.col("_rank") - 1) / F.lit(max_items)).cast("int"))
        .groupBy("environmentName", "chunk")
        .agg(F.sort_array(F.collect_list(_item_sort_key())).alias("_sorted"))
        .join(totals, "environmentName")
        .select(
            "environmentName", "chunk",
            F.ceil(F.col("_n") / F.lit(max_items)).cast("int").alias("chunks"),
            _as_items(F.col("_sorted")).alias("items"),
        )
    )
    empty = envs.join(totals.select("environmentName"), "environmentName", "left_anti").select(
        "environmentName", F.lit(0).alias("chunk"), F.lit(1).alias("chunks"), empty_items().alias("items")
    )
    return chunks.unionByName(empty)


def flat_report_rows(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """Flat left join of requests to the latest rows of their environment, with sentinel defaults.

    Every request (the empty environment included) meets every series of its
    environment; a request that meets none keeps one row with deviceName "",
    metric "", the most negative double and the most negative long.
    """
    joined = requests.join(latest, "environmentName", "left")
    matched = F.col("metric").isNotNull() | F.col("deviceName").isNotNull()
    return joined.select(
        F.col("partition").alias("request_partition"),
        F.col("offset").alias("request_offset"),
        "cid", "requestedAt", "environmentName",
        F.when(matched, F.col("deviceName")).otherwise(F.lit(MISSING_DEVICE)).alias("deviceName"),
        F.when(matched, F.col("metric")).otherwise(F.lit(MISSING_METRIC)).alias("metric"),
        F.when(matched, F.col("timestamp")).otherwise(F.lit(MISSING_TIMESTAMP)).cast("long").alias("timestamp"),
        F.when(matched, F.col("value")).otherwise(F.lit(MISSING_VALUE)).cast("double").alias("value"),
    )


def oversized_reports(readings: DataFrame, max_items: int = 50) -> DataFrame:
    """Environments whose report would carry more than ``max_items`` items."""
    series = (
        readings.where((F.col("environmentName") != F.lit("")) & (F.col("deviceName") != F.lit("")))
        .select(*SERIES)
        .distinct()
    )
    return (
        series.groupBy("environmentName")
        .agg(F.count(F.lit(1)).alias("item_count"))
        .where(F.col("item_count") > F.lit(max_items))
    )


def as_of_reports(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Answer each request with only the readings that had reached the bus by its time.

    ``requests``: valid requests (partition, offset, requestedAt, cid,
    environmentName); ``readings``: valid readings with ``recordTime``.  Each
    request is paired with the reportable series of its environment that existed
    by then, and an as-of lookup finds each pair's latest row among readings
    recorded at or before the request.
    """
    from .asof import as_of_max

    # Both inputs are read more than once; decode them a single time.
    wanted = cut_lineage(requests.where(F.col("environmentName") != F.lit("")))
    rows = cut_lineage(
        of_environments(reportable(readings), wanted)
        .select(*SERIES, "value", "timestamp", "recordTime")
    )
    first_seen = rows.groupBy(*SERIES).agg(F.min("recordTime").alias("_first"))
    pairs = wanted.join(first_seen, "environmentName").where(F.col("_first") <= F.col("requestedAt"))
    # One row per (series, bus time) with its latest row, combined map-side: an
    # hour bucket of even the hottest series then holds at most one row per
    # distinct bus time, however many copies arrived.
    arrivals = rows.groupBy(*SERIES, "recordTime").agg(F.max(F.struct("timestamp", "value")).alias("_tv"))
    looked = as_of_max(
        arrivals, pairs.select("partition", "offset", *SERIES, "requestedAt"), SERIES, "recordTime", "requestedAt",
        "_tv", out="_latest",
    )
    items = (
        looked.where(F.col("_latest").isNotNull())
        .select(
            "partition", "offset",
            F.struct(
                "deviceName", "metric", "environmentName",
                F.col("_latest.value").alias("value"), F.col("_latest.timestamp").alias("timestamp"),
            ).alias("_k"),
        )
        .groupBy("partition", "offset")
        .agg(F.sort_array(F.collect_list("_k")).alias("_sorted"))
        .select("partition", "offset", _as_items(F.col("_sorted")).alias("items"))
    )
    return wanted.join(items, ["partition", "offset"], "left").select(
        F.col("partition").alias("request_partition"),
        F.col("offset").alias("request_offset"),
        "cid", "environmentName", "requestedAt",
        F.coalesce(F.col("items"), empty_items()).alias("items"),
    )
