"""Feed data-quality checks: clocks, units, names, schema drift, keys, lateness, load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import payloads as P
from ..functions.time import MAX_PLAUSIBLE_SECONDS
from ..schemas import READING_FIELDS
from ..sources.storage import cut_lineage
from .names import plain_name

DEVICE = ("environmentName", "deviceName")


def _plausible(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("timestamp") <= F.lit(MAX_PLAUSIBLE_SECONDS))


def arrival_lag_seconds() -> Column:
    """Bus time minus device time, in (fractional) seconds: how late a reading reached the bus."""
    return F.unix_micros("recordTime") / F.lit(1_000_000) - F.col("timestamp")


def timestamp_unit_anomalies(readings: DataFrame) -> DataFrame:
    """Devices sending timestamps too large for epoch seconds (likely milliseconds)."""
    return (
        readings.where(F.col("timestamp") > F.lit(MAX_PLAUSIBLE_SECONDS))
        .groupBy(*DEVICE)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("timestamp").alias("min_timestamp"),
            F.max("timestamp").alias("max_timestamp"),
        )
    )


def clock_skew_devices(readings: DataFrame, max_lead_seconds: int = 600) -> DataFrame:
    """Devices whose time runs ahead of the bus time by more than ``max_lead_seconds``."""
    lead = F.try_subtract(F.col("timestamp"), F.unix_seconds("recordTime"))  # null where far too small for 64 bits
    return (
        _plausible(readings)
        .select(*DEVICE, lead.alias("_lead"))
        .where(F.col("_lead") > F.lit(max_lead_seconds))
        .groupBy(*DEVICE)
        .agg(F.count(F.lit(1)).alias("records"), F.max("_lead").alias("max_lead_seconds"))
    )


def late_arrivals_by_environment(readings: DataFrame, max_delay_seconds: int = 300) -> DataFrame:
    """Per environment: readings counted, those reaching the bus late, and their share."""
    delay = arrival_lag_seconds()
    return (
        _plausible(readings)
        .groupBy("environmentName")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(delay > F.lit(max_delay_seconds), F.lit(1))).alias("late"),
        )
        .withColumn("late_share", F.col("late") / F.col("records"))
    )


def feed_lag_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate arrival-lag quantiles (p50, p95, p99) per environment.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot
    environment aggregates partially on every task; rank error is at most
    1/``accuracy`` of the group.
    """
    q = F.percentile_approx(arrival_lag_seconds(), [0.5, 0.95, 0.99], accuracy)
    return (
        _plausible(readings)
        .groupBy("environmentName")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
        .select(
            "environmentName", "records",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"),
        )
    )


def name_variants(readings: DataFrame) -> DataFrame:
    """Environment names that differ only in case or surrounding white space.

    Distinct raw names are found first (one row per spelling), so the grouping
    by normalized name works on spellings, not on readings.
    """
    normalized = plain_name(F.col("environmentName"))
    spellings = readings.groupBy("environmentName").agg(F.count(F.lit(1)).alias("_n"))
    return (
        spellings.groupBy(normalized.alias("normalized"))
        .agg(
            F.sort_array(F.collect_list("environmentName")).alias("spellings"),
            F.sum("_n").alias("records"),
        )
        .where(F.size("spellings") >= 2)
    )


def payload_extra_fields(envelopes: DataFrame) -> DataFrame:
    """Top-level payload fields outside the reading schema, with record counts and first sighting."""
    parsed = P.parsed_value(F.col("value"), P.parse_strictly(F.col("value"), "MAP<STRING, VARIANT>"))
    is_object = F.coalesce(F.call_function("is_valid_utf8", F.col("value")), F.lit(False)) & ~P.is_empty(F.col("value"))
    keys = F.array_distinct(F.map_keys(parsed))
    known = F.array(*[F.lit(n) for n in READING_FIELDS])
    return (
        envelopes.where(is_object)
        .select(F.col("timestamp").alias("recordTime"), F.explode(F.array_except(keys, known)).alias("field"))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("records"), F.min("recordTime").alias("first_seen"))
    )


def key_payload_mismatch(classified: DataFrame) -> DataFrame:
    """Valid reading records whose bus key would shard them wrongly.

    ``classified`` is :func:`..operators.decode.classify_readings` output.
    Reasons: ``no_key`` (null or empty key), ``bad_key`` (not a JSON object
    with string environmentName and deviceName), ``mismatch`` (names differ).
    """
    from .decode import key_columns

    key = F.col("key")
    env, dev = F.col("key_environmentName"), F.col("key_deviceName")
    reason = (
        F.when(P.is_empty(key), F.lit("no_key"))
        .when(env.isNull() | dev.isNull(), F.lit("bad_key"))
        .when(
            (env != F.col("environmentName")) | (dev != F.col("deviceName")),
            F.lit("mismatch"),
        )
    )
    valid = classified.where(F.col("reason").isNull()).select(
        "key", "partition", "offset", "environmentName", "deviceName"
    )
    return (
        key_columns(valid, P.READING_KEY_SPEC)
        .select("partition", "offset", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def busiest_environments(readings: DataFrame, top: int = 10) -> DataFrame:
    """Top ``top`` environments by valid records, ties by name; share of all valid records.

    Counts are aggregated per environment first, so the ranking window sorts
    one row per environment.
    """
    # Read for the total and for the ranking: counted once.
    per_env = cut_lineage(readings.groupBy("environmentName").agg(F.count(F.lit(1)).alias("records")))
    total = per_env.agg(F.sum("records")).first()[0] or 0
    # The top-k runs as a per-partition top-k merged on one task (k rows each).
    leaders = per_env.orderBy(F.desc("records"), F.asc("environmentName")).limit(top)
    return leaders.select(
        F.row_number().over(Window.orderBy(F.desc("records"), F.asc("environmentName"))).cast("int").alias("rank"),
        "environmentName", "records",
        (F.col("records") / F.lit(total).cast("double")).alias("share"),
    )


def approx_series_count(readings: DataFrame) -> DataFrame:
    """Estimated number of distinct (device, metric) pairs per non-empty environment.

    Uses a mergeable HLL sketch per environment (exact while small), so the
    estimate aggregates partially and a hot environment never concentrates.
    """
    pair = F.concat(F.length("deviceName"), F.lit(":"), "deviceName", "metric")  # the length tells where the name ends
    return (
        readings.where(F.col("environmentName") != F.lit(""))
        .groupBy("environmentName")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(pair, 14)).alias("series_estimate"))
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct reading (all five fields equal, NaN equal to NaN) with copy count."""
    return readings.groupBy(*READING_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("recordTime").alias("first_offset_time")
    )
