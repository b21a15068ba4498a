"""Find and mend what went wrong in stored readings and quarantined records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import payloads as P
from ..functions.time import plain_seconds, utc_day_of_seconds
from ..schemas import READING_COLUMNS, SERIES
from .decode import key_columns

_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def repair_archive(readings: DataFrame) -> DataFrame:
    """Distinct readings with timestamps in seconds, their UTC date and how many rows each stands for."""
    repaired = readings.withColumn("timestamp", plain_seconds(F.col("timestamp")))
    return (
        repaired.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        .select(*READING_COLUMNS, utc_day_of_seconds(F.col("timestamp")).alias("event_date"), "copies")
    )


def compare_latest(state: DataFrame, archive: DataFrame) -> DataFrame:
    """Series whose latest rows differ between two tables of readings, or that one of them lacks.

    Both tables are reduced in one aggregation, so each row is shuffled at most
    once and two tables with the same readings give no rows.
    """
    row = F.struct("timestamp", "value")
    nothing = F.lit(None).cast("struct<timestamp:bigint,value:double>")
    both = state.select(*SERIES, row.alias("s"), nothing.alias("a")).unionByName(
        archive.select(*SERIES, nothing.alias("s"), row.alias("a")))
    status = (
        F.when(F.col("s").isNull(), "state_missing")
        .when(F.col("a").isNull(), "archive_missing")
        .when(F.col("s.timestamp") < F.col("a.timestamp"), "state_behind")
        .when(F.col("s.timestamp") > F.col("a.timestamp"), "state_ahead")
        .when(~F.col("s.value").eqNullSafe(F.col("a.value")), "value_differs")
    )
    return (
        both.groupBy(*SERIES).agg(F.max("s").alias("s"), F.max("a").alias("a"))
        .select(*SERIES, status.alias("status"),
                F.col("s.timestamp").alias("state_timestamp"), F.col("s.value").alias("state_value"),
                F.col("a.timestamp").alias("archive_timestamp"), F.col("a.value").alias("archive_value"))
        .where(F.col("status").isNotNull())
    )


def mend_rejects(records: DataFrame) -> DataFrame:
    """``records`` that become valid readings by repairs that leave no doubt, with ``reading`` and ``repaired``.

    A missing environment or device name is taken from the key, a value written
    as text becomes the number it spells, and a fractional timestamp is rounded
    down.  ``repaired`` names the mended fields.  Valid readings and records
    beyond repair are left out.
    """
    keyed = key_columns(records, P.READING_KEY_SPEC)
    parsed = P.with_parsed(keyed, "value", [name for name, _ in P.READING_SPEC])
    kinds = dict(P.READING_SPEC)
    field = {name: F.col("_p").getField(name) for name in kinds}
    valid = {name: F.coalesce(~P.is_missing(v) & P.has_kind(v, kinds[name]), F.lit(False)) for name, v in field.items()}

    text = P.typed(field["value"], P.STRING)
    whole_part = F.floor(F.try_variant_get(field["timestamp"], "$", "decimal(38,18)"))
    repairs = {
        "environmentName": F.when(P.is_missing(field["environmentName"]), F.col("key_environmentName")),
        "deviceName": F.when(P.is_missing(field["deviceName"]), F.col("key_deviceName")),
        "value": F.when(P.has_kind(field["value"], P.STRING) & text.rlike(_JSON_NUMBER), text.try_cast("double")),
        "timestamp": F.when(P.has_kind(field["timestamp"], P.NUMBER), whole_part.try_cast("long")),
    }
    mended = []
    for name, kind in P.READING_SPEC:
        value = F.when(valid[name], P.typed(field[name], kind))
        mended.append((value.otherwise(repairs[name]) if name in repairs else value).alias(name))
    repaired = F.array_compact(F.array(*[F.when(~valid[name], F.lit(name)) for name in repairs]))
    readable = ~P.is_empty(F.col("value")) & P.is_json_object(F.col("value"), F.col("_p"))
    # A generator, so that the filters below do not repeat the repairs.
    rows = parsed.where(readable).select(
        *records.columns, F.inline(F.array(F.struct(F.struct(*mended).alias("reading"), repaired.alias("repaired")))))
    complete = F.size("repaired") > 0
    for name in READING_COLUMNS:
        complete &= F.col(f"reading.{name}").isNotNull()
    return rows.where(complete)
