"""Decode message-bus records into typed rows, and quarantine the ones that fail.

Each decoder is a projection over an envelope DataFrame (batch or streaming):
one JSON parse per record, field checks as column expressions, no shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import payloads as P

_READING_NAMES = [n for n, _ in P.READING_SPEC]
_REQUEST_NAMES = [n for n, _ in P.REQUEST_SPEC]
_REPLY_COLUMNS = ["partition", "offset", "repliedAt", "report_environment", "cid"]

FAIL = "fail"
SKIP = "skip"


def classify_readings(envelopes: DataFrame) -> DataFrame:
    """Every record with its decoded reading fields and a rejection ``reason`` (null when valid).

    Keeps the envelope columns ``key``, ``partition``, ``offset``, the raw
    ``value`` as ``payload`` and the record ``timestamp`` as ``recordTime``.
    """
    records = envelopes.select(
        "key", F.col("value").alias("payload"), "topic", "partition", "offset",
        F.col("timestamp").alias("recordTime"),
    )
    return P.with_checked_fields(records, "payload", P.READING_SPEC)


def valid_readings(envelopes: DataFrame, on_invalid: str = FAIL) -> DataFrame:
    """Valid readings with their provenance.

    Columns: partition, offset, recordTime, environmentName, deviceName, metric,
    value, timestamp.  ``on_invalid="fail"`` (the default) raises on the
    first bad record; ``"skip"`` leaves bad records out (route them with :func:`reading_rejects`).
    """
    c = classify_readings(envelopes)
    fields = ["environmentName", "deviceName", "metric", "value", "timestamp"]
    if on_invalid == SKIP:
        return c.where(F.col("reason").isNull()).select("partition", "offset", "recordTime", *fields)
    if on_invalid == FAIL:
        guard = F.when(F.col("reason").isNull(), F.col("environmentName")).otherwise(
            F.raise_error(
                F.concat(
                    F.lit("invalid reading at partition "), F.col("partition").cast("string"),
                    F.lit(" offset "), F.col("offset").cast("string"),
                    F.lit(": "), F.col("reason"),
                )
            )
        )
        return c.select(
            "partition", "offset", "recordTime", guard.alias("environmentName"), *fields[1:]
        )
    raise ValueError(f"on_invalid must be {FAIL!r} or {SKIP!r}")


def decode_readings(envelopes: DataFrame, on_invalid: str = FAIL) -> DataFrame:
    """Typed readings keyed by (partition, offset); resent copies stay separate rows."""
    return valid_readings(envelopes, on_invalid).select(
        "partition", "offset", "environmentName", "deviceName", "metric", "value", "timestamp"
    )


def rejected_records(envelopes: DataFrame) -> DataFrame:
    """The records that are not valid readings, as they came from the bus."""
    return classify_readings(envelopes).where(F.col("reason").isNotNull()).select(
        "key", F.col("payload").alias("value"), "topic", "partition", "offset",
        F.col("recordTime").alias("timestamp"), F.lit(0).alias("timestampType"),
    )


def reading_rejects(envelopes: DataFrame) -> DataFrame:
    """Quarantine rows for records that are not valid readings: partition, offset, reason, payload."""
    return quarantined(classify_readings(envelopes))


def quarantined(classified: DataFrame) -> DataFrame:
    """Quarantine rows of readings-topic records that :func:`classify_readings` has decoded."""
    return classified.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "payload")


def classify_requests(envelopes: DataFrame) -> DataFrame:
    """Every request record with decoded fields and a rejection ``reason`` (null when valid)."""
    staged = P.with_parsed(
        envelopes.select("value", "topic", "partition", "offset", F.col("timestamp").alias("requestedAt")),
        "value", _REQUEST_NAMES,
    )
    p = F.col("_p")
    return staged.select(
        "value", "topic", "partition", "offset", "requestedAt",
        P.rejection_reason(F.col("value"), p, P.REQUEST_SPEC).alias("reason"),
        *P.decoded_fields(p, P.REQUEST_SPEC),
    )


def decode_requests(envelopes: DataFrame) -> DataFrame:
    """Valid requests: partition, offset, requestedAt (the record time), cid, environmentName.

    An empty environment name is a valid request (it is answered by nobody).
    """
    return (
        classify_requests(envelopes)
        .where(F.col("reason").isNull())
        .select("partition", "offset", "requestedAt", "cid", "environmentName")
    )


def request_rejects(envelopes: DataFrame) -> DataFrame:
    """Quarantine rows for request records that cannot be answered."""
    return (
        classify_requests(envelopes)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "reason", F.col("value").alias("payload"))
    )


def key_columns(df: DataFrame, spec=P.READING_KEY_SPEC) -> DataFrame:
    """``df`` (with a binary ``key``) plus the key's fields as columns named ``key_<field>``."""
    parsed = P.with_parsed(df, "key", [n for n, _ in spec], alias="_k")
    fields = P.key_fields(F.col("key"), F.col("_k"), spec)
    return parsed.select(
        *[c for c in df.columns],
        *[f.alias(f"key_{name}") for f, (name, _) in zip(fields, spec)],
    )


def decode_reading_keys(envelopes: DataFrame) -> DataFrame:
    """Environment and device from each record's key, without reading the payload."""
    keyed = key_columns(envelopes.select("key", "partition", "offset"), P.READING_KEY_SPEC)
    return keyed.select(
        "partition", "offset",
        F.col("key_environmentName").alias("environmentName"), F.col("key_deviceName").alias("deviceName"),
    )


def decode_request_keys(envelopes: DataFrame) -> DataFrame:
    """Environment from each request record's key, without reading the payload."""
    keyed = key_columns(envelopes.select("key", "partition", "offset"), P.REQUEST_KEY_SPEC)
    return keyed.select("partition", "offset", F.col("key_environmentName").alias("environmentName"))


def _reply_item(item: Column) -> Column:
    """One element of a reply's items: its fields where they have the right type, and what it is.

    ``is_object``: any JSON object; ``is_reading``: an object with all reading fields.
    """
    fields = [(name, kind, F.try_variant_get(item, f"$.{name}", "variant")) for name, kind in P.READING_SPEC]
    usable = [F.coalesce(~P.is_missing(v) & P.has_kind(v, kind), F.lit(False)) for _, kind, v in fields]
    return F.struct(
        F.coalesce(P.variant_type(item).startswith("OBJECT<"), F.lit(False)).alias("is_object"),
        reduce(and_, usable).alias("is_reading"),
        *[F.when(ok, P.typed(v, kind)).alias(name) for ok, (name, kind, v) in zip(usable, fields)],
    )


def decode_replies(envelopes: DataFrame) -> DataFrame:
    """Replies whose payload is a JSON object with a string cid.

    Columns: partition, offset, repliedAt, cid, report_environment (from the
    key), items (null unless the payload's items are an array): one struct per
    element, in order, with ``is_object``, ``is_reading`` and the reading fields,
    each null unless it has the right type.
    """
    staged = P.with_parsed(
        key_columns(
            envelopes.select("key", "partition", "offset", F.col("timestamp").alias("repliedAt"), "value"),
            P.REQUEST_KEY_SPEC,
        ),
        "value", ["cid", "items"],
    )
    p = F.col("_p")
    cid = p.getField("cid")
    elements = F.try_variant_get(p.getField("items"), "$", "array<variant>")
    ok = (~P.is_empty(F.col("value"))) & P.is_json_object(F.col("value"), p) & (~P.is_missing(cid)) & P.has_kind(cid, P.STRING)
    return staged.where(ok).select(
        "partition", "offset", "repliedAt",
        P.typed(cid, P.STRING).alias("cid"),
        F.col("key_environmentName").alias("report_environment"),
        # A generator, so that filters on the items do not check every item again.
        F.inline(F.array(F.struct(F.transform(elements, _reply_item).alias("items")))),
    )


def _item_rows(replies: DataFrame) -> DataFrame:
    return replies.select(*_REPLY_COLUMNS, F.posexplode_outer("items").alias("item_index", "item"))


def flatten_replies(replies: DataFrame) -> DataFrame:
    """One row per reported item of replies whose items are all readings.

    A reply with no items gives one row with null item_index and item fields.
    Replies with any other item, or without an array of items, are left out.
    """
    whole = replies.where(F.forall("items", lambda item: item["is_reading"]))
    return _item_rows(whole).select(*_REPLY_COLUMNS, "item_index", *[f"item.{n}" for n in _READING_NAMES])


def reported_readings(replies: DataFrame) -> DataFrame:
    """One row per item that is a reading, whatever else its reply holds; item_index is its place in the reply."""
    return (_item_rows(replies).where("item.is_reading")
            .select(*_REPLY_COLUMNS, "item_index", *[f"item.{n}" for n in _READING_NAMES]))
