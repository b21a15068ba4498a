"""Encode typed rows as keyed JSON messages (key and value as UTF-8 bytes).

Spark's JSON writer quotes non-finite doubles (``"NaN"``); readings carry them
as bare JSON tokens, so the value field is rewritten after encoding.  The
rewrite is anchored on the unescaped ``"value":`` key, which cannot occur
inside an encoded string (quotes inside strings are always escaped).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JSON_OPTIONS = {"ignoreNullFields": "false"}
_QUOTED_NON_FINITE = r'"value":"(NaN|Infinity|-Infinity)"'


def _json(*cols: Column | str) -> Column:
    text = F.to_json(F.struct(*cols), _JSON_OPTIONS)
    return F.regexp_replace(text, _QUOTED_NON_FINITE, '"value":$1')


def _bytes(text: Column) -> Column:
    return F.encode(text, "UTF-8")


def message_key(*names: str) -> Column:
    """The key of a message: a JSON object of the named columns."""
    return _bytes(_json(*names))


def encode_readings(readings: DataFrame, *extra: str) -> DataFrame:
    """Keyed reading messages: key {environmentName, deviceName}, value the five reading fields; ``extra`` columns are kept."""
    return readings.select(
        *extra,
        message_key("environmentName", "deviceName").alias("key"),
        _bytes(_json("environmentName", "deviceName", "metric", "value", "timestamp")).alias("value"),
    )


def encode_requests(requests: DataFrame) -> DataFrame:
    """Keyed request messages: key {environmentName}, value {environmentName, cid}."""
    return requests.select(
        _bytes(_json("environmentName")).alias("key"),
        _bytes(_json("environmentName", "cid")).alias("value"),
    )


def encode_reports(reports: DataFrame, *extra: str) -> DataFrame:
    """Keyed report messages: key {environmentName}, value {cid, items}; ``extra`` columns are kept."""
    return reports.select(
        *extra,
        _bytes(_json("environmentName")).alias("key"),
        _bytes(_json("cid", "items")).alias("value"),
    )
