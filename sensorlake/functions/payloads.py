"""Column expressions that validate and decode JSON message payloads.

Payloads are parsed once per record by ``from_json`` into a struct of VARIANT
fields.  Keeping each field as a variant lets us check its JSON type exactly
(string versus number, integer versus fraction) instead of letting a typed
parse coerce ``"52"`` into 52.0 or a number into a string.  Everything stays a
built-in JVM expression, so decoding runs inside whole-stage code generation
with no Python on the data path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CORRUPT = "_corrupt_record"

# JSON parse options: non-numeric numbers (NaN, Infinity) are accepted as numbers;
# malformed text and top-level values that are not objects land in _CORRUPT.
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowNonNumericNumbers": "true",
    "allowSingleQuotes": "false",
}

# Field kinds and the variant type names that satisfy them.
STRING = "string"
NUMBER = "number"
INTEGER = "integer"

READING_SPEC: tuple[tuple[str, str], ...] = (
    ("environmentName", STRING),
    ("deviceName", STRING),
    ("metric", STRING),
    ("value", NUMBER),
    ("timestamp", INTEGER),
)
REQUEST_SPEC: tuple[tuple[str, str], ...] = (
    ("environmentName", STRING),
    ("cid", STRING),
)
READING_KEY_SPEC: tuple[tuple[str, str], ...] = (
    ("environmentName", STRING),
    ("deviceName", STRING),
)
REQUEST_KEY_SPEC: tuple[tuple[str, str], ...] = (("environmentName", STRING),)


def parse_strictly(payload: Column, element: str) -> Column:
    """Parse binary ``payload`` as one JSON value of type ``element``; see :func:`parsed_value`.

    The parser stops at the end of the first value and would ignore what follows
    it.  So the text is read as the only element of an array with a field after
    it, which holds a hash of the payload: trailing text or a second value breaks
    the whole, and a payload that closes the array cannot write the right field itself.
    """
    return F.from_json(_enclosed(payload), f"value ARRAY<{element}>, end BIGINT, `{_CORRUPT}` STRING", _PARSE_OPTIONS)


def _enclosed(payload: Column) -> Column:
    return F.concat(F.lit('{"value":['), payload.cast("string"), F.lit('],"end":'), F.xxhash64(payload).cast("string"), F.lit("}"))


# What every payload contains that closes the array and goes on with a field of its own.  Few others do.
_NEXT_FIELD = r'\][ \t\r\n]*,[ \t\r\n]*"'


def parsed_value(payload: Column, parsed: Column) -> Column:
    """The value that :func:`parse_strictly` found, or null if the payload was not exactly one such value."""
    fields = F.map_keys(F.from_json(_enclosed(payload), "MAP<STRING, STRING>", _PARSE_OPTIONS))
    enclosed = F.when(payload.cast("string").rlike(_NEXT_FIELD), fields == F.array(F.lit("value"), F.lit("end"))).otherwise(F.lit(True))
    whole = (parsed.getField(_CORRUPT).isNull() & (parsed.getField("end") == F.xxhash64(payload))
             & (F.size(parsed.getField("value")) == 1) & enclosed)
    return F.when(whole, F.get(parsed.getField("value"), F.lit(0)))


def _parse_fields(payload: Column, names: Sequence[str]) -> Column:
    return parse_strictly(payload, "STRUCT<" + ", ".join(f"`{n}`: VARIANT" for n in names) + ">")


def with_parsed(df: DataFrame, payload: str, names: Sequence[str], alias: str = "_p") -> DataFrame:
    """``df`` plus column ``alias``: ``payload`` parsed once per row into a struct of variant fields.

    The struct is null when the payload is not a JSON object.  The parse and the
    check that it took in the whole payload are each produced by a one-element
    generator, a plan node that filters cannot be pushed through.  Without them
    the optimizer substitutes both expressions into every predicate that checks a
    field, and each record would be parsed, hashed and searched once per check,
    before any repartitioning.
    """
    parsed = _parse_fields(F.col(payload), names)
    once = df.select("*", computed_once(parsed.alias(alias)))
    return once.select(*df.columns, computed_once(parsed_value(F.col(payload), F.col(alias)).alias(alias)))


_SQL_TYPES = {STRING: "STRING", NUMBER: "DOUBLE", INTEGER: "BIGINT"}
_NUMBER_CHARACTERS = "0123456789+-.eE,} \t\r\n"


def _surely_string(field: Column) -> Column:
    """False if a column of strings may hold this for a number, a truth value, an object or an array of the payload."""
    first = F.substring(field, 1, 1)
    maybe_number = first.isin(*_NUMBER_CHARACTERS) & (F.translate(field, _NUMBER_CHARACTERS, "") == "")
    return ~(first.isin('"', "{", "[") | maybe_number | field.isin(
        "true", "false", *[sign + name for sign in ("", "+", "-") for name in ("NaN", "INF", "Infinity")]))


def with_plain_fields(df: DataFrame, payload: str, spec: Sequence[tuple[str, str]], alias: str = "_plain") -> DataFrame:
    """``df`` plus column ``alias``: the typed fields of payloads that plainly fit ``spec``, null for all others.

    A typed parse is several times as fast as :func:`with_parsed` and the checks of
    each field, but it turns numbers into strings and the text "NaN" into a number.
    So a payload where that may have happened is not plain, nor is one with a
    closing bracket, which might end the array that it is read in.

    Filters on the fields would repeat the parse, see :func:`computed_once`.
    """
    text = F.col(payload).cast("string")
    fields = ", ".join(f"`{name}`: {_SQL_TYPES[kind]}" for name, kind in spec)
    read = F.from_json(F.concat(F.lit('{"value":['), text, F.lit("]}")),
                       f"value ARRAY<STRUCT<{fields}>>, `{_CORRUPT}` STRING", _PARSE_OPTIONS)
    values = F.col(alias).getField("value")
    found = F.get(values, F.lit(0))
    plain = (F.col(alias).getField(_CORRUPT).isNull() & (F.size(values) == 1) & ~text.contains("]")
             & F.call_function("is_valid_utf8", F.col(payload)))
    typed_fields = []
    for name, kind in spec:
        field = found.getField(name)
        plain &= field.isNotNull()
        if kind == STRING:
            plain &= _surely_string(field)
        if kind == NUMBER:
            plain &= F.abs(field) < F.lit(float("inf"))  # NaN is greater than infinity
            field = F.when(field == 0, F.lit(0.0)).otherwise(field)  # no negative zero
        typed_fields.append(field.alias(name))
    return df.withColumn(alias, read).withColumn(alias, F.when(plain, F.struct(*typed_fields)))


def with_checked_fields(df: DataFrame, payload: str, spec: Sequence[tuple[str, str]]) -> DataFrame:
    """``df`` plus the rejection ``reason`` of each payload (null when it fits ``spec``) and its typed fields.

    Most payloads are plain; only the others are parsed and checked field by field.
    """
    plain, other, p = F.col("_plain"), F.col("_other"), F.col("_p")
    names = [name for name, _ in spec]
    read = with_plain_fields(df, payload, spec).withColumn("_other", F.when(plain.isNull(), F.col(payload)))
    read = read.withColumn("_p", _parse_fields(other, names)).withColumn("_p", parsed_value(other, p))
    fields = [F.when(plain.isNull(), field).otherwise(plain.getField(name)).alias(name)
              for name, field in zip(names, decoded_fields(p, spec))]
    checked = read.withColumn("_checked", F.struct(F.when(plain.isNull(), rejection_reason(other, p, spec)).alias("reason"), *fields))
    return checked.select(*df.columns, F.inline(F.array("_checked")))


def computed_once(*values: Column) -> Column:
    """The named ``values`` as columns that no filter is pushed through, so that it does not compute them again."""
    return F.inline(F.array(F.struct(*values)))


def is_empty(payload: Column) -> Column:
    """True for a null or zero-length payload."""
    return payload.isNull() | (F.length(payload) == 0)


def is_json_object(payload: Column, parsed: Column) -> Column:
    """True when ``payload`` is valid UTF-8 holding one JSON object."""
    return (
        F.coalesce(F.call_function("is_valid_utf8", payload), F.lit(False))
        & parsed.isNotNull()
    )


def variant_type(v: Column) -> Column:
    """The JSON type of a variant value as Spark names it (STRING, BIGINT, DECIMAL(p,s), ...)."""
    return F.schema_of_variant(v)


def is_missing(v: Column) -> Column:
    """Absent field or JSON null."""
    return v.isNull() | F.is_variant_null(v)


def has_kind(v: Column, kind: str) -> Column:
    """True when variant ``v`` holds a JSON value of ``kind``.

    STRING: a JSON string.  NUMBER: any JSON number, including NaN and the
    infinities.  INTEGER: a JSON number written without fraction or exponent that
    fits in 64 bits.
    """
    t = variant_type(v)
    if kind == STRING:
        return t == "STRING"
    if kind == NUMBER:
        return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    if kind == INTEGER:
        return t == "BIGINT"
    raise ValueError(f"unknown field kind {kind!r}")


def typed(v: Column, kind: str) -> Column:
    """Cast a checked variant to its Spark type."""
    target = {STRING: "string", NUMBER: "double", INTEGER: "bigint"}[kind]
    return F.try_variant_get(v, "$", target)


def rejection_reason(payload: Column, parsed: Column, spec: Sequence[tuple[str, str]]) -> Column:
    """Why ``payload`` fails ``spec``, or null when it passes.

    ``empty`` for a null or zero-length payload, ``not_json`` when it is not a
    UTF-8 JSON object, else ``<field>:missing`` or ``<field>:type`` for the first
    failing field in ``spec`` order.
    """
    reason = F.when(is_empty(payload), F.lit("empty")).when(
        ~is_json_object(payload, parsed), F.lit("not_json")
    )
    for name, kind in spec:
        v = parsed.getField(name)
        reason = reason.when(is_missing(v), F.lit(f"{name}:missing")).when(
            ~has_kind(v, kind), F.lit(f"{name}:type")
        )
    return reason


def decoded_fields(parsed: Column, spec: Sequence[tuple[str, str]]) -> list[Column]:
    """Typed columns for every field of ``spec``, named after the field."""
    return [typed(parsed.getField(name), kind).alias(name) for name, kind in spec]


def key_fields(key: Column, parsed: Column, spec: Sequence[tuple[str, str]]) -> list[Column]:
    """Fields of a JSON key, each null unless the key is a JSON object holding it with the right type.

    ``parsed`` is the key parsed by :func:`with_parsed` over the names of ``spec``.
    """
    usable = ~is_empty(key) & is_json_object(key, parsed)
    out = []
    for name, kind in spec:
        v = parsed.getField(name)
        ok = usable & ~is_missing(v) & has_kind(v, kind)
        out.append(F.when(ok, typed(v, kind)).alias(name))
    return out
