"""Fixed record schemas of the telemetry data model.

Every reader and decoder uses these explicit types; nothing is inferred from the
data, so a renamed or retyped field fails loudly instead of drifting silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A series is the unit of "latest": one metric of one device in one environment.
SERIES = ("environmentName", "deviceName", "metric")

# The five fields of a reading, in wire order.
READING_FIELDS = ("environmentName", "deviceName", "metric", "value", "timestamp")

READING = T.StructType(
    [
        T.StructField("environmentName", T.StringType()),
        T.StructField("deviceName", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

READING_KEY = T.StructType(
    [
        T.StructField("environmentName", T.StringType()),
        T.StructField("deviceName", T.StringType()),
    ]
)

REQUEST = T.StructType(
    [
        T.StructField("environmentName", T.StringType()),
        T.StructField("cid", T.StringType()),
    ]
)

REQUEST_KEY = T.StructType([T.StructField("environmentName", T.StringType())])

REPORT_ITEM = READING

REPORT = T.StructType(
    [
        T.StructField("cid", T.StringType()),
        T.StructField("items", T.ArrayType(REPORT_ITEM)),
    ]
)

# A message-bus record as a streaming consumer sees it (the Kafka source schema).
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

WINDOW = T.StructType(
    [
        T.StructField("start", T.TimestampType()),
        T.StructField("end", T.TimestampType()),
    ]
)

# A row of the windowed state table: the window, then the reading.
STATE_ROW = T.StructType([T.StructField("window", WINDOW)] + list(READING.fields))

# Archived readings as written by the archive job.
ARCHIVE_ROW = T.StructType(list(READING.fields) + [T.StructField("event_date", T.DateType())])

ITEMS = T.ArrayType(REPORT_ITEM)

# Sentinel defaults for a request that matches no reading (flat join output).
MISSING_DEVICE = ""
MISSING_METRIC = ""
MISSING_VALUE = -1.7976931348623157e308  # the most negative finite double
MISSING_TIMESTAMP = -9223372036854775808  # the most negative 64-bit integer

# The five reading columns, in table order.
READING_COLUMNS = list(READING_FIELDS)
