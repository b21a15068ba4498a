"""Replay of a landed topic day by day, as the bus delivered it.

A landed topic read as one stream arrives all at once, and a watermark never
gets to act.  Here each bus day arrives on its own, followed by a run of the
stream to the end of what has arrived, as in a job that is scheduled daily.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import utc_day_of_timestamp
from ..schemas import ENVELOPE
from ..sources import stream_topic


def replay_daily(
    records: DataFrame,
    root: str,
    start: Callable[[DataFrame], StreamingQuery],
    after: Callable[[date | None], object] | None = None,
) -> None:
    """Run ``start(stream)`` once per UTC bus day of ``records``, in order, each time with one more day landed.

    ``start`` starts an ``availableNow`` query with the same checkpoint every
    time.  The records are split by day in one pass under ``root``; a day may
    have any number of files.  ``after(day)`` is called when a day has been worked off.
    """
    spark = records.sparkSession
    days_root, landing = f"{root}/days", f"{root}/landing"
    (records.withColumn("bus_day", utc_day_of_timestamp(F.col("timestamp")))
     .repartitionByRange("bus_day", "timestamp").write.partitionBy("bus_day").parquet(days_root))
    by_day = spark.read.schema(T.StructType([*ENVELOPE.fields, T.StructField("bus_day", T.DateType())])).parquet(days_root)
    for (day,) in by_day.select("bus_day").distinct().orderBy("bus_day").collect():  # bounded by the calendar
        by_day.where(F.col("bus_day").eqNullSafe(F.lit(day))).drop("bus_day").write.mode("append").parquet(landing)
        # A day may be one file and so one task; its records are dealt out before they are decoded.
        query = start(stream_topic(spark, landing, spread_to=spark.sparkContext.defaultParallelism))
        query.awaitTermination()
        if after:
            after(day)
