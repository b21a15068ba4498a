"""Reading archived history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_day_of_seconds


def archive_range(
    archive_rows: DataFrame, environment: str, start: int, end: int
) -> DataFrame:
    """Rows of one environment with ``start <= timestamp < end``.

    On an archive written by the archive job (partitioned by environmentName and
    event_date) the environment and date bounds select partitions, so only the
    folders of that environment and those days are read.
    """
    cond = (F.col("environmentName") == F.lit(environment)) & (F.col("timestamp") >= F.lit(start)) & (
        F.col("timestamp") < F.lit(end)
    )
    if "event_date" in archive_rows.columns:
        first_day = utc_day_of_seconds(F.lit(start))
        last_day = utc_day_of_seconds(F.lit(end - 1))
        cond = cond & F.col("event_date").between(first_day, last_day)
    return archive_rows.where(cond)
