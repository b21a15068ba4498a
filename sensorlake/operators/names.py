"""One name for environments that devices spell differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_name(name: Column) -> Column:
    """``name`` without surrounding white space and in lower case, by the rules of Unicode."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def preferred_names(readings: DataFrame) -> DataFrame:
    """Every ``originalName`` with the ``environmentName`` for it: the spelling with the most rows, then the first by code point.

    Rows are counted by spelling first, so the choice works on names, not on readings.
    """
    spellings = readings.groupBy("environmentName").agg(F.count("*").alias("n"))
    plain = plain_name(F.col("environmentName")).alias("plain")
    chosen = spellings.groupBy(plain).agg(F.min(F.struct(-F.col("n"), "environmentName"))["environmentName"].alias("chosen"))
    return spellings.select(F.col("environmentName").alias("originalName"), plain).join(chosen, "plain").select(
        "originalName", F.col("chosen").alias("environmentName"))


def rename_environments(readings: DataFrame, names: DataFrame) -> DataFrame:
    """``readings`` under the names of :func:`preferred_names`, with their ``originalName``."""
    return readings.withColumnRenamed("environmentName", "originalName").join(names, "originalName")
