"""Consecutive-value operators over ordered keys (series timestamps, partition offsets).

Pairing each value with its predecessor is a window ``lag`` in principle, but a
window partitioned by the series alone would put a hot series into one task.
Here values are first made distinct, then bucketed by range: neighbours inside a
bucket come from a window over (key, bucket), whose size is bounded by the bucket
width, and neighbours across buckets come from a second window over one summary
row per non-empty bucket.  No task ever holds a whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import floor_div
from ..sources.storage import cut_lineage


def neighbour_pairs(
    df: DataFrame, keys: Sequence[str], value: str, bucket_width: int = 86400
) -> DataFrame:
    """Every pair of consecutive distinct ``value`` s within each group of ``keys``.

    Returns ``keys`` + ``lower`` + ``upper`` with ``lower < upper`` adjacent in
    the sorted distinct values of the group.  ``bucket_width`` bounds the
    distinct values any one window partition can hold.
    """
    keys = list(keys)
    # Both windows read the distinct values; materialise them once in the shared
    # checkpoint folder so the input (often a JSON decode) runs a single time.
    distinct = cut_lineage(
        df.where(F.col(value).isNotNull())
        .select(*keys, F.col(value).alias("_v"))
        .withColumn("_b", floor_div(F.col("_v"), bucket_width))
        .distinct()
    )
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_v")
    inner = distinct.select(
        *keys, F.lag("_v").over(in_bucket).alias("lower"), F.col("_v").alias("upper")
    ).where(F.col("lower").isNotNull())

    edges = distinct.groupBy(*keys, "_b").agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    across = Window.partitionBy(*keys).orderBy("_b")
    outer = edges.select(
        *keys, F.lag("_hi").over(across).alias("lower"), F.col("_lo").alias("upper")
    ).where(F.col("lower").isNotNull())
    return inner.unionByName(outer)
