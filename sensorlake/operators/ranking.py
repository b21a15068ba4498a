"""Row numbers within groups without sorting a whole group in one task.

A ``row_number`` window partitioned by the group sends each group to one task,
so a hot group becomes one long sort.  Here rows are range-partitioned by
(group, order) columns, which splits a large group across many tasks in order;
each task numbers its own rows, and a running sum of per-task counts (one row
per group and task) turns local numbers into group-wide ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import cut_lineage


def rank_within(
    df: DataFrame, group: Sequence[str], order: Sequence[str], out: str = "rank", partitions: int | None = None
) -> DataFrame:
    """``df`` plus column ``out``: the 1-based position of each row in its ``group`` sorted by ``order``.

    ``order`` must make rows unique within a group.
    """
    group, order = list(group), list(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Materialised so the partition numbers seen by both uses below are the same.
    ranged = cut_lineage(df.repartitionByRange(n, *group, *order).withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", *group).orderBy(*order)))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(*group, "_pid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*group, "_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    return local.join(offsets, [*group, "_pid"]).select(
        *df.columns, (F.col("_before") + F.col("_local")).cast("long").alias(out)
    )
