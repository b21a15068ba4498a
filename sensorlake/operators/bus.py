"""Consumer-side views of topic partitions: progress and missing offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sequences import neighbour_pairs

# Offsets per bucket when pairing neighbours; bounds any one window partition.
OFFSET_BUCKET = 1 << 20


def partition_progress(envelopes: DataFrame) -> DataFrame:
    """Per (topic, partition): records, offset range, the offset a restart resumes from, newest time."""
    return (
        envelopes.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.max("timestamp").alias("max_time"),
        )
        .select(
            "topic", "partition", "records", "min_offset", "max_offset",
            (F.col("max_offset") + 1).alias("next_offset"), "max_time",
        )
    )


def offset_gaps(envelopes: DataFrame) -> DataFrame:
    """Missing offset ranges between consecutive distinct offsets of each topic partition."""
    pairs = neighbour_pairs(envelopes, ["topic", "partition"], "offset", OFFSET_BUCKET)
    return pairs.where(F.col("upper") - F.col("lower") > 1).select(
        "topic", "partition",
        (F.col("lower") + 1).alias("gap_from"),
        (F.col("upper") - 1).alias("gap_to"),
        (F.col("upper") - F.col("lower") - 1).alias("missing"),
    )
