"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.decontamination import benchmark_matches, contaminated
from sensorlake.llm.near_duplicates import near_duplicates
from sensorlake.llm.packing import pack_documents
from sensorlake.llm.personal_data import redact_documents
from sensorlake.llm.quality import judge_quality
from sensorlake.sources.storage import fresh_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the quality rules reject."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return judge_quality(docs, labels).where("kept").select(*docs.columns)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves one document of each group of near copies; of rows with the same id one stays, rows without an id all stay."""
    kept = near_duplicates(docs).where("kept AND doc_id IS NOT NULL").select("doc_id")
    single = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents of which benchmark passages cover the limit or more."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return benchmark_matches(docs, benchmark).where(~contaminated()).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts."""
    return redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenises the documents and packs them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_copies),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each stage's result is written and read again."""
    root = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
