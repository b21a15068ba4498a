"""The corpus operators applied to whole tables: functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import (
    chat,
    decontamination,
    filter_audit,
    html_text,
    language,
    lexical_search,
    near_duplicates,
    packing,
    personal_data,
    quality,
    secret_scan,
    sharding,
    toxicity,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the share of its words that occur in benchmark items, and whether that contaminates it."""
    found = decontamination.benchmark_matches(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its quality metrics and whether the rules keep it."""
    judged = quality.judge_quality(
        _table(spark, tables_dir, "documents").select("doc_id", "text", "lang"), _table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their places in packed training sequences."""
    return packing.pack_documents(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies and whether it is the one to keep."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def _joined(spans: str, kinds: str = "true") -> Column:
    """``kind:start:end`` of each span of an array column, comma-joined."""
    return F.expr(f"array_join(transform(filter({spans}, s -> {kinds}), s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _kind_counts(spans: str, kinds: tuple[str, ...]) -> list[Column]:
    return [F.expr(f"CAST(size(filter({spans}, s -> s.kind = '{k}')) AS BIGINT)").alias(f"n_{k}") for k in kinds]


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its toxicity score and the decision at the usual threshold."""
    return toxicity.score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the language its text is written in."""
    return language.identify_language(_table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the secrets in its text: counts by pattern and all spans."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return found.select("doc_id", *_kind_counts("secrets", secret_scan.KINDS[:3]),
                        _digest(_joined("secrets", "s.kind <> 'random'")).alias("base_sha256"),
                        _joined("secrets").alias("spans"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page with the text of its article."""
    found = html_text.extract_text(_table(spark, tables_dir, "pages"), keep=["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Every conversation formatted for training, summarised by what can be read back from the result."""
    restored = chat.read_back(chat.format_conversations(turns))
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return restored.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), _digest(all_turns).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), _digest(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the personal data in its text: counts by pattern and all spans."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return found.select("doc_id", *_kind_counts("personal", personal_data.KINDS[:4]),
                        _digest(_joined("personal", "s.kind <> 'private'")).alias("base_sha256"),
                        _joined("personal").alias("spans"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five corpus filters removes at each step of every order, by source of the documents."""
    return filter_audit.audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    items = _table(spark, tables_dir, "benchmark")
    found = lexical_search.rank_documents(_table(spark, tables_dir, "documents").select("doc_id", "text"), items)
    return found.withColumn("item_id", F.col("item_id").cast(items.schema["item_id"].dataType))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and place in it, and its shard if there were one more."""
    placed = sharding.shard_documents(_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
