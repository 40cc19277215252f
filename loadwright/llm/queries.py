"""The operators applied to whole tables of a folder, one function for each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.io import fresh_dir, read_table
from loadwright.llm import decontamination, licenses, mixing, near_duplicates, quality_rules, shards, suffix_buckets, suffix_trees, token_alignment, toxicity, warc
from loadwright.llm.storage import checkpointed


def repeated_words_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 50 words that an earlier document holds, as a digest."""
    out = suffix_trees.without_repeated_passages(read_table(spark, folder, "documents"))
    return out.select(F.col("id").alias("doc_id"), F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without strings of 50 bytes that an earlier document holds, as a digest."""
    out = suffix_buckets.without_repeated_bytes(read_table(spark, folder, "documents"))
    return out.select(F.col("id").alias("doc_id"), F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the learned quality rules for every document."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    return quality_rules.judged(docs.select("doc_id", "text"), quality_rules.fitted(docs, labels)).select("doc_id", "quality_check.*")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    docs, benchmark = (read_table(spark, folder, t) for t in ("documents", "benchmark"))
    return decontamination.benchmark_hits(docs, benchmark).select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to: three-word shingles, 85 percent alike."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"), k=3, threshold=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixing.mixed(read_table(spark, folder, "documents")).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "shards")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and return the merged capture history read back from them."""
    path = fresh_dir(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    history = warc.merged_history(checkpointed(warc.capture_index(spark, path)))
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "part", "position", "archive", "record_offset", "record_length")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License statements found in every document."""
    return licenses.license_findings(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from a classifier learned on labels that aren't held out."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    out = toxicity.scored(docs, toxicity.fitted(docs, labels)).withColumnRenamed("id", "doc_id")
    return out.select("doc_id", toxicity.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, for 40 shards with nearly equal bytes."""
    out = shards.sharded(read_table(spark, folder, "documents"), 40).withColumnRenamed("id", "doc_id")
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    return token_alignment.token_links(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
