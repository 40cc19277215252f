"""Cleaning and mixing a corpus of documents in five stages.

Each stage is a function of (spark, docs, folder). It works on all documents that the stage
before it kept, and returns the columns of ``documents``; the last one returns the mix.
``run`` writes the result of each stage to the session's shared folder and goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.io import fresh_dir, read_table
from loadwright.llm import decontamination, mixing, near_duplicates, quality_rules, suffix_trees


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the rules learned from labels reject."""
    rules = quality_rules.fitted(docs, read_table(spark, folder, "labels"))
    return quality_rules.judged(docs, rules).where("quality_check.kept").select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document holds; drop documents of which nothing is left."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cut = suffix_trees.without_repeated_passages(docs, carry=others, spaced=False).where("n_units = 0 or n_removed < n_units")
    text = F.decode("kept", "UTF-8")
    columns = {"doc_id": F.col("id"), "text": text}
    if "n_chars" in others:
        columns["n_chars"] = F.when(F.col("n_removed") == 0, F.col("carried")["n_chars"]).otherwise(F.char_length(text)).cast("long")
    return cut.select(*[columns.get(c, F.col("carried")[c]).alias(c) for c in docs.columns])


def no_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold benchmark passages."""
    return decontamination.decontaminated(docs, read_table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and draw documents until every source has its share of the words."""
    return mixing.shuffled_copies(docs)


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_near_copies),
    ("repeated passages", no_repeated_passages),
    ("benchmark decontamination", no_benchmark_text),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, "corpus/" + name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
