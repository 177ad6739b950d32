"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, source_dir) and returns what it keeps, with all
columns, whatever their names; null texts count as empty ones; the last one returns the places of the documents' tokens in training
sequences. ``run`` writes each stage's result and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import chunk_dedup, decontaminate, ngram_join, packing, quality, queries
from cartwheel.llm.stages import free_name, stored
from cartwheel.llm.tokens import read_ranks


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality model rejects go."""
    return quality.keep_good(docs, queries.quality_model(spark, docs, source_dir))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id stays."""
    return ngram_join.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Passages that stand in an earlier document go, and documents of which nothing is left."""
    removed = free_name(docs, "removed_bytes")
    changed = F.col(removed) > 0
    cut = chunk_dedup.remove_repeats(docs, removed_bytes=removed).where(~changed | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that contain a benchmark item go."""
    return decontaminate.without_items(docs, spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every remaining document gets its place in the training sequences."""
    return packing.pack_documents(docs, read_ranks())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table documents of ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir))
    return docs
