"""The operators with production parameters over the tables of a folder.

Each function takes (spark, source_dir); the folder holds one Parquet file or
folder for each table, named after it. TOKENIZER_DIR names the folder of the
public tokenizer vocabularies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import chat, chunk_dedup, decontaminate, hmm, minhash, ngram_join, packing, quality, rotated_codes, sharding, spelling, url_filter, whitening
from cartwheel.llm.tokens import read_ranks

#: Which hosts and paths may be crawled; the longest fitting rule decides.
CRAWL_RULES = (
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)
SHARDS = 8


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """A document's fold for held-out tests, from its id alone."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with the benchmark items that they contain."""
    return decontaminate.find_items(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's log10 probability; a seventh of the documents is held out of training."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text").withColumn("learn", fold("doc_id", 7) != 2)
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return hmm.score_texts(docs).select("doc_id", (~F.col("learn")).alias("held_out"), *columns)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL may be crawled, and the rule that says so."""
    return url_filter.judge_urls(_table(spark, source_dir, "pages"), CRAWL_RULES, "page_id")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 1024."""
    return packing.pack_documents(_table(spark, source_dir, "documents"), read_ranks())


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's group of near duplicates."""
    return ngram_join.near_duplicate_groups(_table(spark, source_dir, "documents")).drop("row_key")


def quality_model(spark: SparkSession, docs: DataFrame, source_dir: str) -> quality.AttentionModel:
    """The quality model, learned from four fifths of the labelled documents at most."""
    return quality.learn_quality(docs, _table(spark, source_dir, "labels"), fold("doc_id", 5) != 0)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's quality score; a fifth of the labels is held out of training."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(spark, docs, source_dir))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    index = rotated_codes.build_index(_table(spark, source_dir, "embeddings"))
    return rotated_codes.search(index, index.where(F.col("id") % 50 == 0))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's shard and its place there, by its id alone."""
    placed = sharding.assign_shards(_table(spark, source_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def rendered_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The conversations that no other one continues, as texts."""
    return chat.maximal_conversations(_table(spark, source_dir, "conversations"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents without passages that stand in an earlier place too."""
    return chunk_dedup.remove_repeats(_table(spark, source_dir, "documents").select("doc_id", "text"))


def minhash_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's group of near duplicates on four-word shingles, and whether it is the one to keep."""
    return minhash.near_duplicates(_table(spark, source_dir, "documents"))


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight whitened components of every embedding; ``deviation`` is null where 64 bits can't hold it."""
    found = whitening.whiten(_table(spark, source_dir, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def spelling_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The frequent words of all documents, each with the commoner word that it is a variant of."""
    return spelling.spelling_variants(spelling.count_words(_table(spark, source_dir, "documents")))
