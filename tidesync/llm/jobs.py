"""Queries of the text operators over the document, page and vector tables.

Each takes a session and the folder of the tables, runs its operator over the
whole table and returns one row for each input row, with digests in place of
long results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.llm import (
    byte_pairs,
    infill,
    language_model,
    leaks,
    near_duplicates,
    neighbours,
    privacy,
    quality,
    repeats,
    set_join,
    toxicity,
    url_rules,
)

#: Host, path and verdict of the rules for crawled pages.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(of: int) -> Column:
    """The CRC-32 of a document's id, written as text, modulo ``of``."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def _judged(scored: DataFrame, score_col: str, held_out: Column) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col(score_col).alias("score"),
        (F.col(score_col) >= 0.7).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels of three quarters of
    the ids; the rest is marked as held out."""
    docs, held_out = _table(spark, folder, "documents").select("doc_id", "text"), _remainder(4) == 2
    voters = quality.fit(docs, _table(spark, folder, "labels").where(~held_out))
    return _judged(quality.score(docs, voters), "quality_score", held_out)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of two thirds of the
    ids; the rest is marked as held out."""
    docs, held_out = _table(spark, folder, "documents").select("doc_id", "text"), _remainder(3) == 1
    weights = toxicity.fit(docs, _table(spark, folder, "labels").where(~held_out))
    return _judged(toxicity.score(docs, weights), "toxic_score", held_out)


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def subword_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Subword ids of every document and the text decoded from them, as digests."""
    return byte_pairs.digests(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses, numbers and revealing terms in every document."""
    return privacy.report(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth vector."""
    return neighbours.search(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a test item, with the item."""
    return leaks.pairs(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to, by
    shingles of four words; the document with the group's least id is kept."""
    groups = near_duplicates.group(_table(spark, folder, "documents"), size=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once runs of fifty words that earlier
    documents hold are removed; the kept text as a digest."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learnt from nine tenths of the
    ids; the rest is marked as held out."""
    scored = language_model.score(_table(spark, folder, "documents"), _remainder(10) != 0)
    return scored.select(
        "doc_id", (~F.col("learnt")).alias("held_out"), *[c for c in scored.columns if c not in ("doc_id", "learnt")]
    )


def fill_in_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut and turned for filling in its middle; the example
    and the text rebuilt from it as digests."""
    made = infill.rearrange(_table(spark, folder, "documents"))
    text = infill.restored(F.col("output"), F.col("form"))
    return made.select(
        *[c for c in made.columns if c != "output"],
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(text, 256).alias("restored_sha256"),
    )


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents that share four fifths of their five-word
    shingles, for every document."""
    return set_join.group(_table(spark, folder, "documents"))
