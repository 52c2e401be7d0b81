"""From raw documents to subword ids, as a chain of written stages.

Documents of low quality go; of each group of near-equal documents one stays;
documents that hold test items go; personal data is taken out of the texts;
what remains is encoded, and decoded again.  Every stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.llm import byte_pairs, leaks, near_duplicates, privacy, quality
from tidesync.session import new_run_dir

#: Score from which a text counts as good.
GOOD = 0.7


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the votes of labelled neighbours call good."""
    voters = quality.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = quality.score(docs, voters, score_col="__quality")
    return scored.where(F.col("__quality") >= GOOD).drop("__quality")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least id of each group of near-equal ones.
    Documents without an id or without words stay."""
    groups = near_duplicates.group(docs).where("doc_id != component_id")
    path = f"{new_run_dir(spark, 'duplicates')}/ids"
    groups.select("doc_id").distinct().write.parquet(path)
    return docs.join(spark.read.parquet(path), "doc_id", "left_anti").select(docs.columns)


def keep_unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no test item."""
    marked = leaks.mark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), leaks_col="__leaks")
    return marked.where(F.size("__leaks") == 0).drop("__leaks")


def take_out_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with personal data replaced in their texts."""
    return privacy.sanitise(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Subword ids of every document, and the text decoded from them."""
    decoded = byte_pairs.decode(byte_pairs.encode(docs))
    return decoded.withColumn("text", F.col("data").cast("string")).drop("data")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("test items", keep_unleaked),
    ("personal data", take_out_personal_data),
    ("subword ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents below ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
