"""From raw documents to training shards.

Toxic documents go first, then near copies, then documents that repeat a
benchmark passage. What is left is sampled to the target mixture and dealt
into shards. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.config import work_dir
from tallystream.llm import decontaminate, mixture, shards, simhash, toxicity
from tallystream.llm.frames import read
from tallystream.llm.queries import BALANCE, SAMPLED, toxicity_model

N_SHARDS = 16


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below one half.

    Null and empty texts get the score of a text without any word.
    """
    model = toxicity_model(docs, read(spark, folder, "labels"))
    score = "_".join(["toxicity", *docs.columns])  # a name that no column has
    scored = toxicity.score_toxicity(docs, model, out=score)
    return scored.where(F.col(score)["score"] < 0.5).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every near-duplicate group; null and empty texts form a single one."""
    return simhash.drop_near_copies(docs).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark passage; null and empty texts have none."""
    return decontaminate.drop_contaminated(docs, read(spark, folder, "benchmark"))


def sample_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample that follows the target shares of source, language and topic.

    Texts without words are not sampled, and rows that repeat an id share its fate.
    """
    rows = docs.select("doc_id", "source", "lang", "text", mixture.topic("text").alias("topic"),
                       F.struct("*").alias("row"))
    return mixture.mix(rows, columns=BALANCE, keep=SAMPLED).where("mixture.kept").select("row.*")


def deal_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, repeated and empty ones too, with their shard and their slot in it."""
    return shards.interleave(docs, n_shards=N_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", sample_mixture),
    ("shards", deal_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the sharded corpus.

    Every stage's output is written below the shared checkpoint folder.
    """
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
