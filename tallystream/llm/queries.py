"""Corpus jobs over a folder of tables: functions of (spark, folder).

``documents`` holds doc_id, text, lang, source; ``labels`` marks some of its
documents as toxic; ``benchmark`` holds item_id and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm import (credentials, decontaminate, lexical, licenses, merkle, mixture, pii,
                             quality, repeats, shards, simhash, toxicity)
from tallystream.llm.frames import read
from tallystream.llm.spans import base_count, base_digest, listed


def held_out(id: str = "doc_id") -> Column:
    """The fifth of all documents whose labels no model learns from."""
    return F.crc32(F.col(id).cast("string")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(toxicity.labelled_sample(docs, labels, keep=~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with its significant passages."""
    docs = read(spark, folder, "documents")
    model = toxicity_model(docs, read(spark, folder, "labels"))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "toxicity.score",
                         (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
                         "toxicity.passages")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random keys in every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = credentials.fit_secret_model(credentials.labelled_samples(docs))
    return credentials.find_secrets(docs, model).select(
        "doc_id", *[base_count("secrets", k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        base_digest("secrets").alias("base_sha256"), listed("secrets").alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Mail and network addresses, card and phone numbers in every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = pii.fit_pii_model(pii.labelled_runs(docs))
    return pii.find_personal_data(docs, model).select(
        "doc_id", *[base_count("personal", k).alias(f"n_{k}") for k in pii.KINDS],
        base_digest("personal").alias("base_sha256"), listed("personal").alias("spans"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether line cleaning keeps it."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return quality.clean_lines(docs).select("doc_id", "quality.*").drop("cleaned")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document, with their families."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = licenses.fit_license_model(licenses.training_paragraphs(docs))
    return licenses.find_licenses(docs, model).select(
        "doc_id", F.array_sort(F.array_distinct("licenses.family")).alias("families"), "licenses")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_copy_groups(read(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
                         .alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat a benchmark passage, and its items."""
    found = decontaminate.find_contamination(read(spark, folder, "documents"),
                                             read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", F.col("n_words").cast("long"), F.col("n_hit").cast("long"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


#: Natural shares are raised to these powers: sources and languages are
#: flattened a little, topics keep theirs.
BALANCE = {"source": 0.7, "lang": 0.8, "topic": 1.0}
#: Part of all tokens that the sample holds.
SAMPLED = 0.75


def mixture_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability of every document under the target mixture."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    mixed = mixture.mix(docs.withColumn("topic", mixture.topic("text")), columns=BALANCE,
                        keep=SAMPLED)
    return mixed.select("doc_id", "source", "lang", "topic", "mixture.*")


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with its size and text checksum."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return shards.interleave(rows, n_shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


#: Columns that a document's leaf in the manifest covers.
HASHED = ["doc_id", "source", "lang", "n_chars", "text"]


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, checked against the manifest's root.

    For a fifth of the documents the check takes a changed text, in lower case,
    so it must fail wherever that differs from the text in the manifest.
    """
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    columns = [F.col(c) for c in HASHED]
    leaves = read(spark, folder, "documents").select(
        "doc_id", "source", merkle.row_hash(columns).alias("leaf"),
        F.when(changed, merkle.row_hash([*columns[:-1], merkle.lower_ascii(F.col("text"))]))
        .alias("changed"))
    proved = merkle.with_proofs(leaves).withColumn(
        "folded_root", merkle.folded(F.coalesce("changed", "leaf"), F.col("proof.steps")))
    return proved.select(
        "doc_id", "leaf", "proof.subroot", "proof.root",
        merkle.siblings_hash(F.col("proof.steps")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("proof.root")).alias("verified"))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document before and after cutting passages that stand earlier."""
    cut = repeats.drop_repeats(read(spark, folder, "documents"), window_words=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that rank highest for the text of each benchmark item."""
    return lexical.search_documents(read(spark, folder, "documents"),
                                    read(spark, folder, "benchmark"), limit=20)
