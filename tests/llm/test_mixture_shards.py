from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallystream.llm import shards
from tallystream.llm.mixture import mix, rake, tempered, tokens, topic
from tallystream.llm.shards import interleave

from .rows import ODD, frame


def test_raked_totals_meet_every_marginal(spark):
    cells = spark.createDataFrame(
        [("a", "en", 900), ("a", "de", 50), ("b", "en", 30), ("b", "de", 20), (None, "en", 7)],
        "source string, lang string, tokens long")
    share = {"source": {"a": 0.5, "b": 0.4, None: 0.1}, "lang": {"en": 0.7, "de": 0.3}}
    raked = rake(cells, {c: spark.createDataFrame(list(s.items()), f"{c} string, share double")
                         for c, s in share.items()}).collect()
    for column, wanted in share.items():
        for value, part in wanted.items():
            assert sum(r["raked"] for r in raked if r[column] == value) == pytest.approx(part, abs=1e-6)


def test_raking_goes_on_where_sources_and_languages_nearly_coincide(spark, caplog):
    cells = spark.createDataFrame(
        [("a", "en", 899_000), ("a", "de", 1_000), ("b", "en", 1_000), ("b", "de", 29_000)],
        "source string, lang string, tokens long")
    raked = rake(cells, {"source": tempered(cells, "source", 0.7),
                         "lang": tempered(cells, "lang", 0.8)}, keep=0.75).collect()
    small = sum(r["raked"] for r in raked if r["source"] == "b")
    assert small == pytest.approx(1 / (1 + 30 ** 0.7), abs=1e-6)
    # A sample of three quarters needs more of the small source than there is.
    assert "source 'b' has" in caplog.text


def test_kept_tokens_follow_the_target_shares(spark):
    docs = (spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 8, "big").otherwise("small").alias("source"),
        F.expr("repeat('w ', cast(id % 7 + 1 as int))").alias("text")))
    mixed = mix(docs, columns={"source": 0.0})
    kept = {r["source"]: r["n"] for r in mixed.where("mixture.kept").groupBy("source")
            .agg(F.sum("mixture.tokens").alias("n")).collect()}
    assert kept["big"] / kept["small"] == pytest.approx(1, abs=0.05)
    assert mixed.where("source = 'small' and not mixture.kept").count() == 0


def test_a_tiny_source_leaves_the_others_their_rate(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source"),
        F.lit("w " * 10).alias("text"))
    tiny = spark.createDataFrame([(-1, "new", "w " * 100)], "doc_id long, source string, text string")
    mixed = mix(docs.unionByName(tiny), columns={"source": 0.7}, keep=0.6)
    kept = {r["source"]: r["n"] for r in mixed.where("mixture.kept").groupBy("source")
            .agg(F.sum("mixture.tokens").alias("n")).collect()}
    assert sum(kept.values()) == pytest.approx(0.6 * 200_100, rel=0.03)
    assert kept["new"] == 100
    assert kept["b"] / kept["a"] == pytest.approx(2 ** 0.7, rel=0.05)


def test_mixing_odd_rows(spark):
    docs = frame(spark, ODD).withColumn("mixture", F.lit("old"))
    mixed = mix(docs, columns={"source": 0.5, "lang": 0.5})
    assert sorted(mixed.columns) == sorted(docs.columns)
    rows = mixed.select("text", "mixture.*").collect()
    assert len(rows) == len(ODD)
    assert all(r["kept"] == (r["tokens"] > 0) for r in rows if r["probability"] in (0, 1))
    assert mix(docs.limit(0), columns={"source": 0.5}).count() == 0


def test_tokens_and_topics(spark):
    rows = spark.createDataFrame([(None,), ("",), ("a b\nc",), ("a | b | c |",), ("a### b$$$",),
                                  ("WHAT!! NOW!!",)], "text string")
    assert [tuple(r) for r in rows.select(tokens("text"), topic("text")).collect()] == [
        (0, "empty"), (0, "empty"), (3, "prose"), (6, "table"), (2, "markup"), (2, "shouting")]


@pytest.mark.parametrize("block_rows", [50_000, 37])
def test_shards_are_even_gapless_and_alike(spark, monkeypatch, block_rows):
    monkeypatch.setattr(shards, "BLOCK_ROWS", block_rows)
    docs = spark.range(1003).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 100 == 1, None)
        .otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"))
    rows = interleave(docs, n_shards=8).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == 1003 and set(sizes) == set(range(8))
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    whole = Counter(r["source"] for r in rows)
    for shard in sizes:
        part = Counter(r["source"] for r in rows if r["shard"] == shard)
        assert all(abs(part[s] - n / 8) <= 2 for s, n in whole.items())


def test_small_sources_are_spread_over_all_shards(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big")
        .otherwise(F.concat(F.lit("site"), F.col("id"))).alias("source"))
    small = Counter(r["shard"] for r in interleave(docs, n_shards=8)
                    .where("source <> 'big'").collect())
    assert all(small[shard] == pytest.approx(250, rel=0.25) for shard in range(8))


def test_sharding_odd_rows(spark):
    docs = frame(spark, ODD)
    dealt = interleave(docs, n_shards=4)
    assert sorted(dealt.columns) == sorted([*docs.columns, "slot"])
    assert sorted(Counter(r["shard"] for r in dealt.collect()).values()) == [2, 2, 2, 3]
    assert interleave(docs.limit(0), n_shards=4).count() == 0
