"""The corpus pipeline on made-up tables, whole and stage by stage."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

from .rows import ODD, prose

CLASHING = ["topic", "mixture", "_toxicity", "hit_id", "hit_hash", "row", "digest", "tokens"]
LEAKED = prose(30, 900)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean prose, copies, toxic documents and a benchmark passage."""
    out = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, prose(60, k), "en", f"s{k % 3}", 1) for k in range(90)]
    rows += [(100 + k, prose(60, k), "en", "s0", 1) for k in range(10)]
    rows += [(200 + k, prose(50, 200 + k) + " vile nasty scum" * 4, "en", "s1", 1) for k in range(40)]
    rows += [(300, prose(40, 300) + " " + LEAKED, "en", "s2", 1)]
    rows += [(400 + k, r[1], None, None, None) for k, r in enumerate(ODD)]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
     .write.parquet(f"{out}/documents.parquet"))
    labels = [(r[0], 1, int(200 <= r[0] < 300)) for r in rows if r[0] < 300]
    (spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
     .write.parquet(f"{out}/labels.parquet"))
    (spark.createDataFrame([(1, LEAKED)], "item_id long, text string")
     .write.parquet(f"{out}/benchmark.parquet"))
    return out


def test_what_each_stage_decides_takes_effect(spark, folder):
    ids = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert not ids & set(range(200, 301))
    assert all(not {k, 100 + k} <= ids for k in range(10))
    assert len(ids & set(range(90))) > 45


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_other_columns_come_out_unchanged(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns(
        {c: F.concat(F.lit(c), F.col("doc_id")) for c in CLASHING})
    out = stage(spark, docs, folder)
    assert out.columns[:len(docs.columns)] == docs.columns
    kept = Counter(map(tuple, out.select(*docs.columns).collect()))
    assert kept and not kept - Counter(map(tuple, docs.collect()))
