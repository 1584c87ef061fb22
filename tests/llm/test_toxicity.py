from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tallystream.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity, segments

from .rows import ODD, frame, prose


def plain_segments(scores: list[float], offset: int = 0) -> list[tuple]:
    """All maximal segments by definition: the best one, then those on either side."""
    best = max(((sum(scores[a:b]), a - b, a, b) for a in range(len(scores))
                for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0, 0))
    if best[0] <= 0:
        return []
    total, _, a, b = best
    return [*plain_segments(scores[:a], offset), (a + offset, b + offset, total),
            *plain_segments(scores[b:], offset + b)]


def test_segments_are_the_maximal_ones():
    draw = random.Random(5)
    for _ in range(300):
        # Random fractions keep sums from tying.
        scores = [draw.choice([-1, -1, 1]) * (draw.randint(1, 40) + draw.random())
                  for _ in range(draw.randint(0, 14))]
        found = segments(np.array(scores))
        assert [(a, b) for a, b, _ in found] == [(a, b) for a, b, _ in plain_segments(scores)]


def training(spark):
    """Made-up texts; toxic ones hold inflections of a made-up rude stem."""
    rows = []
    for k in range(400):
        words = prose(60, 1000 + k).split()
        if k % 5 == 0:
            words[20:20] = ["grumblo" + e for e in random.Random(k).sample(["rt", "st", "ff", "xx"], 3)]
        rows.append((k, " ".join(words), int(k % 5 == 0), k // 5 % 4))
    return spark.createDataFrame(rows, "doc_id long, text string, label int, part int")


def test_unseen_inflections_are_found_in_place(spark):
    model = fit_toxicity(training(spark))
    words = prose(80, 7).split()
    rude = words[:40] + ["Grumbloqqq", "GRUMBLOzz", "grumblort"] + words[40:]
    docs = frame(spark, [(100, " ".join(words)), (101, " ".join(rude)), *ODD])
    scored = score_toxicity(docs, model)
    assert set(scored.columns) == {*docs.columns, "toxicity"}
    rows = scored.collect()
    assert {r["doc_id"] for r in rows if r["toxicity"]["score"] >= 0.5} == {101}
    assert all(0 <= r["toxicity"]["score"] <= 1 for r in rows) and len(rows) == len(ODD) + 2
    spans = next(r["toxicity"]["passages"] for r in rows if r["doc_id"] == 101)
    assert any(s["start"] <= 40 and s["end"] >= 43 for s in spans)


def test_without_labels_nothing_is_toxic(spark):
    docs = frame(spark, ODD)
    model = fit_toxicity(training(spark).limit(0))
    assert score_toxicity(docs, model).where("toxicity.score >= 0.5").count() == 0
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_held_out_documents_are_ranked_well(spark, folder):
    docs = spark.read.parquet(f"{folder}/../sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{folder}/../sf0.1/labels.parquet")
    model = fit_toxicity(labelled_sample(docs, labels, keep=F.col("doc_id") % 5 != 0))
    held = score_toxicity(docs.join(labels.where("doc_id % 5 = 0"), "doc_id"), model)
    rows = held.select("toxic", "toxicity.score").collect()
    right = sum((r["score"] >= 0.5) == (r["toxic"] == 1) for r in rows) / len(rows)
    toxic, calm = ([r["score"] for r in rows if r["toxic"] == k] for k in (1, 0))
    above = np.mean([np.mean(np.array(calm) < s) for s in toxic])
    assert above > 0.93 and right > 0.95
