from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tallystream.llm import decontaminate
from tallystream.llm.decontaminate import drop_contaminated, find_contamination

from .rows import ODD, frame, prose


def plain_words(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_overlap(text: str | None, items: list[tuple], size: int = 10) -> tuple:
    words, hit, found = plain_words(text), set(), set()
    for item, body in items:
        own = plain_words(body)
        n = min(size, len(own))
        windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if own else set()
        for k in range(len(words) - n + 1):
            if tuple(words[k:k + n]) in windows:
                hit |= set(range(k, k + n))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


ITEMS = [(1, prose(40, 50)), (2, prose(12, 51)), (3, "two Words!"), (4, "École"), (5, ""),
         (6, None), (10, prose(40, 50)), (7, "the same the same the same the same the same the same"),
         (2, prose(12, 51)), (8, "a b c d e f g h i")]


def documents() -> list[tuple]:
    item = prose(40, 50).split()
    return [(10, prose(30, 60) + " " + " ".join(item[5:25]).upper() + ". " + prose(20, 61)),
            (11, " ".join(item[5:14]) + " gap " + " ".join(item[14:23])),
            (12, "here are two, words and École; école"), (13, "the same " * 30),
            (14, prose(500, 62)), (15, "x " + prose(12, 51)), (15, prose(12, 51)),
            (16, "a b c d e f g h"), (17, "a b c d e f g h i"), *ODD]


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 3])
def test_overlap_matches_a_plain_search(spark, monkeypatch, broadcast_rows):
    # With the small limit, windows and positions meet in a shuffle.
    monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", broadcast_rows)
    rows = documents()
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = find_contamination(frame(spark, rows), items)
    expected = sorted(((r[0] or 0, *plain_overlap(r[1], ITEMS)) for r in rows), key=str)
    assert sorted(((r["doc_id"] or 0, r["n_words"], r["n_hit"], r["items"])
                   for r in found.collect()), key=str) == expected
    assert any(e[2] for e in expected) and not all(e[2] for e in expected)


def test_clean_documents_stay_as_they_are(spark):
    rows = documents()
    docs = frame(spark, rows)
    kept = drop_contaminated(docs, spark.createDataFrame(ITEMS, "item_id long, text string"))
    assert kept.columns == docs.columns
    clean = sorted((str(r[:2]) for r in rows if not plain_overlap(r[1], ITEMS)[1]))
    assert sorted(str((r["doc_id"], r["text"])) for r in kept.collect()) == clean


def test_without_items_or_documents_nothing_is_found(spark):
    docs = frame(spark, ODD)
    none = spark.createDataFrame([(1, "")], "item_id long, text string")
    assert find_contamination(docs, none).where("n_hit > 0").count() == 0
    assert drop_contaminated(docs, none.limit(0)).count() == len(ODD)
    assert find_contamination(docs.limit(0), none).count() == 0


def test_no_python_in_the_plan(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = frame(spark, ODD).withColumn("text", F.upper("text"))
    plan = find_contamination(docs, items)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
