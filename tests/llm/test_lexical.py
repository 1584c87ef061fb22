from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tallystream.llm import lexical

from .rows import ODD, frame, prose


def plain_terms(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_ranks(rows: list[tuple], items: list[tuple], limit: int) -> list[tuple]:
    docs = [(r[0], Counter(plain_terms(r[1]))) for r in rows]
    full = [d for _, d in docs if d]
    total = sum(sum(d.values()) for d in full)
    out = []
    for item, text in items:
        found = []
        for doc_id, tf in docs:
            score = 0
            for t in plain_terms(text):
                if tf[t]:
                    df = sum(t in d for d in full)
                    w = math.floor(1000 * math.log((2 * len(full) + 2) / (2 * df + 1)))
                    m = 100 - 25 + 25 * sum(tf.values()) * len(full) // total
                    score += w * (1000000000 * tf[t] // (1000 * tf[t] + 12 * m))
            if score > 0:
                found.append((-score, doc_id is None, doc_id or 0))
        out += [(item, k, None if none else doc_id, -score)
                for k, (score, none, doc_id) in enumerate(sorted(found)[:limit], 1)]
    return out


def documents() -> list[tuple]:
    """Made-up texts over few words, so that terms are common and scores tie."""
    draw = random.Random(5)
    pool = prose(60, 90).split() + ["The", "the", "École", "école", "a1b2"]
    rows = [(k, draw.choice([" ", ", ", "_"]).join(
        draw.choices(pool, range(1, len(pool) + 1), k=draw.randint(1, 80)))) for k in range(400)]
    return rows + [(1000 - k, rows[k][1]) for k in range(60)] + [r[:2] for r in ODD]


ITEMS = [(1, prose(60, 90)), (2, "the THE École!"), (3, ""), (4, None), (5, "unknown words only"),
         (6, " ".join(prose(60, 90).split()[:9] * 2)), (7, "one"), (8, prose(60, 90)[:40])]


@pytest.mark.parametrize("limit", [20, 3])
def test_ranks_match_a_plain_search(spark, monkeypatch, limit):
    # Small blocks and several passes, so that results meet across both.
    monkeypatch.setattr(lexical, "BLOCK_BYTES", 40_000)
    monkeypatch.setattr(lexical, "BLOCK_QUERIES", 3)
    monkeypatch.setattr(lexical, "FIRST_READ", 2)
    rows = documents()
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = lexical.search_documents(frame(spark, rows).repartition(3), items, limit=limit)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, plain_ranks(
        rows, ITEMS, limit)))


def test_reading_ends_once_the_result_is_settled():
    """One document is far ahead, so long lists needn't be read to their ends."""
    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, key):
            if isinstance(key, slice):
                Counted.read += len(range(*key.indices(len(self))))
            return np.asarray(super().__getitem__(key))

    docs = np.arange(100_000).view(Counted)
    impacts = np.r_[9_000_000, np.arange(99_999, 0, -1)]
    best = lexical.Best(1)
    lexical.search_lists([(docs, impacts), (docs, impacts)], np.arange(100_000), best)
    assert (best.scores.tolist(), best.ids.tolist()) == ([18_000_000], [0])
    assert Counted.read < 1_000


def test_without_documents_or_queries_nothing_is_found(spark):
    docs, items = frame(spark, ODD), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical.search_documents(docs.limit(0), items).count() == 0
    assert lexical.search_documents(docs, items.limit(0)).count() == 0
