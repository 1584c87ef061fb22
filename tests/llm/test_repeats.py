from __future__ import annotations

import random
import re

import pytest

from tallystream.llm import repeats

from .rows import ODD, frame, prose


def plain_cut(rows: list[tuple], size: int) -> list[tuple]:
    """(id, n_words, n_removed, kept) of rows (id, text) with unlike ids or equal texts."""
    split = [(r[0], re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows]
    seen: dict = {}
    for doc_id, words in sorted(split, key=lambda r: (r[0] is None, r[0] or 0)):
        for k in range(len(words) - size + 1):
            seen.setdefault(tuple(words[k:k + size]), (doc_id, k))
    out = []
    for doc_id, words in split:
        gone = set()
        for k in range(len(words) - size + 1):
            if seen[tuple(words[k:k + size])] != (doc_id, k):
                gone |= set(range(k, k + size))
        out.append((doc_id, len(words), len(gone),
                    " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def documents(size: int) -> list[tuple]:
    """Made-up texts that share passages of many lengths at many places."""
    draw = random.Random(size)
    pool = [prose(3 * size, 70 + k).split() for k in range(4)]
    rows = [(7, prose(200, 71)), (3, prose(200, 71)), (9, prose(200, 71) + " more"),
            (11, "same " * 90), (12, "same " * (size - 1)), (13, "same " * size)]
    for k in range(60):
        words = []
        for _ in range(draw.randint(1, 5)):
            source = draw.choice(pool)
            a = draw.randrange(len(source))
            words += source[a:a + draw.randint(1, 2 * size)] + draw.choices(source, k=draw.randint(0, 3))
        rows.append((100 - k, draw.choice([" ", "\n", " \t"]).join(words)))
    return rows + [r[:2] for r in ODD]


@pytest.mark.parametrize("size", [20, 7])
def test_cut_words_match_a_plain_search(spark, monkeypatch, size):
    # Small groups and buckets, so that passages repeat across both.
    monkeypatch.setattr(repeats, "GROUP_BYTES", 9000)
    monkeypatch.setattr(repeats, "BUCKET_WORDS", 900)
    rows = documents(size)
    found = repeats.drop_repeats(frame(spark, rows), window_words=size).collect()
    expected = plain_cut(rows, size)
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert sum(r[2] > 0 for r in expected) > 30


def test_rows_that_share_an_id_are_told_apart_by_their_text(spark):
    passage = prose(30, 80)
    rows = [(1, passage), (1, passage), (1, passage + " other words"), (None, passage)]
    found = repeats.drop_repeats(frame(spark, rows)).collect()
    removed = sorted((r["n_words"], r["n_removed"]) for r in found if r["doc_id"])
    assert removed in ([(30, 0), (30, 0), (32, 30)], [(30, 30), (30, 30), (32, 0)])
    assert [r["n_removed"] for r in found if r["doc_id"] is None] == [30]


def test_no_documents_give_no_rows(spark):
    assert repeats.drop_repeats(frame(spark, ODD).limit(0)).count() == 0
