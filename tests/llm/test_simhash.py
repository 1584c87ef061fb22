from __future__ import annotations

import random

import pytest
import xxhash

from tallystream.llm.components import components
from tallystream.llm.simhash import (LinkTree, drop_near_copies, fingerprint, link_fingerprints,
                                     near_copy_groups)

from .rows import ODD, frame, prose


def plain_fingerprint(text: str | None, k: int = 4) -> int:
    """The definition, word for word."""
    import re
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(points: dict[int, int], radius: int) -> dict[int, int]:
    """Smallest reachable name of every point, by comparing all pairs."""
    group = {n: n for n in points}
    changed = True
    while changed:
        changed = False
        for a in points:
            for b in points:
                if (points[a] ^ points[b]).bit_count() <= radius and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_fingerprint_follows_its_definition():
    texts = [None, "", " \n", "One", "A b c", "a b c d e", prose(300, 1), "x " * 50,
             "nbsp\u00a0joined words stay whole", "ÉCOLE İstanbul ẞ"]
    for text in texts:
        assert fingerprint((text or "").encode()) == plain_fingerprint(text)


def near_points(n: int, seed: int) -> dict[int, int]:
    """Chains of fingerprints a few bits apart among random ones."""
    draw = random.Random(seed)
    points: list[int] = []
    while len(points) < n:
        p = draw.choice(points) if points and draw.random() < 0.7 else draw.getrandbits(64)
        for _ in range(draw.randint(0, 5)):
            p ^= 1 << draw.randrange(64)
        if p not in points:
            points.append(p)
    return dict(enumerate(points, 100))


def test_tree_finds_the_groups_of_all_pairs():
    for seed in range(5):
        points = near_points(200, seed)
        tree = LinkTree(4)
        order = list(points)
        random.Random(seed).shuffle(order)
        for name in order:
            tree.add(points[name], name)
        assert {**{n: n for n in points}, **dict(tree.links())} == plain_groups(points, 4)


@pytest.mark.parametrize("shard_rows", [20_000, 7])
def test_links_span_every_group_even_in_split_shards(spark, shard_rows):
    points = near_points(250, 11)
    signed = [(p - (1 << 64) if p >> 63 else p, n) for n, p in points.items()]
    found = components(link_fingerprints(
        spark.createDataFrame(signed, "fingerprint long, name long"), shard_rows=shard_rows))
    groups = {n: n for n in points} | {r["node"]: r["component"] for r in found.collect()}
    assert groups == plain_groups(points, 4)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(10, 60)] + [(100, k) for k in range(101, 140)] + [(5, 5)]
    found = {r["node"]: r["component"]
             for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 10 for k in range(11, 61)} | {k: 100 for k in range(101, 140)}


def documents() -> list[tuple]:
    base = prose(400, 3)
    words = base.split(" ")
    near = [(20 + k, " ".join(words[:50 * k] + ["changed"] + words[50 * k + 1:]))
            for k in range(1, 6)]
    return [(20, base), (31, base), (19, base), *near, (40, prose(400, 4)), *ODD]


def test_groups_of_documents_match_all_pairs(spark):
    rows = documents()
    found = near_copy_groups(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    by_print: dict[int, int] = {}
    for r in rows:
        p = plain_fingerprint(r[1])
        by_print[p] = min(x for x in (by_print.get(p), r[0]) if x is not None)
    groups = plain_groups({n: p for p, n in by_print.items()}, 4)
    expected = {(r[0], groups[by_print[plain_fingerprint(r[1])]]) for r in rows}
    assert {(r["doc_id"], r["component_id"]) for r in found} == expected


def test_one_document_of_a_group_stays(spark):
    docs = frame(spark, documents())
    kept = drop_near_copies(docs)
    assert set(kept.columns) == set(docs.columns)
    ids = [r["doc_id"] for r in kept.collect()]
    assert 19 in ids and 20 not in ids and 31 not in ids and 40 in ids
    assert ids.count(4) == 1 and 5 not in ids and None not in ids
    assert [i for i in ids if i in (1, 2, 3, 7)] == [1]


def test_texts_that_share_an_id_are_judged_apart(spark):
    a, b, c = (prose(300, k) for k in (51, 52, 53))
    rows = [(1, a), (1, b), (2, b), (3, a), (None, c), (None, c), (None, a)]
    kept = drop_near_copies(frame(spark, rows)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(1, a), (1, b), (0, c)])


def test_empty_tables(spark):
    docs = frame(spark, [(1, "a")]).limit(0)
    assert near_copy_groups(docs).count() == 0
    assert drop_near_copies(docs).count() == 0
