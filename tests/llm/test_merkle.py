from __future__ import annotations

from hashlib import sha256

import pytest

from pyspark.sql import functions as F

from tallystream.llm.merkle import folded, lower_ascii, row_hash, siblings_hash, with_proofs

from .rows import ODD, frame


def sha(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of some hashes, and for each of them its siblings level by level."""
    nodes, paths = [(h, [k]) for k, h in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for a in range(0, len(nodes), 16):
            run = nodes[a:a + 16]
            for k, (_, below) in enumerate(run):
                for leaf in below:
                    paths[leaf].append(("".join(h for h, _ in run[:k]),
                                        "".join(h for h, _ in run[k + 1:])))
            above.append((sha(*[h for h, _ in run]), [x for _, below in run for x in below]))
        nodes = above
    return nodes[0][0], paths


def plain_proofs(rows: list[tuple]) -> list[tuple]:
    """(id, leaf, subroot, root, siblings' hash) of every row (id, text, source)."""
    groups: dict = {}
    for doc_id, text, source in rows:
        groups.setdefault(source, []).append((doc_id, plain_leaf(doc_id, text, source)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees[name] = plain_tree([leaf for _, leaf in groups[name]])
    root, top = plain_tree([trees[name][0] for name in names])
    return [(doc_id, leaf, trees[name][0], root,
             sha(*[side for step in trees[name][1][k] + top[g] for side in step]))
            for g, name in enumerate(names) for k, (doc_id, leaf) in enumerate(groups[name])]


def proved(spark, rows: list[tuple]):
    docs = frame(spark, [(i, t, "en", s) for i, t, s in rows]).withColumn("proof", F.lit("old"))
    return with_proofs(docs.withColumn("leaf", row_hash([F.col(c) for c in
                                                         ("doc_id", "text", "source")])))


ODD_ROWS = [(r[0], r[1], r[3] if len(r) > 3 else "web") for r in ODD]


@pytest.mark.parametrize("rows", [
    [(1, "only", "web")],
    [(k, f"text {k}", "web") for k in range(17)],
    ODD_ROWS + [(k * 7 % 300, f"Text {k} é", "big") for k in range(300)]
    + [(k, None, f"s{k}") for k in range(40)] + [(5, "x", "É"), (6, "", ""), (7, "y", "Z")],
], ids=["one row", "one group", "many groups"])
def test_proofs_match_a_plain_tree(spark, rows):
    found = proved(spark, rows).select("doc_id", "leaf", "proof.subroot", "proof.root",
                                       siblings_hash(F.col("proof.steps")))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, plain_proofs(rows)))


def test_only_unchanged_rows_lead_to_the_root(spark):
    rows = [(k, f"Text {k}" if k % 2 else f"text {k}", f"s{k % 3}") for k in range(60)]
    changed = row_hash([F.col("doc_id"), lower_ascii(F.col("text")), F.col("source")])
    ends = proved(spark, rows).select("doc_id", *[
        (folded(leaf, F.col("proof.steps")) == F.col("proof.root")).alias(name)
        for leaf, name in ((F.col("leaf"), "same"), (changed, "lower"))]).collect()
    assert len(ends) == 60 and all(r["same"] for r in ends)
    assert all(r["lower"] == (r["doc_id"] % 2 == 0) for r in ends)


def test_other_columns_stay_and_no_rows_give_none(spark):
    some = proved(spark, ODD_ROWS)
    assert some.columns == ["doc_id", "text", "lang", "source", "score", "shard", "leaf", "proof"]
    assert proved(spark, ODD_ROWS).where("score = 'old' and shard = 'old'").count() == len(ODD_ROWS)
    none = frame(spark, ODD).limit(0).withColumn("leaf", F.lit("x"))
    assert with_proofs(none).count() == 0
