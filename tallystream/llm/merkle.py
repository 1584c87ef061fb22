"""A Merkle manifest of a dataset, with a proof for every row.

Rows are the leaves. Those of one group (a source, say) form a tree, whose nodes
hash runs of up to 16 siblings, and the roots of all groups form a tree above
them. A proof lists the siblings on a leaf's way to the root, so whoever keeps
the root can check one row without reading the others.

Proofs grow by pointer jumping. A node starts with the siblings between it and
its parent; joining the nodes with themselves then doubles the distance to the
ancestor each one points to and appends the siblings on the way. The members of
a run share everything above it, so leaves join last, a run at a time: less than
a tenth of the nodes carry a growing list.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.config import settle
from tallystream.llm.frames import broadcast_within

RUN_BITS = 4
#: Name of the tree over the groups; a group's own starts with ``=`` or is empty.
TOP = "*"
#: Nodes whose sibling lists may go to every task, about 6 KB each.
BROADCAST_NODES = 2_000


def row_hash(columns: Sequence[Column]) -> Column:
    """Lowercase hex SHA-256 of a row.

    Each value goes in as its UTF-8 length, a colon and the value as text, a null
    one as ``-``, so no two different rows give the same input.
    """
    texts = [c.cast("string") for c in columns]
    cells = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
             for t in texts]
    return F.sha2(F.concat(*cells), 256)


def lower_ascii(text: Column) -> Column:
    """Text with A-Z in lower case and all else unchanged."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase))


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place``, counted from 0 within each ``tree`` in ``order``, and the tree's size ``n``.

    Rows are sorted over many tasks, and a task's first place follows from the
    number of rows before it, so a tree of any size is numbered in parallel.
    """
    at, task = F.monotonically_increasing_id(), F.shiftright("at", 33)
    ranged = settle(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order))
    ranged = ranged.withColumn("at", at).withColumn("task", task)
    earlier = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranged.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
             .select("tree", "task",
                     (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("move"),
                     F.sum("rows").over(Window.partitionBy("tree")).alias("n")))
    return (ranged.join(broadcast_within(settle(parts), 100_000), ["tree", "task"])
            .withColumn("place", F.col("at") + F.col("move")).drop("at", "task", "move"))


def _runs(nodes: DataFrame, height: int) -> DataFrame:
    """Hash runs of siblings: (tree, place, n, node, digest, size, children).

    ``nodes`` has tree, place, n, digest and item. The only node of a tree is its
    root already and keeps its hash.
    """
    children = F.array_sort(F.collect_list(F.struct("place", "digest", "item")),
                            lambda a, b: (a["place"] - b["place"]).cast("int"))
    joined = F.array_join("children.digest", "")
    return (nodes.groupBy("tree", F.shiftright("place", RUN_BITS).alias("place"))
            .agg(F.first("n").alias("size"), children.alias("children"))
            .select("tree", "place", F.ceil(F.col("size") / (1 << RUN_BITS)).alias("n"),
                    F.concat_ws("/", F.lit(height), "place", "tree").alias("node"),
                    F.when(F.col("size") == 1, F.col("children")[0]["digest"])
                    .otherwise(F.sha2(joined, 256)).alias("digest"), "size", "children"))


def _tree(leaves: DataFrame, base: int) -> tuple[list[DataFrame], DataFrame]:
    """Runs of every level from ``base`` up, and the root of each tree."""
    levels, roots = [settle(_runs(leaves, base))], []
    while True:
        nodes = levels[-1].select("tree", "place", "n", "digest", F.col("node").alias("item"))
        roots.append(nodes.where("n = 1"))
        if not nodes.where("n > 1").limit(1).count():
            return levels, reduce(DataFrame.union, roots)
        levels.append(settle(_runs(nodes.where("n > 1"), base + len(levels))))


def _members(runs: DataFrame, *keep: str) -> DataFrame:
    """One row for each child of a run, with its siblings left and right as ``steps``."""
    digests = F.col("children.digest")
    step = F.struct(F.array_join(F.slice(digests, 1, F.col("at")), "").alias("left"),
                    F.array_join(F.slice(digests, F.col("at") + 2, 1 << RUN_BITS), "").alias("right"))
    steps = F.array(step)
    return (runs.select("node", "size", "children", *keep, F.posexplode("children").alias("at", "child"))
            .select("node", *keep, "child",
                    F.when(F.col("size") > 1, steps).otherwise(F.slice(steps, 1, 0)).alias("steps")))


def _jumped(links: DataFrame, height: int) -> DataFrame:
    """Follow each link (node, up, steps, group_root, height) to the root of all.

    An ancestor at distance d is at least d levels above the lowest nodes, so
    ever fewer rows are joined to, and the few that many nodes share are small
    enough to broadcast.
    """
    distance = 1
    while distance < height:
        target = links.where(F.col("height") > distance).select(
            F.col("node").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"),
            F.col("group_root").alias("next_root"))
        links = settle(links.join(broadcast_within(target, BROADCAST_NODES), "up", "left").select(
            "node", F.coalesce("next", "up").alias("up"),
            F.when(F.col("more").isNull(), F.col("steps")).otherwise(F.concat("steps", "more"))
            .alias("steps"), F.coalesce("group_root", "next_root").alias("group_root"), "height"))
        distance *= 2
    return links


def with_proofs(leaves: DataFrame, *, leaf: str = "leaf", group: str = "source",
                id: str = "doc_id") -> DataFrame:
    """Add ``proof`` to rows that carry their hash in ``leaf``.

    It holds the ``steps`` to the root (siblings ``left`` and ``right`` of the
    way, as joined hex hashes), the group's ``subroot`` and the ``root``. Leaves
    stand in order of ``id``, nulls first, rows that repeat an id in order of
    their hashes; equal rows take neighbouring places. Groups stand in order of
    their names as UTF-8, the null group first. No rows give no rows. An
    existing column ``proof`` is replaced.
    """
    kept = [c for c in leaves.columns if c.lower() != "proof"]
    rows = leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(id).alias("id"), F.col(leaf).alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("item"))
    below, tops = _tree(_placed(rows, ["id", "digest"]).drop("id"), 1)
    sources = tops.select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "digest", "item")
    above, root = _tree(_placed(sources, ["name"]).drop("name"), len(below) + 1)

    def links(runs: DataFrame, height: int, group_root: Column) -> DataFrame:
        return _members(runs).select(F.col("child.item").alias("node"), F.col("node").alias("up"),
                                     "steps", group_root.alias("group_root"),
                                     F.lit(height).alias("height"))

    none = F.lit(None).cast("string")
    parts = [links(runs, k, none) for k, runs in enumerate(below[1:], 1)]
    # The root of a group may stand at any height up to that of the largest tree.
    parts += [links(runs, len(below) + k, none if k else F.col("child.digest"))
              for k, runs in enumerate(above)]
    paths = _jumped(reduce(DataFrame.union, parts), len(below) + len(above) - 1).select(
        "node", F.col("steps").alias("more"), "group_root")
    top = root.first()
    proof = F.struct(F.concat("steps", "more").alias("steps"), F.col("group_root").alias("subroot"),
                     F.lit(top and top["digest"]).cast("string").alias("root"))
    return (_members(below[0].join(paths, "node"), "more", "group_root")
            .select("child.item.*", proof.alias("proof")))


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's hash and the siblings on its way lead to."""
    return F.aggregate(steps, leaf, lambda digest, s: F.sha2(
        F.concat(s["left"], digest, s["right"]), 256))


def siblings_hash(steps: Column) -> Column:
    """One hash of all siblings of a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""), 256)
