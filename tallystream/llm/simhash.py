"""Near-duplicate groups by SimHash fingerprints and BK-trees.

Fingerprints within ``radius`` bits agree on at least two of ``radius + 2``
blocks of their bits. Each pair of blocks therefore deals the fingerprints into
shards, and any link lies inside one of them. A shard's fingerprints go into a
BK-tree, whose children are keyed by their Hamming distance to the parent; a
search follows only the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.config import settle
from tallystream.llm.components import components
from tallystream.llm.frames import broadcast_within, raw

BITS = 64


#: For each byte value, its bits in eight bytes of 0 or 1.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1,
                       bitorder="little").view(np.uint64)[:, 0]


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes have each bit set.

    Eight counters share a word; they are read out before one can pass 255.
    """
    spread = SPREAD[hashes.view(np.uint8).reshape(-1, 8)]
    sums = np.add.reduceat(spread, np.arange(0, len(spread), 255), axis=0)
    return sums.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)


def fingerprint(data: bytes, shingle_words: int = 4) -> int:
    """Unsigned SimHash of UTF-8 text, case-folded in A-Z only."""
    words = data.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    joined = b" ".join(words)
    starts = np.zeros(len(words) + 1, dtype=np.int64)
    np.cumsum([len(w) + 1 for w in words], out=starts[1:])
    ends = starts[-n:] - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42)
                       for a, b in zip(starts[:n].tolist(), ends.tolist())])
    majority = 2 * bit_counts(np.frombuffer(hashes, ">u8").astype("<u8")) > n
    return int.from_bytes(np.packbits(majority, bitorder="little").tobytes(), "little")


def with_fingerprint(docs: DataFrame, *, text: str = "text", out: str = "fingerprint",
                     shingle_words: int = 4) -> DataFrame:
    """Add the SimHash of ``text`` as a signed long; null and empty texts get 0."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts],
                                  dtype=np.uint64).view(np.int64))

    return docs.withColumn(out, hashed(raw(text)))


class LinkTree:
    """BK-tree that joins each new fingerprint to the groups it touches.

    A subtree that lies wholly in the newcomer's own group is skipped, so a
    dense group costs little more than one link for each member, and no link
    between groups is lost.
    """

    def __init__(self, radius: int):
        self.radius = radius
        self.points: list[int] = []
        self.names: list[int] = []
        self.children: list[dict[int, int]] = []
        self.parent: list[int] = []
        self.whole: list[int] = []  # a member, if the subtree is one group; else -1

    def root(self, k: int) -> int:
        while self.parent[k] != k:
            self.parent[k] = k = self.parent[self.parent[k]]
        return k

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if self.names[a] > self.names[b]:
            a, b = b, a
        self.parent[b] = a

    def add(self, point: int, name: int) -> None:
        new, r = len(self.points), self.radius
        self.points.append(point)
        self.names.append(name)
        self.children.append({})
        self.parent.append(new)
        self.whole.append(new)
        if not new:
            return
        todo = [0]
        while todo:
            k = todo.pop()
            if self.whole[k] >= 0 and self.root(self.whole[k]) == self.root(new):
                continue
            d = (self.points[k] ^ point).bit_count()
            if d <= r:
                self.join(k, new)
            todo += [c for e, c in self.children[k].items() if d - r <= e <= d + r]
        k = 0
        while True:
            if self.whole[k] >= 0 and self.root(self.whole[k]) != self.root(new):
                self.whole[k] = -1
            d = (self.points[k] ^ point).bit_count()
            if d not in self.children[k]:
                self.children[k][d] = new
                break
            k = self.children[k][d]
        if new >= 64 and new & (new - 1) == 0:
            self.refresh()

    def refresh(self) -> None:
        """Mark anew which subtrees have grown together; children follow parents."""
        for k in reversed(range(len(self.points))):
            groups = {self.root(self.whole[c]) if self.whole[c] >= 0 else -1
                      for c in self.children[k].values()} | {self.root(k)}
            self.whole[k] = k if len(groups) == 1 else -1

    def links(self) -> Iterator[tuple[int, int]]:
        """Each member's name with the least name of its group."""
        for k in range(len(self.points)):
            if (top := self.root(k)) != k:
                yield self.names[k], self.names[top]


def _linked(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links within the shards of one task; a shard's rows follow each other."""
    shard, tree = None, LinkTree(radius)
    for batch in batches:
        keys = batch[["key", "low", "high"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        ends = np.r_[starts[1:], len(keys)]
        points = batch["fingerprint"].to_numpy().view(np.uint64)
        names = batch["name"].to_numpy()
        out: list[tuple[int, int]] = []
        # A shard of one row matters only where it may go on in another batch.
        matter = (ends - starts > 1) | (starts == 0) | (ends == len(keys))
        for a, b in zip(starts[matter].tolist(), ends[matter].tolist()):
            if (this := tuple(keys[a])) != shard:
                out += tree.links()
                shard, tree = this, LinkTree(radius)
            for p, n in zip(points[a:b].tolist(), names[a:b].tolist()):
                tree.add(p, n)
        yield pd.DataFrame(out, columns=["a", "b"], dtype="int64")
    yield pd.DataFrame(list(tree.links()), columns=["a", "b"], dtype="int64")


def block_keys(fingerprint: Column, radius: int) -> Column:
    """One key for each pair of blocks, from the pair and the bits of both."""
    n = radius + 2
    cuts = [BITS * k // n for k in range(n + 1)]
    block = [F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1))
             for a, b in zip(cuts, cuts[1:])]
    return F.array(*[F.xxhash64(F.lit(k), block[i], block[j])
                     for k, (i, j) in enumerate(combinations(range(n), 2))])


def link_fingerprints(points: DataFrame, *, radius: int = 4,
                      shard_rows: int = 20_000) -> DataFrame:
    """Links (a, b) that span every group of fingerprints within ``radius`` bits.

    ``points`` holds distinct ``fingerprint`` values, each with a unique
    ``name``. A shard of more than ``shard_rows`` rows is cut into pieces and
    every two pieces meet in a tree of their own, so no task holds more than
    two pieces.
    """
    dealt = points.select("fingerprint", "name",
                          F.explode(block_keys(F.col("fingerprint"), radius)).alias("key"))
    hot = settle(dealt.groupBy("key").count().where(F.col("count") > shard_rows)
                 .select("key", F.ceil(F.col("count") / shard_rows).cast("int").alias("pieces")))
    last = F.coalesce(F.col("pieces"), F.lit(1)) - 1
    piece = F.pmod(F.xxhash64("name"), last + 1).cast("int")
    meets = F.explode(F.sequence(F.lit(0), last))
    return (dealt.join(broadcast_within(hot, 100_000), "key", "left")
            .select("key", "fingerprint", "name", piece.alias("piece"), meets.alias("other"))
            .select("key", F.least("piece", "other").alias("low"),
                    F.greatest("piece", "other").alias("high"), "fingerprint", "name")
            .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
            .mapInPandas(lambda it: _linked(it, radius), "a long, b long").distinct())


def first_of_groups(marked: DataFrame, first: Column, radius: int) -> DataFrame:
    """(fingerprint, first): the aggregate ``first`` over each fingerprint's group.

    ``first`` is a minimum over a column ``key`` of ``marked``. Fingerprints
    within ``radius`` bits are linked, and a group is what links reach. Equal
    fingerprints are grouped before any comparison.
    """
    points = settle(marked.groupBy("fingerprint").agg(first.alias("key")))
    links = link_fingerprints(points.select("fingerprint", F.col("fingerprint").alias("name")),
                              radius=radius)
    joined = settle(components(links).withColumnRenamed("node", "fingerprint"))
    grouped = (points.join(joined, "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    firsts = grouped.groupBy("component").agg(first.alias("first"))
    return grouped.select("fingerprint", "component").join(firsts, "component").drop("component")


def near_copy_groups(docs: DataFrame, *, id: str = "doc_id", text: str = "text",
                     shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Fingerprint and group of every document: (id, fingerprint, component_id).

    Documents whose fingerprints differ in at most ``radius`` bits are linked,
    and a group is what links reach; ``component_id`` is its smallest id. One
    row comes back for each input row. Null and empty texts share fingerprint
    0. Rows without an id take their group's id, null if no row there has one.
    """
    marked = settle(with_fingerprint(docs.select(F.col(id).alias("key"), F.col(text).alias("text")),
                                     text="text", shingle_words=shingle_words)
                    .select("key", "fingerprint"))
    groups = first_of_groups(marked, F.min("key"), radius)
    return (marked.join(groups, "fingerprint", "left")
            .select(F.col("key").alias(id), "fingerprint", F.col("first").alias("component_id")))


def drop_near_copies(docs: DataFrame, *, id: str = "doc_id", text: str = "text",
                     shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Keep one row of every near-copy group.

    It is the row of the smallest id, then of the smallest text hash; rows
    without an id come last. Ids need not be unique: different texts that share
    one are judged apart. Of rows equal in id and text any one stays.
    """
    digest = F.xxhash64(F.col(text))
    key = F.struct(F.col(id).isNull().alias("missing"), F.col(id).alias("id"),
                   digest.alias("digest"))
    marked = (with_fingerprint(docs.select(key.alias("key"), F.col(text).alias("text")),
                               text="text", shingle_words=shingle_words)
              .select("key", "fingerprint"))
    # The hash arrives in a column whose name no input column has.
    fresh = "_".join(["digest", *docs.columns])
    first = (first_of_groups(marked, F.min("key"), radius)
             .select(F.col("first.id").alias("first_id"), F.col("first.digest").alias(f"first_{fresh}"))
             .distinct())
    hashed = docs.withColumn(fresh, digest)
    match = [F.col(fresh) == F.col(f"first_{fresh}"), hashed[id].eqNullSafe(first["first_id"])]
    return hashed.join(first, match, "left_semi").dropDuplicates([id, fresh]).drop(fresh)
