"""Passages that occur more than once in a corpus, found from fixed-block anchors.

Every document is cut into non-overlapping blocks of half a window, and these
blocks form the index. All documents then probe it with every rolling window of
that length. A repeat of a whole window holds at least one complete block of its
earlier copy, so no repeat is missed. Around each hit the windows are compared as a
whole, and those that repeat join up to maximal exact repeats.

Documents are dealt into groups and hashes into buckets, both of about the same
size however large the corpus is. A group tells a bucket each hash once, in sorted
arrays, so that a passage which half of all documents share counts once a group
rather than once a document. The texts themselves are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm.frames import raw

#: Text that one group of documents holds, and words whose hashes share a bucket.
GROUP_BYTES = 8 << 20
BUCKET_WORDS = 4 << 20
FILTER = 1 << 22
LAST = (1 << 63) - 1
NONE = np.zeros(0, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on; positions near the end get none."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    weights = _mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for k, weight in enumerate(weights):
        out += words[k:k + n] * weight
    return _mixed(out)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the sorted ``known`` ones.

    A small table of their low bits rules out most values without a search.
    """
    found = np.zeros(len(values), dtype=bool)
    if len(known):
        low = np.array(FILTER - 1, dtype=values.dtype)
        table = np.zeros(FILTER, dtype=bool)
        table[known & low] = True
        maybe = np.flatnonzero(table[values & low])
        at = np.minimum(np.searchsorted(known, values[maybe]), len(known) - 1)
        found[maybe[known[at] == values[maybe]]] = True
    return found


@dataclass
class Words:
    """Hashed words of the documents of a group, one document after the other."""

    hashes: np.ndarray
    doc: np.ndarray  # document of each word
    at: np.ndarray  # place of each word in its document
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: list[list[bytes]]) -> Words:
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        flat = np.array([w for t in texts for w in t], dtype=object)
        doc = np.repeat(np.arange(len(texts)), sizes)
        first = np.cumsum(sizes) - sizes
        hashes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.zeros(0, dtype=np.uint64)
        return cls(hashes, doc, np.arange(len(flat)) - np.repeat(first, sizes), sizes)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(start, hash) of all windows that lie within one document."""
        hashes = rolling(self.hashes, size)
        start = np.flatnonzero(self.at[:len(hashes)] + size <= self.sizes[self.doc[:len(hashes)]])
        return start, hashes[start]


def _cut(buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each bucket of a sorted array, and where it lies."""
    first = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]][:len(buckets)])
    return zip(buckets[first].tolist(), map(slice, first, np.r_[first[1:], len(buckets)]))


def tell_blocks(words: Words, bits: int, block: int) -> Iterator[tuple]:
    """Per bucket: the distinct block hashes of a group as (bucket, hashes, flags).

    The first ``bits`` of a hash name its bucket, of which the next 32 tell it well
    enough, as hits are checked with the windows around them. Flag bits: 1 for an
    indexed block, 2 for a hash that occurs more than once.
    """
    start, hashes = words.windows(block)
    indexed = words.at[start] % block == 0
    marked = np.sort(hashes >> np.uint64(32 - bits) << np.uint64(1) | indexed)
    hashes = marked >> np.uint64(1)
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)])
    if len(first):
        # A hash's indexed blocks come last.
        last = np.r_[first[1:], len(hashes)] - 1
        flags = ((marked[last] & np.uint64(1)) + 2 * (last > first)).astype(np.uint8)
        hashes = hashes[first]
        for b, part in _cut(hashes >> np.uint64(32)):
            yield b, hashes[part].astype(np.uint32).tobytes(), flags[part].tobytes()


def shared_blocks(told: list[tuple[bytes, bytes]]) -> Iterator[bytes]:
    """For each group's (hashes, flags): those of its hashes that are indexed and repeat."""
    hashes = [np.frombuffer(h, np.uint32) for h, _ in told]
    flags = np.concatenate([np.frombuffer(f, np.uint8) for _, f in told])
    marked = np.sort(np.concatenate(hashes).astype(np.uint64) << np.uint64(2) | flags)
    every = (marked >> np.uint64(2)).astype(np.uint32)
    first = np.flatnonzero(np.r_[True, every[1:] != every[:-1]])
    seen = np.bitwise_or.reduceat(marked, first)
    more = (np.diff(np.r_[first, len(every)]) > 1) | (seen & np.uint64(2) > 0)
    anchors = every[first[more & (seen & np.uint64(1) > 0)]]
    return (h[_among(h, anchors)].tobytes() for h in hashes)


def _near_hits(words: Words, anchors: np.ndarray, bits: int, block: int,
               size: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of the windows that hold a block found in the index."""
    start, hashes = words.windows(block)
    hit = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    hit[start[_among(hashes >> np.uint64(32 - bits), anchors)] + 1] = 1
    hits = np.cumsum(hit)
    start, hashes = words.windows(size)
    near = hits[start + size - block + 1] > hits[start]
    return start[near], hashes[near]


def tell_windows(words: Words, ids: np.ndarray, anchors: np.ndarray, bits: int, block: int,
                 size: int) -> Iterator[tuple]:
    """Per bucket: windows around hits with the first document that has each.

    Yields (bucket, hashes, documents), the latter as rows of ``ids``.
    """
    start, hashes = _near_hits(words, anchors, bits, block, size)
    doc = words.doc[start]
    order = np.lexsort((ids[doc, 1], ids[doc, 0], hashes))
    hashes, doc = hashes[order], doc[order]
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)])
    hashes, doc = hashes[first], doc[first]
    for b, part in _cut(hashes >> np.uint64(64 - bits)):
        yield b, hashes[part].tobytes(), ids[doc[part]].tobytes()


def later_windows(told: list[tuple[bytes, bytes]]) -> Iterator[bytes]:
    """For each group's (hashes, documents): those of its hashes that start earlier elsewhere."""
    hashes = [np.frombuffer(h, np.uint64) for h, _ in told]
    every = np.concatenate(hashes)
    ids = np.concatenate([np.frombuffer(d, np.int64).reshape(-1, 2) for _, d in told])
    group = np.repeat(np.arange(len(told)), [len(h) for h in hashes])
    order = np.lexsort((ids[:, 1], ids[:, 0], every))
    later = np.zeros(len(every), dtype=bool)
    later[order[1:]] = every[order[1:]] == every[order[:-1]]
    return (every[(group == g) & later].tobytes() for g in range(len(told)))


def repeated_words(words: Words, ids: np.ndarray, later: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a window that starts earlier, here or in another group.

    Rows equal in ``ids`` are one document, so none is a repeat of another.
    """
    start, hashes = words.windows(size)
    gone = start[_among(hashes, later)]
    ordered = np.sort(hashes)
    more = _among(hashes, ordered[1:][ordered[1:] == ordered[:-1]])
    start, hashes = start[more], hashes[more]
    doc, at = words.doc[start], words.at[start]
    order = np.lexsort((at, ids[doc, 1], ids[doc, 0], hashes))
    hashes, doc, at, start = hashes[order], doc[order], at[order], start[order]
    first = np.maximum.accumulate(np.where(
        np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)], np.arange(len(hashes)), 0))
    moved = (ids[doc] != ids[doc[first]]).any(axis=1) | (at != at[first])
    spans = np.concatenate([gone, start[moved]])
    edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(edges, spans, 1)
    np.add.at(edges, spans + size, -1)
    return np.cumsum(edges[:-1]) > 0


def _answered(told: DataFrame, answer: Callable[[list], Iterator[bytes]]) -> DataFrame:
    """Let every bucket answer the groups that told it something."""
    def each(rows: pd.DataFrame) -> pd.DataFrame:
        found = [*answer(list(zip(rows["hashes"], rows["more"])))]
        rows = rows[["group", "bucket"]].assign(hashes=found)
        return rows[rows["hashes"].map(len) > 0]

    return told.groupBy("bucket").applyInPandas(each, "group long, bucket long, hashes binary")


def drop_repeats(docs: DataFrame, *, id: str = "doc_id", text: str = "text",
                 window_words: int = 20) -> DataFrame:
    """Cut passages that stand earlier in the corpus out of every document.

    Words are what blanks, tabs and line ends separate. A word goes if a window of
    ``window_words`` words around it also starts earlier: in a document of smaller
    ``id``, an integer, or further up in the same one. Documents without an id
    come last; those that share one are ordered by a hash of their text, and rows
    equal in both count as one document.

    Returns (id, n_words, n_removed, kept), one row for each input row, ``kept``
    being the other words joined by blanks. Null and empty texts have none.
    """
    size, block = window_words, (window_words + 1) // 2
    body = docs.select(F.coalesce(F.col(id).cast("long"), F.lit(LAST)).alias("id"),
                       F.xxhash64(text).alias("digest"), F.col(id).isNull().alias("missing"),
                       raw(text).alias("text"))
    n_bytes = body.agg(F.sum(F.length("text"))).first()[0] or 0
    n_groups = n_bytes // GROUP_BYTES + 1
    bits = max(1, (n_bytes // (6 * BUCKET_WORDS)).bit_length())
    grouped = (body.withColumn("group", F.pmod(F.xxhash64("id", "digest"), F.lit(n_groups)))
               .repartition("group"))

    def opened(rows: pd.DataFrame) -> tuple[list[list[bytes]], Words, np.ndarray]:
        texts = [t.split() for t in rows["text"]]
        return texts, Words.of(texts), rows[["id", "digest"]].to_numpy(dtype=np.int64)

    def told(rows: Iterator[tuple], group: int) -> pd.DataFrame:
        return pd.DataFrame([(group, *r) for r in rows],
                            columns=["group", "bucket", "hashes", "more"])

    def probe(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return told(tell_blocks(opened(rows)[1], bits, block), key[0])

    def extend(key: tuple, rows: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        _, words, ids = opened(rows)
        anchors = [np.frombuffer(h, np.uint32) | np.uint64(b << 32)
                   for b, h in sorted(zip(hits["bucket"], hits["hashes"]))]
        return told(tell_windows(words, ids, np.concatenate([NONE, *anchors]), bits, block, size),
                    key[0])

    def cut(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        texts, words, ids = opened(rows)
        later = np.concatenate([NONE, *[np.frombuffer(h, np.uint64) for h in found["hashes"]]])
        gone = np.split(repeated_words(words, ids, np.sort(later), size), np.cumsum(words.sizes)[:-1])
        return pd.DataFrame({
            "id": rows["id"], "missing": rows["missing"], "n_words": words.sizes,
            "n_removed": [int(g.sum()) for g in gone],
            "kept": [b" ".join([w for w, x in zip(t, g.tolist()) if not x]) if g.any()
                     else b" ".join(t) for t, g in zip(texts, gone)]})

    kind = "group long, bucket long, hashes binary, more binary"
    texts = grouped.groupBy("group")
    hits = _answered(texts.applyInPandas(probe, kind), shared_blocks)
    later = _answered(texts.cogroup(hits.groupBy("group")).applyInPandas(extend, kind),
                      later_windows)
    return (texts.cogroup(later.groupBy("group"))
            .applyInPandas(cut, "id long, missing boolean, n_words long, n_removed long, kept binary")
            .select(F.when(~F.col("missing"), F.col("id")).cast(docs.schema[id].dataType).alias(id),
                    "n_words", "n_removed", F.col("kept").cast("string").alias("kept")))
