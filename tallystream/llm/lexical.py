"""Ranked lexical search of many queries over a corpus, without a stored index.

A first pass counts the queries' terms in the corpus. A second one builds, for a
block of documents at a time, each term's list of documents in order of impact,
and answers every query from these lists: it reads them in turn from the top
and keeps a lower and an upper bound of each document's score. What has been read
gives the lower bound; the next impact of each list caps what may still come.
Reading ends once no other document can enter the result and all scores in it are
final. A task keeps its best documents from block to block, so later blocks end
early, and only these best ones are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.config import settle
from tallystream.llm.frames import raw

#: Text whose lists a task holds at once, and queries that share a pass.
BLOCK_BYTES = 16 << 20
#: What a document adds to its block besides its text.
ROW_BYTES = 1_000
BLOCK_QUERIES = 2_000
#: Entries of each list read before the bounds are first compared.
FIRST_READ = 64
LAST = (1 << 63) - 1

# Terms are runs of ASCII letters and digits and of any bytes beyond ASCII.
FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """Terms of UTF-8 text, lower-cased in A-Z only."""
    return text.translate(FOLD).split()


@dataclass
class Queries:
    """Queries as counts of numbered terms, which every task receives."""

    ids: list[int]
    texts: list[bytes]
    number: dict[bytes, int] = field(init=False)
    counts: list[tuple[np.ndarray, np.ndarray]] = field(init=False)

    def __post_init__(self):
        self.number, self.counts = {}, []
        for text in self.texts:
            found = [self.number.setdefault(t, len(self.number)) for t in terms(text)]
            self.counts.append(np.unique(np.array(found, dtype=np.int64), return_counts=True))

    def postings(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(length of each text, then term, text and frequency of each query term in it)."""
        split = [terms(t) for t in texts]
        sizes = np.array([len(t) for t in split], dtype=np.int64)
        get = self.number.get
        term = np.fromiter((get(w, -1) for t in split for w in t), np.int64, int(sizes.sum()))
        doc = np.repeat(np.arange(len(split)), sizes)[term >= 0]
        pairs, tf = np.unique(term[term >= 0] * len(split) + doc, return_counts=True)
        return sizes, pairs // max(1, len(split)), pairs % max(1, len(split)), tf


@dataclass
class Best:
    """The best (score, id) of one query so far, highest first and equal scores by id."""

    size: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def merged(self, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores, ids = np.r_[self.scores, scores], np.r_[self.ids, ids]
        order = np.lexsort((ids, -scores))[:self.size]
        return scores[order], ids[order]

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        self.scores, self.ids = self.merged(scores, ids)


def search_lists(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, best: Best) -> None:
    """Add to ``best`` what one query finds in a block of documents.

    ``lists`` holds (documents, impacts) for each term, impacts falling. Ever
    longer stretches are read from all lists, so bounds are compared only a few
    times. A document is open while its bounds differ and its upper one reaches
    the last place of the result; reading ends when none is open, seen or unseen.
    """
    lower = np.zeros(len(ids), dtype=np.int64)
    unread = np.ones((len(lists), len(ids)), dtype=bool)
    depth, step = 0, FIRST_READ
    while True:
        ahead = np.zeros(len(lists), dtype=np.int64)
        for k, (docs, impacts) in enumerate(lists):
            part = docs[depth:depth + step]
            lower[part] += impacts[depth:depth + step]
            unread[k, part] = False
            if depth + step < len(docs):
                ahead[k] = impacts[depth + step]
        depth, step = depth + step, 2 * step
        if not ahead.any():
            break
        seen = np.flatnonzero(lower)
        scores, _ = best.merged(lower[seen], ids[seen])
        bar = scores[-1] if len(scores) == best.size else 0
        if ahead.sum() >= bar:
            continue  # a document that no list has shown yet could still enter
        near = seen[lower[seen] + ahead.sum() >= bar]
        open_ = ahead @ unread[:, near]
        if not ((open_ > 0) & (lower[near] + open_ >= bar)).any():
            # All that can be in the result have their final scores.
            lower[np.setdiff1d(seen, near[open_ == 0])] = 0
            break
    found = np.flatnonzero(lower)
    best.add(lower[found], ids[found])


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join small batches until they hold enough text."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch["text"].map(len).sum() + ROW_BYTES * len(batch)
        if size >= BLOCK_BYTES:
            yield pd.concat(held)
            held, size = [], 0
    if held:
        yield pd.concat(held)


def _statistics(docs: DataFrame, queries: Queries) -> dict[int, int]:
    """Documents that hold each term; at -1 those with any term, at -2 their terms."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, term, _, _ = queries.postings(batch["text"].tolist())
            known, df = np.unique(term, return_counts=True)
            yield pd.DataFrame({"term": np.r_[-1, -2, known],
                                "n": np.r_[(sizes > 0).sum(), sizes.sum(), df]})

    found = docs.select("text").mapInPandas(count, "term long, n long").groupBy("term")
    return {r["term"]: r["n"] for r in found.agg(F.sum("n").alias("n")).collect()}


def _impacts(tf: np.ndarray, size: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """Saturating weight of a term's frequency, less in long documents; whole numbers."""
    length = 75 + 25 * size * n_docs // n_terms
    return 1_000_000_000 * tf // (1000 * tf + 12 * length)


def _search(docs: DataFrame, queries: Queries, limit: int) -> DataFrame:
    """Each task's best documents for each query: (query, id, missing, score)."""
    stats = _statistics(docs, queries)
    n_docs, n_terms = stats.get(-1, 0), stats.get(-2, 0)
    weight = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * stats.get(t, 0) + 1)))
                       for t in range(len(queries.number))], dtype=np.int64)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [Best(limit) for _ in queries.ids]
        for block in _blocks(batches):
            sizes, term, doc, tf = queries.postings(block["text"].tolist())
            impact = _impacts(tf, sizes[doc], n_docs, max(1, n_terms))
            order = np.lexsort((-impact, term))
            doc, impact = doc[order], impact[order]
            ends = np.searchsorted(term[order], np.arange(len(weight) + 1))
            ids = block["id"].to_numpy()
            for (known, times), top in zip(queries.counts, best):
                lists = [(doc[ends[t]:ends[t + 1]], impact[ends[t]:ends[t + 1]] * weight[t] * n)
                         for t, n in zip(known.tolist(), times.tolist())]
                search_lists(lists, ids, top)
        for query, top in zip(queries.ids, best):
            yield pd.DataFrame({"query": query, "id": top.ids, "score": top.scores})

    return docs.mapInPandas(search, "query long, id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, *, limit: int = 20, id: str = "doc_id",
                     text: str = "text", query_id: str = "item_id",
                     query_text: str = "text") -> DataFrame:
    """The ``limit`` best documents of each query: (query_id, rank, id, score).

    A document's score sums, over the query's terms and their repeats, the
    term's rarity times its impact in the document. Equal scores are ranked by
    ``id``, an integer; documents without one come last. Rows that repeat an id
    are ranked each for itself, and so are queries that repeat one. Null and
    empty texts find nothing and are not found, nor are documents of score 0.
    """
    body = docs.select(F.coalesce(F.col(id).cast("long"), F.lit(LAST)).alias("id"),
                       raw(text).alias("text"))
    asked = settle(queries.select(F.monotonically_increasing_id().alias("query"),
                                  F.col(query_id).alias("name"), raw(query_text).alias("text")))
    n_blocks = asked.count() // BLOCK_QUERIES + 1
    found = None
    for k in range(n_blocks):
        rows = asked.where(F.pmod(F.xxhash64("query"), F.lit(n_blocks)) == k).collect()
        part = _search(body, Queries([r["query"] for r in rows],
                                     [bytes(r["text"]) for r in rows]), limit)
        found = part if found is None else found.union(part)
    # The best of each of many shares first, so no task ranks a query's rows alone.
    order = [F.desc("score"), F.asc("id")]
    share = F.pmod(F.xxhash64("id"), F.lit(64))
    first = F.row_number().over(Window.partitionBy("query", share).orderBy(*order))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(*order))
    return (found.withColumn("first", first).where(F.col("first") <= limit)
            .withColumn("rank", rank).where(F.col("rank") <= limit)
            .join(asked.select("query", "name"), "query")
            .select(F.col("name").alias(query_id), "rank",
                    F.when(F.col("id") != LAST, F.col("id")).alias(id), "score"))
