"""Benchmark passages in documents, by a prefix-filtered set join.

Every item is cut into windows of consecutive words. A document contains a
window only if it contains all of the window's shingles, so joining on a prefix
of one shingle, the rarest in the corpus, finds every candidate. Length and
position bounds drop windows that would stick out of the document, and the
remaining ones are compared word by word. All steps are DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.config import settle
from tallystream.llm.frames import broadcast_within

# A word is a run of ASCII letters and digits and of any non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE_WORDS = 3
#: Largest table of benchmark windows or shingles sent to every task.
BROADCAST_ROWS = 1_000_000


def words(text: str) -> Column:
    """Words of a text, lower-cased in A-Z only; none for null."""
    body = F.coalesce(F.col(text), F.lit(""))
    # In pure ASCII text the much faster lower() does the same.
    lowered = F.when(F.length(body) == F.octet_length(body), F.lower(body)).otherwise(
        F.translate(body, ascii_uppercase, ascii_lowercase))
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def _shingle(array: str, at: Column, size: int) -> Column:
    return F.xxhash64(F.lit(size), *[F.get(array, at + k) for k in range(size)])


def item_windows(items: DataFrame, *, id: str, text: str, window_words: int) -> DataFrame:
    """Distinct windows: (window, words, n, items), items being those that hold it."""
    size = F.size("all")
    return (items.select(F.col(id).cast("string").alias("item"), words(text).alias("all"))
            .where(size > 0)
            .select("item", "all", F.explode(F.sequence(
                F.lit(1), F.greatest(size - window_words + 1, F.lit(1)))).alias("start"))
            .groupBy(F.slice("all", F.col("start"), F.lit(window_words)).alias("words"))
            .agg(F.array_sort(F.collect_set("item")).alias("items"))
            .select(F.xxhash64("words").alias("window"), "words",
                    F.size("words").alias("n"), "items"))


def _positions(docs: DataFrame, size: int) -> DataFrame:
    """Every word position of every document with the shingle that starts there.

    The outer form spares a second split of the text: for the plain one Spark adds
    a filter on empty arrays below the split. A document without words gives one
    row without a position, which matches nothing.
    """
    return (docs.select("*", F.posexplode_outer("words").alias("at", "word"))
            .withColumn("shingle", _shingle("words", F.col("at"), size)))


def _anchors(docs: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """Each window's rarest shingle in the corpus and its offset in the window."""
    shingles = (windows.select("*", F.explode(F.sequence(F.lit(0), F.col("n") - size))
                               .alias("offset"))
                .select("words", "offset", _shingle("words", F.col("offset"), size)
                        .alias("shingle")))
    known = settle(shingles.select("shingle").distinct())
    counts = settle(_positions(docs, size)
                    .join(broadcast_within(known, BROADCAST_ROWS), "shingle")
                    .groupBy("shingle").count())
    # A window of which the corpus lacks any shingle occurs nowhere.
    first = (shingles.join(counts, "shingle").groupBy("words")
             .agg(F.min(F.struct("count", "offset", "shingle")).alias("first"),
                  F.count("*").alias("present"))
             .where(F.col("present") == F.size("words") - size + 1))
    return (first.join(windows, "words")
            .select("first.shingle", "first.offset", F.col("words").alias("wanted"),
                    "n", "items"))


def contaminated_spans(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Where benchmark windows occur: docs' columns but ``words``, start, n, items."""
    windows = settle(windows.withColumn("size", F.least("n", F.lit(SHINGLE_WORDS))))
    sizes = windows.groupBy("size").agg(F.max("n").alias("longest")).orderBy("size").collect()
    keys = [c for c in docs.columns if c != "words"]
    found = []
    for size, longest in sizes or [(SHINGLE_WORDS, SHINGLE_WORDS)]:
        anchors = settle(_anchors(docs, windows.where(F.col("size") == size), size))
        positions = (_positions(docs, size).withColumn("total", F.size("words"))
                     .withColumn("skipped", F.lit(0)))
        if anchors.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
            anchors = F.broadcast(anchors)
        else:
            # Positions are shuffled, so each takes only the words that its window may hold.
            skipped = F.greatest(F.col("at") - longest + 1, F.lit(0))
            positions = positions.where("at is not null").select(
                *keys, "at", "shingle", "total", skipped.alias("skipped"),
                F.slice("words", skipped + 1, F.lit(2 * longest - 1)).alias("words"))
        start = F.col("at") - F.col("offset")
        found.append(
            positions.join(anchors, "shingle")
            .where((start >= 0) & (start + F.col("n") <= F.col("total")))
            .where(F.slice("words", start - F.col("skipped") + 1, F.col("n")) == F.col("wanted"))
            .select(*keys, start.alias("start"), "n", "items"))
    return reduce(DataFrame.unionByName, found)


def _covered(spans: str) -> Column:
    """Number of positions that an array of (start, n) covers."""
    state = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

    def step(acc: Column, s: Column) -> Column:
        end = F.greatest(acc["end"], s["start"] + s["n"])
        return F.struct(end.alias("end"), (acc["total"] + F.greatest(
            F.lit(0), end - F.greatest(acc["end"], s["start"]))).alias("total"))

    return F.aggregate(F.array_sort(spans), state, step, lambda acc: acc["total"])


def find_contamination(docs: DataFrame, items: DataFrame, *, id: str = "doc_id",
                       text: str = "text", item_id: str = "item_id", item_text: str = "text",
                       window_words: int = 10) -> DataFrame:
    """Benchmark overlap of every document.

    Returns (id, text_hash, n_words, n_hit, items), one row for each input row:
    ``n_hit`` words lie inside an occurrence of a window of ``window_words``
    item words (of the whole item, if it is shorter), and ``items`` are the
    sorted ids, as text, of the items such windows belong to. Null and empty
    texts have no words, and items without words match nothing. Rows that
    repeat an id are told apart by their text.
    """
    key = [F.col(id).alias("id"), F.xxhash64(text).alias("text_hash")]
    split = docs.select(*key, words(text).alias("words"))
    windows = item_windows(items, id=item_id, text=item_text, window_words=window_words)
    hits = (contaminated_spans(split, windows).groupBy("id", "text_hash")
            .agg(F.collect_set(F.struct("start", "n")).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select(F.col("id").alias("hit_id"), F.col("text_hash").alias("hit_hash"),
                    _covered("spans").alias("n_hit"), "items"))
    every = split.select("id", "text_hash", F.size("words").alias("n_words"))
    return (every.join(hits, F.col("id").eqNullSafe(F.col("hit_id"))
                       & (F.col("text_hash") == F.col("hit_hash")), "left")
            .select(F.col("id").alias(id), "text_hash", "n_words",
                    F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def drop_contaminated(docs: DataFrame, items: DataFrame, *, id: str = "doc_id",
                      text: str = "text", item_id: str = "item_id", item_text: str = "text",
                      window_words: int = 10) -> DataFrame:
    """Rows of ``docs`` without any benchmark window, in all their columns.

    Null and empty texts hold none and stay, as do all copies of a clean row.
    """
    split = docs.select(F.col(id).alias("hit_id"), F.xxhash64(text).alias("hit_hash"),
                        words(text).alias("words"))
    windows = item_windows(items, id=item_id, text=item_text, window_words=window_words)
    hit = contaminated_spans(split, windows).select("hit_id", "hit_hash").distinct()
    return docs.join(hit, docs[id].eqNullSafe(hit["hit_id"])
                     & (F.xxhash64(docs[text]) == hit["hit_hash"]), "left_anti")
