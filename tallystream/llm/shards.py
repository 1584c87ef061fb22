"""Training shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source. The rank as
a fraction of the source spreads every source evenly over (0, 1), so sorting
all rows by it interleaves the sources in proportion, and equal cuts of that
order give shards of the same mixture. Each source starts at a seeded offset of
its own, which spreads sources of a few rows over all shards too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.config import settle

#: Rows that one task ranks together, on average.
BLOCK_ROWS = 10_000


def _ranked(df: DataFrame, group: list[str], blocks: Column, by: list[Column],
            out: str) -> DataFrame:
    """Add the 0-based rank of each row within ``group``, in the order of ``by``.

    ``blocks`` numbers consecutive ranges of that order. Ranks are counted
    within a block and moved by the sizes of the blocks before it, so a group
    of any size is ranked by many tasks.
    """
    df = df.withColumn("block", blocks)
    before = Window.partitionBy(*group).orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (df.groupBy(*group, "block").count()
               .select(*group, "block", F.coalesce(F.sum("count").over(before), F.lit(0))
                       .alias("offset")))
    within = F.row_number().over(Window.partitionBy(*group, "block").orderBy(*by)) - 1
    return (df.withColumn(out, within).join(offsets, [*group, "block"])
            .withColumn(out, F.col(out) + F.col("offset")).drop("offset", "block"))


def interleave(docs: DataFrame, *, n_shards: int, id: str = "doc_id", stratum: str = "source",
               seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within its shard).

    Shard sizes differ by at most one row, and each source's share of a shard
    by a few rows from its share of the whole. Null sources form a source of
    their own. Rows that repeat an id each take a slot; which of them takes
    which is open only if they are equal in ``id`` and source. Existing columns
    ``shard`` and ``slot`` are replaced, all others stay.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")])
    rows = docs.select(
        row.alias("row"), F.xxhash64(F.col(id), F.lit(seed)).alias("draw"),
        F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("")).alias("stratum"))
    sizes = settle(docs.groupBy(F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")),
                                           F.lit("")).alias("stratum"))
                   .agg(F.count("*").alias("size")))
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    n_blocks = total // BLOCK_ROWS + 1

    shuffled = _ranked(rows, ["stratum"], F.floor((F.shiftrightunsigned("draw", 32)) * F.lit(n_blocks)
                                                  / F.lit(1 << 32)),
                       [F.shiftrightunsigned("draw", 32), F.col("draw"), F.col(f"row.{id}")], "rank")
    first = (F.shiftrightunsigned(F.xxhash64(F.col("stratum"), F.lit(seed)), 11)
             / F.lit(float(1 << 53)))
    spread = (shuffled.join(sizes, "stratum")
              .withColumn("fraction", (F.col("rank") + first) / F.col("size")).drop("size"))
    order = [F.col("fraction"), F.xxhash64("stratum"), F.col("stratum")]
    placed = _ranked(spread.withColumn("all", F.lit(0)), ["all"],
                     F.floor(F.col("fraction") * n_blocks), order, "place")
    shard = F.floor(F.col("place") * n_shards / F.lit(total)).cast("int")
    start = F.ceil(F.col("shard") * F.lit(total) / F.lit(n_shards)).cast("long")
    return (placed.withColumn("shard", shard)
            .select("row.*", "shard", (F.col("place") - start).cast("long").alias("slot")))
