"""What a record's key had seen before it: moving averages and latest values.

A window partitioned by person puts all records of a person in one task. Here
records are divided by ranges of (key, time) instead, so a key with a large
share of the data is spread over many tasks. Each range adds what its first key
had in earlier ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.config import DAY_MS, WINDOW_MS, settle, shuffle_partitions
from tallystream.operators.aggregation import KEYS

_RANGE = "_range"


def _add(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def running(df: DataFrame, order: str, columns: Sequence[str], group: Sequence[str] = (), *,
            largest: bool = False, before: bool = False) -> DataFrame:
    """Replace ``columns`` by their running sums in ``order`` within each ``group``.

    Rows of equal order count for each other, unless ``before`` is set: then only
    smaller ones do. With ``largest`` the running maximum is taken. ``order`` is a
    column of longs. Rows of one group and order share a task, so sum up many such
    rows first.
    """
    total: Callable[[str], Column] = F.max if largest else F.sum
    merged = F.greatest if largest else _add
    ranges = settle(df.repartitionByRange(shuffle_partitions(df.sparkSession), *group, order)) \
        .withColumn(_RANGE, F.spark_partition_id())
    own = (Window.partitionBy(_RANGE, *group).orderBy(order)
           .rangeBetween(Window.unboundedPreceding, -1 if before else Window.currentRow))
    earlier = (Window.partitionBy(*group).orderBy(_RANGE)
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = (ranges.groupBy(_RANGE, *group).agg(*[total(c).alias(c) for c in columns])
               .select(_RANGE, *group, F.count(F.lit(1)).over(earlier).alias("_earlier"),
                       *[total(c).over(earlier).alias(f"_carried_{c}") for c in columns])
               .where("_earlier > 0").drop("_earlier"))
    # Only a range's first group can go on from an earlier range: one row a range.
    summed = (ranges.withColumns({c: total(c).over(own) for c in columns})
              .join(F.broadcast(carried), [_RANGE, *group], "left"))
    return summed.withColumns({c: merged(F.col(c), F.col(f"_carried_{c}")) for c in columns}) \
        .select(*df.columns)


def moving_average(timed: DataFrame, lookback_ms: int = DAY_MS,
                   keys: Sequence[str] = KEYS) -> DataFrame:
    """Add ``n_before`` and ``avg_before``: a record's history within its key.

    The history holds all records at most ``lookback_ms`` older than the record,
    without those of its own millisecond. ``avg_before`` is null without any.
    """
    moments = timed.groupBy(*keys, "event_ms").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("long")).alias("total"))
    # The history of a moment is all before it, less all before the lookback.
    back = F.explode(F.array(F.lit(0).cast("long"), F.lit(lookback_ms).cast("long")))
    ends = moments.select("*", back.alias("back")).select(
        *keys, F.col("event_ms").alias("moment"), (F.col("event_ms") - F.col("back")).alias("at"),
        F.when(F.col("back") == 0, 1).otherwise(-1).alias("sign"),
        *[F.when(F.col("back") == 0, F.col(c)).otherwise(0).alias(c) for c in ("n", "total")])
    history = (running(ends, "at", ["n", "total"], keys, before=True)
               .groupBy(*keys, F.col("moment").alias("event_ms"))
               .agg(F.sum(F.col("sign") * F.col("n")).alias("n_before"),
                    F.sum(F.col("sign") * F.col("total")).alias("_total")))
    mean = F.when(F.col("n_before") > 0, F.col("_total").cast("double") / F.col("n_before"))
    return (timed.join(history, [*keys, "event_ms"])
            .withColumn("avg_before", mean).drop("_total"))


def with_latest_average(timed: DataFrame, averages: DataFrame, size_ms: int = WINDOW_MS,
                        keys: Sequence[str] = KEYS) -> DataFrame:
    """Add ``window_start`` and ``avg_amount`` of the key's latest finished window.

    A window is finished at a record's event time if it ends then or earlier.
    Records without such a window keep nulls.
    """
    known = averages.select(*keys, (F.col("window_start") + size_ms).alias("at"),
                            F.struct("window_start", "avg_amount").alias("latest"))
    asked = timed.select(*keys, F.col("event_ms").alias("at"), F.struct("*").alias("record"))
    both = known.unionByName(asked, allowMissingColumns=True)
    return (running(both, "at", ["latest"], keys, largest=True).where("record is not null")
            .select("record.*", "latest.window_start", "latest.avg_amount"))
