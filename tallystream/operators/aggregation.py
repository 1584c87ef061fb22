"""Window averages and per-key totals of timed transaction records.

The average of a group is the exact 64-bit sum over the count, and its label
fields (``created_at`` by default) are those of the group's last-arrived
record. Labels come from ``max_by`` over the arrival order, which Spark
aggregates partially on the map side: a hot person costs one small buffer
per task and group, never a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.config import WINDOW_MS
from tallystream.functions.numbers import java_double_text, wrap_int32
from tallystream.operators.event_time import tumbling_window
from tallystream.sources.tables import LINE_ARRIVAL

KEYS = ("person_id", "tx_type")


def arrival_key(arrival: Sequence[str]) -> Column:
    """Struct that orders records by arrival (compared field by field)."""
    return F.struct(*[F.col(c) for c in arrival])


def window_average(timed: DataFrame, size_ms: int = WINDOW_MS,
                   keys: Sequence[str] = KEYS,
                   arrival: Sequence[str] = LINE_ARRIVAL,
                   labels: Sequence[str] = ("created_at",)) -> DataFrame:
    """Mean amount per key and tumbling window, labelled by the last arrival.

    Returns ``keys``, ``window_start``, the ``labels`` of the last-arrived
    record, ``avg_amount``, ``n_records`` and ``total_amount``. One row per
    non-empty group; nothing is late in batch.
    """
    windowed = tumbling_window(timed, size_ms)
    grouped = windowed.groupBy(*keys, "window_start").agg(
        F.max_by(F.struct(*[F.col(c) for c in labels]), arrival_key(arrival)).alias("_last"),
        F.sum(F.col("amount").cast("long")).alias("total_amount"),
        F.count(F.lit(1)).alias("n_records"),
    )
    return grouped.select(
        *keys, "window_start",
        *[F.col(f"_last.{c}").alias(c) for c in labels],
        (F.col("total_amount").cast("double") / F.col("n_records").cast("double")).alias("avg_amount"),
        "n_records", "total_amount",
    )


def records_per_key(timed: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Record count and exact 64-bit amount total per key over the whole input."""
    return timed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.col("amount").cast("long")).alias("total_amount"),
    )


def last_vs_latest(timed: DataFrame, size_ms: int = WINDOW_MS,
                   keys: Sequence[str] = KEYS,
                   arrival: Sequence[str] = LINE_ARRIVAL) -> DataFrame:
    """Groups whose last-arrived record is not the one with the latest event time.

    The latest record is the one with the largest ``event_ms``; among equal
    times the later arrival wins.
    """
    windowed = tumbling_window(timed, size_ms)
    order = arrival_key(arrival)
    grouped = windowed.groupBy(*keys, "window_start").agg(
        F.max_by("created_at", order).alias("last_created_at"),
        F.max_by("created_at", F.struct(F.col("event_ms"), order)).alias("latest_created_at"),
    )
    return grouped.where(F.col("last_created_at") != F.col("latest_created_at"))


def sum_overflow_windows(averages: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Groups whose 32-bit wrapped amount sum differs from the exact sum.

    ``averages`` is the output of :func:`window_average`. ``wrapped_avg`` is
    what a job that sums in a 32-bit integer reports.
    """
    wrapped = wrap_int32(F.col("total_amount"))
    return (averages.where(wrapped != F.col("total_amount"))
            .select(*keys, "window_start", "n_records",
                    (F.col("total_amount") / F.col("n_records")).alias("true_avg"),
                    (wrapped / F.col("n_records")).alias("wrapped_avg")))


def format_lines(averages: DataFrame, avg: str = "avg_amount") -> DataFrame:
    """Add ``line``: person_id, created_at, tx_type and the average, comma-joined.

    No quoting and no header; the average is printed the way the JVM prints
    a double.
    """
    line = F.concat(F.col("person_id"), F.lit(","), F.col("created_at"), F.lit(","),
                    F.col("tx_type"), F.lit(","), java_double_text(F.col(avg)))
    return averages.withColumn("line", line)
