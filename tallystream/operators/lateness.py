"""Replay of watermark lateness on bounded input.

A record is late when its window has already closed when it arrives:
``window_end <= M - delay``, where ``M`` is the largest event time among the
records that arrived before it. Two arrival granularities are supported:

* record by record (:func:`late_by_record`), the batch replay;
* file by file (:func:`late_by_unit`), as a stream that reads whole files
  sees it: ``M`` covers only the files that arrived before the record's file.

The running maximum is computed by the skew-safe sorted scan, so neither a
global window nor a single task is involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.config import DELAY_MS, WINDOW_MS, settle
from tallystream.operators.aggregation import KEYS
from tallystream.operators.event_time import tumbling_window
from tallystream.operators.history import running
from tallystream.operators.ordering import orderable
from tallystream.operators.scan import sorted_scan
from tallystream.sources.tables import LINE_ARRIVAL


def _flag(df: DataFrame, delay_ms: int) -> DataFrame:
    wm = F.col("_prior_max") - F.lit(int(delay_ms))
    return (df.withColumn("watermark_ms", wm)
              .withColumn("late", F.coalesce(F.col("window_end") <= wm, F.lit(False)))
              .drop("_prior_max"))


def late_by_record(timed: DataFrame, size_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS,
                   arrival: Sequence[str] = LINE_ARRIVAL) -> DataFrame:
    """Flag each timed record ``late`` under record-by-record arrival.

    Adds ``window_start``, ``window_end``, ``watermark_ms`` (``M - delay`` at
    the record's arrival, null for the first record) and ``late``.
    """
    windowed = tumbling_window(timed, size_ms)
    df, names, helpers = orderable(windowed, arrival)
    scanned = sorted_scan(df, order=names, position=None, value="event_ms",
                          prior_max="_prior_max")
    return _flag(scanned.drop(*helpers), delay_ms)


def late_by_unit(timed: DataFrame, unit: Sequence[str], size_ms: int = WINDOW_MS,
                 delay_ms: int = DELAY_MS) -> DataFrame:
    """Flag records ``late`` when their whole delivery unit (file, slice) arrives.

    ``unit`` lists the columns that order the units and identify them, e.g.
    ``["arrived_at", "file_name"]``. ``M`` is the largest event time of all
    earlier units; records of the first unit are never late.
    """
    unit = list(unit)
    per_unit = timed.groupBy(*unit).agg(F.max("event_ms").alias("_unit_max"))
    df, names, helpers = orderable(per_unit, unit)
    marks = (sorted_scan(df, order=names, position=None, value="_unit_max",
                         prior_max="_prior_max")
             .drop(*helpers, "_unit_max"))
    windowed = tumbling_window(timed, size_ms)
    return _flag(windowed.join(marks, unit, "left"), delay_ms)


def choose_delay(timed: DataFrame, unit: Sequence[str], shares: Sequence[int],
                 size_ms: int = WINDOW_MS) -> DataFrame:
    """The smallest delay that keeps late records within each tolerated share.

    ``shares`` are late records per million, and lateness is that of
    :func:`late_by_unit`. Returns one row a share: ``max_per_million``,
    ``delay_ms``, the records still late (``n_late``), and the groups of person,
    type and window that lose some (``n_changed``) or all (``n_lost``) records.
    """
    group = [*KEYS, "window_end"]
    # A record is late under every delay up to its lag, and on time under all if that is null.
    lag = F.col("watermark_ms") - F.col("window_end")
    lags = settle(late_by_unit(timed, unit, size_ms, delay_ms=0)
                  .select(*group, F.when(lag >= 0, lag).otherwise(-1).alias("lag"))
                  .fillna(-1, ["lag"]).groupBy(*group, "lag").agg(F.count(F.lit(1)).alias("n")))
    n_records = lags.agg(F.sum("n")).first()[0] or 0
    by_lag = lags.where("lag >= 0").groupBy((-F.col("lag")).alias("at")).agg(F.sum("n").alias("n"))
    late = running(by_lag, "at", ["n"])
    allowed = [n_records * share // 1_000_000 for share in shares]
    delays = late.agg(*[F.coalesce(F.max(F.when(F.col("n") > most, 1 - F.col("at"))), F.lit(0))
                        for most in allowed]).first()
    groups = lags.groupBy(*group).agg(F.min("lag").alias("least"), F.max("lag").alias("most"),
                                      *[F.sum(F.when(F.col("lag") >= d, F.col("n")).otherwise(0))
                                        .alias(f"late_{k}") for k, d in enumerate(delays)])
    return groups.agg(F.array(*[F.struct(
        F.lit(share).alias("max_per_million"), F.lit(d).cast("long").alias("delay_ms"),
        F.coalesce(F.sum(f"late_{k}"), F.lit(0)).alias("n_late"),
        F.count_if((F.col("most") >= d) & (F.col("least") < d)).alias("n_changed"),
        F.count_if(F.col("least") >= d).alias("n_lost"))
        for k, (share, d) in enumerate(zip(shares, delays))]).alias("rows")).select(F.inline("rows"))
