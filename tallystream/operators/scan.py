"""Running counts and running maxima over a total order, without hot tasks.

``Window.partitionBy(person).orderBy(...)`` puts every record of a person in
one task, and ``Window.orderBy(...)`` with no partition puts the whole input
in one. Both fail when one person holds a large share of the data. This
module computes the same running values in three steps:

1. range-partition and sort the records on ``(group, order)``; since the
   order is unique, the range partitioner splits even a hot group over many
   balanced partitions. The sorted data is checkpointed to the shared
   checkpoint folder, which fixes the partitions and cuts the lineage;
2. aggregate each partition to one row (its first and last group, counts,
   maxima): a table of at most ``partitions`` rows, so its size is bounded by
   a setting, not by the data, and it is safe to collect;
3. carry the values across partition boundaries on that small table and
   finish each partition in one vectorised pass (``mapInPandas``), which
   keeps the partitions and their order: no second shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.config import settle, shuffle_partitions

# The per-partition pass runs in Python workers; pickling this module by value
# means the workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PID = "_scan_pid"
_NONE = np.iinfo(np.int64).min


def _carry_offsets(stats: list, grouped: bool) -> dict:
    """Values carried into each partition from all earlier partitions.

    ``stats`` rows: pid, first group, last group, n rows, max of the
    partition, n rows and max of its last group. Returns pid -> (group the
    carry belongs to, carried count, carried max).
    """
    offsets = {}
    carry_group, carry_n, carry_max = None, 0, None
    for row in sorted(stats, key=lambda r: r["pid"]):
        pid, first, last = row["pid"], row["first"], row["last"]
        if not grouped:
            offsets[pid] = (None, carry_n, carry_max)
            carry_n += row["n"]
            carry_max = _max(carry_max, row["max_all"])
            continue
        if first == carry_group:
            offsets[pid] = (first, carry_n, carry_max)
        else:
            offsets[pid] = (first, 0, None)
        if first == last:
            if first == carry_group:
                carry_n, carry_max = carry_n + row["n"], _max(carry_max, row["max_all"])
            else:
                carry_group, carry_n, carry_max = first, row["n"], row["max_all"]
        else:
            carry_group, carry_n, carry_max = last, row["n_last"], row["max_last"]
    return offsets


def _max(a, b):
    if a is None:
        return b
    if b is None:
        return a
    return max(a, b)


def _scan_partition(group: list[str], value: str | None, position: str | None,
                    prior_max: str | None, offsets: dict, out_cols: list[str]):
    def run(batches):
        state_key, state_n, state_max, started = None, 0, _NONE, False
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            if not started:
                pid = int(pdf[_PID].iloc[0])
                g, c, m = offsets.get(pid, (None, 0, None))
                state_key, state_n = g, c
                state_max = _NONE if m is None else int(m)
                started = True
            if group:
                keys = list(zip(*[pdf[c].tolist() for c in group])) if len(group) > 1 \
                    else pdf[group[0]].tolist()
                kser = pd.Series(keys, dtype=object)
                change = (kser != kser.shift(1)).to_numpy()
                change[0] = keys[0] != state_key
            else:
                keys = None
                change = np.zeros(n, dtype=bool)
            run_id = np.cumsum(change)  # 0 = the run continued from earlier rows
            idx = np.arange(n)
            run_start = np.maximum.accumulate(np.where(change, idx, 0))
            out = pdf
            if position:
                pos = idx - run_start + 1
                pos = pos + np.where(run_id == 0, state_n, 0)
                out = out.assign(**{position: pos.astype(np.int64)})
            if value is not None:
                v = pdf[value].to_numpy(dtype=np.int64, na_value=_NONE)
                incl = pd.Series(v).groupby(run_id).cummax().to_numpy()
                excl = pd.Series(incl).groupby(run_id).shift(1, fill_value=_NONE).to_numpy()
                excl = np.where(run_id == 0, np.maximum(excl, state_max), excl)
                last_run = run_id == run_id[-1]
                new_state_max = int(incl[last_run].max())
                if run_id[-1] == 0:
                    new_state_max = max(new_state_max, state_max)
                if prior_max:
                    out = out.assign(**{prior_max: pd.array(
                        np.where(excl == _NONE, None, excl), dtype="Int64")})
                state_max = new_state_max
            # carry the last run into the next batch of this partition
            last_len = n - int(run_start[-1])
            state_n = last_len + (state_n if run_id[-1] == 0 else 0)
            if group:
                state_key = keys[-1]
            yield out[out_cols]
    return run


def sorted_scan(df: DataFrame, order: Sequence[str], group: Sequence[str] = (),
                position: str | None = "position", value: str | None = None,
                prior_max: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add running values in ``order`` within each ``group`` (or globally).

    * ``position``: 1-based number of the row within its group;
    * ``prior_max``: the largest ``value`` among earlier rows of the group,
      null for the first row.

    Rows equal in all of ``group + order`` get consecutive positions in an
    arbitrary order, so a key that identifies each row makes the result fully
    determined. Order columns must be orderable primitive columns; all columns
    of ``df`` are returned.
    """
    group, order = list(group), list(order)
    spark = df.sparkSession
    n_parts = int(partitions or shuffle_partitions(spark))
    # Timestamps cross the Python pass as microseconds: pandas would move those near
    # a change of daylight saving time.
    stamps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)]
    df = df.withColumns({c: F.unix_micros(c) for c in stamps})
    # The range partitioner samples its input in a job of its own. Caching the
    # input for it measured slower than computing the input twice, so it is not.
    ranged = (df.repartitionByRange(n_parts, *group, *order)
                .sortWithinPartitions(*group, *order))
    fixed = settle(ranged).withColumn(_PID, F.spark_partition_id())

    gkey = F.struct(*group) if group else F.lit(None)
    vcol = F.col(value) if value else F.lit(None).cast("long")
    base = fixed.groupBy(_PID).agg(
        F.min(gkey).alias("first"), F.max(gkey).alias("last"),
        F.count(F.lit(1)).alias("n"), F.max(vcol).alias("max_all"))
    stats = {r[_PID]: r.asDict() for r in base.collect()}
    if group:
        lasts = F.broadcast(base.select(_PID, F.col("last").alias("_last")))
        tail = (fixed.join(lasts, _PID)
                .where(gkey == F.col("_last"))
                .groupBy(_PID).agg(F.count(F.lit(1)).alias("n_last"),
                                   F.max(vcol).alias("max_last")))
        for r in tail.collect():
            stats[r[_PID]].update(n_last=r["n_last"], max_last=r["max_last"])
    rows = []
    for pid, r in stats.items():
        first = tuple(r["first"]) if group else None
        last = tuple(r["last"]) if group else None
        if group and len(group) == 1:
            first, last = first[0], last[0]
        rows.append(dict(pid=pid, first=first, last=last, n=r["n"], max_all=r["max_all"],
                         n_last=r.get("n_last", 0), max_last=r.get("max_last")))
    offsets = _carry_offsets(rows, grouped=bool(group))

    fields = [f for f in fixed.schema.fields if f.name != _PID]
    out_cols = [f.name for f in fields]
    if position:
        fields.append(T.StructField(position, T.LongType(), False))
        out_cols.append(position)
    if prior_max:
        fields.append(T.StructField(prior_max, T.LongType(), True))
        out_cols.append(prior_max)
    fn = _scan_partition(group, value, position, prior_max, offsets, out_cols)
    return (fixed.mapInPandas(fn, T.StructType(fields))
            .withColumns({c: F.timestamp_micros(c) for c in stamps}))
