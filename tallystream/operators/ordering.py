"""Keyed sort: each person's records in order, numbered from 1.

The keyed sort compares ``created_at`` as text (``'1000'`` before
``'999'``) and keeps arrival order among equal texts; DataFrame row order is
not a contract, so the order is returned as a ``position`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.operators.scan import sorted_scan
from tallystream.sources.tables import LINE_ARRIVAL


def orderable(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, list[str], list[str]]:
    """Replace timestamp order columns by epoch-microsecond twins.

    Returns the frame, the order column names to use and the helper columns
    to drop afterwards.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    names, helpers = [], []
    for i, c in enumerate(cols):
        if isinstance(types.get(c), (T.TimestampType, T.TimestampNTZType)):
            h = f"_order_{i}_{c}"
            df = df.withColumn(h, F.unix_micros(F.col(c).cast("timestamp")))
            names.append(h)
            helpers.append(h)
        else:
            names.append(c)
    return df, names, helpers


def sort_by_key(records: DataFrame, key: str = "person_id",
                order: Sequence[str] = ("created_at",),
                arrival: Sequence[str] = LINE_ARRIVAL,
                position: str = "position") -> DataFrame:
    """Number each key's records 1..n in ``order``, ties in arrival order.

    Not a global sort and no row is dropped; a hot key is spread over many
    tasks (see :mod:`tallystream.operators.scan`).
    """
    df, names, helpers = orderable(records, [*order, *arrival])
    return sorted_scan(df, order=names, group=[key], position=position).drop(*helpers)


def order_changes(text_sorted: DataFrame, time_sorted: DataFrame, row_id: str = "line_id",
                  key: str = "person_id") -> DataFrame:
    """Records whose position differs between two orders of the same records."""
    a = text_sorted.select(row_id, key, "created_at", F.col("position").alias("text_position"))
    b = time_sorted.select(row_id, F.col("position").alias("time_position"))
    return a.join(b, row_id).where(F.col("text_position") != F.col("time_position"))
