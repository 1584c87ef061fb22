"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def broadcast_within(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast if it holds at most ``max_rows`` rows.

    A larger table comes back unmarked and is joined by shuffling.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def raw(text: str) -> Column:
    """UTF-8 bytes of a text column, a null text being empty."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")
