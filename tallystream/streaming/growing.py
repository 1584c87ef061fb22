"""Tables that gain rows with every micro-batch and are read by name, never listed.

Batch ``n`` writes one run of rows, merged with the runs before it as a binary
counter carries: after batch 5 (six batches) there are runs for batches 0-3 and
4-5, after batch 7 a single one. Reading touches at most one run for each binary
digit of the batch number, and a row is rewritten as seldom. A batch run again
after a failure writes the same run again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallystream.folders import is_written


def runs_before(batch_id: int) -> list[tuple[int, int]]:
    """(first, end) of the runs that hold all batches before ``batch_id``, newest first."""
    runs = []
    while batch_id > 0:
        first = batch_id & (batch_id - 1)
        runs.append((first, batch_id))
        batch_id = first
    return runs


@dataclass(frozen=True)
class GrowingTable:
    """A table under ``path``; ``merge`` may shorten the rows of several runs."""

    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def _run(self, first: int, end: int) -> str:
        return f"{self.path}/{first}-{end}"

    def _read(self, spark: SparkSession, runs: list[tuple[int, int]]) -> DataFrame:
        if not runs:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[self._run(*r) for r in runs])

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """All rows that batches before ``batch_id`` added, merged or not."""
        return self._read(spark, runs_before(batch_id))

    def has(self, spark: SparkSession, batch_id: int) -> bool:
        return is_written(spark, self._run(*runs_before(batch_id + 1)[0]))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        first, end = runs_before(batch_id + 1)[0]
        older = [r for r in runs_before(batch_id) if r[0] >= first]
        if older:
            rows = self.merge(self._read(rows.sparkSession, older).unionByName(rows))
        rows.write.mode("overwrite").parquet(self._run(first, end))
