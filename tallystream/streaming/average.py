"""Streaming window average with exact, file-ordered lateness.

Files (or other delivery units) arrive one after another. A record is late
when its window end is at most ``M - delay``, ``M`` being the largest event
time of all units that arrived before its own. Spark's watermark is close to
that rule but lags one micro-batch and ignores units inside a batch, so the job
keeps its own. One streaming query reads the input, and each micro-batch goes
through two steps:

1. **stamp**: parse the batch into ``parsed/``, which the next batch replaces,
   compute each unit's ``M`` from the maxima of all earlier units (kept in
   ``marks/``), whichever batches brought them, and write on-time records to
   ``staging/``, late ones to ``late/`` and raw lines to ``tap/``.
2. **average**: add the batch's on-time records to the windows still open after
   the batch before, and close those whose end the watermark has passed.

All results and all state lie in folders named for their batch, which the next one
finds by name: a batch costs the same after ten others as after ten thousand. A
batch run again after a failure replaces its folders or, where they are whole, uses
them, so restarts neither lose nor repeat rows.

A unit may come in several files that fall into different batches. Where that can
happen, its windows stay open until the next unit begins. At the end of input
every window left is closed; what arrives later is late.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallystream.config import DELAY_MS, MAX_EPOCH_MS, WINDOW_MS
from tallystream.folders import is_written, make_folder, names_in
from tallystream.operators.aggregation import KEYS
from tallystream.operators.event_time import tumbling_window
from tallystream.sinks.text_files import NEWLINE
from tallystream.sources.text_files import numbered_lines
from tallystream.streaming.growing import GrowingTable

#: Watermark after the end of input: every window has ended by then.
END_MS = 2 * MAX_EPOCH_MS
CLOCK = "closed_ms long"
#: Name of the state that a batch run over old records leaves for the first batch.
HISTORY = "history"


@dataclass(frozen=True)
class StreamLayout:
    """Folders of one streaming average job, all under ``root``."""

    root: str

    @property
    def parsed(self) -> str:
        return f"{self.root}/parsed"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    @property
    def late(self) -> str:
        return f"{self.root}/late"

    @property
    def marks(self) -> str:
        return f"{self.root}/marks"

    @property
    def heads(self) -> str:
        return f"{self.root}/heads"

    @property
    def tap(self) -> str:
        return f"{self.root}/tap"

    @property
    def windows(self) -> str:
        return f"{self.root}/windows"

    @property
    def clocks(self) -> str:
        return f"{self.root}/clocks"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    def checkpoint(self, stage: str) -> str:
        return f"{self.root}/checkpoints/{stage}"


@dataclass(frozen=True)
class AverageStream:
    """What a streaming average reads and by which rules.

    ``to_records`` turns raw rows into timed records (``event_ms`` and the label and
    arrival columns), ``template`` has their columns. ``unit`` are the columns that
    order and identify delivery units; ``whole_units`` says that none is ever spread
    over files. ``tap`` is the column of raw lines to copy.
    """

    layout: StreamLayout
    to_records: Callable[[DataFrame], DataFrame]
    template: T.StructType
    unit: Sequence[str]
    arrival: Sequence[str]
    whole_units: bool = True
    tap: str | None = "value"
    size_ms: int = WINDOW_MS
    delay_ms: int = DELAY_MS

    @property
    def staged(self) -> T.StructType:
        """Columns of the records in ``staging/``."""
        return T.StructType([*self.template.fields, T.StructField("window_start", T.LongType()),
                             T.StructField("window_end", T.LongType())])

    @property
    def marks(self) -> GrowingTable:
        """Largest event time ``m`` of every unit."""
        fields = [f"`{c}` {self.template[c].dataType.simpleString()}" for c in self.unit]
        return GrowingTable(self.layout.marks, ", ".join([*fields, "m long"]))

    @property
    def window_state(self) -> str:
        """Columns of the windows that a batch leaves, open or closed."""
        last = self.template
        fields = ", ".join(f"{c}: {last[c].dataType.simpleString()}" for c in
                           [*self.arrival, "created_at"])
        return (f"{', '.join(f'{k} string' for k in KEYS)}, window_start long, "
                f"last struct<{fields}>, total long, n_records long, closed string")


def state_before(spark: SparkSession, layout: StreamLayout, batch: str) -> tuple[str | None, int | None]:
    """Name of the state that ``batch`` goes on from, and its watermark.

    A batch goes on from its own first part, if a run stopped there, or else from the
    batch before it, after the end of input if one was declared.
    """
    number, _, kind = batch.partition("-")
    last = None if number == HISTORY else str(int(number) - 1) if int(number) else HISTORY
    before = [f"{last}-end", last] if last else []
    for name in {"head": before, "end": [number]}.get(kind, [f"{number}-head", *before]):
        if is_written(spark, f"{layout.clocks}/{name}"):
            return name, spark.read.schema(CLOCK).parquet(f"{layout.clocks}/{name}").first()[0]
    return None, None


def _unit_order(df: DataFrame, unit: Sequence[str]) -> Column:
    """Orders delivery units; timestamps as microseconds, which the driver keeps exactly."""
    return F.struct(*[F.unix_micros(c).alias(c) if isinstance(df.schema[c].dataType, T.TimestampType)
                      else F.col(c) for c in unit])


def _is_before(df: DataFrame, unit: Sequence[str], stop: Row) -> Column:
    """Whether a row's delivery unit comes before the unit ``stop``."""
    return _unit_order(df, unit) < F.struct(*[
        F.lit(stop[c]).cast("long" if isinstance(stop[c], int) else "string").alias(c) for c in unit])


def _later(*times: int | None) -> int | None:
    return max((t for t in times if t is not None), default=None)


def judged_units(units: DataFrame, known: DataFrame,
                 unit: Sequence[str]) -> tuple[DataFrame, int | None]:
    """Units with ``before``, the largest event time of all units that come before each.

    Also returns the largest event time of the known units that are left out.
    ``units`` and ``known`` hold each unit's own maximum ``m``. Known units before
    the first new one count as one value, so only as many rows are put in order as
    there are units since; of these, ``new`` marks the new ones.
    """
    first = units.agg(F.min(_unit_order(units, unit))).first()[0]
    older = F.lit(True) if first is None else _is_before(known, unit, first)
    floor = known.where(older).agg(F.max("m")).first()[0]
    near = (units.withColumn("new", F.lit(True))
            .unionByName(known.where(~older).withColumn("new", F.lit(False)))
            .groupBy(*unit).agg(F.max("m").alias("m"), F.max("new").alias("new")))
    earlier = Window.orderBy(*unit).rowsBetween(Window.unboundedPreceding, -1)
    return near.withColumn("before", F.greatest(F.max("m").over(earlier),
                                                F.lit(floor).cast("long"))), floor


def stamp_batch(stream: AverageStream, batch: DataFrame, batch_id: int, head: bool = False,
                closed_ms: int | None = None) -> int | None:
    """Split one micro-batch's records into on-time and late; returns the watermark after it.

    A ``head`` is the part of a batch before a record that stopped the run; the rest
    may follow later. Windows that ended by ``closed_ms`` are closed for good.
    """
    spark, layout, unit = batch.sparkSession, stream.layout, list(stream.unit)
    part = f"head={batch_id}" if head else f"batch_id={batch_id}"
    if stream.tap:
        (batch.select(F.col(stream.tap).alias("value")).write.mode("overwrite")
         .option("lineSep", NEWLINE).text(f"{layout.tap}/{part}"))
    # Read several times below, a few columns at a time; a cache in memory costs more to build.
    stream.to_records(batch).write.mode("overwrite").parquet(layout.parsed)
    recs = spark.read.schema(stream.template).parquet(layout.parsed)
    # Asked for several times below. A row per unit fits one task, and so one file of ``marks/``.
    maxima = recs.groupBy(*unit).agg(F.max("event_ms").alias("m")).coalesce(1).persist()
    try:
        units = maxima
        known = stream.marks.before(spark, batch_id)
        if not head and is_written(spark, f"{layout.heads}/{batch_id}"):
            known = known.unionByName(spark.read.schema(known.schema)
                                      .parquet(f"{layout.heads}/{batch_id}"))
        near, floor = judged_units(units, known, unit)
        near = near.persist()
        newest, behind = near.agg(F.max("m"), F.max_by("before", _unit_order(near, unit))).first()
        newest = _later(newest, floor)
        size, delay = F.lit(int(stream.size_ms)), F.lit(int(stream.delay_ms))
        flagged = (recs.join(F.broadcast(near.where("new").drop("m", "new")), unit)
                   .withColumn("window_start", F.col("event_ms") - F.pmod(F.col("event_ms"), size))
                   .withColumn("window_end", F.col("window_start") + size)
                   .withColumn("watermark_ms", F.greatest(F.col("before") - delay,
                                                          F.lit(closed_ms).cast("long")))
                   .withColumn("_late", F.coalesce(F.col("window_end") <= F.col("watermark_ms"),
                                                   F.lit(False)))
                   .drop("before"))
        (flagged.where(~F.col("_late")).select(*stream.staged.names)
         .write.mode("overwrite").parquet(f"{layout.staging}/{part}"))
        (flagged.where(F.col("_late")).drop("_late")
         .write.mode("overwrite").parquet(f"{layout.late}/{part}"))
        if head:
            units.write.mode("overwrite").parquet(f"{layout.heads}/{batch_id}")
        else:
            if is_written(spark, f"{layout.heads}/{batch_id}"):
                units = units.unionByName(spark.read.schema(units.schema)
                                          .parquet(f"{layout.heads}/{batch_id}"))
            stream.marks.add(units, batch_id)
        near.unpersist()
    finally:
        maxima.unpersist()
    time = newest if stream.whole_units else behind
    return None if time is None else time - int(stream.delay_ms)


def average_batch(stream: AverageStream, spark: SparkSession, name: str, records: DataFrame | None,
                  closed_ms: int | None, publish: Callable[[DataFrame, str], None] | None) -> None:
    """Add on-time records to the open windows and close those that end by ``closed_ms``.

    Windows hold sums, not records. A closed one goes to ``publish``, which must
    take a second call under the same name as the first, and is not carried on.
    """
    layout = stream.layout
    before, old_ms = state_before(spark, layout, name)
    closed_ms = _later(closed_ms, old_ms)
    windows = spark.createDataFrame([], stream.window_state).drop("closed")
    if records is not None:
        last = F.struct(*stream.arrival, "created_at")
        windows = (records.groupBy(*KEYS, "window_start")
                   .agg(F.max(last).alias("last"), F.sum(F.col("amount").cast("long")).alias("total"),
                        F.count(F.lit(1)).alias("n_records")))
    if before:
        windows = (windows.unionByName(_windows(stream, spark, before).where("closed = 'false'")
                                       .drop("closed"))
                   .groupBy(*KEYS, "window_start")
                   .agg(F.max("last").alias("last"), F.sum("total").alias("total"),
                        F.sum("n_records").alias("n_records")))
    ended = F.col("window_start") + int(stream.size_ms) <= F.lit(closed_ms).cast("long")
    path = f"{layout.windows}/batch={name}"
    (windows.withColumn("closed", F.coalesce(ended, F.lit(False)).cast("string"))
     .write.mode("overwrite").partitionBy("closed").parquet(path))
    if publish and "closed=true" in names_in(spark, path):
        publish(_averages(_windows(stream, spark, name)), name)
    (spark.range(1).select(F.lit(closed_ms).cast("long").alias("closed_ms"))
     .write.mode("overwrite").parquet(f"{layout.clocks}/{name}"))


def _windows(stream: AverageStream, spark: SparkSession, name: str) -> DataFrame:
    return spark.read.schema(stream.window_state).parquet(f"{stream.layout.windows}/batch={name}")


def _averages(windows: DataFrame, *more: str) -> DataFrame:
    return windows.where("closed = 'true'").select(
        *KEYS, "window_start", F.col("last.created_at").alias("created_at"),
        (F.col("total") / F.col("n_records")).alias("avg_amount"), "n_records", *more)


def closed_averages(stream: AverageStream, spark: SparkSession) -> DataFrame:
    """Averages of all windows closed so far, with the name of the ``batch`` that closed each."""
    windows = spark.read.schema(f"{stream.window_state}, batch string").parquet(stream.layout.windows)
    return _averages(windows, "batch")


def average_history(stream: AverageStream, timed: DataFrame,
                    publish: Callable[[DataFrame, str], None] | None = None) -> None:
    """Average old records in one batch run, before the stream's first batch.

    None of them is late. Windows that the watermark has passed by their end are
    published; the stream goes on with the others, and with the watermark. Once
    finished, a run is not repeated.
    """
    spark = timed.sparkSession
    if is_written(spark, f"{stream.layout.clocks}/{HISTORY}"):
        return
    if is_written(spark, f"{stream.layout.clocks}/0"):
        raise ValueError("the stream has already begun; history must be averaged before it")
    newest = timed.agg(F.max("event_ms")).first()[0]
    average_batch(stream, spark, HISTORY, tumbling_window(timed, stream.size_ms),
                  None if newest is None else newest - int(stream.delay_ms), publish)


def start(stream: AverageStream, raw: DataFrame, *, average: bool = True,
          publish: Callable[[DataFrame, str], None] | None = None, trigger: dict | None = None,
          invalid: Callable[[DataFrame], DataFrame] | None = None,
          fail: bool = False) -> StreamingQuery:
    """Start the stream on raw rows (lines or messages); without ``average`` it only stamps.

    ``invalid`` finds records without a valid time. With ``fail`` the first one
    ends the query with an error that names it, once the units before its own
    are averaged. A later run without ``fail`` goes on from that unit.
    """
    layout, unit = stream.layout, stream.unit
    for folder in (layout.staging, layout.late, layout.tap, layout.windows, layout.output):
        make_folder(raw.sparkSession, folder)

    def step(batch: DataFrame, batch_id: int, head: bool) -> None:
        spark, name = batch.sparkSession, f"{batch_id}-head" if head else str(batch_id)
        if not average:
            stamp_batch(stream, batch, batch_id, head)
        elif not is_written(spark, f"{layout.clocks}/{name}"):
            _, closed_ms = state_before(spark, layout, name)
            now_ms = stamp_batch(stream, batch, batch_id, head, closed_ms)
            part = f"{layout.staging}/{'head' if head else 'batch_id'}={batch_id}"
            average_batch(stream, spark, name, spark.read.schema(stream.staged).parquet(part),
                          now_ms, publish)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch, bad = numbered_lines(batch), None
        if invalid and (fail or is_written(batch.sparkSession, f"{layout.heads}/{batch_id}")):
            found = invalid(batch)
            bad = found.agg(F.min(F.struct(_unit_order(found, unit).alias("unit"),
                                           "created_at"))).first()[0]
        if bad and fail:
            step(batch.where(_is_before(batch, unit, bad.unit)), batch_id, True)
            raise ValueError(f"created_at is not epoch milliseconds: {bad.created_at!r}, "
                             f"in {bad.unit.asDict()}")
        step(batch.where(~_is_before(batch, unit, bad.unit)) if bad else batch, batch_id, False)

    return (raw.writeStream.foreachBatch(each).option("checkpointLocation", layout.checkpoint("stamp"))
            .trigger(**(trigger or {"availableNow": True})).start())


def close_all(stream: AverageStream, spark: SparkSession,
              publish: Callable[[DataFrame, str], None] | None = None) -> None:
    """Declare the end of input: close every window still open."""
    names = names_in(spark, stream.layout.clocks)
    last = max((int(n) for n in names if n.isdigit()), default=HISTORY if HISTORY in names else None)
    if last is not None and f"{last}-end" not in names:
        average_batch(stream, spark, f"{last}-end", None, END_MS, publish)


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
