"""The streaming average as earlier averaging runs wrote it, on Spark's own watermark.

The query runs on a clock: each tick reads what has landed since the last one and
then moves the watermark. Which records count as late depends on when files land.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallystream.config import (BUCKET_FORMAT, DELAY_MS, MAX_EPOCH_MS, MAX_FILE_AGE, ROLLOVER_SECONDS,
                                WINDOW_MS)
from tallystream.folders import make_folder
from tallystream.functions.numbers import java_double_text, wrap_int32
from tallystream.sinks.text_files import NEWLINE, read_lines_back
from tallystream.sources.tables import LINE_ARRIVAL
from tallystream.streaming.average import run_to_end
from tallystream.streaming.jobs import FILES_PER_TRIGGER, landed_line_stream, line_records

MARKER_KEY = "\u0000end-of-input"


def compatible_average_lines(records: DataFrame, arrival: Sequence[str], size_ms: int = WINDOW_MS,
                           delay_ms: int = DELAY_MS) -> DataFrame:
    """The average as earlier averaging runs wrote it, on Spark's own watermark.

    Differences from :mod:`tallystream.streaming.average`, all on purpose: records are
    keyed by the joined text ``person_id + "-" + tx_type``; the sum is wrapped
    to 32 bits before dividing; lateness follows Spark's watermark, which
    advances once per micro-batch, like a watermark advanced on a wall-clock
    period while input is read. Output is ``bucket`` and ``value`` lines.
    """
    key = F.concat(F.col("person_id"), F.lit("-"), F.col("tx_type"))
    grouped = (records.withWatermark("event_time", f"{int(delay_ms)} milliseconds")
               .groupBy(key.alias("_key"), F.window("event_time", f"{int(size_ms)} milliseconds"))
               .agg(F.max_by(F.struct("person_id", "created_at", "tx_type"),
                             F.struct(*arrival)).alias("_last"),
                    F.sum(F.col("amount").cast("long")).alias("_total"),
                    F.count(F.lit(1)).alias("_n")))
    wrapped = wrap_int32(F.col("_total"))
    line = F.concat(F.col("_last.person_id"), F.lit(","), F.col("_last.created_at"), F.lit(","),
                    F.col("_last.tx_type"), F.lit(","), java_double_text(wrapped / F.col("_n")))
    return grouped.select(line.alias("value"),
                          F.date_format(F.current_timestamp(), BUCKET_FORMAT).alias("bucket"))


def control_stream(spark: SparkSession, control: str, template: DataFrame) -> DataFrame:
    """Stream of control records (end markers) with the records' schema."""
    spark.createDataFrame([], template.schema).write.mode("ignore").parquet(control)
    return (spark.readStream.schema(template.schema).option("maxFileAge", MAX_FILE_AGE)
            .parquet(control))


def write_end_marker(spark: SparkSession, control: str, template: DataFrame, key: str,
                     at_ms: int) -> None:
    """Write a record at ``at_ms`` that closes the input when read."""
    cols = []
    for f in template.schema.fields:
        if f.name == key:
            cols.append(F.lit(MARKER_KEY).alias(f.name))
        elif f.name == "event_ms":
            cols.append(F.lit(at_ms).cast("long").alias(f.name))
        elif f.name == "event_time":
            cols.append(F.timestamp_millis(F.lit(at_ms)).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.lit("").alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    spark.range(1).select(*cols).write.mode("append").parquet(control)


def start_compatible_average(spark: SparkSession, landing: str, root: str,
                             every_seconds: float | None = ROLLOVER_SECONDS,
                             files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
    """Start the average; every ``every_seconds`` it reads new files and moves the watermark.

    With None it ends once it has read everything.
    """
    recs = line_records(landed_line_stream(spark, landing, files_per_trigger))
    out = compatible_average_lines(
        recs.unionByName(control_stream(spark, f"{root}/control", recs)), LINE_ARRIVAL)
    trigger = ({"processingTime": f"{int(every_seconds * 1000)} milliseconds"} if every_seconds
               else {"availableNow": True})
    return (out.writeStream.format("text").outputMode("append").option("path", f"{root}/output")
            .option("lineSep", NEWLINE).option("checkpointLocation", f"{root}/checkpoint")
            .partitionBy("bucket").trigger(**trigger).start())


def finish_compatible_average(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Emit the windows still open once the query was stopped; returns all lines written.

    A marker is read after every landed file and moves the watermark past them. Its
    own window must still end within the range of timestamps.
    """
    run_to_end(start_compatible_average(spark, landing, root, None))
    recs = line_records(landed_line_stream(spark, landing))
    write_end_marker(spark, f"{root}/control", recs, "person_id", MAX_EPOCH_MS - 2 * WINDOW_MS)
    run_to_end(start_compatible_average(spark, landing, root, None))
    make_folder(spark, f"{root}/output")
    return read_lines_back(spark, f"{root}/output").select("bucket", F.col("value").alias("line"))
