"""Streaming jobs over landed line files and the message feed.

Landed files are read with Spark's file source, which picks up new files in
order of modification time and records what it read in the checkpoint. A
bounded run (``availableNow``) processes everything present and stops; run
again later and it continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystream.config import (
    DELAY_MS,
    MAX_FILE_AGE,
    MAX_PART_BYTES,
    ROLLOVER_SECONDS,
    WINDOW_MS,
    settle,
)
from tallystream.folders import make_folder
from tallystream.operators import event_time as et
from tallystream.operators import messages as msg
from tallystream.operators import parsing
from tallystream.operators.aggregation import KEYS, format_lines
from tallystream.sinks.parts import publish_lines
from tallystream.sinks.text_files import read_lines_back, wall_clock_bucket, write_lines
from tallystream.sources.tables import LINE_ARRIVAL, MESSAGE_ARRIVAL
from tallystream.sources.text_files import text_line_stream
from tallystream.streaming import average
from tallystream.streaming.average import AverageStream, StreamLayout, run_to_end
from tallystream.streaming.reorder import run_reorder

LINE_SCHEMA = "line_id BIGINT, file_name STRING, line_no INT, arrived_at TIMESTAMP, value STRING"
MESSAGE_SCHEMA = ("topic_part INT, msg_offset BIGINT, broker_ts TIMESTAMP, created_at STRING, "
                  "person_id STRING, tx_type STRING, amount INT")
LINE_UNIT = ["arrived_at", "file_name"]
SLICE_UNIT = ["slice"]
FILES_PER_TRIGGER = 1000


def landed_line_stream(spark: SparkSession, landing: str,
                       files_per_trigger: int = FILES_PER_TRIGGER,
                       landing_format: str = "parquet") -> DataFrame:
    """Stream of landed lines: line_id, file_name, line_no, arrived_at, value.

    ``landing_format`` ``parquet``: each landed file is a Parquet file of line
    records (as a reader service lands them, with its line ids); ``text``: raw
    text files, whose lines :func:`tallystream.sources.text_files.numbered_lines`
    numbers in each micro-batch; ``text_any_end``: the same, where a carriage
    return ends a line too.
    """
    if landing_format in ("text", "text_any_end"):
        return text_line_stream(spark, landing, files_per_trigger=files_per_trigger,
                                line_end="\n" if landing_format == "text" else None)
    return (spark.readStream.schema(LINE_SCHEMA)
            .option("maxFilesPerTrigger", int(files_per_trigger))
            .option("maxFileAge", MAX_FILE_AGE).parquet(landing))


def message_stream(spark: SparkSession, landing: str,
                   files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Stream of decoded messages, one Parquet file per delivered slice."""
    return (spark.readStream.schema(MESSAGE_SCHEMA)
            .option("maxFilesPerTrigger", int(files_per_trigger))
            .option("maxFileAge", MAX_FILE_AGE).parquet(landing))


def line_records(raw: DataFrame) -> DataFrame:
    """Timed records of raw line rows; invalid created_at is dropped."""
    accepted = parsing.accepted_records(parsing.parse_transactions(raw))
    timed = et.with_event_time(accepted, on_invalid=et.DROP)
    return timed.select("line_id", "file_name", "line_no", "arrived_at", "created_at",
                        "person_id", "tx_type", "amount", "event_ms", "event_time")


def message_records(raw: DataFrame) -> DataFrame:
    """Timed records of valid deliveries, with the hourly slice they came in."""
    return (msg.valid_messages(raw)
            .withColumn("slice", utc_hour(F.col("broker_ts")))
            .select("topic_part", "msg_offset", "broker_ts", "slice", "created_at", "person_id",
                    "tx_type", "amount", "event_ms", "event_time"))


def utc_hour(ts) -> F.Column:
    """Start of the UTC hour holding a timestamp, whatever the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def line_average(spark: SparkSession, root: str, size_ms: int = WINDOW_MS,
                 delay_ms: int = DELAY_MS) -> AverageStream:
    """The average of landed lines, in folders under ``root``; a file is one delivery unit."""
    template = line_records(spark.createDataFrame([], LINE_SCHEMA)).schema
    return AverageStream(StreamLayout(root), line_records, template, LINE_UNIT, LINE_ARRIVAL,
                         size_ms=size_ms, delay_ms=delay_ms)


def message_average(spark: SparkSession, root: str) -> AverageStream:
    """The average of the message feed; an hourly slice may arrive in several files."""
    template = message_records(spark.createDataFrame([], MESSAGE_SCHEMA)).schema
    return AverageStream(StreamLayout(root), message_records, template, SLICE_UNIT, MESSAGE_ARRIVAL,
                         whole_units=False, tap=None)


def stamp_lines(spark: SparkSession, landing: str, root: str,
                files_per_trigger: int = FILES_PER_TRIGGER) -> StreamLayout:
    """Only tell late records of landed lines from those on time, without averages."""
    stream = line_average(spark, root)
    run_to_end(average.start(stream, landed_line_stream(spark, landing, files_per_trigger),
                             average=False))
    return stream.layout


def invalid_line_times(raw: DataFrame) -> DataFrame:
    """Accepted records of raw lines whose created_at is no epoch time."""
    return et.invalid_event_time(parsing.accepted_records(parsing.parse_transactions(raw)))


def _publisher(layout: StreamLayout, max_part_bytes: int):
    """Writes closed windows as lines in hourly folders, whole and once for each batch."""
    def publish(averages: DataFrame, name: str) -> None:
        # The hour is taken once, so that the stored windows give the same lines each time.
        hour = averages.sparkSession.range(1).select(wall_clock_bucket()).first()[0]
        lines = format_lines(averages).select("line", F.lit(hour).alias("bucket"))
        publish_lines(lines, layout.output, name, max_part_bytes=max_part_bytes, cache=False)

    return publish


def start_average_stream(spark: SparkSession, landing: str, root: str,
                         every_seconds: int | None = ROLLOVER_SECONDS,
                         files_per_trigger: int = FILES_PER_TRIGGER,
                         size_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS,
                         landing_format: str = "parquet", on_invalid_time: str = et.DROP,
                         max_part_bytes: int = MAX_PART_BYTES) -> StreamingQuery:
    """Start the main job as a stream that runs until it is stopped.

    Every ``every_seconds`` it reads the files that landed since, publishes the
    averages that are due and closes their parts, so no part stays open for
    longer, and no part waits when nothing lands. With None it ends once it has
    read everything. See :func:`average_stream_job` for the rest.
    """
    stream = line_average(spark, root, size_ms, delay_ms)
    return average.start(
        stream, landed_line_stream(spark, landing, files_per_trigger, landing_format),
        publish=_publisher(stream.layout, max_part_bytes),
        trigger={"processingTime": f"{every_seconds} seconds"} if every_seconds else None,
        invalid=invalid_line_times, fail=on_invalid_time == et.FAIL)


def publish_open_windows(spark: SparkSession, layout: StreamLayout, size_ms: int = WINDOW_MS,
                         delay_ms: int = DELAY_MS, max_part_bytes: int = MAX_PART_BYTES) -> None:
    """Publish all averages that are left once no more lines will land."""
    average.close_all(line_average(spark, layout.root, size_ms, delay_ms), spark,
                      _publisher(layout, max_part_bytes))


def average_stream_job(spark: SparkSession, landing: str, root: str, drain: bool = True,
                       files_per_trigger: int = FILES_PER_TRIGGER,
                       size_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS,
                       landing_format: str = "parquet", on_invalid_time: str = et.DROP,
                       max_part_bytes: int = MAX_PART_BYTES) -> StreamLayout:
    """The main job as a stream: landed files in, average lines in hourly folders out.

    Reads new files under ``landing``, echoes raw lines to ``tap/``, drops late
    records (kept in ``late/``) and writes lines to ``output/``, in parts of at
    most ``max_part_bytes``, all under ``root``, which also holds the checkpoint.
    ``drain`` publishes every open window at the end; leave it off while more files
    are to come. With ``on_invalid_time='fail'`` a record whose created_at is no
    epoch time ends the run, after the averages due before its file are published.
    """
    run_to_end(start_average_stream(spark, landing, root, None, files_per_trigger, size_ms,
                                    delay_ms, landing_format, on_invalid_time, max_part_bytes))
    layout = StreamLayout(root)
    if drain:
        publish_open_windows(spark, layout, size_ms, delay_ms, max_part_bytes)
    return layout


def emitted_windows_job(spark: SparkSession, raw: DataFrame, stream: AverageStream,
                        drain: bool) -> DataFrame:
    """Typed windows that the watermark has closed; with ``drain``, all of them."""
    run_to_end(average.start(stream, raw))
    if drain:
        average.close_all(stream, spark)
    return average.closed_averages(stream, spark)


def average_after_history(spark: SparkSession, history: DataFrame, landing: str, root: str,
                          size_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS,
                          files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Go live on top of history: average old raw lines at once, then files as they land.

    Windows that are open at the end of history go on in the stream, so none has a
    gap or is published twice. Returns all averages once the stream has read
    everything, with ``published_by`` ``history`` or ``stream``.
    """
    stream = line_average(spark, root, size_ms, delay_ms)
    average.average_history(stream, line_records(history))
    run_to_end(average.start(stream, landed_line_stream(spark, landing, files_per_trigger)))
    average.close_all(stream, spark)
    by = F.when(F.col("batch") == average.HISTORY, "history").otherwise("stream")
    return (average.closed_averages(stream, spark).withColumn("published_by", by).drop("batch"))


def average_lines_written(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Lines committed to the output folders: bucket and line."""
    return read_lines_back(spark, layout.output).select("bucket", F.col("value").alias("line"))


def late_records(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Records stage 1 found late, with the watermark they missed."""
    schema = line_average(spark, layout.root).staged.add("watermark_ms", "long")
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(layout.late)


def corrected_averages(spark: SparkSession, layout: StreamLayout, out: str,
                       arrival=LINE_ARRIVAL) -> DataFrame:
    """Published average lines that late records change, beside their corrections.

    Averages all records the stamp stage has seen, late ones included, and
    writes the complete corrected set of lines to hourly folders under ``out``.
    Returns a row for each group with late records: ``published_line`` is null
    when all its records were late, and equals ``corrected_line`` when they
    changed nothing.
    """
    staged = (spark.read.schema(line_average(spark, layout.root).staged)
              .option("recursiveFileLookup", "true").parquet(layout.staging))
    fields = [*KEYS, "window_start", "created_at", "amount", *arrival]
    seen = (staged.select(*fields, F.lit(False).alias("late"))
            .unionByName(late_records(spark, layout).select(*fields, F.lit(True).alias("late"))))
    amount, order, on_time = F.col("amount").cast("long"), F.struct(*arrival), ~F.col("late")
    groups = seen.groupBy(*KEYS, "window_start").agg(
        F.max_by("created_at", order).alias("created_at"),
        (F.sum(amount) / F.count(F.lit(1))).alias("avg_amount"),
        F.max_by("created_at", F.when(on_time, order)).alias("_published_at"),
        F.try_divide(F.sum(F.when(on_time, amount)), F.count(F.when(on_time, 1))).alias("_published"),
        F.count(F.when(F.col("late"), 1)).alias("n_late"))
    corrected = format_lines(groups).withColumnRenamed("line", "corrected_line")
    both = settle(format_lines(corrected.withColumn("created_at", F.col("_published_at")),
                               avg="_published").withColumnRenamed("line", "published_line"))
    write_lines(both.withColumn("bucket", wall_clock_bucket()), out, line="corrected_line")
    return both.where("n_late > 0").select(*KEYS, "window_start", "published_line",
                                           "corrected_line", "n_late")


def message_windows_job(spark: SparkSession, landing: str, root: str,
                        files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Streaming window average of the message feed, drained at end of input."""
    return emitted_windows_job(spark, message_stream(spark, landing, files_per_trigger),
                               message_average(spark, root), drain=True)


INGESTED = ["line_id", "file_name", "arrived_at", "layout", "created_at", "person_id", "tx_type",
            "amount"]


def ingest_stream_job(spark: SparkSession, landing: str, table: str, checkpoint: str,
                      files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Append each landed file's accepted records to a typed Parquet table.

    The file sink commits every micro-batch in its log together with the
    source progress in ``checkpoint``, so a stop at any point and a restart
    give each record exactly once. No watermark applies: late records are kept.
    """
    raw = landed_line_stream(spark, landing, files_per_trigger)
    recs = parsing.accepted_records(parsing.parse_transactions(raw)).select(*INGESTED)
    query = (recs.writeStream.format("parquet").outputMode("append")
             .option("path", table).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)
    make_folder(spark, table)
    return spark.read.schema(recs.schema).parquet(table)


# Columns that the streaming reorder returns.
LINE_FLUSHES = ["line_id", "person_id", "flush_no", "position", "created_at", "tx_type", "amount"]
MESSAGE_FLUSHES = ["person_id", "flush_no", "position", "created_at", "tx_type", "amount",
                   "topic_part", "msg_offset"]


def reorder_stream_job(spark: SparkSession, landing: str, root: str, drain: bool = True,
                       files_per_trigger: int = FILES_PER_TRIGGER,
                       per_record_timers: bool = False,
                       landing_format: str = "parquet") -> DataFrame:
    """Each person's records released in sorted flushes as the watermark passes.

    Late records are kept. With ``drain`` every remaining buffer is flushed at
    the end; without it, buffers stay in the checkpoint for the next run.
    """
    raw = landed_line_stream(spark, landing, files_per_trigger, landing_format)
    return run_reorder(spark, raw, lambda lines: line_records(lines).drop("event_time"), root,
                       "person_id", LINE_ARRIVAL, LINE_FLUSHES, drain,
                       per_record_timers=per_record_timers)


def flush_sizes(released: DataFrame, key: str = "person_id") -> DataFrame:
    """Per key: flushes that a streaming reorder released, the largest one, and all records.

    A health report on buffered state: few large flushes mean long buffers.
    """
    return (released.groupBy(key, "flush_no").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(key).agg(F.count(F.lit(1)).alias("n_flushes"),
                              F.max("n").alias("max_flush_size"), F.sum("n").alias("n_records")))


def reorder_messages_job(spark: SparkSession, landing: str, root: str, drain: bool = True,
                         files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Streaming keyed sort of the message feed; no message is dropped."""
    return run_reorder(spark, message_stream(spark, landing, files_per_trigger),
                       lambda messages: message_records(messages).drop("event_time", "slice"),
                       root, "person_id", MESSAGE_ARRIVAL, MESSAGE_FLUSHES, drain)


def late_by_file(late: DataFrame) -> DataFrame:
    """Per landed file: records the stream dropped as late and the worst lag.

    ``max_behind_ms`` is how far the worst record's window end was behind the
    watermark it missed; a report on upstream delivery delays.
    """
    return late.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_late"),
        F.max(F.col("watermark_ms") - F.col("window_end")).alias("max_behind_ms"))


def tapped_lines(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The raw-line copy the stamp stage wrote, read back."""
    return (spark.read.schema("value STRING").option("lineSep", "\n")
            .option("recursiveFileLookup", "true").text(layout.tap))
