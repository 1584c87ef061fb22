"""Batch jobs over landed transaction lines (the ``tx_lines`` table).

Each job takes a Spark session and the folder holding the tables and returns
a DataFrame; jobs whose purpose is an output (a typed table, quarantine, a
text copy, bucketed average files) write it to a fresh folder under the
shared checkpoint folder and return what reading it back gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.config import DAY_MS, DELAY_MS, HOUR_MS, WINDOW_MS, work_dir
from tallystream.functions.timefn import epoch_ms_or_null
from tallystream.operators import aggregation as agg
from tallystream.operators import event_time as et
from tallystream.operators import history, lateness, ordering, parsing
from tallystream.sinks.text_files import event_hour_bucket, read_lines_back, wall_clock_bucket, write_lines
from tallystream.sources.tables import LINE_ARRIVAL, landed_lines
from tallystream.sources.text_files import read_text_splits

RECORD = ["created_at", "person_id", "tx_type", "amount"]
AVERAGE = ["person_id", "tx_type", "window_start", "created_at", "avg_amount", "n_records"]


def parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return parsing.parse_transactions(landed_lines(spark, folder))


def accepted(spark: SparkSession, folder: str) -> DataFrame:
    return parsing.accepted_records(parsed_lines(spark, folder))


def timed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records with a valid event time; invalid times are left out."""
    return et.with_event_time(accepted(spark, folder), on_invalid=et.DROP)


# -- parsing -----------------------------------------------------------------

def parse_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line with its layout and fields (nulls when no layout fits)."""
    return parsed_lines(spark, folder).select("line_id", "layout", *RECORD)


def parse_delimited(spark: SparkSession, folder: str, delimiter: str = ",") -> DataFrame:
    """Every landed line read with the comma layout alone."""
    return (parsing.parse_delimited(landed_lines(spark, folder), delimiter)
            .select("line_id", "ok", *RECORD))


def parse_semicolon_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that fit the delimited layout with a semicolon as delimiter."""
    return (parse_delimited(spark, folder, delimiter=";")
            .where("ok").select("line_id", *RECORD))


def parse_fixed_width(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line read with the fixed-width layout alone."""
    return (parsing.parse_fixed_width(landed_lines(spark, folder))
            .select("line_id", "ok", *RECORD))


def ingest_transactions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed transaction table of all accepted lines, written as Parquet."""
    out = out or work_dir(spark, "transactions")
    (accepted(spark, folder)
     .select("line_id", "file_name", "arrived_at", "layout", *RECORD)
     .write.mode("errorifexists").parquet(out))
    return spark.read.parquet(out)


def malformed_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantine of lines neither layout accepts, written as Parquet."""
    out = out or work_dir(spark, "malformed")
    (parsing.malformed_lines(parsed_lines(spark, folder))
     .select("line_id", "file_name", "line_no", "value")
     .write.mode("errorifexists").parquet(out))
    return spark.read.parquet(out)


def fallback_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that missed the comma layout and whether fixed width rescued them."""
    return parsing.fallback_lines(landed_lines(spark, folder)).select("line_id", "value", "layout")


def invalid_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records whose created_at is not epoch milliseconds."""
    return et.invalid_event_time(accepted(spark, folder)).select("line_id", "layout", *RECORD)


def layout_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines by layout, malformed lines and invalid times."""
    parsed = parsed_lines(spark, folder)
    bad_time = F.col("layout").isNotNull() & epoch_ms_or_null(F.col("created_at")).isNull()
    return parsed.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("layout") == parsing.DELIMITED, 1)).alias("n_delimited"),
        F.count(F.when(F.col("layout") == parsing.FIXED_WIDTH, 1)).alias("n_fixed_width"),
        F.count(F.when(F.col("layout").isNull(), 1)).alias("n_malformed"),
        F.count(F.when(bad_time, 1)).alias("n_invalid_time"))


# -- event time and windows --------------------------------------------------

def event_time_records(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records with a valid created_at, stamped with their event time."""
    return timed_records(spark, folder).select("line_id", *RECORD, "event_ms", "event_time")


def tumbling_windows(spark: SparkSession, folder: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """The epoch-aligned tumbling window of each timed record."""
    return (et.tumbling_window(timed_records(spark, folder), size_ms)
            .select("line_id", "event_ms", "window_start", "window_end"))


def window_average(spark: SparkSession, folder: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """Mean amount per person, type and window, labelled by the last arrival."""
    return agg.window_average(timed_records(spark, folder), size_ms).select(*AVERAGE)


def window_average_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The window average over one-hour windows."""
    return window_average(spark, folder, HOUR_MS)


def window_average_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The window average over one-day windows."""
    return window_average(spark, folder, DAY_MS)


def window_average_by_person(spark: SparkSession, folder: str) -> DataFrame:
    """The window average with person as the only key."""
    out = agg.window_average(timed_records(spark, folder), WINDOW_MS, keys=["person_id"],
                             labels=["created_at", "tx_type"])
    return out.select("person_id", "window_start", "created_at", "tx_type", "avg_amount",
                      "n_records")


def records_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Record count and exact amount total per person and type."""
    return agg.records_per_key(timed_records(spark, folder))


def last_vs_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Windows whose last-arrived record is not the latest in event time."""
    return agg.last_vs_latest(timed_records(spark, folder)).select(
        "person_id", "tx_type", "window_start", "last_created_at", "latest_created_at")


def sum_overflow_windows(spark: SparkSession, folder: str) -> DataFrame:
    """One-day windows whose amount sum overflows 32 bits."""
    daily = agg.window_average(timed_records(spark, folder), DAY_MS)
    return agg.sum_overflow_windows(daily)


def moving_average(spark: SparkSession, folder: str, lookback_ms: int = DAY_MS) -> DataFrame:
    """Each record with the mean of the same person's and type's amounts in the day before it."""
    timed = timed_records(spark, folder).select("line_id", *RECORD, "event_ms")
    return history.moving_average(timed, lookback_ms).select(
        "line_id", "person_id", "tx_type", "event_ms", "amount", "n_before", "avg_before")


# -- keyed sort --------------------------------------------------------------

def reorder_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's records in created_at text order, ties in arrival order."""
    recs = timed_records(spark, folder).select(*RECORD, *LINE_ARRIVAL)
    return (ordering.sort_by_key(recs)
            .select("person_id", "position", "line_id", "created_at", "tx_type", "amount"))


def reorder_by_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's records in numeric event-time order, ties in arrival order."""
    recs = timed_records(spark, folder).select(*RECORD, "event_ms", *LINE_ARRIVAL)
    return (ordering.sort_by_key(recs, order=["event_ms"])
            .select("person_id", "position", "line_id", "event_ms", "created_at", "tx_type",
                    "amount"))


def text_vs_time_order(spark: SparkSession, folder: str) -> DataFrame:
    """Records placed differently by the text order and the numeric time order."""
    return ordering.order_changes(reorder_job(spark, folder), reorder_by_event_time(spark, folder)) \
        .select("line_id", "person_id", "created_at", "text_position", "time_position")


# -- lateness ----------------------------------------------------------------

def late_flags(spark: SparkSession, folder: str) -> DataFrame:
    recs = timed_records(spark, folder).select(*RECORD, "event_ms", *LINE_ARRIVAL)
    return lateness.late_by_record(recs, WINDOW_MS, DELAY_MS)


def late_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Window average after dropping records a 6 s watermark finds late."""
    on_time = late_flags(spark, folder).where(~F.col("late")).drop("window_start", "window_end")
    return agg.window_average(on_time, WINDOW_MS).select(*AVERAGE)


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Records the lateness replay drops, with the watermark they missed."""
    return (late_flags(spark, folder).where("late")
            .select("line_id", "person_id", "tx_type", "event_ms", "window_end", "watermark_ms"))


#: Late records per million that a delay may leave.
TOLERATED = [10_000, 1_000, 100, 0]


def choose_delay(spark: SparkSession, folder: str) -> DataFrame:
    """The watermark delay that each tolerated share of late records needs, and its losses."""
    timed = timed_records(spark, folder).select(*RECORD, "event_ms", *LINE_ARRIVAL)
    return lateness.choose_delay(timed, ["arrived_at", "file_name"], TOLERATED)


# -- the main job and its outputs --------------------------------------------

def average_lines(timed: DataFrame, size_ms: int = WINDOW_MS,
                  arrival=LINE_ARRIVAL) -> DataFrame:
    """Output lines of the averaging job with their window start."""
    avg = agg.window_average(timed, size_ms, arrival=arrival)
    return agg.format_lines(avg).select("window_start", "line")


def tap_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Echo every raw line to a text copy; returns the copy read back."""
    out = out or work_dir(spark, "tap")
    write_lines(landed_lines(spark, folder).select(F.col("value").alias("line")), out,
                bucket=None, cache=False)
    return read_lines_back(spark, out, bucket=None)


def average_job(spark: SparkSession, folder: str, out: str | None = None,
                on_invalid_time: str = et.DROP, tap: str | None = None) -> DataFrame:
    """The main job: lines in, average lines out in wall-clock hourly folders.

    Every raw line is echoed to ``tap`` first. With ``on_invalid_time='fail'``
    the job stops on a record whose created_at is no epoch time.
    """
    out = out or work_dir(spark, "averages")
    tap_lines(spark, folder, tap or f"{out}-tap")
    timed = et.with_event_time(accepted(spark, folder), on_invalid=on_invalid_time)
    lines = average_lines(timed).withColumn("bucket", wall_clock_bucket())
    write_lines(lines, out)
    return read_lines_back(spark, out).select("bucket", F.col("value").alias("line"))


def bucket_by_event_hour(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Average lines written to hourly folders of their window's event time."""
    out = out or work_dir(spark, "event-hours")
    lines = average_lines(timed_records(spark, folder))
    write_lines(lines.withColumn("bucket", event_hour_bucket(F.col("window_start"))), out)
    return (read_lines_back(spark, out).groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("n_lines")))


def average_text_job(spark: SparkSession, path: str, out: str | None = None,
                     on_invalid_time: str = et.DROP, tap: str | None = None) -> DataFrame:
    """The main job from text to text: files under ``path`` in, average lines out.

    Files may be of any size; several tasks share a large one. Records arrive in
    order of file name and place in the file, so how the text is divided into
    files changes no line. Every raw line is echoed to ``tap`` first.
    """
    out = out or work_dir(spark, "text-averages")
    raw = read_text_splits(spark, path)
    write_lines(raw.select(F.col("value").alias("line")), tap or f"{out}-tap", bucket=None,
                cache=False)
    timed = et.with_event_time(parsing.accepted_records(parsing.parse_transactions(raw)),
                               on_invalid=on_invalid_time)
    lines = average_lines(timed, arrival=["file_name", "block_start", "place"])
    # Lines are measured before they are written; a compressed copy takes less disk than a checkpoint.
    measured = work_dir(spark, "measured-lines")
    lines.select("line", wall_clock_bucket().alias("bucket")).write.parquet(measured)
    write_lines(spark.read.schema("line string, bucket string").parquet(measured), out, cache=False)
    return read_lines_back(spark, out).select("bucket", F.col("value").alias("line"))
