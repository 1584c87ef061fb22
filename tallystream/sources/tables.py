"""Readers for the landed transaction data and the text output of earlier runs.

Every reader is a plain Parquet scan: Spark prunes columns and pushes filters
into it, so a job that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Arrival order of landed lines: file arrival time, then file, then line; the
# unique line id last, so even repeated (file, line) rows have a fixed order.
LINE_ARRIVAL = ["arrived_at", "file_name", "line_no", "line_id"]
# Arrival order of decoded messages: broker time, then partition and offset.
MESSAGE_ARRIVAL = ["broker_ts", "topic_part", "msg_offset"]
# Identity of a written output line.
OUTPUT_LINE_KEY = ["bucket", "part_file", "line_no"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` files or folders."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of landed files: line_id, file_name, line_no, arrived_at, value."""
    return read_table(spark, folder, "tx_lines")


def decoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded message feed, each delivery a row."""
    return read_table(spark, folder, "tx_messages")


def written_output_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of earlier averaging runs with their bucket, part file and line number."""
    return read_table(spark, folder, "avg_out_lines")


def output_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Listing of written part files: bucket, part_file, size_bytes, modified_at."""
    return read_table(spark, folder, "avg_out_parts")
