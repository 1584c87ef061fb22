"""Readers of raw landed text files, in batch and as a stream.

Only ``\\n`` ends a line, unless stated otherwise, so a carriage return before it
stays part of the line. A file's lines are numbered from 1; ``arrived_at`` is the file's modification time
and ``file_name`` its path. In batch a numbered file is read whole, by one task;
streams share large files over many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.config import MAX_FILE_AGE


def _split_lines(files: DataFrame) -> DataFrame:
    # A final newline ends the last line rather than starting an empty one.
    text = F.regexp_replace(F.col("value"), "\n\\z", "")
    exploded = files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.when(F.col("value") == "", F.array()).otherwise(F.split(text, "\n", -1)).alias("_lines"))
    return exploded.select("file_name", "arrived_at",
                           F.posexplode("_lines").alias("_pos", "value")).select(
        "file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "arrived_at", "value")


def read_text_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Lines of the text files under ``path``: line_id, file_name, line_no, arrived_at, value.

    ``line_id`` is unique and rises with ``line_no`` within a file.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = _split_lines(reader.text(path, wholetext=True))
    return lines.select(F.monotonically_increasing_id().alias("line_id"), *lines.columns)


def read_text_splits(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files of any size: file_name, block_start, place, value.

    Several tasks share a large file. The first three columns, compared in that
    order, put lines in order of file name and place in the file. A newline, a
    carriage return or both together end a line.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    return lines.select(F.col("_metadata.file_path").alias("file_name"),
                        F.col("_metadata.file_block_start").alias("block_start"),
                        F.monotonically_increasing_id().alias("place"), "value")


def text_line_stream(spark: SparkSession, directory: str, glob: str | None = None,
                     files_per_trigger: int = 1000, line_end: str | None = "\n") -> DataFrame:
    """New text files under ``directory`` as a stream: file_name, arrived_at, block_start, value.

    Several tasks share a large file. A stream cannot number lines, so
    :func:`numbered_lines` does it for each micro-batch. Without a ``line_end`` a
    newline, a carriage return or both together end a line.
    """
    reader = (spark.readStream.option("maxFilesPerTrigger", int(files_per_trigger))
              .option("maxFileAge", MAX_FILE_AGE))
    if line_end:
        reader = reader.option("lineSep", line_end)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(directory).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("block_start"), "value")


def numbered_lines(batch: DataFrame) -> DataFrame:
    """Lines of one micro-batch with their numbers: line_id, file_name, line_no, arrived_at, value.

    The lines of each byte range are counted, and a range's numbers start after those
    of the ranges before it; only these counts are shuffled. ``line_id`` is a 64-bit hash of file and line number. A
    batch without byte ranges comes back as it is.
    """
    if "block_start" not in batch.columns:
        return batch
    block = ["file_name", "block_start"]
    placed = batch.withColumn("at", F.monotonically_increasing_id())
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    moves = placed.groupBy(*block).agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        *block, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("move"))
    return (placed.join(F.broadcast(moves), block).withColumn("line_no", (F.col("at") + F.col("move")).cast("int"))
            .select(F.xxhash64("file_name", "line_no").alias("line_id"), "file_name", "line_no",
                    "arrived_at", "value"))
