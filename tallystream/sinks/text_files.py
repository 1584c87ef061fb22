"""Text sinks: lines written as UTF-8 part files, optionally in hourly folders.

Spark's file commit protocol makes a job's parts visible only when the job
commits, so a reader never sees a partial output of a finished write.
Parts are sized by the bytes of their lines before they are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.config import BUCKET_FORMAT, MAX_PART_BYTES, TASK_BYTES, settle
from tallystream.folders import names_in

NEWLINE = "\n"


def wall_clock_bucket() -> Column:
    """Hourly folder name of the moment of writing, ``yyyy-MM-dd--HH``."""
    return F.date_format(F.current_timestamp(), BUCKET_FORMAT)


def event_hour_bucket(ms: Column) -> Column:
    """Hourly folder name of an epoch-millisecond instant, in UTC.

    Built from integer day and hour numbers, so it does not depend on the
    session time zone; days before 1970 round toward minus infinity.
    """
    day_ms = F.lit(86_400_000)
    days = ((ms - F.pmod(ms, day_ms)) / day_ms).cast("int")
    hour = (F.pmod(ms, day_ms) / F.lit(3_600_000)).cast("int")
    date = F.date_add(F.lit("1970-01-01").cast("date"), days)
    return F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit("--"),
                    F.lpad(hour.cast("string"), 2, "0"))


def _line_bytes() -> Column:
    """Bytes that a line takes in a file; a null one is written as empty."""
    return F.coalesce(F.octet_length("value"), F.lit(0)) + 1


def _deal(sizes: dict, parts: dict, task_bytes: int) -> tuple[list[tuple], int]:
    """(folder, first task, number of tasks) of every folder, and how many tasks there are.

    Folders of one part share a task until it has enough to write.
    """
    dealt, task, filled = [], 0, 0
    for folder, size in sizes.items():
        n = parts[folder]
        if filled and (n > 1 or filled + size > task_bytes):
            task, filled = task + 1, 0
        dealt.append((folder, task, n))
        task, filled = (task + n, 0) if n > 1 else (task, filled + size)
    return dealt, task + (filled > 0)


def sized_parts(df: DataFrame, folder: Column, max_part_bytes: int, task_bytes: int) -> DataFrame:
    """``value`` lines moved so that each task holds at most one part of a folder.

    The bytes of each folder give its number of parts, over which its lines are
    dealt in turn. Where a part still comes out above the limit, as long lines
    met, its folder gets more parts. Only one row per folder reaches the driver.
    ``df`` must give the same rows in the same partitions each time it is read.
    """
    spark, size = df.sparkSession, _line_bytes()
    lines = df.withColumns({"_folder": folder, "_row": F.monotonically_increasing_id()})
    sizes = {r["_folder"]: r["bytes"] for r in
             lines.groupBy("_folder").agg(F.sum(size).alias("bytes")).collect()}
    goal = min(task_bytes, max_part_bytes)
    parts = {f: -(-b // goal) for f, b in sizes.items()}
    while True:
        dealt, tasks = _deal(sizes, parts, task_bytes)
        plan = spark.createDataFrame(dealt, "_to string, _first int, _parts int")
        placed = lines.join(F.broadcast(plan), F.col("_folder").eqNullSafe(F.col("_to"))).withColumn(
            "_task", (F.col("_first") + F.pmod("_row", "_parts")).cast("int"))
        over = [r["_folder"] for r in
                placed.where("_parts > 1").groupBy("_folder", "_task")
                .agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("n"))
                .where((F.col("bytes") > max_part_bytes) & (F.col("n") > 1))
                .select("_folder").distinct().collect()] if max(parts.values(), default=1) > 1 else []
        if not over:
            return placed.repartitionById(max(1, tasks), F.col("_task")).select(*df.columns)
        parts |= {f: parts[f] + -(-parts[f] // 10) for f in over}


def write_lines(df: DataFrame, path: str, line: str = "line", bucket: str | None = "bucket",
                max_part_bytes: int = MAX_PART_BYTES, mode: str = "errorifexists",
                task_bytes: int = TASK_BYTES, cache: bool = True) -> None:
    """Write ``line`` as text, one folder per ``bucket`` value when given.

    No part is larger than ``max_part_bytes``, unless it is a single line. Tasks
    write about ``task_bytes`` each; compaction raises that to the part limit.
    ``cache`` settles the lines between measuring and writing them; leave it off
    when ``df`` is a plain scan, which is cheaper to read twice. Without buckets,
    a scan whose tasks all stay under the limit is written without a shuffle.
    """
    out = df.select(F.col(line).alias("value"), *([F.col(bucket)] if bucket else []))
    if cache:
        out = settle(out)
    if bucket:
        out = sized_parts(out, F.col(bucket), max_part_bytes, task_bytes)
    else:
        largest = (out.groupBy(F.spark_partition_id()).agg(F.sum(_line_bytes()).alias("bytes"))
                   .agg(F.max("bytes")))
        if (largest.first()[0] or 0) > max_part_bytes:
            out = sized_parts(out, F.lit(None).cast("string"), max_part_bytes, task_bytes)
    writer = out.write.mode(mode).option("lineSep", NEWLINE)
    if bucket:
        writer = writer.partitionBy(bucket)
    writer.text(path)


def read_lines_back(spark: SparkSession, path: str, bucket: str | None = "bucket") -> DataFrame:
    """Lines of a text output folder, with the bucket folder as a column.

    Only ``\\n`` ends a line, so carriage returns inside lines survive.
    """
    reader = spark.read.option("lineSep", NEWLINE)
    if not bucket:
        return reader.text(path)
    if not any(name.startswith(f"{bucket}=") for name in names_in(spark, path)):
        return reader.text(path).withColumn(bucket, F.lit(None).cast("string"))
    return reader.schema(f"value STRING, {bucket} STRING").text(path)


def part_files(spark: SparkSession, path: str, bucket: str | None = "bucket") -> DataFrame:
    """Part files of a text output folder: bucket, part file, lines and bytes."""
    lines = read_lines_back(spark, path, bucket).select(
        *([bucket] if bucket else []),
        F.col("_metadata.file_name").alias("part_file"),
        F.col("_metadata.file_size").alias("size_bytes"))
    keys = ([bucket] if bucket else []) + ["part_file"]
    return lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_lines"),
                                    F.max("size_bytes").alias("size_bytes"))
