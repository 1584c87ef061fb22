"""Finished part files in hourly folders, published by a log of their own.

New parts are written out of sight, sized by the bytes of their lines. An entry in
the log then names each part and its place, and only now are they moved there. A
stop at any point loses and repeats nothing: without an entry the parts are written
anew, with one the moves are finished. Entries are named by their job, so a job run
again publishes nothing twice.

An entry may also retire parts that new ones replace. As soon as it is written,
:func:`read_parts` takes the new ones, wherever the moves have got to.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.config import MAX_PART_BYTES, TASK_BYTES
from tallystream.folders import file_system, make_folder, names_in
from tallystream.sinks.text_files import NEWLINE, read_lines_back, write_lines

# Spark skips names that start with an underscore when it reads the folder.
LOG, NEW, RETIRED = "_log", "_new", "_retired"
UNFINISHED = ".inprogress."


def _move(spark: SparkSession, out: str, entry: dict) -> None:
    """Bring the parts of a log entry to their places; what has arrived stays."""
    fs, to_path = file_system(spark, out)
    for old, new in [*entry["retire"], *entry["add"]]:
        source, target = to_path(f"{out}/{old}"), to_path(f"{out}/{new}")
        if fs.exists(target):
            continue
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            raise OSError(f"could not move {out}/{old} to {new}")


def _entry(spark: SparkSession, out: str, name: str) -> dict | None:
    path = f"{out}/{LOG}/{name}"
    fs, to_path = file_system(spark, path)
    if not fs.exists(to_path(path)):
        return None
    return json.loads("".join(r["value"] for r in spark.read.text(path).collect()))


def _write(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that is there as a whole or not at all."""
    fs, to_path = file_system(spark, path)
    folder, name = path.rsplit("/", 1)
    draft = to_path(f"{folder}/.{name}.draft")
    stream = fs.create(draft, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.rename(draft, to_path(path)):
        raise OSError(f"could not write {path}")


def publish_lines(lines: DataFrame, out: str, name: str, *, line: str = "line",
                  bucket: str = "bucket", max_part_bytes: int = MAX_PART_BYTES,
                  task_bytes: int = TASK_BYTES, retire: list[str] = (), cache: bool = True) -> None:
    """Publish ``lines`` in parts of at most ``max_part_bytes``, once for each ``name``.

    ``cache`` is that of :func:`tallystream.sinks.text_files.write_lines`.

    ``retire`` lists parts, as paths below ``out``, that the new ones replace; they
    are kept in a folder of their own, out of readers' sight.
    """
    spark = lines.sparkSession
    entry = _entry(spark, out, name)
    if entry is None:
        new = f"{NEW}/{name}"
        write_lines(lines, f"{out}/{new}", line=line, bucket=bucket, mode="overwrite",
                    max_part_bytes=max_part_bytes, task_bytes=task_bytes, cache=cache)
        parts = [f"{folder}/{part}" for folder in names_in(spark, f"{out}/{new}")
                 if folder.startswith(f"{bucket}=")
                 for part in names_in(spark, f"{out}/{new}/{folder}") if part[0] not in "._"]
        entry = {"add": [(f"{new}/{p}", f"{p.rsplit('/', 1)[0]}/part-{name}-{k:05d}.txt")
                         for k, p in enumerate(parts)],
                 "retire": [(p, f"{RETIRED}/{name}/{p}") for p in retire]}
        make_folder(spark, f"{out}/{LOG}")
        _write(spark, f"{out}/{LOG}/{name}", json.dumps(entry))
    _move(spark, out, entry)


def _finished_lines(spark: SparkSession, out: str, bucket: str) -> DataFrame:
    return read_lines_back(spark, out, bucket).where(
        ~F.col("_metadata.file_name").contains(UNFINISHED))


def read_parts(spark: SparkSession, out: str, name: str, bucket: str = "bucket") -> DataFrame:
    """Lines of the finished parts, with those of the log entry ``name`` in force.

    Until all its parts are moved, a plain read of the folder would see some of the
    old parts, some of the new ones, or neither.
    """
    finished = _finished_lines(spark, out, bucket)
    entry = _entry(spark, out, name) or {"add": [], "retire": []}
    fs, to_path = file_system(spark, out)
    waiting = [f"{out}/{old}" for old, _ in entry["add"] if fs.exists(to_path(f"{out}/{old}"))]
    retired = spark.createDataFrame([(p,) for p, _ in entry["retire"]], "retired string")
    place = F.concat(F.lit(f"{bucket}="), F.col(bucket), F.lit("/"), F.col("_metadata.file_name"))
    lines = (finished.withColumn("place", place)
             .join(retired, F.col("place") == F.col("retired"), "left_anti").drop("place"))
    if not waiting:
        return lines
    return lines.unionByName(spark.read.schema(lines.schema).option("lineSep", NEWLINE)
                             .option("basePath", f"{out}/{NEW}/{name}").text(waiting))


def compact_parts(spark: SparkSession, out: str, name: str, *, bucket: str = "bucket",
                  max_part_bytes: int = MAX_PART_BYTES) -> None:
    """Replace the finished parts under ``out`` by as few as the byte limit allows.

    Every line stays in its folder. Unfinished parts, whose names start with a dot
    or hold ``.inprogress.``, stay where they are. Run again under the same ``name``
    after a stop, it finishes what it had begun.
    """
    finished = _finished_lines(spark, out, bucket)
    parts = [f"{folder}/{part}" for folder in names_in(spark, out) if folder.startswith(f"{bucket}=")
             for part in names_in(spark, f"{out}/{folder}")
             if part[0] not in "._" and UNFINISHED not in part]
    publish_lines(finished, out, name, line="value", bucket=bucket, max_part_bytes=max_part_bytes,
                  task_bytes=max_part_bytes, retire=parts, cache=False)
