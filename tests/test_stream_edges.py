"""Streams over made-up records at the ends of time, in old files and in split slices."""

from __future__ import annotations

import os
import tempfile
import time
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tallystream.functions.timefn import epoch_ms_or_null
from tallystream.plans.lines import average_text_job
from tallystream.sinks.text_files import read_lines_back
from tallystream.streaming import jobs

LAST = 9223372036854775
TIMES = [-LAST, -10000, -1, 0, 5000, 1700000000000, LAST - 1, LAST]


def _land(folder: str, name: str, lines: list[str], days_old: float = 0) -> None:
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    at = time.time() - 86_400 * days_old
    os.utime(path, (at, at))


def test_times_beyond_the_range_are_invalid_not_an_error(spark):
    texts = ["-9223372036854775808", "9223372036854775807", str(LAST + 1), str(-LAST - 1),
             str(LAST), str(-LAST)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(epoch_ms_or_null(F.col("t"))).collect()] == [
        None, None, None, None, LAST, -LAST]


def test_average_stream_emits_windows_of_the_whole_range(spark):
    landing, root = (tempfile.mkdtemp(prefix="run-edges-") for _ in range(2))
    _land(landing, "a.txt", [f"{t},p{k},x,{k}" for k, t in enumerate(TIMES)])
    layout = jobs.average_stream_job(spark, landing, root, landing_format="text")
    lines = sorted(r["line"] for r in jobs.average_lines_written(spark, layout).collect())
    assert lines == sorted(f"p{k},{t},x,{float(k)}" for k, t in enumerate(TIMES))


def test_reorder_stream_releases_records_of_the_whole_range(spark):
    landing, root = (tempfile.mkdtemp(prefix="run-edges-") for _ in range(2))
    _land(landing, "a.txt", [f"{t},p,x,{k}" for k, t in enumerate(TIMES)])
    out = jobs.reorder_stream_job(spark, landing, root, landing_format="text")
    assert sorted(r["amount"] for r in out.collect()) == list(range(len(TIMES)))


def test_old_files_are_read(spark):
    landing, root = (tempfile.mkdtemp(prefix="run-edges-") for _ in range(2))
    for name, age in (("new.txt", 0), ("old.txt", 400)):
        _land(landing, name, [f"1700000000000,{name},x,1"], age)
        jobs.reorder_stream_job(spark, landing, root, drain=name == "old.txt",
                                landing_format="text")
    assert spark.read.parquet(f"{root}/output").count() == 2


def test_a_slice_in_several_files_is_judged_as_one(spark):
    base = datetime(2024, 3, 5, 10, tzinfo=timezone.utc)
    ms = int(base.timestamp() * 1000)
    # The second file of the first hour holds records far behind its first file.
    slices = [[(0, 5, ms + 3_000_000)], [(0, 6, ms)], [(0, 7, ms + 3_700_000), (0, 8, ms + 1)]]
    hours = [0, 0, 1]
    results = []
    for per_trigger in (1, 100):
        landing, root = (tempfile.mkdtemp(prefix="run-slices-") for _ in range(2))
        for k, (rows, hour) in enumerate(zip(slices, hours)):
            frame = spark.createDataFrame(
                [(p, o, base + timedelta(hours=hour, seconds=o), str(t), "p", "x", o)
                 for p, o, t in rows], jobs.MESSAGE_SCHEMA)
            part = tempfile.mkdtemp(prefix="run-part-")
            frame.coalesce(1).write.mode("overwrite").parquet(part)
            name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
            os.rename(os.path.join(part, name), os.path.join(landing, f"{k}.parquet"))
            at = time.time() - 100 + k
            os.utime(os.path.join(landing, f"{k}.parquet"), (at, at))
        out = jobs.message_windows_job(spark, landing, root, files_per_trigger=per_trigger)
        results.append(sorted((r["created_at"], r["avg_amount"]) for r in out.collect()))
    assert results[0] == results[1]
    assert results[0] == sorted([(str(ms + 3_000_000), 5.0), (str(ms), 6.0),
                                 (str(ms + 3_700_000), 7.0)])


def test_how_text_is_cut_into_files_changes_no_line(spark):
    rows = [f"{1700000000000 + k % 4000},p{k % 7},x,{k}" for k in range(3000)] + ["junk"]
    results = []
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        for n in (1, 5):
            text = tempfile.mkdtemp(prefix="run-text-")
            step = -(-len(rows) // n)
            for k in range(n):
                _land(text, f"{k}.txt", rows[k * step:(k + 1) * step])
            out = average_text_job(spark, text)
            results.append(sorted(r["line"] for r in out.collect()))
            assert spark.read.text(text).rdd.getNumPartitions() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert results[0] == results[1] and len(results[0]) == 7


def test_late_records_correct_published_averages(spark):
    landing, root = (tempfile.mkdtemp(prefix="run-late-") for _ in range(2))
    # Made-up files: the second one is late for the first window of p, and for all of q.
    _land(landing, "a.txt", ["1000,p,x,10", "90000,r,x,1"], days_old=2)
    _land(landing, "b.txt", ["2000,p,x,20", "1000,q,x,5", "91000,r,x,2"], days_old=1)
    layout = jobs.average_stream_job(spark, landing, root, landing_format="text")
    out = jobs.corrected_averages(spark, layout, f"{root}/corrected")
    assert sorted(map(tuple, out.collect())) == [
        ("p", "x", 0, "p,1000,x,10.0", "p,2000,x,15.0", 1), ("q", "x", 0, None, "q,1000,x,5.0", 1)]
    written = {r["value"] for r in read_lines_back(spark, f"{root}/corrected").collect()}
    assert written == {"p,2000,x,15.0", "q,1000,x,5.0", "r,91000,x,1.5"}


def test_flush_sizes_count_each_flush_once(spark):
    rows = [("a", 1)] * 3 + [("a", 2), ("b", 1), ("", 4)]
    out = jobs.flush_sizes(spark.createDataFrame(rows, "person_id string, flush_no long"))
    assert sorted(map(tuple, out.collect())) == [("", 1, 1, 1), ("a", 2, 3, 4), ("b", 1, 1, 1)]
