"""The streaming average over raw text files, file by file, drained at the end."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tallystream.config import work_dir
from tallystream.sinks.text_files import part_files
from tallystream.streaming import jobs
from tallystream.streaming.average import StreamLayout

# Made-up landed files, one per delivery; times are epoch milliseconds.
FILES = [
    ["11000,a,x,1", "108000,a,x,2"],
    ["12000,a,x,4"],
    ["13000,a,x,8", "13500,a,x,16", "101000,a,x,32"],
    ["200000,z,x,64"],
]


def _land(folder, files, start):
    base = time.time() - 10_000
    for i, rows in enumerate(files, start=start):
        path = os.path.join(folder, f"tx-{i:03d}.txt")
        with open(path, "w") as fh:
            fh.write("\n".join(rows) + "\n")
        os.utime(path, (base + i, base + i))


def _run(spark, rounds):
    landing = tempfile.mkdtemp(prefix="run-landing-")
    root = tempfile.mkdtemp(prefix="run-job-")
    done = 0
    layout = None
    for k, files in enumerate(rounds):
        _land(landing, files, done)
        done += len(files)
        layout = jobs.average_stream_job(spark, landing, root, drain=k == len(rounds) - 1,
                                         files_per_trigger=1, landing_format="text")
    return layout


def _lines(spark, layout):
    return sorted(r.line for r in jobs.average_lines_written(spark, layout).collect())


EXPECTED = ["a,101000,x,32.0", "a,108000,x,2.0", "a,11000,x,1.0", "z,200000,x,64.0"]


def test_late_files_are_judged_by_earlier_files(spark):
    layout = _run(spark, [FILES])
    assert _lines(spark, layout) == EXPECTED
    late = sorted(r.event_ms for r in jobs.late_records(spark, layout).collect())
    assert late == [12000, 13000, 13500]


def test_stops_between_files_change_nothing(spark):
    layout = _run(spark, [FILES[:1], FILES[1:3], FILES[3:]])
    assert _lines(spark, layout) == EXPECTED


def test_tap_echoes_every_raw_line(spark):
    layout = _run(spark, [FILES])
    tapped = sorted(r.value for r in jobs.tapped_lines(spark, layout).collect())
    assert tapped == sorted(v for rows in FILES for v in rows)


def test_reorder_keeps_late_records_and_sorts_each_flush(spark):
    landing = tempfile.mkdtemp(prefix="run-landing-")
    root = tempfile.mkdtemp(prefix="run-job-")
    _land(landing, FILES, 0)
    out = jobs.reorder_stream_job(spark, landing, root, drain=True, files_per_trigger=1,
                                  landing_format="text").collect()
    assert sorted(int(r.created_at) for r in out) == sorted(
        int(v.split(",")[0]) for rows in FILES for v in rows)
    flushes = {}
    for r in out:
        flushes.setdefault((r.person_id, r.flush_no), []).append((r.position, r.created_at))
    for rows in flushes.values():
        rows.sort()
        assert [p for p, _ in rows] == list(range(1, len(rows) + 1))
        texts = [c for _, c in rows]
        assert texts == sorted(texts)
    assert sorted({f for (p, f) in flushes if p == "a"}) == list(
        range(1, 1 + len({f for (p, f) in flushes if p == "a"})))


def test_a_failure_in_the_middle_of_a_batch_leaves_no_trace(spark, monkeypatch):
    from pyspark.sql import DataFrameWriter

    landing = tempfile.mkdtemp(prefix="run-landing-")
    root = tempfile.mkdtemp(prefix="run-job-")
    _land(landing, FILES, 0)
    real_parquet = DataFrameWriter.parquet
    calls = {"late": 0}

    def failing_parquet(self, path, *args, **kwargs):
        # Fail once, after the batch's on-time records were already staged.
        if "/late/" in path and calls["late"] == 1:
            calls["late"] += 1
            raise RuntimeError("made-up failure for the test")
        if "/late/" in path:
            calls["late"] += 1
        return real_parquet(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", failing_parquet)
    try:
        jobs.average_stream_job(spark, landing, root, drain=False, files_per_trigger=1,
                                landing_format="text")
    except Exception:
        pass
    else:
        raise AssertionError("the made-up failure should stop the run")
    monkeypatch.setattr(DataFrameWriter, "parquet", real_parquet)
    layout = jobs.average_stream_job(spark, landing, root, drain=True, files_per_trigger=1,
                                     landing_format="text")
    assert _lines(spark, layout) == EXPECTED
    late = sorted(r.event_ms for r in jobs.late_records(spark, layout).collect())
    assert late == [12000, 13000, 13500]


def test_parts_close_while_one_query_keeps_running(spark):
    landing = tempfile.mkdtemp(prefix="run-landing-")
    root = tempfile.mkdtemp(prefix="run-job-")
    query = jobs.start_average_stream(spark, landing, root, every_seconds=1, landing_format="text")
    parts = []
    try:
        for k, files in enumerate([FILES[:2], FILES[2:]]):
            _land(landing, files, 2 * k)
            query.processAllAvailable()
            assert query.isActive
            parts.append(part_files(spark, f"{root}/output").count())
    finally:
        query.stop()
    assert parts[0] < parts[1]
    jobs.publish_open_windows(spark, StreamLayout(root))
    assert _lines(spark, StreamLayout(root)) == EXPECTED


def test_an_invalid_time_stops_the_run_after_what_was_due(spark):
    # The third made-up file holds a time that is no number.
    files = [*FILES[:2], [*FILES[2], "soon,a,x,1"], *FILES[3:]]
    for per_trigger in (1, 10):
        landing = tempfile.mkdtemp(prefix="run-landing-")
        root = tempfile.mkdtemp(prefix="run-job-")
        _land(landing, files, 0)
        for _ in range(2):
            with pytest.raises(Exception, match="soon"):
                jobs.average_stream_job(spark, landing, root, files_per_trigger=per_trigger,
                                        landing_format="text", on_invalid_time="fail")
            assert _lines(spark, StreamLayout(root)) == ["a,11000,x,1.0"]
        layout = jobs.average_stream_job(spark, landing, root, files_per_trigger=per_trigger,
                                         landing_format="text")
        assert _lines(spark, layout) == EXPECTED
        assert jobs.tapped_lines(spark, layout).count() == sum(map(len, files))


def test_history_hands_its_open_windows_over(spark):
    root = work_dir(spark, "history-test")
    lines = [("a", 1, "1000,1,1,10"), ("a", 2, "21000,1,1,20"), ("b", 1, "22000,1,1,40"),
             ("b", 2, "2000,1,1,99")]
    rows = spark.createDataFrame(lines, "file_name string, line_no int, value string").select(
        F.xxhash64("file_name", "line_no").alias("line_id"), "file_name", "line_no",
        F.timestamp_seconds(F.lit(0)).alias("arrived_at"), "value")
    rows.where("file_name = 'b'").write.parquet(f"{root}/landing")

    def run():
        out = jobs.average_after_history(spark, rows.where("file_name = 'a'"), f"{root}/landing",
                                         f"{root}/job")
        return sorted(tuple(r) for r in out.select("window_start", "created_at", "avg_amount",
                                                   "published_by").collect())

    expected = [(0, "1000", 10.0, "history"), (20000, "22000", 30.0, "stream")]
    assert run() == expected
    assert run() == expected  # nothing is read or published again
    # Without later files the end of input closes what history left open.
    jobs.make_folder(spark, f"{root}/empty")
    alone = jobs.average_after_history(spark, rows.where("file_name = 'a'"), f"{root}/empty",
                                       f"{root}/alone")
    assert sorted(r["avg_amount"] for r in alone.collect()) == [10.0, 20.0]
