"""What the streams keep between batches: exact however old a file is, and small."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallystream.folders import names_in
from tallystream.sinks import parts
from tallystream.sinks.parts import compact_parts, publish_lines, read_parts
from tallystream.sinks.text_files import part_files, read_lines_back
from tallystream.streaming import average, jobs
from tallystream.streaming.growing import GrowingTable, runs_before

ARRIVED = "timestamp_micros(1700000000000000 + n * 1000000)"


def _lines(spark, files: dict[int, list[str]]):
    """Made-up landed lines; a file's number gives its arrival time and name."""
    rows = [(n * 1000 + k, n, k, v) for n, values in files.items() for k, v in enumerate(values)]
    return (spark.createDataFrame(rows, "line_id long, n long, line_no int, value string")
            .selectExpr("line_id", "format_string('f%09d', n) file_name", "line_no",
                        f"{ARRIVED} arrived_at", "value"))


def test_runs_cover_all_earlier_batches_once():
    for n in range(200):
        covered = [b for first, end in runs_before(n) for b in range(first, end)]
        assert sorted(covered) == list(range(n))
        assert len(runs_before(n)) <= n.bit_length()


def test_a_growing_table_holds_every_row_and_is_rewritten_seldom(spark, tmp_path):
    table = GrowingTable(str(tmp_path), "k long",)
    for n in range(9):
        assert sorted(r.k for r in table.before(spark, n).collect()) == list(range(n))
        table.add(spark.range(n, n + 1).select(F.col("id").alias("k")), n)
        if n == 5:  # as after a failure
            table.add(spark.range(n, n + 1).select(F.col("id").alias("k")), n)
    assert sum(spark.read.parquet(str(p)).count() for p in tmp_path.iterdir()) <= 9 * 4


def test_a_file_older_than_ten_thousand_others_is_judged_by_its_place(spark, tmp_path):
    stream = jobs.line_average(spark, str(tmp_path))
    known = spark.range(1, 12_001).selectExpr("id n").selectExpr(f"{ARRIVED} arrived_at", "format_string('f%09d', n) file_name",
                            "n * 10000 m")
    stream.marks.add(known, 0)
    # Before file 1000 the largest time was 9,990,000; the files after it must not count.
    landed = _lines(spark, {0: ["5,a,x,1"], 1000: ["9990000,a,x,1", "9970000,a,x,2"]})
    average.stamp_batch(stream, landed, 1)
    on_time = spark.read.parquet(f"{tmp_path}/staging/batch_id=1")
    assert sorted(r.created_at for r in on_time.collect()) == ["5", "9990000"]
    missed = spark.read.parquet(f"{tmp_path}/late/batch_id=1").collect()
    assert [(r.created_at, r.watermark_ms) for r in missed] == [("9970000", 9_990_000 - 6000)]


def test_streamed_parts_keep_a_small_byte_limit_and_fill_it(spark, tmp_path):
    landing, root = tmp_path / "landing", str(tmp_path / "job")
    landing.mkdir()
    (landing / "a.txt").write_text("".join(f"{k * 5000},person{k:05d},x,{k}\n" for k in range(3000)))
    layout = jobs.average_stream_job(spark, str(landing), root, landing_format="text",
                                     max_part_bytes=20_000)
    sizes = [r.size_bytes for r in part_files(spark, layout.output).collect()]
    assert max(sizes) <= 20_000 and sum(s > 10_000 for s in sizes) >= len(sizes) - 2
    assert jobs.average_lines_written(spark, layout).count() == 3000


@pytest.fixture
def output(spark, tmp_path):
    """A made-up output folder with small parts and an unfinished one."""
    for hour in ("2024-03-04--10", "2024-03-04--11"):
        folder = tmp_path / f"bucket={hour}"
        folder.mkdir()
        for k in range(5):
            (folder / f"part-{k}").write_text(f"{hour} {k}\nsame\n")
    (tmp_path / "bucket=2024-03-04--11" / "part-9.inprogress.x").write_text("cut of")
    return str(tmp_path)


def _content(lines):
    return sorted((r.bucket, r.value) for r in lines.collect())


@pytest.mark.parametrize("moves", [0, 1, 4, 10, 11])
def test_compaction_stopped_at_any_move_loses_and_repeats_nothing(spark, output, monkeypatch, moves):
    before = _content(read_parts(spark, output, "none"))
    real, done = parts._move, []

    def stopping(spark, out, entry):
        pairs = [("retire", p) for p in entry["retire"]] + [("add", p) for p in entry["add"]]
        assert len(pairs) == 12
        some = {k: [p for kind, p in pairs[:moves] if kind == k] for k in ("retire", "add")}
        real(spark, out, some)
        done.append(moves)
        raise RuntimeError("made-up failure for the test")

    monkeypatch.setattr(parts, "_move", stopping)
    with pytest.raises(RuntimeError, match="made-up"):
        compact_parts(spark, output, "night")
    assert _content(read_parts(spark, output, "night")) == before
    monkeypatch.setattr(parts, "_move", real)
    for _ in range(2):
        compact_parts(spark, output, "night")
        assert _content(read_parts(spark, output, "night")) == before
        assert _content(read_lines_back(spark, output)) == sorted(
            [*before, ("2024-03-04--11", "cut of")])
    finished = [n for hour in names_in(spark, output) if hour.startswith("bucket=")
                for n in names_in(spark, f"{output}/{hour}") if n[0] != "."]
    assert len(finished) == 3 and done


def test_publishing_again_under_a_name_changes_nothing(spark, tmp_path):
    out = str(tmp_path / "out")
    os.mkdir(out)
    for text in ("first", "second"):
        publish_lines(spark.createDataFrame([(text, "h")], "line string, bucket string"), out, "one")
    assert _content(read_lines_back(spark, out)) == [("h", "first")]


def test_published_averages_are_not_copied_before_they_are_written(spark, tmp_path, monkeypatch):
    from tallystream.sinks import text_files

    def copied(df):
        raise AssertionError("lines that stored windows can give again were copied")

    monkeypatch.setattr(text_files, "settle", copied)
    stream = jobs.line_average(spark, str(tmp_path))
    landed = jobs.line_records(_lines(spark, {0: ["1,a,x,1", "2,a,x,4", "9000,b,x,2"]}))
    average.average_history(stream, landed)
    jobs.publish_open_windows(spark, stream.layout)
    lines = jobs.average_lines_written(spark, stream.layout)
    assert [r.line for r in lines.collect()] == ["a,2,x,2.5", "b,9000,x,2.0"]
    compact_parts(spark, stream.layout.output, "compaction")
    assert read_parts(spark, stream.layout.output, "compaction").count() == 2


def test_a_batch_adds_one_small_file_of_unit_times(spark, tmp_path):
    stream = jobs.line_average(spark, str(tmp_path))
    landed = _lines(spark, {n: [f"{n},a,x,1"] for n in range(60)}).repartition(6)
    average.stamp_batch(stream, landed, 0)
    assert len(list((tmp_path / "marks").rglob("part-*.parquet"))) == 1
    assert sorted(r.m for r in stream.marks.before(spark, 1).collect()) == list(range(60))


def test_a_batch_holds_units_in_memory_but_no_records(spark, tmp_path, monkeypatch):
    landed = _lines(spark, {n: [f"{n * 1000 + k},a,x,1" for k in range(50)] for n in range(4)})
    kind, held = type(landed), []
    real = kind.persist

    def persist(df, *level):
        held.append(df.count())
        return real(df, *level)

    monkeypatch.setattr(kind, "persist", persist)
    stream = jobs.line_average(spark, str(tmp_path))
    average.stamp_batch(stream, landed, 0)
    average.stamp_batch(stream, _lines(spark, {9: ["9000,a,x,1"]}), 1)
    assert max(held) <= 5
    assert spark.read.parquet(f"{tmp_path}/staging").count() == 201
    assert [r.created_at for r in spark.read.parquet(stream.layout.parsed).collect()] == ["9000"]
