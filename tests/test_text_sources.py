"""Reading raw landed text files, in batch and as a stream."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tallystream.operators import parsing
from tallystream.sources.text_files import numbered_lines, read_text_lines, text_line_stream

# Made-up landed files for the test: comma lines, a fixed-width line, a header,
# an empty line and a line ending in a carriage return.
FILES = {
    "a.txt": "createAt,personId,type,amount\n1652088888997,1,1,30\n\n1652088888997  07130\n",
    "b.txt": "1752088888997,2,2,25\r\n1552088888997,4,2,25",
}


def _land():
    folder = tempfile.mkdtemp(prefix="run-landed-")
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(text)
    return folder


def _expected():
    rows = []
    for name, text in FILES.items():
        body = text[:-1] if text.endswith("\n") else text
        rows += [(name, i + 1, v) for i, v in enumerate(body.split("\n"))]
    return sorted(rows)


def test_batch_reader_numbers_lines_and_keeps_carriage_returns(spark):
    lines = read_text_lines(spark, _land())
    got = sorted((r.file_name.rsplit("/", 1)[1], r.line_no, r.value) for r in lines.collect())
    assert got == _expected()
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"),
                                               F.countDistinct("line_id").alias("ids"))
    assert per_file.where(F.col("n") != F.col("ids")).count() == 0
    layouts = {r.value: r.layout for r in parsing.parse_transactions(lines).collect()}
    assert layouts["1752088888997,2,2,25\r"] == "delimited"
    assert layouts["1652088888997  07130"] == "fixed_width"
    assert layouts[""] is None


def test_stream_reader_reads_the_same_lines(spark):
    folder = _land()
    out = tempfile.mkdtemp(prefix="run-stream-")
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16")  # several tasks for each file
    try:
        query = (text_line_stream(spark, folder).writeStream.foreachBatch(
            lambda batch, n: numbered_lines(batch).write.parquet(f"{out}/lines/{n}"))
            .option("checkpointLocation", f"{out}/ck").trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    got = sorted((r.file_name.rsplit("/", 1)[1], r.line_no, r.value)
                 for r in spark.read.parquet(f"{out}/lines/0").collect())
    assert got == _expected()


def test_main_job_over_text_files_writes_the_golden_lines(spark):
    from tallystream.plans.lines import average_text_job

    folder = tempfile.mkdtemp(prefix="run-golden-")
    # A six-line sample input with a known output, with no final newline.
    with open(os.path.join(folder, "input.txt"), "w") as fh:
        fh.write("1652088888997,1,1,30\n1752088888997,2,2,25\n1752088888997,3,1,40\n"
                 "1652088888997,1,1,20\n1552088888997,4,2,25\n1552088888997,1,2,10")
    out = average_text_job(spark, folder, os.path.join(folder, "out"),
                                 tap=os.path.join(folder, "tap"))
    assert sorted(r.line for r in out.collect()) == sorted([
        "4,1552088888997,2,25.0", "1,1552088888997,2,10.0", "1,1652088888997,1,25.0",
        "3,1752088888997,1,40.0", "2,1752088888997,2,25.0"])
    assert spark.read.text(os.path.join(folder, "tap")).count() == 6


def test_numbering_shuffles_counts_not_lines(spark):
    lines = spark.range(0, 100, numPartitions=1).selectExpr(
        "'a.txt' AS file_name", "id div 50 AS block_start",
        "timestamp_seconds(0) AS arrived_at", "'x' AS value")
    numbered = numbered_lines(lines)
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan
    assert sorted(r.line_no for r in numbered.collect()) == list(range(1, 101))


def test_lines_are_measured_without_an_uncompressed_copy(spark, monkeypatch):
    from tallystream.plans.lines import average_text_job
    from tallystream.sinks import text_files

    def copied(df):
        raise AssertionError("the lines went through a checkpoint")

    monkeypatch.setattr(text_files, "settle", copied)
    out = average_text_job(spark, _land(), os.path.join(tempfile.mkdtemp(prefix="run-out-"), "out"))
    assert out.where("line like '1,1652088888997,1,%' or line like '2,1752088888997,2,25.0'").count() == 2
