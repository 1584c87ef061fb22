"""Jobs whose result is written files, read back and checked against SQL."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallystream.plans import lines, lines_sql
from tallystream.sinks.text_files import part_files, read_lines_back, write_lines
from tests.compare import assert_same


def _typed(out):
    parts = F.split("line", ",", -1)
    return out.select(F.get(parts, 0).alias("person_id"), F.get(parts, 1).alias("created_at"),
                      F.get(parts, 2).alias("tx_type"),
                      F.get(parts, 3).cast("double").alias("avg_amount"))


def test_average_job_lines_match_window_average_sql(spark, duck, folder):
    out = lines.average_job(spark, folder)
    assert out.select("bucket").distinct().count() == 1
    assert_same(_typed(out), duck, lines_sql.WINDOW_AVERAGE,
                ["person_id", "created_at", "tx_type", "avg_amount"])


def test_tap_copy_equals_landed_values(spark, duck, folder):
    assert_same(lines.tap_lines(spark, folder), duck, "SELECT value FROM tx_lines", ["value"])


def test_event_hour_buckets_count_lines_per_window_hour(spark, duck, folder):
    sql = lines_sql.PARSED_LINES + """
    , g AS (SELECT DISTINCT person_id, tx_type,
                   event_ms - (event_ms % 5000 + 5000) % 5000 AS ws FROM timed)
    SELECT strftime(make_timestamp(ws * 1000), '%Y-%m-%d--%H') AS bucket, count(*) AS n_lines
    FROM g GROUP BY ALL
    """
    assert_same(lines.bucket_by_event_hour(spark, folder), duck, sql)


def test_fail_policy_stops_the_main_job_on_invalid_times(spark, folder):
    import pytest

    with pytest.raises(Exception, match="epoch milliseconds"):
        lines.average_job(spark, folder, on_invalid_time="fail").collect()


def test_ingested_and_quarantined_lines_cover_every_line_once(spark, folder):
    ingested = lines.ingest_transactions(spark, folder).select("line_id")
    quarantined = lines.malformed_lines(spark, folder).select("line_id")
    every = spark.read.parquet(f"{folder}/tx_lines.parquet").select("line_id")
    assert ingested.join(quarantined, "line_id").count() == 0
    both = ingested.unionByName(quarantined)
    assert both.count() == every.count()
    assert both.exceptAll(every).count() == 0 and every.exceptAll(both).count() == 0


def test_parts_are_sized_by_bytes(spark, tmp_path):
    # Made-up lines: one very long among many short ones, many of them equal.
    rows = [("h1", "short"), ("h1", "x" * 16_000), ("h2", None)] + [
        ("h1", "same line")] * 9_000 + [("h3", f"line {k}") for k in range(500)]
    lines = spark.createDataFrame(rows, "bucket string, line string").repartition(5)
    for limit, parts in ((1_000_000, {"h1": 1, "h2": 1, "h3": 1}), (40_000, None)):
        for bucket in ("bucket", None):
            out = str(tmp_path / f"out-{limit}-{bucket}")
            write_lines(lines, out, bucket=bucket, max_part_bytes=limit, task_bytes=limit)
            written = part_files(spark, out, bucket).collect()
            assert max(r["size_bytes"] for r in written) <= limit
            if bucket and parts:
                assert {r["bucket"]: 1 for r in written} == parts and len(written) == 3
            elif bucket:
                assert len(written) <= 3 + 4
            assert sum(r["n_lines"] for r in written) == len(rows)


def test_nothing_to_write_gives_an_empty_folder(spark, tmp_path):
    out = str(tmp_path / "none")
    write_lines(spark.createDataFrame([], "bucket string, line string"), out)
    assert read_lines_back(spark, out).count() == 0
