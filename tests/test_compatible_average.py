"""The average as earlier runs wrote it: joined keys, wrapped sums, a watermark moved by a clock."""

from __future__ import annotations

import os
import time

from tallystream.streaming import compatible


def _land(spark, folder, name: str, values: list[str], n: int) -> None:
    """Made-up lines as one landed file."""
    rows = [(n * 100 + k, name, k, v) for k, v in enumerate(values)]
    (spark.createDataFrame(rows, "line_id long, file_name string, line_no int, value string")
     .selectExpr("line_id", "file_name", "line_no", f"timestamp_seconds({n}) arrived_at", "value")
     .coalesce(1).write.parquet(f"{folder}-{n}"))
    part = next(f for f in os.listdir(f"{folder}-{n}") if f.endswith(".parquet"))
    os.rename(f"{folder}-{n}/{part}", f"{folder}/{name}")


def test_lines_follow_joined_keys_wrapped_sums_and_the_clock(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "job")
    os.mkdir(landing)
    query = compatible.start_compatible_average(spark, landing, root, 0.5)
    try:
        # a-b with c and a with b-c are one key; two large amounts pass 32 bits.
        _land(spark, landing, "a.parquet", ["1000,a-b,c,10", "2000,a,b-c,20", "1000,w,x,2147483647",
                                            "2000,w,x,2147483647", "60000,z,x,1"], 1)
        query.processAllAvailable()
        time.sleep(1)
        # Between the ticks the watermark has passed the first window.
        _land(spark, landing, "b.parquet", ["3000,a,b-c,90", "61000,z,x,3"], 2)
        query.processAllAvailable()
    finally:
        query.stop()
    out = compatible.finish_compatible_average(spark, landing, root)
    assert sorted(r.line for r in out.collect()) == ["a,2000,b-c,15.0", "w,2000,x,-1.0",
                                                     "z,61000,x,2.0"]
