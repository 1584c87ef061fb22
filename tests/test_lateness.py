"""Lateness replay against a brute-force computation on random records."""

from __future__ import annotations

import datetime as dt
import random

from tallystream.operators import lateness

SIZE, DELAY = 5000, 6000


def _records(spark, n=2000, files=60, seed=5):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 3, 4)
    rows = []
    for i in range(n):
        f = rnd.randrange(files)
        # Event times mostly rise with the file, some far behind.
        ms = f * 20_000 + rnd.randint(-5_000, 5_000) - (rnd.random() < 0.1) * rnd.randint(0, 400_000)
        rows.append((i, f"f{f:03d}", base + dt.timedelta(seconds=f), i, ms))
    df = spark.createDataFrame(rows, "line_id long, file_name string, arrived_at timestamp, "
                                     "line_no long, event_ms long")
    return rows, df


def _window_end(ms):
    return ms - ms % SIZE + SIZE


def test_record_by_record_replay(spark):
    rows, df = _records(spark)
    got = {r.line_id: (r.late, r.watermark_ms) for r in lateness.late_by_record(
        df, SIZE, DELAY, arrival=["arrived_at", "file_name", "line_no"]).collect()}
    best, expected = None, {}
    for r in sorted(rows, key=lambda r: (r[2], r[1], r[3])):
        wm = None if best is None else best - DELAY
        expected[r[0]] = (wm is not None and _window_end(r[4]) <= wm, wm)
        best = r[4] if best is None else max(best, r[4])
    assert got == expected


def test_file_by_file_replay(spark):
    rows, df = _records(spark, seed=9)
    got = {r.line_id: (r.late, r.watermark_ms) for r in lateness.late_by_unit(
        df, ["arrived_at", "file_name"], SIZE, DELAY).collect()}
    files = sorted({(r[2], r[1]) for r in rows})
    file_max = {f: max(r[4] for r in rows if (r[2], r[1]) == f) for f in files}
    prior, best = {}, None
    for f in files:
        prior[f] = best
        best = file_max[f] if best is None else max(best, file_max[f])
    expected = {}
    for r in rows:
        m = prior[(r[2], r[1])]
        wm = None if m is None else m - DELAY
        expected[r[0]] = (wm is not None and _window_end(r[4]) <= wm, wm)
    assert got == expected
