"""Running values by key, with ranges that cut through a key, against plain loops."""

from __future__ import annotations

import random

from tallystream.operators.history import moving_average, running, with_latest_average
from tallystream.operators.lateness import choose_delay

RECORDS = "id long, person_id string, tx_type string, event_ms long, amount int"


def records(n: int) -> list[tuple]:
    """Two thirds belong to one person, many share a millisecond."""
    draw = random.Random(5)
    return [(k, draw.choice(["1", "1", "01"]), "7", draw.randrange(-300, 300),
             draw.choice([5, -9, 2**31 - 1])) for k in range(n)]


def test_history_leaves_out_the_own_millisecond_and_keeps_the_lookback(spark):
    rows = records(600)
    out = moving_average(spark.createDataFrame(rows, RECORDS), lookback_ms=50)
    got = {r["id"]: (r["n_before"], r["avg_before"]) for r in out.collect()}
    for id, person, _, at, _ in rows:
        seen = [r[4] for r in rows if r[1] == person and at - 50 <= r[3] < at]
        assert got[id] == (len(seen), sum(seen) / len(seen) if seen else None)
    assert len(got) == len(rows)


def test_a_window_counts_from_the_moment_it_ends(spark):
    rows = records(200)
    averages = [("1", "7", s, s / 4) for s in range(-200, 300, 20) if s % 60]
    out = with_latest_average(
        spark.createDataFrame(rows, RECORDS),
        spark.createDataFrame(averages, "person_id string, tx_type string, window_start long, "
                                        "avg_amount double"), size_ms=20)
    got = {r["id"]: (r["window_start"], r["avg_amount"]) for r in out.collect()}
    for id, person, _, at, _ in rows:
        ended = [(s, a) for p, _, s, a in averages if p == person and s + 20 <= at]
        assert got[id] == max(ended, default=(None, None))


def test_running_values_without_a_group(spark):
    df = spark.range(100).selectExpr("id div 3 as at", "id as v")
    sums = {r["at"]: r["v"] for r in running(df, "at", ["v"]).collect()}
    assert sums == {k: sum(v for v in range(100) if v // 3 <= k) for k in range(34)}
    assert running(df.limit(0), "at", ["v"], before=True).count() == 0


def test_delays_without_records_are_zero(spark):
    none = spark.createDataFrame([], RECORDS + ", unit int")
    rows = choose_delay(none, ["unit"], [1000, 0]).collect()
    assert [tuple(r) for r in rows] == [(1000, 0, 0, 0, 0), (0, 0, 0, 0, 0)]
