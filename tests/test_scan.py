"""The sorted scan against a brute-force computation, with one very hot key."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallystream.operators.scan import sorted_scan


def _data(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # one key holds about half of all rows, so it spans many partitions
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 40)}"
        rows.append((i, key, rnd.randint(0, 50), rnd.randint(-1000, 10**9)))
    return rows


def test_positions_match_brute_force(spark):
    rows = _data()
    df = spark.createDataFrame(rows, "id long, k string, o long, v long")
    got = {r.id: r.position for r in
           sorted_scan(df, order=["o", "id"], group=["k"], partitions=7).collect()}
    expected = {}
    for k in {r[1] for r in rows}:
        ordered = sorted((r for r in rows if r[1] == k), key=lambda r: (r[2], r[0]))
        expected.update({r[0]: i + 1 for i, r in enumerate(ordered)})
    assert got == expected


def test_prior_max_matches_brute_force(spark):
    rows = _data(seed=11)
    df = spark.createDataFrame(rows, "id long, k string, o long, v long")
    got = {r.id: r.m for r in sorted_scan(df, order=["o", "id"], position=None, value="v",
                                          prior_max="m", partitions=5).collect()}
    best, expected = None, {}
    for r in sorted(rows, key=lambda r: (r[2], r[0])):
        expected[r[0]] = best
        best = r[3] if best is None else max(best, r[3])
    assert got == expected


def test_grouped_prior_max(spark):
    rows = _data(seed=3)
    df = spark.createDataFrame(rows, "id long, k string, o long, v long")
    got = {r.id: (r.position, r.m) for r in sorted_scan(
        df, order=["o", "id"], group=["k"], value="v", prior_max="m", partitions=6).collect()}
    expected = {}
    for k in {r[1] for r in rows}:
        best = None
        for i, r in enumerate(sorted((r for r in rows if r[1] == k), key=lambda r: (r[2], r[0]))):
            expected[r[0]] = (i + 1, best)
            best = r[3] if best is None else max(best, r[3])
    assert got == expected


def test_a_hot_key_is_spread_over_balanced_partitions(spark):
    from pyspark.sql import functions as F

    # Half of all rows belong to one key.
    df = spark.range(40_000).select(
        F.col("id"),
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(
            F.concat(F.lit("k"), (F.col("id") % 97).cast("string"))).alias("k"),
        (F.col("id") * 7919 % 10_007).alias("o"))
    out = sorted_scan(df, order=["o", "id"], group=["k"], partitions=8)
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert len(sizes) == 8
    assert max(sizes) < 2 * (40_000 / 8)
    hot = out.where(F.col("k") == "hot").agg(F.min("position"), F.max("position"),
                                             F.countDistinct("position")).first()
    assert tuple(hot) == (1, 20_000, 20_000)



@settings(max_examples=8, deadline=None)
@given(parts=st.integers(1, 9), seed=st.integers(0, 10_000))
def test_two_column_groups_match_brute_force(spark, parts, seed):
    rnd = random.Random(seed)
    rows = [(i, rnd.choice(["a", "b", "hot", "hot", "hot"]), rnd.randint(0, 2),
             rnd.randint(0, 30), rnd.randint(-50, 50)) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, k1 string, k2 int, o long, v long")
    got = {r.id: (r.position, r.m) for r in sorted_scan(
        df, order=["o", "id"], group=["k1", "k2"], value="v", prior_max="m",
        partitions=parts).collect()}
    expected = {}
    for key in {(r[1], r[2]) for r in rows}:
        best = None
        ordered = sorted((r for r in rows if (r[1], r[2]) == key), key=lambda r: (r[3], r[0]))
        for i, r in enumerate(ordered):
            expected[r[0]] = (i + 1, best)
            best = r[4] if best is None else max(best, r[4])
    assert got == expected


def test_timestamps_survive_a_daylight_saving_change(spark):
    # 2024-11-03 05:30 and 06:30 UTC are both 01:30 in New York.
    rows = spark.createDataFrame([(1, 1730611800), (2, 1730615400)], "id long, s long").select(
        "id", F.timestamp_seconds("s").alias("at"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = sorted_scan(rows, order=["at"]).select("id", "position", F.unix_seconds("at"))
        assert sorted(map(tuple, out.collect())) == [(1, 1, 1730611800), (2, 2, 1730615400)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
