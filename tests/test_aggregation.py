"""Window averages, labels, overflow and keyed order on hand-built records."""

from __future__ import annotations


from tallystream.operators import aggregation as agg
from tallystream.operators import event_time as et
from tallystream.operators import ordering

ARRIVAL = ["seq"]


def _records(spark, rows):
    df = spark.createDataFrame(
        [(i, c, p, t, a) for i, (c, p, t, a) in enumerate(rows)],
        "seq long, created_at string, person_id string, tx_type string, amount int")
    return et.with_event_time(df, on_invalid=et.DROP)


def _lines(spark, rows, size=5000):
    avg = agg.window_average(_records(spark, rows), size, arrival=ARRIVAL)
    return sorted(r.line for r in agg.format_lines(avg).collect())


def test_golden_pair(spark):
    rows = [("1652088888997", "1", "1", 30), ("1752088888997", "2", "2", 25),
            ("1752088888997", "3", "1", 40), ("1652088888997", "1", "1", 20),
            ("1552088888997", "4", "2", 25), ("1552088888997", "1", "2", 10)]
    assert _lines(spark, rows) == sorted([
        "4,1552088888997,2,25.0", "1,1552088888997,2,10.0", "1,1652088888997,1,25.0",
        "3,1752088888997,1,40.0", "2,1752088888997,2,25.0"])


def test_window_edges_and_times_before_1970(spark):
    assert _lines(spark, [("4999", "a", "x", 10), ("5000", "a", "x", 20)]) == \
        ["a,4999,x,10.0", "a,5000,x,20.0"]
    assert _lines(spark, [("-1", "a", "x", 10), ("0", "a", "x", 20)]) == \
        ["a,-1,x,10.0", "a,0,x,20.0"]


def test_label_is_last_arrival_not_latest_time(spark):
    assert _lines(spark, [("2000", "a", "x", 10), ("1000", "a", "x", 21)]) == ["a,1000,x,15.5"]


def test_no_32_bit_overflow_and_java_double_text(spark):
    assert _lines(spark, [("1", "a", "x", 2147483647), ("1", "a", "x", 2147483647)]) == \
        ["a,1,x,2.147483647E9"]
    assert _lines(spark, [("1", "a", "x", 10000000)]) == ["a,1,x,1.0E7"]


def test_keys_do_not_collide(spark):
    assert _lines(spark, [("1", "a-b", "c", 10), ("2", "a", "b-c", 20)]) == \
        ["a,2,b-c,20.0", "a-b,1,c,10.0"]


def test_overflow_windows_report_wrapped_average(spark):
    recs = _records(spark, [("1", "a", "x", 2147483647), ("2", "a", "x", 2147483647),
                            ("3", "b", "x", 5)])
    out = agg.sum_overflow_windows(agg.window_average(recs, 86_400_000, arrival=ARRIVAL)).collect()
    assert len(out) == 1 and out[0].person_id == "a"
    assert out[0].wrapped_avg == -1.0 and out[0].true_avg == 2147483647.0


def test_keyed_sort_text_order_and_stable_ties(spark):
    recs = _records(spark, [("999", "a", "x", 1), ("1000", "a", "x", 2), ("5", "b", "x", 2),
                            ("5", "b", "x", 1)])
    got = {(r.person_id, r.position): (r.created_at, r.amount)
           for r in ordering.sort_by_key(recs, arrival=ARRIVAL).collect()}
    assert got == {("a", 1): ("1000", 2), ("a", 2): ("999", 1),
                   ("b", 1): ("5", 2), ("b", 2): ("5", 1)}


def test_invalid_time_fails_or_drops(spark):
    df = spark.createDataFrame([("abc",), ("12",)], "created_at string")
    assert et.with_event_time(df, on_invalid=et.DROP).count() == 1
    try:
        et.with_event_time(df, on_invalid=et.FAIL).collect()
    except Exception as e:
        assert "epoch milliseconds" in str(e)
    else:
        raise AssertionError("an invalid created_at must stop the job")
