"""Parsing rules on small hand-built lines, odd ones included."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tallystream.operators import parsing

# line, expected layout, expected record (None when no layout accepts it)
CASES = [
    ("1652088888997,1,1,30", "delimited", ("1652088888997", "1", "1", 30)),
    (" 1652088888997 ,\t1 , 1 , +30 ", "delimited", ("1652088888997", "1", "1", 30)),
    ("1652088888997,1,1,30,,", "delimited", ("1652088888997", "1", "1", 30)),
    ("1652088888997,,,-5", "delimited", ("1652088888997", "", "", -5)),
    ('1652088888997,"1",1,30', "delimited", ("1652088888997", '"1"', "1", 30)),
    ("abc,1,1,30", "delimited", ("abc", "1", "1", 30)),
    ("1652088888997,1,1,007\r", "delimited", ("1652088888997", "1", "1", 7)),
    ("1652088888997  07130", "fixed_width", ("1652088888997", "07", "1", 30)),
    ("001652088888997 72 -45", "fixed_width", ("001652088888997", "7", "2", -45)),
    ("1652088888997,1,1030", "fixed_width", ("1652088888997,1", ",1", "0", 30)),
    ("1652088888997  07130,", None, None),
    ("1652088888997,1,1,30,x", None, None),
    ("1652088888997,1,1,", None, None),
    ("1652088888997,1,1,3.5", None, None),
    ("1652088888997,1,1,1e3", None, None),
    ("1652088888997,1,1,2147483648", None, None),
    ("1652088888997,1,1,-2147483648", "delimited", ("1652088888997", "1", "1", -2147483648)),
    ("1652088888997  071", None, None),
    ("", None, None),
    ("createAt,personId,type,amount", None, None),
    ("1652088888997,1,1,30,,\r", None, None),
    (",,,", None, None),
    (",a,b,5", "delimited", ("", "a", "b", 5)),
    ("1652088888997;1;1;30", "fixed_width", ("1652088888997;1", ";1", ";", 30)),
    ("1652088888997;1;1;", None, None),
]


def _parse(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")
    rows = parsing.parse_transactions(df).orderBy("line_id").collect()
    return [(r.layout, None if r.layout is None else (r.created_at, r.person_id, r.tx_type, r.amount))
            for r in rows]


def test_layouts_and_fields(spark):
    got = _parse(spark, [c[0] for c in CASES])
    for (line, layout, record), (g_layout, g_record) in zip(CASES, got):
        assert (g_layout, g_record) == (layout, record), repr(line)


def test_semicolon_delimiter(spark):
    df = spark.createDataFrame([(1, "1652088888997;1;1;30;;"), (2, "1,2,3,4")],
                               "line_id long, value string")
    rows = {r.line_id: r for r in parsing.parse_delimited(df, ";").collect()}
    assert rows[1].ok and rows[1].amount == 30 and rows[1].person_id == "1"
    assert not rows[2].ok and rows[2].amount is None


def test_fallback_lines_report_rescue(spark):
    df = spark.createDataFrame([(1, "1652088888997  07130"), (2, "junk"), (3, "1,2,3,4")],
                               "line_id long, value string")
    rows = {r.line_id: r.layout for r in parsing.fallback_lines(df).collect()}
    assert rows == {1: "fixed_width", 2: None}


def test_null_line_has_no_layout(spark):
    df = spark.createDataFrame([(1, None)], "line_id long, value string")
    assert parsing.parse_transactions(df).first().layout is None


field = st.text(alphabet=st.characters(min_codepoint=0x21, max_codepoint=0x7e,
                                       blacklist_characters=","), min_size=1, max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(field, field, field, st.integers(-2**31, 2**31 - 1)),
                min_size=1, max_size=20))
def test_rendering_then_parsing_is_identity(spark, records):
    lines = [f"{a},{b},{c},{d}" for a, b, c, d in records]
    got = _parse(spark, lines)
    assert got == [("delimited", r) for r in records]


def test_each_layout_reads_the_amount_once(spark):
    lines = spark.range(9).selectExpr("concat('1,p,t,', id) AS value")
    plan = parsing.parse_transactions(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("_parse_parts#") > 0
    assert plan.count("[3]") == 1
