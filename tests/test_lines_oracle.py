"""Jobs over landed lines compared with their reference SQL."""

from __future__ import annotations

import pytest

from tallystream.plans import lines, lines_sql
from tests.compare import assert_same

CASES = [
    ("parse_transactions", lines_sql.PARSE_TRANSACTIONS),
    ("event_time_records", lines_sql.EVENT_TIME_RECORDS),
    ("invalid_event_time", lines_sql.INVALID_EVENT_TIME),
    ("layout_summary", lines_sql.LAYOUT_SUMMARY),
    ("window_average", lines_sql.WINDOW_AVERAGE),
    ("window_average_daily", lines_sql.WINDOW_AVERAGE_DAILY),
    ("records_per_key", lines_sql.RECORDS_PER_KEY),
    ("reorder_job", lines_sql.REORDER_JOB),
    ("late_rows", lines_sql.LATE_ROWS),
    ("parse_delimited", lines_sql.PARSE_DELIMITED),
    ("parse_semicolon_lines", lines_sql.PARSE_SEMICOLON_LINES),
    ("parse_fixed_width", lines_sql.PARSE_FIXED_WIDTH),
    ("fallback_lines", lines_sql.FALLBACK_LINES),
    ("malformed_lines", lines_sql.MALFORMED_LINES),
    ("ingest_transactions", lines_sql.INGEST_TRANSACTIONS),
    ("tumbling_windows", lines_sql.TUMBLING_WINDOWS),
    ("window_average_hourly", lines_sql.WINDOW_AVERAGE_HOURLY),
    ("window_average_by_person", lines_sql.WINDOW_AVERAGE_BY_PERSON),
    ("last_vs_latest", lines_sql.LAST_VS_LATEST),
    ("sum_overflow_windows", lines_sql.SUM_OVERFLOW_WINDOWS),
    ("reorder_by_event_time", lines_sql.REORDER_BY_EVENT_TIME),
    ("text_vs_time_order", lines_sql.TEXT_VS_TIME_ORDER),
    ("late_replay", lines_sql.LATE_REPLAY),
    ("moving_average", lines_sql.MOVING_AVERAGE),
    ("choose_delay", lines_sql.CHOOSE_DELAY),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, folder, name, sql):
    assert_same(getattr(lines, name)(spark, folder), duck, sql)
