"""Reference SQL (DuckDB dialect) for the jobs over landed lines.

Each constant states in plain SQL what the job of the same name in
:mod:`tallystream.plans.lines` returns, over a view ``tx_lines``. The tests
run both and compare the results as multisets.
"""

# Lines parsed in the comma layout, then fixed width; trim removes U+0000..U+0020.
PARSED_LINES = r"""
WITH src AS (
  SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS parts FROM tx_lines
), d AS (
  SELECT *,
    regexp_replace(parts[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d_amt,
    regexp_replace(substring(value, 19), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f_amt
  FROM src
), k AS (
  SELECT *,
    len(parts) = 4 AND regexp_full_match(coalesce(d_amt, ''), '[+-]?[0-9]+')
      AND TRY_CAST(d_amt AS INTEGER) IS NOT NULL AS d_ok,
    length(value) >= 18 AND regexp_full_match(coalesce(f_amt, ''), '[+-]?[0-9]+')
      AND TRY_CAST(f_amt AS INTEGER) IS NOT NULL AS f_ok
  FROM d
), parsed_lines AS (
  SELECT line_id, file_name, line_no, arrived_at, value,
    CASE WHEN d_ok THEN 'delimited' WHEN f_ok THEN 'fixed_width' END AS layout,
    CASE WHEN d_ok THEN regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
         WHEN f_ok THEN regexp_replace(substring(value, 1, 15), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS created_at,
    CASE WHEN d_ok THEN regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
         WHEN f_ok THEN regexp_replace(substring(value, 16, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS person_id,
    CASE WHEN d_ok THEN regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
         WHEN f_ok THEN regexp_replace(substring(value, 18, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS tx_type,
    CASE WHEN d_ok THEN CAST(d_amt AS INTEGER) WHEN f_ok THEN CAST(f_amt AS INTEGER) END AS amount
  FROM k
), timed AS (
  SELECT *, TRY_CAST(created_at AS BIGINT) AS event_ms FROM parsed_lines
  WHERE layout IS NOT NULL AND regexp_full_match(created_at, '[+-]?[0-9]+')
    AND abs(TRY_CAST(created_at AS BIGINT)) <= 9223372036854775
)
"""

PARSE_TRANSACTIONS = PARSED_LINES + """
SELECT line_id, layout, created_at, person_id, tx_type, amount FROM parsed_lines
"""

EVENT_TIME_RECORDS = PARSED_LINES + """
SELECT line_id, created_at, person_id, tx_type, amount, event_ms,
       make_timestamp(event_ms * 1000) AS event_time
FROM timed
"""

INVALID_EVENT_TIME = PARSED_LINES + """
SELECT line_id, layout, created_at, person_id, tx_type, amount FROM parsed_lines
WHERE layout IS NOT NULL AND line_id NOT IN (SELECT line_id FROM timed)
"""

LAYOUT_SUMMARY = PARSED_LINES + """
SELECT file_name, min(arrived_at) AS arrived_at, count(*) AS n_lines,
  count(*) FILTER (WHERE layout = 'delimited') AS n_delimited,
  count(*) FILTER (WHERE layout = 'fixed_width') AS n_fixed_width,
  count(*) FILTER (WHERE layout IS NULL) AS n_malformed,
  count(*) FILTER (WHERE layout IS NOT NULL AND line_id NOT IN (SELECT line_id FROM timed))
    AS n_invalid_time
FROM parsed_lines GROUP BY file_name
"""

# Window average over 5 s windows; the label is the last arrival's created_at.
WINDOW_AVERAGE = PARSED_LINES + """
SELECT person_id, tx_type, event_ms - (event_ms % 5000 + 5000) % 5000 AS window_start,
  arg_max(created_at, (epoch_us(arrived_at), file_name, line_no)) AS created_at,
  CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount, count(*) AS n_records
FROM timed GROUP BY ALL
"""

WINDOW_AVERAGE_DAILY = WINDOW_AVERAGE.replace("5000", "86400000")

RECORDS_PER_KEY = PARSED_LINES + """
SELECT person_id, tx_type, count(*) AS n_records, CAST(sum(amount) AS BIGINT) AS total_amount
FROM timed GROUP BY ALL
"""

# Position within person: created_at as text, then arrival.
REORDER_JOB = PARSED_LINES + """
SELECT person_id,
  row_number() OVER (PARTITION BY person_id
                     ORDER BY created_at COLLATE "C", arrived_at, file_name, line_no) AS position,
  line_id, created_at, tx_type, amount
FROM timed
"""

# Late when the window end is at most the running maximum of earlier arrivals minus 6 s.
LATE_ROWS = PARSED_LINES + """
, flagged AS (
  SELECT *, event_ms - (event_ms % 5000 + 5000) % 5000 + 5000 AS window_end,
    max(event_ms) OVER (ORDER BY arrived_at, file_name, line_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 6000 AS watermark_ms
  FROM timed
)
SELECT line_id, person_id, tx_type, event_ms, window_end, watermark_ms
FROM flagged WHERE window_end <= watermark_ms
"""

# Trim of U+0000..U+0020 at both ends, as a DuckDB expression over column x.
_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _delimited(delimiter: str) -> str:
    """Lines with the comma-layout fields under ``delimiter`` (a literal character)."""
    d = delimiter.replace("'", "''")
    amt = _TRIM.format(x="parts[4]")
    return rf"""
WITH src AS (
  SELECT line_id, value,
    string_split(regexp_replace(value, '[{d}]+$', ''), '{d}') AS parts FROM tx_lines
), k AS (
  SELECT *, len(parts) = 4 AND regexp_full_match(coalesce({amt}, ''), '[+-]?[0-9]+')
    AND TRY_CAST({amt} AS INTEGER) IS NOT NULL AS ok
  FROM src
)
SELECT line_id, ok,
  CASE WHEN ok THEN {_TRIM.format(x="parts[1]")} END AS created_at,
  CASE WHEN ok THEN {_TRIM.format(x="parts[2]")} END AS person_id,
  CASE WHEN ok THEN {_TRIM.format(x="parts[3]")} END AS tx_type,
  CASE WHEN ok THEN CAST({amt} AS INTEGER) END AS amount
FROM k
"""


PARSE_DELIMITED = _delimited(",")

PARSE_SEMICOLON_LINES = f"""
SELECT line_id, created_at, person_id, tx_type, amount FROM ({_delimited(";")}) WHERE ok
"""

_FW_AMOUNT = _TRIM.format(x="substring(value, 19)")

PARSE_FIXED_WIDTH = rf"""
WITH k AS (
  SELECT line_id, value, length(value) >= 18
    AND regexp_full_match(coalesce({_FW_AMOUNT}, ''), '[+-]?[0-9]+')
    AND TRY_CAST({_FW_AMOUNT} AS INTEGER) IS NOT NULL AS ok
  FROM tx_lines
)
SELECT line_id, ok,
  CASE WHEN ok THEN {_TRIM.format(x="substring(value, 1, 15)")} END AS created_at,
  CASE WHEN ok THEN {_TRIM.format(x="substring(value, 16, 2)")} END AS person_id,
  CASE WHEN ok THEN {_TRIM.format(x="substring(value, 18, 1)")} END AS tx_type,
  CASE WHEN ok THEN CAST({_FW_AMOUNT} AS INTEGER) END AS amount
FROM k
"""

FALLBACK_LINES = PARSED_LINES + """
SELECT line_id, value, CASE WHEN layout = 'fixed_width' THEN layout END AS layout
FROM parsed_lines WHERE layout IS DISTINCT FROM 'delimited'
"""

MALFORMED_LINES = PARSED_LINES + """
SELECT line_id, file_name, line_no, value FROM parsed_lines WHERE layout IS NULL
"""

INGEST_TRANSACTIONS = PARSED_LINES + """
SELECT line_id, file_name, arrived_at, layout, created_at, person_id, tx_type, amount
FROM parsed_lines WHERE layout IS NOT NULL
"""

TUMBLING_WINDOWS = PARSED_LINES + """
SELECT line_id, event_ms, event_ms - (event_ms % 5000 + 5000) % 5000 AS window_start,
  event_ms - (event_ms % 5000 + 5000) % 5000 + 5000 AS window_end
FROM timed
"""

WINDOW_AVERAGE_HOURLY = WINDOW_AVERAGE.replace("5000", "3600000")

WINDOW_AVERAGE_BY_PERSON = PARSED_LINES + """
SELECT person_id, event_ms - (event_ms % 5000 + 5000) % 5000 AS window_start,
  arg_max(created_at, (epoch_us(arrived_at), file_name, line_no)) AS created_at,
  arg_max(tx_type, (epoch_us(arrived_at), file_name, line_no)) AS tx_type,
  CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount, count(*) AS n_records
FROM timed GROUP BY ALL
"""

LAST_VS_LATEST = PARSED_LINES + """
, g AS (
  SELECT person_id, tx_type, event_ms - (event_ms % 5000 + 5000) % 5000 AS window_start,
    arg_max(created_at, (epoch_us(arrived_at), file_name, line_no)) AS last_created_at,
    arg_max(created_at, (event_ms, epoch_us(arrived_at), file_name, line_no)) AS latest_created_at
  FROM timed GROUP BY ALL
)
SELECT * FROM g WHERE last_created_at <> latest_created_at
"""

# The sum reduced to 32 bits by two's-complement wrap-around, per one-day window.
SUM_OVERFLOW_WINDOWS = PARSED_LINES + """
, g AS (
  SELECT person_id, tx_type, event_ms - (event_ms % 86400000 + 86400000) % 86400000 AS window_start,
    CAST(sum(amount) AS BIGINT) AS s, count(*) AS n_records
  FROM timed GROUP BY ALL
), w AS (
  SELECT *, ((s + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS wrapped
  FROM g
)
SELECT person_id, tx_type, window_start, n_records,
  CAST(s AS DOUBLE) / n_records AS true_avg, CAST(wrapped AS DOUBLE) / n_records AS wrapped_avg
FROM w WHERE wrapped <> s
"""

REORDER_BY_EVENT_TIME = PARSED_LINES + """
SELECT person_id,
  row_number() OVER (PARTITION BY person_id
                     ORDER BY event_ms, arrived_at, file_name, line_no) AS position,
  line_id, event_ms, created_at, tx_type, amount
FROM timed
"""

TEXT_VS_TIME_ORDER = PARSED_LINES + """
, p AS (
  SELECT line_id, person_id, created_at,
    row_number() OVER (PARTITION BY person_id ORDER BY created_at COLLATE "C",
                       arrived_at, file_name, line_no) AS text_position,
    row_number() OVER (PARTITION BY person_id ORDER BY event_ms,
                       arrived_at, file_name, line_no) AS time_position
  FROM timed
)
SELECT * FROM p WHERE text_position <> time_position
"""

LATE_REPLAY = PARSED_LINES + """
, f AS (
  SELECT *, event_ms - (event_ms % 5000 + 5000) % 5000 AS window_start,
    max(event_ms) OVER (ORDER BY arrived_at, file_name, line_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 6000 AS wm
  FROM timed
)
SELECT person_id, tx_type, window_start,
  arg_max(created_at, (epoch_us(arrived_at), file_name, line_no)) AS created_at,
  CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount, count(*) AS n_records
FROM f WHERE wm IS NULL OR window_start + 5000 > wm GROUP BY ALL
"""

# Mean over the same person's and type's records in the day before each record.
MOVING_AVERAGE = PARSED_LINES + """
SELECT line_id, person_id, tx_type, event_ms, amount, count(*) OVER history AS n_before,
  CAST(sum(amount) OVER history AS DOUBLE) / nullif(count(*) OVER history, 0) AS avg_before
FROM timed
WINDOW history AS (PARTITION BY person_id, tx_type ORDER BY event_ms
                   RANGE BETWEEN 86400000 PRECEDING AND 1 PRECEDING)
"""

# Every useful delay is 0 or one more than some record's lag behind the watermark.
CHOOSE_DELAY = PARSED_LINES + """
, files AS (
  SELECT arrived_at, file_name, max(max(event_ms)) OVER (
    ORDER BY arrived_at, file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM timed GROUP BY arrived_at, file_name
), lags AS (
  SELECT person_id, tx_type, event_ms - (event_ms % 5000 + 5000) % 5000 AS window_start,
    coalesce(seen - (event_ms - (event_ms % 5000 + 5000) % 5000 + 5000), -1) AS lag
  FROM timed JOIN files USING (arrived_at, file_name)
), delays AS (
  SELECT 0 AS delay_ms UNION SELECT lag + 1 FROM lags WHERE lag >= 0
), counted AS (
  SELECT delay_ms, (SELECT count(*) FROM lags WHERE lag >= delay_ms) AS n_late FROM delays
), chosen AS (
  SELECT max_per_million, coalesce(min(delay_ms), 0) AS delay_ms
  FROM (SELECT unnest([10000, 1000, 100, 0]) AS max_per_million)
  JOIN counted ON n_late * 1000000 <= max_per_million * (SELECT count(*) FROM lags)
  GROUP BY max_per_million
), per_group AS (
  SELECT max_per_million, delay_ms, count(*) FILTER (lag >= delay_ms) AS late, count(*) AS n
  FROM chosen CROSS JOIN lags GROUP BY max_per_million, delay_ms, person_id, tx_type, window_start
)
SELECT max_per_million, delay_ms, CAST(sum(late) AS BIGINT) AS n_late,
  count(*) FILTER (late > 0 AND late < n) AS n_changed, count(*) FILTER (late = n) AS n_lost
FROM per_group GROUP BY max_per_million, delay_ms
"""
