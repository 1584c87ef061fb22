"""Reference SQL (DuckDB dialect) for the jobs over the decoded message feed.

Each constant states what the job of the same name in
:mod:`tallystream.plans.messages` returns, over a view ``tx_messages``.
"""

from tallystream.plans.lines_sql import WINDOW_AVERAGE

VALID_MESSAGES = """
WITH valid AS (
  SELECT *, CAST(created_at AS BIGINT) AS event_ms FROM tx_messages
  WHERE created_at IS NOT NULL AND person_id IS NOT NULL AND tx_type IS NOT NULL
    AND amount IS NOT NULL AND regexp_full_match(created_at, '[+-]?[0-9]+')
    AND abs(TRY_CAST(created_at AS BIGINT)) <= 9223372036854775
)
"""

AVERAGE_RECORDS_JOB = VALID_MESSAGES + """
SELECT person_id, tx_type, event_ms - (event_ms % 5000 + 5000) % 5000 AS window_start,
  arg_max(created_at, (epoch_us(broker_ts), topic_part, msg_offset)) AS created_at,
  CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount, count(*) AS n_records
FROM valid GROUP BY ALL
"""

SORT_RECORDS_JOB = VALID_MESSAGES + """
SELECT person_id,
  row_number() OVER (PARTITION BY person_id
                     ORDER BY created_at COLLATE "C", broker_ts, topic_part, msg_offset) AS position,
  created_at, tx_type, amount, topic_part, msg_offset
FROM valid
"""

INVALID_MESSAGES = """
SELECT topic_part, msg_offset, created_at, person_id, tx_type, amount,
  CASE WHEN created_at IS NULL THEN 'null_created_at'
       WHEN person_id IS NULL THEN 'null_person_id'
       WHEN tx_type IS NULL THEN 'null_tx_type'
       WHEN amount IS NULL THEN 'null_amount'
       ELSE 'bad_created_at' END AS reason
FROM tx_messages
WHERE created_at IS NULL OR person_id IS NULL OR tx_type IS NULL OR amount IS NULL
   OR NOT regexp_full_match(created_at, '[+-]?[0-9]+')
   OR TRY_CAST(created_at AS BIGINT) IS NULL
   OR abs(TRY_CAST(created_at AS BIGINT)) > 9223372036854775
"""

REDELIVERY_REPORT = """
WITH m AS (
  SELECT topic_part, msg_offset, count(*) AS copies FROM tx_messages GROUP BY ALL
), t AS (
  SELECT topic_part, min(broker_ts) AS first_ts, max(broker_ts) AS last_ts
  FROM tx_messages GROUP BY ALL
)
SELECT m.topic_part, CAST(sum(copies) AS BIGINT) AS n_deliveries, count(*) AS n_messages,
  count(*) FILTER (WHERE copies > 1) AS n_redelivered,
  min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
  any_value(first_ts) AS first_ts, any_value(last_ts) AS last_ts
FROM m JOIN t USING (topic_part) GROUP BY m.topic_part
"""

DEDUPE_MESSAGES = """
SELECT DISTINCT topic_part, msg_offset, broker_ts, created_at, person_id, tx_type, amount
FROM tx_messages
"""

AVERAGE_RECORDS_DEDUPED = AVERAGE_RECORDS_JOB.replace(
    "SELECT *, CAST(created_at AS BIGINT) AS event_ms FROM tx_messages",
    "SELECT *, CAST(created_at AS BIGINT) AS event_ms FROM (SELECT DISTINCT * FROM tx_messages)")

# Each valid message once, with the latest average of its key that ended by its event time.
MESSAGES_WITH_LAST_AVERAGE = VALID_MESSAGES + f"""
, once AS (SELECT DISTINCT * FROM valid),
averages AS (SELECT *, window_start + 5000 AS window_end FROM ({WINDOW_AVERAGE}))
SELECT m.topic_part, m.msg_offset, m.created_at, m.person_id, m.tx_type, m.amount,
  a.window_start, a.avg_amount
FROM once m ASOF LEFT JOIN averages a
  ON m.person_id = a.person_id AND m.tx_type = a.tx_type AND m.event_ms >= a.window_end
"""
