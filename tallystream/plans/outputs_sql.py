"""Reference SQL (DuckDB dialect) for the jobs over written output lines.

Each constant states what the job of the same name in
:mod:`tallystream.plans.outputs` returns, over a view ``avg_out_lines``.
"""

READ_OUTPUT_LINES = r"""
WITH f AS (
  SELECT bucket, part_file, line_no, string_split(value, ',') AS p FROM avg_out_lines
  WHERE NOT (starts_with(part_file, '.') OR contains(part_file, '.inprogress.'))
)
SELECT bucket, part_file, line_no, p[1] AS person_id, p[2] AS created_at, p[3] AS tx_type,
  CAST(p[4] AS DOUBLE) AS avg_amount
FROM f
WHERE len(p) = 4 AND regexp_full_match(p[2], '[+-]?[0-9]+')
  AND regexp_full_match(p[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
"""

OUTPUT_BUCKET_SUMMARY = """
WITH parts AS (
  SELECT bucket, part_file, count(*) AS n,
    starts_with(part_file, '.') OR contains(part_file, '.inprogress.') AS unfinished
  FROM avg_out_lines GROUP BY ALL
), d AS (
  SELECT bucket, count(DISTINCT value) AS n_distinct_lines FROM avg_out_lines
  WHERE NOT (starts_with(part_file, '.') OR contains(part_file, '.inprogress.'))
  GROUP BY ALL
)
SELECT bucket,
  count(*) FILTER (WHERE NOT unfinished) AS n_parts,
  count(*) FILTER (WHERE unfinished) AS n_unfinished,
  CAST(coalesce(sum(n) FILTER (WHERE NOT unfinished), 0) AS BIGINT) AS n_lines,
  coalesce(any_value(d.n_distinct_lines), 0) AS n_distinct_lines,
  coalesce(max(n) FILTER (WHERE NOT unfinished), 0) AS max_part_lines
FROM parts LEFT JOIN d USING (bucket) GROUP BY bucket
"""

FINISHED = "NOT (starts_with(part_file, '.') OR contains(part_file, '.inprogress.'))"

OUTPUT_DUPLICATES = f"""
SELECT bucket, value AS line, count(*) AS n_copies, count(DISTINCT part_file) AS n_parts
FROM avg_out_lines WHERE {FINISHED} GROUP BY ALL HAVING count(*) > 1
"""

DEDUPE_OUTPUT = f"""
SELECT DISTINCT bucket, value AS line FROM avg_out_lines WHERE {FINISHED}
"""


UNFINISHED_PARTS = r"""
WITH u AS (
  SELECT bucket, part_file, count(*) AS n_lines, arg_max(value, line_no) AS last
  FROM avg_out_lines
  WHERE starts_with(part_file, '.') OR contains(part_file, '.inprogress.')
  GROUP BY ALL
), p AS (SELECT *, string_split(last, ',') AS s FROM u)
SELECT bucket, part_file, n_lines,
  coalesce(len(s) = 4 AND regexp_full_match(s[2], '[+-]?[0-9]+')
    AND regexp_full_match(s[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
    AS last_line_ok
FROM p
"""

PARTS_OVER_LIMIT = """
SELECT bucket, part_file, size_bytes FROM avg_out_parts WHERE size_bytes > 1073741824
"""
