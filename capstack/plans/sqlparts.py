"""Shared DuckDB SQL fragments for the reference queries kept beside each job.

The reference queries state, in plain SQL over the raw tables, what a job
returns; tests run them in DuckDB and compare with the Spark job.
"""

# Lines of ok downloads, one per (download_id, line_no).
OK_LINES = """
ok_lines AS (
  SELECT * FROM player_rows
  WHERE download_id IN (SELECT download_id FROM csv_downloads WHERE outcome = 'ok')
  QUALIFY row_number() OVER (PARTITION BY download_id, line_no) = 1)"""

# Text to number: trimmed, a plain decimal with optional exponent, else null.
def number(expr: str) -> str:
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


SALARY = number("replace(salary, ',', '')")
POINTS = number("avg_points")
NOT_IN_PROGRESS = "NOT coalesce(contains(game_info, 'In Progress'), false)"

CLEAN = f"""
clean AS (
  SELECT download_id, draft_group_id, CAST(line_no AS BIGINT) AS player_id, name, position,
         game_info, {SALARY} AS salary, {POINTS} AS avg_points, site_id
  FROM ok_lines
  WHERE {NOT_IN_PROGRESS} AND {SALARY} IS NOT NULL AND {POINTS} IS NOT NULL)"""

SNAPSHOTS = """
snapshots AS (
  SELECT draft_group_id, download_id, requested_at, outcome, header FROM csv_downloads
  WHERE outcome IN ('ok', 'empty')
  QUALIFY row_number() OVER (PARTITION BY draft_group_id
                             ORDER BY requested_at DESC, download_id DESC) = 1)"""

SNAPSHOT_CLEAN = """
snapshot_clean AS (
  SELECT * FROM clean WHERE download_id IN (SELECT download_id FROM snapshots))"""

REQUIRED = "['Name', 'Position', 'Salary', 'AvgPointsPerGame', 'Game Info']"


def missing_columns(header: str) -> str:
    return (f"list_filter({REQUIRED}, lambda c: NOT list_contains("
            f"coalesce(string_split({header}, ','), []::VARCHAR[]), c))")
