"""Jobs over the players of downloaded files: cleaning and per-file stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capstack.operators import cleaning, scoring
from capstack.plans import sqlparts as sql
from capstack.plans.context import Derived
from capstack.sources import sinks


def drop_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of ok downloads whose game has not started (null game info kept)."""
    d = Derived(spark, folder)
    return cleaning.drop_in_progress(d.lines).select("download_id", "line_no", "game_info")


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Salary and average points of every ok line parsed to numbers."""
    d = Derived(spark, folder)
    return cleaning.coerce_numeric(d.lines).select("download_id", "line_no", "salary", "avg_points")


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Clean players: not in progress, with salary and points present."""
    d = Derived(spark, folder)
    return d.clean.drop("site_id")


def assign_player_id(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file player id (0-based line number before filtering) and the
    site's own id kept as source_id."""
    d = Derived(spark, folder)
    return d.lines.select("download_id", F.col("line_no").cast("bigint").alias("player_id"),
                          F.col("site_id").alias("source_id"))


def scan_player_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every ok file, bound to its header, cells as stored."""
    d = Derived(spark, folder)
    headers = d.tables.csv_downloads.select(
        "download_id", cleaning.header_ok(F.col("header")).alias("header_ok"))
    return (d.lines.join(headers, "download_id")
            .select("download_id", "draft_group_id",
                    F.col("line_no").cast("bigint").alias("player_id"),
                    "position", "name_id", "name", "site_id", "roster_position", "salary",
                    "game_info", "team_abbrev", "avg_points", "header_ok"))


def repeated_player_lines(spark: SparkSession, folder: str) -> DataFrame:
    """File lines stored more than once and their copy counts."""
    d = Derived(spark, folder)
    return (d.tables.player_rows.groupBy("download_id", "line_no")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def quarantine_player_rows(spark: SparkSession, folder: str,
                           output: str | None = None) -> DataFrame:
    """Lines that cleaning drops, with the reason and the raw text.

    The lines are also stored as their own Parquet table, partitioned by reason,
    under ``output`` or else beside the checkpoints.
    """
    d = Derived(spark, folder)
    result = cleaning.quarantine_reasons(d.lines)
    path = sinks.result_folder(spark, output, "quarantine_player_rows", folder)
    result.write.mode("overwrite").partitionBy("reason").parquet(path)
    return result


def player_count(spark: SparkSession, folder: str) -> DataFrame:
    """Players per ok download after dropping games in progress (0 if none)."""
    d = Derived(spark, folder)
    counts = (cleaning.drop_in_progress(d.lines).groupBy("download_id")
              .agg(F.count(F.lit(1)).alias("players")))
    ok = d.tables.csv_downloads.where(F.col("outcome") == "ok").select("download_id")
    return (ok.join(counts, "download_id", "left")
            .select("download_id", F.coalesce("players", F.lit(0)).cast("bigint").alias("players")))


def position_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean players per position of each file, largest group first."""
    d = Derived(spark, folder)
    counts = (d.clean.where(F.col("position").isNotNull())
              .groupBy("download_id", "position").agg(F.count(F.lit(1)).alias("players")))
    w = Window.partitionBy("download_id").orderBy(F.desc("players"), "position")
    return counts.withColumn("position_rank", F.row_number().over(w))


def position_mean_points(spark: SparkSession, folder: str) -> DataFrame:
    """Mean average points and player count per position of each file."""
    d = Derived(spark, folder)
    return scoring.position_means(d.clean, ["download_id"]).select(
        "download_id", "position", "players", "mean_points")


def attach_replacement_level(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean player's position mean in the same file."""
    d = Derived(spark, folder)
    return scoring.with_replacement_level(d.clean, ["download_id"]).select(
        "download_id", "player_id", "position", "replacement_level")


def vorp(spark: SparkSession, folder: str) -> DataFrame:
    """Value over replacement: points minus the file's position mean."""
    d = Derived(spark, folder)
    return scoring.with_vorp(d.clean, ["download_id"]).select("download_id", "player_id", "vorp")


def vorp_leaders(spark: SparkSession, folder: str, top_n: int = 5) -> DataFrame:
    """Top value-over-replacement players per selectable position of each
    slate's current player list."""
    d = Derived(spark, folder)
    scored = scoring.with_vorp(d.snapshot_clean, ["download_id"])
    scored = scored.where(F.col("position").isin("QB", "RB", "WR", "TE", "DST"))
    w = Window.partitionBy("draft_group_id", "position").orderBy(F.desc("vorp"), "player_id")
    return (scored.withColumn("leader_rank", F.row_number().over(w))
            .where(F.col("leader_rank") <= top_n)
            .select("draft_group_id", "position", "leader_rank", "player_id", "vorp"))


# Reference queries (DuckDB) stating what the jobs above return.
_BASE = f"WITH {sql.OK_LINES}, {sql.CLEAN}"

LINES_NOT_IN_PROGRESS_SQL = f"""WITH {sql.OK_LINES}
SELECT download_id, line_no, game_info FROM ok_lines WHERE {sql.NOT_IN_PROGRESS}"""

PARSED_NUMBERS_SQL = f"""WITH {sql.OK_LINES}
SELECT download_id, line_no, {sql.SALARY} AS salary, {sql.POINTS} AS avg_points FROM ok_lines"""

CLEAN_PLAYERS_SQL = f"""{_BASE}
SELECT download_id, draft_group_id, player_id, name, position, game_info, salary, avg_points
FROM clean"""

PLAYER_IDS_SQL = f"""WITH {sql.OK_LINES}
SELECT download_id, CAST(line_no AS BIGINT) AS player_id, site_id AS source_id FROM ok_lines"""

SCANNED_LINES_SQL = f"""WITH {sql.OK_LINES}
SELECT l.download_id, l.draft_group_id, CAST(l.line_no AS BIGINT) AS player_id, l.position,
       l.name_id, l.name, l.site_id, l.roster_position, l.salary, l.game_info, l.team_abbrev,
       l.avg_points, len({sql.missing_columns('d.header')}) = 0 AS header_ok
FROM ok_lines l JOIN csv_downloads d USING (download_id)"""

REPEATED_LINES_SQL = """SELECT download_id, line_no, count(*) AS copies FROM player_rows
GROUP BY download_id, line_no HAVING count(*) > 1"""

QUARANTINED_LINES_SQL = f"""WITH {sql.OK_LINES}
SELECT * FROM (
  SELECT download_id, line_no,
         CASE WHEN NOT ({sql.NOT_IN_PROGRESS}) THEN 'in_progress'
              WHEN {sql.SALARY} IS NULL THEN 'salary'
              WHEN {sql.POINTS} IS NULL THEN 'avg_points' END AS reason,
         salary, avg_points, game_info
  FROM ok_lines) WHERE reason IS NOT NULL"""

PLAYERS_PER_FILE_SQL = f"""WITH {sql.OK_LINES}
SELECT d.download_id, count(l.line_no) AS players
FROM csv_downloads d LEFT JOIN ok_lines l
  ON l.download_id = d.download_id AND NOT coalesce(contains(l.game_info, 'In Progress'), false)
WHERE d.outcome = 'ok' GROUP BY d.download_id"""

POSITION_COUNTS_SQL = f"""{_BASE}
SELECT download_id, position, count(*) AS players,
       CAST(row_number() OVER (PARTITION BY download_id ORDER BY count(*) DESC, position) AS INTEGER)
         AS position_rank
FROM clean WHERE position IS NOT NULL GROUP BY download_id, position"""

POSITION_MEANS_SQL = f"""{_BASE}
SELECT download_id, position, count(*) AS players, avg(avg_points) AS mean_points
FROM clean WHERE position IS NOT NULL GROUP BY download_id, position"""

REPLACEMENT_LEVELS_SQL = f"""{_BASE}
SELECT download_id, player_id, position,
       CASE WHEN position IS NOT NULL THEN avg(avg_points) OVER (PARTITION BY download_id, position)
       END AS replacement_level
FROM clean"""

VORP_SQL = f"""{_BASE}
SELECT download_id, player_id,
       CASE WHEN position IS NOT NULL
            THEN avg_points - avg(avg_points) OVER (PARTITION BY download_id, position) END AS vorp
FROM clean"""

VORP_LEADERS_SQL = f"""WITH {sql.OK_LINES}, {sql.CLEAN}, {sql.SNAPSHOTS}, {sql.SNAPSHOT_CLEAN},
scored AS (
  SELECT draft_group_id, position, player_id,
         avg_points - avg(avg_points) OVER (PARTITION BY download_id, position) AS vorp
  FROM snapshot_clean WHERE position IN ('QB', 'RB', 'WR', 'TE', 'DST'))
SELECT draft_group_id, position,
       CAST(row_number() OVER (PARTITION BY draft_group_id, position
                               ORDER BY vorp DESC, player_id) AS INTEGER) AS leader_rank,
       player_id, vorp
FROM scored QUALIFY leader_rank <= 5"""
