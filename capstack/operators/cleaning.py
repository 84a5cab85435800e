"""From raw file lines to clean players.

A download's lines are kept once per (download_id, line_no): replayed copies
are whole-row equal, so dropping duplicates on the key is enough and avoids
hashing every text column. Everything downstream is keyed by download_id, the
bounded unit of work (one file), never by slate id, so a slate that is
refreshed very often does not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstack.functions.numeric import parse_points, parse_salary

# Header columns a player file needs before its players can be used.
REQUIRED_COLUMNS = ("Name", "Position", "Salary", "AvgPointsPerGame", "Game Info")
# Download outcomes that count as a failed attempt.
FAILED_OUTCOMES = ("http_error", "timeout")
# The game-state text marking a game that has already started.
IN_PROGRESS = "In Progress"


def missing_header_columns(header: Column) -> Column:
    """Required columns absent from a comma-separated header, in the order of
    REQUIRED_COLUMNS; all of them when the header is null."""
    cells = F.coalesce(F.split(header, ","), F.array().cast("array<string>"))
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return F.filter(required, lambda c: ~F.array_contains(cells, c))


def header_ok(header: Column) -> Column:
    return F.size(missing_header_columns(header)) == 0


def in_progress(game_info: Column) -> Column:
    """True when the game info says the game is under way (case-sensitive).
    Null game info is never in progress."""
    return F.coalesce(game_info.contains(IN_PROGRESS), F.lit(False))


def ok_download_lines(downloads: DataFrame, rows: DataFrame) -> DataFrame:
    """Lines of downloads whose outcome is 'ok', each (download_id, line_no)
    once."""
    ok_ids = downloads.where(F.col("outcome") == "ok").select("download_id")
    return (rows.join(ok_ids, "download_id", "left_semi")
            .dropDuplicates(["download_id", "line_no"]))


def drop_in_progress(lines: DataFrame) -> DataFrame:
    """Drop lines whose game is in progress; keep lines with no game info."""
    return lines.where(~in_progress(F.col("game_info")))


def coerce_numeric(lines: DataFrame) -> DataFrame:
    """Parse salary (commas removed) and avg_points (no comma removal) into
    doubles; unparseable text becomes null. No row is dropped."""
    return (lines
            .withColumn("salary", parse_salary(F.col("salary")))
            .withColumn("avg_points", parse_points(F.col("avg_points"))))


def clean_players(lines: DataFrame, *more: str) -> DataFrame:
    """Clean rows: not in progress, salary and avg_points both present.

    player_id is the 0-based line number in the unfiltered file, so it keeps
    gaps where lines were dropped. The site's own id stays as site_id. ``more``
    names further columns to keep.
    """
    parsed = coerce_numeric(drop_in_progress(lines))
    return (parsed
            .where(F.col("salary").isNotNull() & F.col("avg_points").isNotNull())
            .select("download_id", "draft_group_id",
                    F.col("line_no").cast("bigint").alias("player_id"),
                    "name", "position", "game_info", "salary", "avg_points", "site_id", *more))


def quarantine_reasons(lines: DataFrame) -> DataFrame:
    """Lines that cleaning drops, with the first reason that applies:
    'in_progress', then 'salary', then 'avg_points'. Raw texts are kept."""
    reason = (F.when(in_progress(F.col("game_info")), F.lit("in_progress"))
              .when(parse_salary(F.col("salary")).isNull(), F.lit("salary"))
              .when(parse_points(F.col("avg_points")).isNull(), F.lit("avg_points")))
    return (lines.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("download_id", "line_no", "reason", "salary", "avg_points", "game_info"))
