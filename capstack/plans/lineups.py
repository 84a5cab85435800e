"""Lineup jobs over each slate's current player list and over every download."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capstack.operators import lineups as search
from capstack.operators import audit, cleaning, swaps
from capstack.plans import sqlparts as sql
from capstack.plans.context import Derived


def rules_of(d: Derived) -> search.RosterRules:
    return search.RosterRules.from_table(d.tables.roster_rules, 21)


def _points_pool(players: DataFrame) -> DataFrame:
    return players.withColumn("objective", F.col("avg_points"))


def eligible_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Current clean players whose position is a roster position, with the
    position's count range and flex eligibility."""
    d = Derived(spark, folder)
    # The rules table is configuration (a handful of rows per contest type),
    # so it is broadcast to the players rather than shuffled with them.
    rules = F.broadcast(d.rules.select("position", "is_flex", "min_count", "max_count")
                        .dropDuplicates(["position"]))
    return (d.snapshot_clean.join(rules, "position")
            .select("draft_group_id", "player_id", "position", "is_flex", "min_count", "max_count"))


def slate_top_lineups(d: Derived, k: int = 3) -> DataFrame:
    """The k best lineups by average points of each slate's current list."""
    return search.top_lineups(_points_pool(d.snapshot_clean), ["draft_group_id"], rules_of(d), k)


def top_k_lineups(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k best distinct legal lineups of each slate by average points."""
    d = Derived(spark, folder)
    return slate_top_lineups(d, k).drop("total_score")


def best_lineup(spark: SparkSession, folder: str) -> DataFrame:
    """The best legal lineup of every downloaded player list, each download
    (including every snapshot of a frequently refreshed slate) on its own."""
    d = Derived(spark, folder)
    best = search.top_lineups(_points_pool(d.clean), ["download_id"], rules_of(d), 1)
    return best.select("download_id", "player_ids", "total_salary", "total_points")


def near_optimal_lineups(spark: SparkSession, folder: str) -> DataFrame:
    """A lineup per slate within one percent of the best total. The exact
    search is fast enough to return the best lineup itself, which always
    qualifies."""
    d = Derived(spark, folder)
    return slate_top_lineups(d, 1).select("draft_group_id", "player_ids", "total_salary",
                                          "total_points")


def diverse_lineups(spark: SparkSession, folder: str, k: int = 5,
                    overlap_limit: int = 6) -> DataFrame:
    """A set of up to k lineups per slate for multi-entry play, each sharing
    at most ``overlap_limit`` players with every earlier one; an overlap
    limit of 8 gives the k best lineups."""
    d = Derived(spark, folder)
    found = search.diverse_lineups(_points_pool(d.snapshot_clean), ["draft_group_id"],
                                   rules_of(d), k, overlap_limit)
    return found.select("draft_group_id", "set_rank", "player_ids", "total_salary",
                        "total_points")


def team_limit_lineups(spark: SparkSession, folder: str, k: int = 3, team_limit: int = 3) -> DataFrame:
    """The k best lineups of each slate with at most ``team_limit`` players of one
    team, for contests that forbid more."""
    d = Derived(spark, folder)
    players = cleaning.clean_players(d.current_lines, "team_abbrev").withColumnRenamed("team_abbrev", "team")
    found = search.team_limited_lineups(_points_pool(players), ["draft_group_id"], rules_of(d), k, team_limit)
    return found.drop("total_score")


def value_curve(frontier: DataFrame, salary_cap: float, step: float) -> DataFrame:
    """The frontier's best lineup at every multiple of step up to the cap, with the
    points gained over the step before. frontier has one row for each lineup that is
    the best one of its slate at some cap."""
    slate = Window.partitionBy("draft_group_id")
    dearer = F.lead("total_salary").over(slate.orderBy("total_salary"))
    first = F.greatest(F.ceil(F.col("total_salary") / step), F.lit(0))
    # A lineup is the best one up to the last step that can't pay for the next.
    last = F.coalesce(F.ceil(dearer / step) - 1, F.floor(F.lit(salary_cap / step)))
    steps = frontier.withColumns({"_first": first, "_last": last}).where("_first <= _last").withColumn(
        "cap", F.explode(F.sequence("_first", "_last"))).withColumn("cap", F.col("cap") * F.lit(float(step)))
    gain = F.col("total_points") - F.lag("total_points").over(slate.orderBy("cap"))
    return steps.select("draft_group_id", "cap", "total_salary", "total_points", gain.alias("gain"))


def slate_value_curve(spark: SparkSession, folder: str, step: float = 100.0) -> DataFrame:
    """The best points of each slate at every salary cap step, which shows how much
    more cap room is worth. One search per slate answers all steps."""
    d = Derived(spark, folder)
    rules = rules_of(d)
    frontier = search.lineup_frontier(_points_pool(d.snapshot_clean), ["draft_group_id"], rules)
    return value_curve(frontier, rules.salary_cap, step)


def late_swap_lineups(spark: SparkSession, folder: str) -> DataFrame:
    """Saved lineups with the best players still to play in every place whose game
    has not started."""
    d = Derived(spark, folder)
    players = (cleaning.coerce_numeric(d.current_lines).where("salary IS NOT NULL AND avg_points IS NOT NULL")
               .select("draft_group_id", F.col("line_no").cast("bigint").alias("player_id"), "site_id", "position",
                       "salary", "avg_points", swaps.has_started(F.col("game_info")).alias("started")))
    return swaps.late_swaps(d.tables.saved_lineups, players, rules_of(d))


def lineup_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members of each slate's three best lineups with their player records,
    numbered 1 to 9 by ascending player id."""
    d = Derived(spark, folder)
    return audit.members(slate_top_lineups(d, 3), d.snapshot_clean, ["draft_group_id"])


def lineup_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Salary, points, member names and positions of each chosen lineup."""
    d = Derived(spark, folder)
    members = audit.members(slate_top_lineups(d, 3), d.snapshot_clean, ["draft_group_id"])
    return audit.totals(members, ["draft_group_id", "lineup_rank"], "avg_points")


def validate_lineups(spark: SparkSession, folder: str) -> DataFrame:
    """Audit every saved lineup against the roster rules and the salary cap of
    its slate's current player list."""
    d = Derived(spark, folder)
    return audit.validate_saved(d.tables.saved_lineups, d.snapshot_clean, rules_of(d))


def saved_lineup_regret(spark: SparkSession, folder: str) -> DataFrame:
    """Points a legal saved lineup leaves on the table against its slate's best."""
    d = Derived(spark, folder)
    checked = audit.validate_saved(d.tables.saved_lineups, d.snapshot_clean, rules_of(d),
                                   keep_points=True)
    best = slate_top_lineups(d, 1).select("draft_group_id", F.col("total_points").alias("best_points"))
    return (checked.where("legal").join(best, "draft_group_id")
            .select("lineup_id", "draft_group_id", "points", "best_points",
                    (F.col("best_points") - F.col("points")).alias("regret")))


def leave_one_out_lineups(spark: SparkSession, folder: str) -> DataFrame:
    """For each member of a slate's best lineup, the best lineup without that
    one player (namesakes stay) and the points lost."""
    d = Derived(spark, folder)
    rules = rules_of(d)
    best = slate_top_lineups(d, 1).select(
        "draft_group_id", F.explode("player_ids").alias("removed_player_id"),
        F.col("total_points").alias("best_points"))
    # One pool per (slate, removed member): the slate's players minus that one.
    pools = (_points_pool(d.snapshot_clean)
             .join(best.select("draft_group_id", "removed_player_id"), "draft_group_id")
             .where(F.col("player_id") != F.col("removed_player_id")))
    alt = search.top_lineups(pools, ["draft_group_id", "removed_player_id"], rules, 1)
    return (alt.join(best, ["draft_group_id", "removed_player_id"])
            .select("draft_group_id", "removed_player_id", "player_ids", "total_salary",
                    "total_points", (F.col("best_points") - F.col("total_points")).alias("loss")))


# Reference queries (DuckDB) stating what the jobs above return.
ELIGIBLE_PLAYERS_SQL = f"""WITH {sql.OK_LINES}, {sql.CLEAN}, {sql.SNAPSHOTS}, {sql.SNAPSHOT_CLEAN}
SELECT c.draft_group_id, c.player_id, c.position, r.is_flex, r.min_count, r.max_count
FROM snapshot_clean c
JOIN (SELECT DISTINCT position, is_flex, min_count, max_count FROM roster_rules
      WHERE contest_type_id = 21) r USING (position)"""

SAVED_LINEUP_CHECKS_SQL = f"""WITH {sql.OK_LINES}, {sql.CLEAN}, {sql.SNAPSHOTS}, {sql.SNAPSHOT_CLEAN},
by_site AS (
  SELECT draft_group_id, site_id, player_id, position, salary FROM snapshot_clean
  WHERE site_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY draft_group_id, site_id ORDER BY player_id) = 1),
entries AS (
  SELECT lineup_id, draft_group_id, unnest(site_ids) AS site_id FROM saved_lineups),
per AS (
  SELECT e.lineup_id, count(e.site_id) AS members, count(DISTINCT e.site_id) AS distinct_members,
         count(*) FILTER (WHERE e.site_id IS NOT NULL AND b.player_id IS NULL) AS unknown
  FROM entries e LEFT JOIN by_site b USING (draft_group_id, site_id) GROUP BY 1),
matched AS (
  SELECT DISTINCT e.lineup_id, b.player_id, b.position, b.salary
  FROM entries e JOIN by_site b USING (draft_group_id, site_id)),
mine AS (
  SELECT lineup_id, sum(salary) AS total_salary, count(*) AS n,
         count(*) FILTER (WHERE position = 'QB') AS qb, count(*) FILTER (WHERE position = 'RB') AS rb,
         count(*) FILTER (WHERE position = 'WR') AS wr, count(*) FILTER (WHERE position = 'TE') AS te,
         count(*) FILTER (WHERE position = 'DST') AS dst
  FROM matched GROUP BY 1),
out AS (
  SELECT s.lineup_id, CAST(coalesce(p.members, 0) AS INTEGER) AS members,
         coalesce(p.members, 0) = coalesce(p.distinct_members, 0) AS distinct_ok,
         coalesce(p.unknown, 0) = 0 AS known_ok,
         coalesce(m.total_salary, 0.0) AS total_salary,
         coalesce(m.qb = 1 AND m.rb BETWEEN 2 AND 3 AND m.wr BETWEEN 3 AND 4 AND m.te BETWEEN 1 AND 2
                  AND m.dst = 1 AND m.n = 9 AND m.qb + m.rb + m.wr + m.te + m.dst = 9, false)
           AS positions_ok
  FROM saved_lineups s LEFT JOIN per p USING (lineup_id) LEFT JOIN mine m USING (lineup_id))
SELECT lineup_id, members, distinct_ok, known_ok, total_salary, total_salary <= 50000 AS cap_ok,
       positions_ok,
       members = 9 AND distinct_ok AND known_ok AND total_salary <= 50000 AND positions_ok AS legal
FROM out"""
