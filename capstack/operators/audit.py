"""Expanding, totalling and checking lineups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capstack.operators.lineups import RosterRules


def members(lineups: DataFrame, players: DataFrame, keys: list[str]) -> DataFrame:
    """One row per member of each lineup with the member's player record;
    member_no counts 1 to 9 by ascending player_id (ids are stored sorted)."""
    exploded = lineups.select(*keys, "lineup_rank",
                              F.posexplode("player_ids").alias("pos", "player_id"))
    return (exploded.join(players.select(*keys, "player_id", "site_id", "name", "position",
                                         "salary", "avg_points"), keys + ["player_id"])
            .select(*keys, "lineup_rank", (F.col("pos") + 1).cast("int").alias("member_no"),
                    "player_id", "site_id", "name", "position", "salary", "avg_points"))


def totals(member_rows: DataFrame, lineup_keys: list[str], points: str) -> DataFrame:
    """Total salary and points plus member names and positions in ascending
    player_id order, per lineup (a lineup has a bounded number of members)."""
    ordered = F.array_sort(F.collect_list(F.struct("player_id", "name", "position")))
    return (member_rows.groupBy(*lineup_keys)
            .agg(F.sum("salary").alias("total_salary"), F.sum(points).alias("total_points"),
                 ordered.alias("_m"))
            .select(*lineup_keys, "total_salary", "total_points",
                    F.col("_m.name").alias("names"), F.col("_m.position").alias("positions")))


def validate_saved(saved: DataFrame, players: DataFrame, rules: RosterRules,
                   keep_points: bool = False) -> DataFrame:
    """Check saved lineups (lists of the site's player ids) against the rules.

    Members are matched by exact site id text to the slate's players, taking
    the smallest player_id when several share an id.
    """
    entries = saved.select("lineup_id", "draft_group_id",
                           F.explode_outer("site_ids").alias("site_id"))
    by_site = (players.where(F.col("site_id").isNotNull())
               .groupBy("draft_group_id", "site_id")
               .agg(F.min_by(F.struct("player_id", "position", "salary", "avg_points"),
                             F.col("player_id")).alias("p")))
    matched = entries.join(by_site, ["draft_group_id", "site_id"], "left")
    # Distinct matched members count once toward salary and positions.
    member = F.when(F.col("p").isNotNull(), F.col("p"))
    per_lineup = matched.groupBy("lineup_id").agg(
        F.count("site_id").alias("members"),
        F.count_distinct("site_id").alias("distinct_members"),
        F.count_if(F.col("site_id").isNotNull() & F.col("p").isNull()).alias("unknown"),
        F.collect_set(member).alias("matched"))
    salary = F.aggregate("matched", F.lit(0.0), lambda acc, m: acc + m["salary"])
    points = F.aggregate("matched", F.lit(0.0), lambda acc, m: acc + m["avg_points"])
    counts_ok = F.lit(True)
    def at(position: str):
        return lambda m: m["position"] == F.lit(position)

    for rule in rules.positions:
        n = F.size(F.filter("matched", at(rule.position)))
        counts_ok = counts_ok & (n >= rule.min_count) & (n <= rule.max_count)
    in_rules = F.size(F.filter("matched", lambda m: m["position"].isin(
        *[r.position for r in rules.positions])))
    positions_ok = (counts_ok & (in_rules == rules.roster_size)
                    & (F.size("matched") == rules.roster_size))
    out = saved.select("lineup_id", "draft_group_id").join(per_lineup, "lineup_id", "left").select(
        "lineup_id", "draft_group_id",
        F.coalesce("members", F.lit(0)).cast("int").alias("members"),
        (F.coalesce("members", F.lit(0)) == F.coalesce("distinct_members", F.lit(0))).alias("distinct_ok"),
        (F.coalesce("unknown", F.lit(0)) == 0).alias("known_ok"),
        F.coalesce(salary, F.lit(0.0)).alias("total_salary"),
        F.coalesce(points, F.lit(0.0)).alias("points"),
        F.coalesce(positions_ok, F.lit(False)).alias("positions_ok"))
    out = (out.withColumn("cap_ok", F.col("total_salary") <= F.lit(rules.salary_cap))
           .withColumn("legal", (F.col("members") == rules.roster_size) & F.col("distinct_ok")
                       & F.col("known_ok") & F.col("cap_ok") & F.col("positions_ok")))
    cols = ["lineup_id", "members", "distinct_ok", "known_ok", "total_salary", "cap_ok",
            "positions_ok", "legal"]
    if keep_points:
        cols += ["draft_group_id", "points"]
    return out.select(*cols)
