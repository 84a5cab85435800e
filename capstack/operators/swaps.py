"""Late swap: new players for a saved lineup's places whose games have not started."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstack.operators import audit, lineups
from capstack.session import cut_lineage

#: Texts in a game's state that mean it has started.
STARTED = ("In Progress", "Final")


def has_started(game_info: Column) -> Column:
    """Null game info has not started; the texts are case-sensitive."""
    found = [game_info.contains(text) for text in STARTED]
    return F.coalesce(found[0] | found[1], F.lit(False))


def late_swaps(saved: DataFrame, players: DataFrame, rules: lineups.RosterRules) -> DataFrame:
    """The best lineup that each legal saved lineup can still become.

    saved has lineup_id, draft_group_id and site_ids; players has draft_group_id,
    player_id, site_id, position, salary, avg_points and started. Members that have
    started stay, and no other player who has started can join. Saved lineups that
    are not legal give no row.

    Lineups of a slate that keep the same players share one search. It gets those
    players and, of all that can still join, only those that any lineup could use, so
    that many saved lineups don't multiply whole player lists.
    """
    slate = ["draft_group_id"]
    complete = saved.where(F.size("site_ids") == rules.roster_size)
    legal = audit.validate_saved(complete, players, rules, keep_points=True).where("legal")
    by_site = (players.where("site_id IS NOT NULL").groupBy(*slate, "site_id")
               .agg(F.min_by(F.struct("player_id", "started"), "player_id").alias("p")))
    entries = complete.select("lineup_id", *slate, F.explode("site_ids").alias("site_id"))
    members = (entries.join(by_site, [*slate, "site_id"]).groupBy("lineup_id")
               .agg(F.array_sort(F.collect_list("p.player_id")).alias("old_ids"),
                    F.array_sort(F.collect_list(F.when(F.col("p.started"), F.col("p.player_id")))).alias("kept_ids")))
    # Saved lineups with the same started members are one pool.
    open_lineups = cut_lineage(legal.select("lineup_id", *slate, F.col("points").alias("saved_points"))
                               .join(members, "lineup_id"))
    pools = open_lineups.select(*slate, "kept_ids").distinct()

    columns = [*slate, "player_id", "position", "salary", F.col("avg_points").alias("objective")]
    joining = lineups.useful_players(players.where("NOT started").select(*columns), slate, rules)
    kept = (pools.withColumn("player_id", F.explode("kept_ids"))
            .join(players.select(*columns), [*slate, "player_id"]).withColumn("required", F.lit(True)))
    choice = pools.join(joining, slate).withColumn("required", F.lit(False)).unionByName(kept)
    best = lineups.top_lineups(choice, [*slate, "kept_ids"], rules, 1, required=True)
    return open_lineups.join(best, [*slate, "kept_ids"]).select(
        "lineup_id", *slate, F.size("kept_ids").alias("locked"),
        F.size(F.array_except("player_ids", "old_ids")).alias("swapped"),
        "player_ids", "total_salary", "total_points", "saved_points")
