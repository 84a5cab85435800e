"""Exact top-K lineup search as Spark joins and windows.

A legal lineup takes, from one pool (one player list, request or what-if), a
number of players of each rule position between its minimum and maximum, the
roster size in all, with total salary at most the cap. Lineups are ranked by
total objective descending, then total salary ascending, then the sorted
member ids compared element by element. Each player's objective is rounded to
six decimals as an integer ``score`` so that sums and ties are exact.

The search never enumerates all lineups. It relies on one exchange argument:
if a partial lineup (some players of the same stage) is beaten by K others of
the same size that cost no more, every full lineup built on it has K better,
distinct versions, so it can be dropped. The order above is compatible with
this swap (comparing two sorted id lists that differ only in one part depends
only on that part), which makes every pruning step below exact.

Stages, all keyed by the pool's group columns:

1. Player pruning: a player beaten by ``max_count + K - 1`` cheaper-or-equal
   players of the same position can never be in the top K. Every task does this
   among the players it has, before any are shuffled, so that a huge pool is spread over tasks.
2. The players left of a pool, some dozens whatever its size, are gathered in
   one row, and every task searches its pools with arrays (pool_search.py). With a price on
   salary, no lineup scores more than its players' worth and the price of the cap. Players and
   partial lineups that can't reach lineups already known by this bound are left out:
3. Per position, choices of up to max_count players are merged from those of each half
   of its players; then positions are merged one at a time (smallest maximum first). Each
   step keeps the partial lineups with fewer than K dominators of as many players.
4. Partial lineups are completed with the last position in the order of the
   highest score they can reach within the cap, until none can reach the top K.

"K dominators" is computed without comparing pairs: ordering rows by salary, then
score descending, then ids, a row's dominators are exactly the earlier rows
with a score at least its own, and "K-th largest earlier score" follows from K
running maxima that share one sort (the j-th largest of a prefix is the
running max of least(score, (j-1)-th largest of the strictly earlier prefix)).

A partial lineup may cost more than the cap where players of negative salary can
still join it, so partial lineups are held against a cap that leaves room for them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from capstack.operators import pool_search
from capstack.operators.pool_search import PoolSearch
from capstack.session import cut_lineage


# Below any reachable score: used where "the j-th best so far" does not exist.
LOW_SCORE = -(2 ** 62)
# Objective values are compared after rounding to this many decimals.
SCORE_SCALE = 1_000_000
# Added to a required player's score: more than the scores of whole lineups differ by.
REQUIRED_SCORE = 2 ** 50
# So many chunks of players are pruned together in the first pass, as they come to a task.
PRUNE_CHUNKS = 16
# Pools whose lineups are returned together.
POOLS_PER_BATCH = 500
LINEUP_COLUMNS = {"lineup_rank": IntegerType(), "player_ids": ArrayType(LongType()), "total_salary": DoubleType(),
                  "total_points": DoubleType(), "total_score": LongType()}


@dataclass(frozen=True)
class PositionRule:
    position: str
    min_count: int
    max_count: int
    is_flex: bool


@dataclass(frozen=True)
class RosterRules:
    """Roster rules of one contest type."""

    positions: tuple[PositionRule, ...]
    roster_size: int
    salary_cap: float

    @classmethod
    def classic(cls) -> "RosterRules":
        """The classic salary-cap football roster: QB 1, RB 2-3, WR 3-4,
        TE 1-2, DST 1; nine players, 50,000 cap."""
        return cls(
            positions=(
                PositionRule("QB", 1, 1, False),
                PositionRule("RB", 2, 3, True),
                PositionRule("WR", 3, 4, True),
                PositionRule("TE", 1, 2, True),
                PositionRule("DST", 1, 1, False),
            ),
            roster_size=9,
            salary_cap=50000.0,
        )

    @classmethod
    def from_table(cls, rules: DataFrame, contest_type_id: int = 21) -> "RosterRules":
        """Read one contest type's rules from a roster rules table.

        The table holds one row per (contest type, position); it is
        configuration, so its rows for one contest type are collected, with a
        hard bound so a wrong table can never flood the driver.
        """
        rows = (rules.where(F.col("contest_type_id") == contest_type_id)
                .select("position", "min_count", "max_count", "is_flex",
                        "roster_size", "salary_cap")
                .dropDuplicates(["position"])
                .limit(65).collect())
        if not rows or len(rows) > 64:
            raise ValueError(f"contest type {contest_type_id}: expected 1-64 rule rows, got {len(rows)}")
        sizes = {r["roster_size"] for r in rows}
        caps = {r["salary_cap"] for r in rows}
        if len(sizes) != 1 or len(caps) != 1:
            raise ValueError("roster_size and salary_cap must be the same on every rule row")
        positions = tuple(sorted(
            (PositionRule(r["position"], int(r["min_count"]), int(r["max_count"]), bool(r["is_flex"]))
             for r in rows), key=lambda p: p.position))
        return cls(positions=positions, roster_size=int(sizes.pop()), salary_cap=float(caps.pop()))

    def merge_order(self) -> list[PositionRule]:
        """Smallest maximum first, so the widest position is attached last by
        the budget lookup."""
        return sorted(self.positions, key=lambda p: (p.max_count, p.position))

    def validate(self) -> None:
        for p in self.positions:
            if p.min_count < 1 or p.max_count < p.min_count:
                raise ValueError(f"unsupported count range for {p.position}: "
                                 f"{p.min_count}-{p.max_count}")
        if sum(p.min_count for p in self.positions) > self.roster_size or \
                sum(p.max_count for p in self.positions) < self.roster_size:
            raise ValueError("roster size cannot be met by the position ranges")


def _cols(names: list[str]) -> str:
    return ", ".join(f"`{n}`" for n in names)


def _prune_players(players: DataFrame, group: list[str], rules: RosterRules, k: int,
                   tags: list[str]) -> DataFrame:
    """Drop players beaten by at least ``max_count + k - 1`` cheaper-or-equal
    players of the same position (and the same marks, when overlap is
    limited): any lineup using one of them has k better versions, each one
    swap away. One window chain over (group, position)."""
    limits = {r.position: r.max_count + k - 1 for r in rules.positions}
    deepest = max(limits.values())
    frame = (f"(PARTITION BY {_cols(group + tags)}, position "
             "ORDER BY salary, score DESC, player_id "
             "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
    df = players
    for j in range(1, deepest + 1):
        source = "score" if j == 1 else f"least(score, _best{j - 1})"
        df = df.selectExpr("*", f"coalesce(max({source}) OVER {frame}, {LOW_SCORE}) AS _best{j}")
    cases = " ".join(f"WHEN position = '{p}' THEN _best{depth}" for p, depth in limits.items())
    return (df.where(f"score > CASE {cases} END")
            .select(*group, "player_id", "position", "salary", "score", "points", *tags))


def _scored(pool: DataFrame, group: list[str], rules: RosterRules, extra: list[str]) -> DataFrame:
    """The players of ``pool`` that a lineup can take, with their exact score."""
    positions = ", ".join(f"'{p.position}'" for p in rules.positions)
    bonus = f" + IF(required, {REQUIRED_SCORE}L, 0L)" if "required" in extra else ""
    return (pool.where(f"position IN ({positions}) AND salary IS NOT NULL AND objective IS NOT NULL")
            .selectExpr(*group, "CAST(player_id AS BIGINT) AS player_id", "position",
                        "CAST(salary AS DOUBLE) AS salary",
                        f"CAST(round(objective * {SCORE_SCALE}) AS BIGINT){bonus} AS score",
                        "CAST(objective AS DOUBLE) AS points",
                        *(["CAST(marks AS ARRAY<INT>) AS marks"] if "marks" in extra else [])))


def useful_players(pool: DataFrame, group: list[str], rules: RosterRules, k: int = 1) -> DataFrame:
    """The players of each pool that can be in one of its ``k`` best lineups, also
    when some places are already taken or the cap is lower; with the columns of a pool."""
    kept = _prune_players(_scored(pool, group, rules, []), group, rules, k, [])
    return kept.withColumnRenamed("points", "objective").drop("score")


def _pruned_in_tasks(players: DataFrame, group: list[str], ranges: list[tuple[int, int]], k: int,
                     tags: list[str]) -> DataFrame:
    """Drop players as _prune_players does, but compare only those that a task has together.

    This is exact because a player beaten often enough among some players of a pool is beaten
    at least as often in the whole pool. It needs no shuffle, and it drops most players where
    those of a pool lie next to each other. ``number`` is the position's place in ranges."""
    keys = {f"_key{i}": F.to_json(name) if isinstance(players.schema[name].dataType, ArrayType) else F.col(name)
            for i, name in enumerate([*group, *tags])}
    names, key_names, together = players.columns, list(keys), PRUNE_CHUNKS

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in batched(batches, together):
            batch = pa.concat_batches(chunks)
            if not batch.num_rows:
                continue
            ids, number, salary, score = (batch.column(name).to_numpy() for name in ("player_id", "number", "salary", "score"))
            key = np.zeros(len(ids), np.int64)
            for name in key_names:
                codes = batch.column(name).dictionary_encode("encode").indices.to_numpy()
                key = np.unique(key * (int(codes.max()) + 1) + codes, return_inverse=True)[1]
            # Of equal players the one with the lower id ranks first, which has the larger number here.
            places = ~(ids.view(np.uint64) ^ np.uint64(2 ** 63))
            found = pool_search.Partial(salary, score, np.ones(len(ids), np.int64), places[None])
            yield batch.select(names).take(pa.array(pool_search.useful_players(found, number, key, ranges, k)))

    return players.withColumns(keys).mapInArrow(prune, players.schema)


def _searched(players: DataFrame, group: list[str], rules: RosterRules, k: int, partitions: int | None = None,
              overlap_limit: int | None = None, frontier: bool = False) -> DataFrame:
    """One search for each pool, spread over tasks by pool: the group columns, lineup_rank,
    player_ids, total_salary, total_points and total_score of its lineups."""
    order = rules.merge_order()
    n_parts = partitions or int(players.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tags = ["marks"] if overlap_limit is not None else []
    ranges, size, cap = [(r.min_count, r.max_count) for r in order], rules.roster_size, float(rules.salary_cap)
    number = F.expr(f"array_position(array({', '.join(repr(r.position) for r in order)}), position) - 1")
    players = _pruned_in_tasks(players.withColumn("number", number).drop("position"), group, ranges, k, tags)
    fields = ["player_id", "number", "salary", "score", "points", *tags]
    pools = (players
             # Searching takes far longer than its few bytes suggest, so the number of tasks is fixed.
             .repartition(n_parts, *group)
             .groupBy(*group).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("_pool"))
             .select(*group, *(F.col(f"_pool.{name}").alias(f"_{name}") for name in fields)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, POOLS_PER_BATCH):
                part = batch.slice(start, POOLS_PER_BATCH)
                found = []
                for row in range(part.num_rows):
                    ids, numbers, salary, score, points = (
                        part.column(f"_{name}")[row].values.to_numpy() for name in fields[:5])
                    marks = None
                    if tags:
                        flat = part.column("_marks")[row].values.flatten().to_numpy()
                        marks = flat.reshape(len(ids), -1).T
                    pool = PoolSearch(numbers, salary, score, ranges, size, cap, k, marks, overlap_limit or 0)
                    lineups = pool.frontier() if frontier else pool.best()
                    members = pool.ids(lineups)
                    found.append((np.full(len(members), row), np.arange(1, len(members) + 1, dtype=np.int32),
                                  ids[members].ravel(), lineups.salary, points[members].sum(axis=1), lineups.score))
                rows, ranks, members, *totals = map(np.concatenate, zip(*found))
                player_ids = pa.ListArray.from_arrays(np.arange(0, len(members) + 1, size, dtype=np.int32), members)
                yield pa.RecordBatch.from_arrays(
                    [part.column(name).take(pa.array(rows)) for name in group]
                    + [pa.array(ranks), player_ids, *map(pa.array, totals)], names=[*group, *LINEUP_COLUMNS])

    schema = StructType([pools.schema[name] for name in group] + [
        StructField(name, kind) for name, kind in LINEUP_COLUMNS.items()])
    # Kept, or the search would run again for each use of its few rows.
    return cut_lineage(pools.mapInArrow(search, schema))


def top_lineups(pool: DataFrame, group: list[str], rules: RosterRules | None = None,
                k: int = 3, partitions: int | None = None,
                overlap_limit: int | None = None, required: bool = False) -> DataFrame:
    """The ``k`` best distinct legal lineups of every pool.

    ``pool`` has the group columns plus player_id (unique within a group),
    position, salary and objective. Players whose position is not a rule
    position, or whose salary or objective is null, are never chosen.

    With ``overlap_limit``, the pool also has ``marks``: an array of 0/1 of
    the same length in every row of a group, entry i saying whether the
    player belongs to the group's i-th earlier lineup. Only lineups sharing
    at most ``overlap_limit`` players with each earlier lineup are legal.
    The search then carries, per partial lineup, the vector of overlap
    counts, and compares partial lineups only with those of equal counts: a
    swap between two of them keeps every overlap, so all pruning stays exact.

    With ``required``, the pool also has a boolean of that name. A lineup with more
    required players ranks before all others, so that every pool with a legal lineup of
    all its required players gives such lineups first, in the usual order. Objectives
    of a lineup must then stay below 500 million.

    Returns group columns, lineup_rank (1 = best), player_ids (ascending),
    total_salary, total_points (sum of objectives) and total_score (the exact
    rounded sum used for ranking). Groups without a legal lineup give no rows.
    """
    rules = rules or RosterRules.classic()
    rules.validate()
    if k < 1:
        raise ValueError("k must be at least 1")
    extra = (["marks"] if overlap_limit is not None else []) + (["required"] if required else [])
    return _searched(_scored(pool, group, rules, extra), group, rules, k, partitions, overlap_limit)


def lineup_frontier(pool: DataFrame, group: list[str], rules: RosterRules | None = None) -> DataFrame:
    """Every lineup that is the best one at some salary cap up to the rules' own.

    Lineups are pruned only by others that cost no more, so one search holds the best
    lineup of every lower cap too: the dearest row of the result within that cap. Returns
    the group columns, player_ids, total_salary and total_points."""
    rules = rules or RosterRules.classic()
    rules.validate()
    found = _searched(_scored(pool, group, rules, []), group, rules, 1, frontier=True)
    return found.select(*group, "player_ids", "total_salary", "total_points")


def team_limited_lineups(pool: DataFrame, group: list[str], rules: RosterRules | None = None,
                         k: int = 3, team_limit: int = 3) -> DataFrame:
    """The ``k`` best legal lineups with at most ``team_limit`` players of each team.

    ``pool`` also has team; players without one count toward none. The search first
    ignores the limit. Where a team passes it in one of the lineups found, the pool is
    searched again with that team's players counted, until no team does. A search that
    leaves out limits finds all allowed lineups and more, so its first ``k`` are right as
    soon as all of them are allowed. Few teams ever pass the limit, so few are counted.

    Returns what top_lineups does."""
    pool = cut_lineage(pool.select(*group, "player_id", "position", "salary", "objective", "team"))
    found = cut_lineage(top_lineups(pool, group, rules, k))
    limited = None
    while True:
        teams = (found.select(*group, "lineup_rank", F.explode("player_ids").alias("player_id"))
                 .join(pool.where("team IS NOT NULL").select(*group, "player_id", "team"), [*group, "player_id"])
                 .groupBy(*group, "lineup_rank", "team").count().where(F.col("count") > team_limit)
                 .select(*group, "team").distinct())
        passed = cut_lineage(teams)
        if passed.isEmpty():
            return found
        limited = passed if limited is None else cut_lineage(limited.unionByName(passed))
        counted = limited.join(passed.select(*group).distinct(), group, "left_semi").groupBy(*group).agg(
            F.array_sort(F.collect_set("team")).alias("_teams"))
        marked = pool.join(counted, group).withColumn(
            "marks", F.expr("transform(_teams, t -> IF(t <=> team, 1, 0))")).drop("_teams")
        again = top_lineups(marked, group, rules, k, overlap_limit=team_limit)
        found = cut_lineage(found.join(counted, group, "left_anti").unionByName(again))


def diverse_lineups(pool: DataFrame, group: list[str], rules: RosterRules | None = None,
                    k: int = 5, overlap_limit: int = 6) -> DataFrame:
    """Up to ``k`` lineups per pool for multi-entry play: lineup 1 is the
    best legal lineup, lineup j the best legal lineup sharing at most
    ``overlap_limit`` players with each of lineups 1 to j-1 (the greedy pass
    over the full ranking, computed without enumerating it). A pool stops
    when no lineup is left.

    Each step is one exact search over all pools at once, with every player
    marked by the earlier lineups of its pool that contain it; the loop runs
    ``k`` times on the driver whatever the data size. Returns group columns,
    set_rank, player_ids, total_salary, total_points and total_score.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Read once per step: written out so each step starts from a plain scan.
    pool = cut_lineage(pool.select(*group, "player_id", "position", "salary", "objective"))
    chosen = None
    for step in range(1, k + 1):
        if chosen is None:
            found = top_lineups(pool, group, rules, 1)
        else:
            members = (chosen.select(*group, "set_rank", F.explode("player_ids").alias("player_id"))
                       .groupBy(*group, "player_id").agg(F.collect_set("set_rank").alias("_in")))
            marked = (pool.join(members, group + ["player_id"], "left")
                      .withColumn("marks", F.expr(f"transform(sequence(1, {step - 1}), "
                                                  "i -> IF(array_contains(_in, i), 1, 0))"))
                      .drop("_in"))
            found = top_lineups(marked, group, rules, 1, overlap_limit=overlap_limit)
        found = cut_lineage(found.drop("lineup_rank").withColumn("set_rank", F.lit(step)))
        if chosen is None:
            chosen = found
        elif found.isEmpty():
            break
        else:
            chosen = cut_lineage(chosen.unionByName(found))
    return chosen.select(*group, "set_rank", "player_ids", "total_salary", "total_points",
                         "total_score")
