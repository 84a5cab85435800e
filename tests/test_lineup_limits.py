"""Lower caps, team limits and started players against exhaustive enumeration.

All pools are made up."""

import random
from collections import Counter

import pytest

from capstack.operators.lineups import RosterRules, lineup_frontier, team_limited_lineups, top_lineups
from capstack.operators.swaps import late_swaps
from capstack.plans.lineups import value_curve
from tests.test_lineup_search import brute_force, random_pools

CLASSIC = RosterRules.classic()
POOL = "draft_group_id string, player_id long, position string, salary double, objective double"


def frame(spark, pools, schema=POOL):
    return spark.createDataFrame([(str(g), *p) for g, players in pools.items() for p in players], schema)


def test_value_curve_holds_the_best_lineup_of_every_cap(spark):
    pools = random_pools(23, 10)
    found = value_curve(lineup_frontier(frame(spark, pools), ["draft_group_id"], CLASSIC), 50000.0, 2500.0)
    got = {(r.draft_group_id, r.cap): r for r in found.collect()}
    expected, feasible = 0, 0
    for g, players in pools.items():
        every, before = brute_force(players, None), None
        for cap in range(0, 50001, 2500):
            best = next((x for x in every if x[1] <= cap), None)
            if best is None:
                assert (str(g), cap) not in got
                continue
            row, expected = got[str(g), cap], expected + 1
            assert (round(row.total_points * 1e6), row.total_salary) == (-best[0], best[1]), (g, cap)
            if before is None:
                assert row.gain is None
            else:
                assert row.gain == pytest.approx((before - best[0]) / 1e6, abs=1e-6)
            before = best[0]
        feasible += before is not None
    assert len(got) == expected and feasible > 3


@pytest.mark.parametrize("limit", [1, 2, 3, 9])
def test_team_limits_match_brute_force(spark, limit):
    rng = random.Random(limit)
    pools = {g: [(*p, rng.choice(["NYA", "NYA", "BOS", "CHI", "DAL", "SEA", "MIA", None])) for p in players]
             for g, players in random_pools(29, 12).items()}
    got = {}
    for r in team_limited_lineups(frame(spark, pools, POOL + ", team string"), ["draft_group_id"], CLASSIC, 3,
                                  limit).orderBy("lineup_rank").collect():
        got.setdefault(r.draft_group_id, []).append((-r.total_score, r.total_salary, list(r.player_ids)))
    for g, players in pools.items():
        team = {p[0]: p[4] for p in players}

        def allowed(ids):
            return all(n <= limit for t, n in Counter(team[i] for i in ids).items() if t is not None)

        expected = [x for x in brute_force([p[:4] for p in players], None) if allowed(x[2])][:3]
        assert got.get(str(g), []) == expected, g


def test_late_swaps_match_brute_force(spark):
    rng = random.Random(31)
    players, saved, expected = [], [], {}
    for g, pool in random_pools(37, 12).items():
        every = brute_force(pool, None)
        started = {p[0] for p in pool if rng.random() < 0.4}
        players += [(str(g), i, f"s{i}", position, salary, points, i in started)
                    for i, position, salary, points in pool]
        for score, _, ids in rng.sample(every, min(4, len(every))):
            lineup = len(saved)
            saved.append((lineup, str(g), [f"s{i}" for i in rng.sample(ids, 9)]))
            kept = set(ids) & started
            best = next(x for x in every if set(x[2]) & started == kept)
            expected[lineup] = (len(kept), len(set(best[2]) - set(ids)), best[2], best[1], best[0], score)
    whole = saved[0]
    saved += [(900, whole[1], whole[2][:8]), (901, whole[1], [*whole[2], None]), (902, whole[1], None),
              (903, whole[1], [*whole[2][:8], whole[2][0]]), (904, whole[1], [*whole[2][:8], "unknown"]),
              (905, "no such slate", whole[2])]
    found = late_swaps(
        spark.createDataFrame(saved, "lineup_id long, draft_group_id string, site_ids array<string>"),
        spark.createDataFrame(players, "draft_group_id string, player_id long, site_id string, position string, "
                              "salary double, avg_points double, started boolean"), CLASSIC).collect()
    assert len(expected) > 20
    assert {r.lineup_id: (r.locked, r.swapped, list(r.player_ids), r.total_salary, -round(r.total_points * 1e6),
                          -round(r.saved_points * 1e6)) for r in found} == expected


def test_a_required_player_that_fits_no_lineup_leaves_the_others(spark):
    pool = frame(spark, {0: [(i, p, 5000.0, 1.0) for i, p in enumerate(
        ["QB", "QB", "RB", "RB", "WR", "WR", "WR", "WR", "TE", "DST"])]})
    marked = pool.selectExpr("*", "player_id < 2 AS required")
    best = top_lineups(marked, ["draft_group_id"], CLASSIC, 1, required=True).first()
    assert best.player_ids == [0, *range(2, 10)]
