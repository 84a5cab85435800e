"""The lineup search against exhaustive enumeration on small pools."""

import itertools
import random

import numpy as np
import pytest

from capstack.operators import lineups as search_module
from capstack.operators.lineups import RosterRules, diverse_lineups, top_lineups
from capstack.operators.pool_search import PoolSearch

RULES = {"QB": (1, 1), "RB": (2, 3), "WR": (3, 4), "TE": (1, 2), "DST": (1, 1)}


def brute_force(players, k, cap=50000.0):
    by_pos = {p: [x for x in players if x[1] == p] for p in RULES}
    found = []

    def walk(positions, chosen):
        if not positions:
            if len(chosen) == 9 and sum(x[2] for x in chosen) <= cap:
                score = sum(round(x[3] * 1e6) for x in chosen)
                found.append((-score, sum(x[2] for x in chosen), sorted(x[0] for x in chosen)))
            return
        lo, hi = RULES[positions[0]]
        for c in range(lo, hi + 1):
            for combo in itertools.combinations(by_pos[positions[0]], c):
                walk(positions[1:], chosen + list(combo))

    walk(list(RULES), [])
    found.sort()
    return found[:k]


def random_pools(seed, n_pools):
    rng = random.Random(seed)
    pools = {}
    for g in range(n_pools):
        counts = {"QB": rng.randint(1, 3), "RB": rng.randint(2, 6), "WR": rng.randint(3, 7),
                  "TE": rng.randint(1, 3), "DST": rng.randint(1, 3), "K": 1}
        ties = g % 3 == 0
        players, pid = [], 0
        for pos, c in counts.items():
            for _ in range(c):
                salary = float(rng.choice(range(3000, 9000, 500 if ties else 100)))
                points = rng.choice([5.0, 10.0, 15.0]) if ties else round(rng.uniform(-2, 30), 2)
                if g % 5 == 1:
                    points = 1.0 + 0.001 * salary  # linear in salary: many exact ties
                players.append((pid, pos, salary, points))
                pid += 1
        rng.shuffle(players)
        pools[g] = players
    return pools


def test_matches_brute_force_with_ties(spark):
    pools = random_pools(7, 30)
    rows = [(g,) + p for g, ps in pools.items() for p in ps]
    df = spark.createDataFrame(rows, "g long, player_id long, position string, salary double, "
                                     "objective double")
    got = {}
    for r in top_lineups(df, ["g"], RosterRules.classic(), 3).collect():
        got.setdefault(r.g, []).append((r.lineup_rank, -r.total_score, r.total_salary,
                                        list(r.player_ids)))
    for g, players in pools.items():
        expected = [tuple(x) for x in brute_force(players, 3)]
        mine = [(s, sal, ids) for _, s, sal, ids in sorted(got.get(g, []))]
        assert mine == [(s, sal, ids) for s, sal, ids in expected], g


def test_negative_salaries_match_brute_force(spark):
    """Made-up pools whose legal lineups pass the cap before a player of
    negative salary joins; the first has one lineup, at exactly the cap."""
    positions = ["QB", "RB", "RB", "WR", "WR", "WR", "WR", "TE", "DST"]
    only = [(i, p, 7000.0 if i < 8 else -6000.0, float(i)) for i, p in enumerate(positions)]
    pools = {-1: only}
    rng = random.Random(13)
    for g, players in random_pools(17, 8).items():
        pools[g] = [(i, p, -s if rng.random() < 0.2 else s * 1.8, o) for i, p, s, o in players]
    rows = [(g,) + p for g, ps in pools.items() for p in ps]
    df = spark.createDataFrame(rows, "g long, player_id long, position string, salary double, "
                                     "objective double")
    got = {}
    for r in top_lineups(df, ["g"], RosterRules.classic(), 3).orderBy("lineup_rank").collect():
        got.setdefault(r.g, []).append((-r.total_score, round(r.total_salary, 6), list(r.player_ids)))
    assert [salary for _, salary, _ in got[-1]] == [50000.0]
    for g, players in pools.items():
        assert got.get(g, []) == [(s, round(sal, 6), ids) for s, sal, ids in brute_force(players, 3)], g


def test_laws_on_deep_pools(spark):
    """Deep pools trigger player pruning: results are legal, distinct and
    never rise in score, and excluding a player never improves the best."""
    rng = random.Random(3)
    rows = []
    for g in range(6):
        pid = 0
        for pos, c in {"QB": 12, "RB": 30, "WR": 40, "TE": 15, "DST": 8}.items():
            for _ in range(c):
                rows.append((g, pid, pos, float(rng.choice(range(3000, 9000, 100))),
                             round(rng.uniform(0, 30), 2)))
                pid += 1
    df = spark.createDataFrame(rows, "g long, player_id long, position string, salary double, "
                                     "objective double")
    found = top_lineups(df, ["g"], RosterRules.classic(), 3).collect()
    pos = {(r[0], r[1]): r[2] for r in rows}
    by_group = {}
    for r in found:
        assert r.total_salary <= 50000 and len(set(r.player_ids)) == 9
        counts = {}
        for p in r.player_ids:
            counts[pos[(r.g, p)]] = counts.get(pos[(r.g, p)], 0) + 1
        assert all(RULES[k][0] <= counts.get(k, 0) <= RULES[k][1] for k in RULES)
        by_group.setdefault(r.g, []).append(r)
    for g, rs in by_group.items():
        rs.sort(key=lambda r: r.lineup_rank)
        assert len(rs) == 3
        assert all(a.total_score >= b.total_score for a, b in zip(rs, rs[1:]))
        assert len({tuple(r.player_ids) for r in rs}) == 3
    best0 = by_group[0][0]
    without = df.where(f"NOT (g = 0 AND player_id = {best0.player_ids[0]})")
    again = [r for r in top_lineups(without, ["g"], RosterRules.classic(), 1).collect() if r.g == 0]
    assert again[0].total_score <= best0.total_score


def greedy_diverse(players, k, limit):
    """Walk the full ranking of legal lineups, keeping each lineup that shares
    at most ``limit`` players with every one kept before it."""
    kept = []
    for score, salary, ids in brute_force(players, 10 ** 9):
        if all(len(set(ids) & set(other)) <= limit for _, _, other in kept):
            kept.append((score, salary, ids))
            if len(kept) == k:
                break
    return kept


@pytest.mark.parametrize("limit", [5, 6, 8])
def test_diverse_matches_greedy_over_full_ranking(spark, limit):
    pools = random_pools(11, 12)
    rows = [(g,) + p for g, ps in pools.items() for p in ps]
    df = spark.createDataFrame(rows, "g long, player_id long, position string, salary double, "
                                     "objective double")
    got = {}
    for r in diverse_lineups(df, ["g"], RosterRules.classic(), 4, limit).collect():
        got.setdefault(r.g, []).append((r.set_rank, -r.total_score, r.total_salary,
                                        list(r.player_ids)))
    for g, players in pools.items():
        expected = greedy_diverse(players, 4, limit)
        mine = [(s, sal, ids) for _, s, sal, ids in sorted(got.get(g, []))]
        assert [r for r, *_ in sorted(got.get(g, []))] == list(range(1, len(mine) + 1))
        assert mine == [(s, sal, ids) for s, sal, ids in expected], g


@pytest.mark.parametrize("chunks", [1, 2])
def test_chunked_pruning_matches_brute_force(spark, monkeypatch, chunks):
    """Few chunks per pool make the first pruning pass drop players."""
    monkeypatch.setattr(search_module, "PRUNE_CHUNKS", chunks)
    rng = random.Random(5)
    pools = {}
    for g in range(2):
        players, pid = [], 0
        for pos, c in {"QB": 3, "RB": 6, "WR": 11, "TE": 3, "DST": 2}.items():
            for _ in range(c):
                players.append((pid, pos, float(rng.choice(range(3000, 9000, 250))),
                                float(rng.choice(range(0, 30)))))
                pid += 1
        pools[g] = players
    rows = [(g,) + p for g, ps in pools.items() for p in ps]
    df = spark.createDataFrame(rows, "g long, player_id long, position string, salary double, "
                                     "objective double")
    got = {}
    for r in top_lineups(df, ["g"], RosterRules.classic(), 3).collect():
        got.setdefault(r.g, []).append((r.lineup_rank, -r.total_score, r.total_salary,
                                        list(r.player_ids)))
    for g, players in pools.items():
        mine = [(s, sal, ids) for _, s, sal, ids in sorted(got[g])]
        assert mine == [tuple(x) for x in brute_force(players, 3)], g


@pytest.mark.parametrize("k", [1, 3])
def test_one_pool_without_a_session(k):
    """Each pool is searched in the task that holds it; more than 64 players need
    several words of bits."""
    order = ["DST", "QB", "TE", "RB", "WR"]
    for players in random_pools(41, 12).values():
        # Players of no use in front, who all cost more than the cap, take the first bits.
        padded = [(i, "RB", 60000.0 + i, 99.0 + i) for i in range(70)] + [(i + 70, *rest) for i, *rest in sorted(players)]
        padded = [p for p in padded if p[1] in order]
        pool = PoolSearch(np.array([order.index(p[1]) for p in padded]), np.array([p[2] for p in padded]),
                          np.array([round(p[3] * 1e6) for p in padded]), [RULES[p] for p in order], 9, 50000.0, k)
        best = pool.best()
        found = [(-int(score), salary, [padded[i][0] for i in ids])
                 for score, salary, ids in zip(best.score, best.salary, pool.ids(best))]
        assert found == brute_force([p for p in padded if p[2] <= 50000], k)
