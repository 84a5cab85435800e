"""Diverse multi-entry sets on the stored tables: laws and the special case
of an overlap limit of eight, which gives the K best lineups."""

import os

import pytest

from capstack.plans import lineups


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def by_slate(rows, rank):
    out = {}
    for r in rows:
        out.setdefault(r.draft_group_id, []).append(
            (r[rank], list(r.player_ids), r.total_salary, round(r.total_points, 6)))
    return {g: sorted(v) for g, v in out.items()}


def test_limit_eight_gives_top_k(spark, folder):
    diverse = by_slate(lineups.diverse_lineups(spark, folder, 5, 8).collect(), "set_rank")
    top = by_slate(lineups.top_k_lineups(spark, folder, 5).collect(), "lineup_rank")
    assert diverse == top


def test_laws_with_limit_six(spark, folder):
    sets = by_slate(lineups.diverse_lineups(spark, folder, 5, 6).collect(), "set_rank")
    best = by_slate(lineups.top_k_lineups(spark, folder, 1).collect(), "lineup_rank")
    assert set(sets) == set(best)
    for slate, rows in sets.items():
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        assert rows[0][1:] == best[slate][0][1:]
        assert all(a[3] >= b[3] for a, b in zip(rows, rows[1:]))
        for i, a in enumerate(rows):
            assert a[2] <= 50000 and len(set(a[1])) == 9 and a[1] == sorted(a[1])
            for b in rows[:i]:
                assert len(set(a[1]) & set(b[1])) <= 6
