"""The search of one pool where almost every lineup is worth keeping for a while."""

import tracemalloc

import numpy as np

from capstack.operators.pool_search import PoolSearch

RULES = [(1, 1), (1, 1), (1, 2), (2, 3), (3, 4)]


def test_points_that_follow_salaries_take_little_memory():
    """No player is both cheaper and better here, so few partial lineups can be dropped."""
    random = np.random.default_rng(7)
    positions = np.repeat(np.arange(5), [15, 15, 25, 40, 60])
    salary = random.integers(30, 90, len(positions)) * 100.0
    score = np.round(salary * 1234.567 + 0.4).astype(np.int64)
    tracemalloc.start()
    search = PoolSearch(positions, salary, score, RULES, 9, 50000.0, 3)
    found = search.best()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # The whole cap can be spent in many ways, and nothing that costs less gives as much.
    assert found.salary.tolist() == [50000.0] * 3
    for lineup, total in zip(search.ids(found), found.score):
        assert salary[lineup].sum() == 50000 and score[lineup].sum() == total
        counts = np.bincount(positions[lineup], minlength=5)
        assert all(low <= count <= high for count, (low, high) in zip(counts, RULES))
    assert peak < 100_000_000
