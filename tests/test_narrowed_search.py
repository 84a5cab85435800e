"""Players who can't be in a best lineup are left out before lineups are put together."""

from itertools import combinations, product

import numpy as np

from capstack.operators.pool_search import PoolSearch

RULES, SIZE = [(1, 1), (1, 2), (2, 3)], 5


def brute_force(positions, salary, score, cap, k):
    """All legal lineups, best first: highest score, least salary, first ids."""
    found = []
    for counts in product(*(range(low, high + 1) for low, high in RULES)):
        if sum(counts) == SIZE:
            for parts in product(*(combinations(np.flatnonzero(positions == number), count)
                                   for number, count in enumerate(counts))):
                lineup = sorted(int(player) for part in parts for player in part)
                if salary[lineup].sum() <= cap:
                    found.append((-int(score[lineup].sum()), float(salary[lineup].sum()), lineup))
    return [lineup for *_, lineup in sorted(found)[:k]]


def test_the_best_lineups_are_those_of_all_players():
    """With points that follow the salary, hardly differ, or have nothing to do with it."""
    random = np.random.default_rng(3)
    for case in range(120):
        positions = random.permutation(np.repeat(np.arange(3), random.integers(1, [5, 8, 12])))
        salary = random.integers(-2 if case % 5 == 0 else 3, 12, len(positions)) * [100.0, 0.25][case % 7 == 0]
        score = [np.round(salary * 333.37).astype(np.int64), random.integers(0, 3, len(positions)),
                 random.integers(-10 ** 7, 10 ** 8, len(positions))][case % 3]
        cap, k = float(np.sort(salary)[:SIZE].sum() + random.integers(0, 20) * salary.max() / 10 + 0.01), 1 + case % 4
        search = PoolSearch(positions, salary, score, RULES, SIZE, cap, k)
        assert search.ids(search.best()).tolist() == brute_force(positions, salary, score, cap, k), case


def test_few_players_of_a_long_list_are_searched():
    random = np.random.default_rng(5)
    positions = np.repeat(np.arange(3), 100)
    salary = random.integers(30, 90, 300) * 100.0
    score = (salary * 1000 + random.normal(0, 2_000_000, 300)).astype(np.int64)
    search = PoolSearch(positions, salary, score, RULES, SIZE, 30000.0, 3)
    useful = len(search.players)
    search.best()
    assert 2 * len(search.singles.salary) < useful
