"""Per-list model fits against NumPy and a small recursive tree."""

import random

import numpy as np
import pytest

from capstack.operators import models


def make(spark, seed=5, groups=6):
    rng = random.Random(seed)
    rows = []
    for g in range(groups):
        n = rng.randint(1, 40) if g else 1
        levels = [rng.choice(range(3000, 9000, 100)) for _ in range(max(1, n // 3))]
        for i in range(n):
            rows.append((g, i, float(rng.choice(levels)), round(rng.uniform(-3, 30), 2)))
    rows.append((99, 0, 5000.0, 3.0))
    rows.append((99, 1, 5000.0, 5.0))
    df = spark.createDataFrame(rows, "download_id long, player_id long, salary double, "
                                     "avg_points double")
    return df, rows


def by_group(rows):
    out = {}
    for g, i, x, y in rows:
        out.setdefault(g, []).append((i, x, y))
    return out


def tree_reference(xs, ys, depth):
    """Depth-limited squared-error tree, ties to the lowest cut."""
    xs, ys = np.asarray(xs), np.asarray(ys)
    pred = np.empty(len(xs))

    def grow(idx, d):
        x, y = xs[idx], ys[idx]
        levels = np.unique(x)
        if d == depth or len(levels) < 2 or y.min() == y.max():
            pred[idx] = y.mean()
            return
        best, cut = None, None
        for c in levels[:-1]:
            left, right = y[x <= c], y[x > c]
            sse = ((left - left.mean()) ** 2).sum() + ((right - right.mean()) ** 2).sum()
            if best is None or sse < best - 1e-9:
                best, cut = sse, c
        grow(idx[x <= cut], d + 1)
        grow(idx[x > cut], d + 1)

    grow(np.arange(len(xs)), 0)
    return pred


def test_linear_and_polynomial_match_numpy(spark):
    df, rows = make(spark)
    lin = {(r.download_id, r.player_id): r.prediction
           for r in models.fit_linear(df, ["download_id"]).collect()}
    quad = {(r.download_id, r.player_id): r.prediction
            for r in models.fit_polynomial(df, ["download_id"]).collect()}
    for g, pts in by_group(rows).items():
        x = np.array([p[1] for p in pts])
        y = np.array([p[2] for p in pts])
        for deg, got in ((1, lin), (2, quad)):
            if len(np.unique(x)) <= deg:
                want = np.linalg.lstsq(np.vander(x - x.mean(), deg + 1), y, rcond=None)[0]
                want = np.vander(x - x.mean(), deg + 1) @ want
            else:
                want = np.polyval(np.polyfit(x, y, deg), x)
            mine = np.array([got[(g, p[0])] for p in pts])
            assert np.allclose(mine, want, atol=1e-6), (g, deg)
        # Law: quadratic error never exceeds linear error.
        sse_l = sum((lin[(g, p[0])] - p[2]) ** 2 for p in pts)
        sse_q = sum((quad[(g, p[0])] - p[2]) ** 2 for p in pts)
        assert sse_q <= sse_l + 1e-6


def test_decision_tree_matches_recursive_tree(spark):
    df, rows = make(spark, seed=11)
    got = {(r.download_id, r.player_id): r.prediction
           for r in models.fit_decision_tree(df, ["download_id"]).collect()}
    for g, pts in by_group(rows).items():
        want = tree_reference([p[1] for p in pts], [p[2] for p in pts], 4)
        mine = np.array([got[(g, p[0])] for p in pts])
        assert np.allclose(mine, want, atol=1e-9), g
        assert len(np.unique(np.round(mine, 9))) <= 16


def test_random_forest_is_a_smoothing_of_the_points(spark):
    df, rows = make(spark, seed=13)
    got = {(r.download_id, r.player_id): r.prediction
           for r in models.fit_random_forest(df, ["download_id"]).collect()}
    again = {(r.download_id, r.player_id): r.prediction
             for r in models.fit_random_forest(df.repartition(3), ["download_id"]).collect()}
    # Independent of partitioning (up to the order of floating-point sums).
    assert got.keys() == again.keys()
    assert all(abs(got[k] - again[k]) <= 1e-9 for k in got)
    for g, pts in by_group(rows).items():
        ys = [p[2] for p in pts]
        for i, _, _ in pts:
            assert min(ys) - 1e-9 <= got[(g, i)] <= max(ys) + 1e-9


def test_forest_matches_recursive_trees():
    """Each tree is grown by splitting until a node holds one salary, then asked for every salary."""
    def grow(x, y, asked):
        levels = np.unique(x)
        if len(levels) == 1:
            return np.full(len(asked), y.mean())
        # Any order of splits ends in the same leaves, so the middle cut will do.
        cut = (levels[len(levels) // 2 - 1] + levels[len(levels) // 2]) / 2
        out = np.empty(len(asked))
        out[asked <= cut] = grow(x[x <= cut], y[x <= cut], asked[asked <= cut])
        out[asked > cut] = grow(x[x > cut], y[x > cut], asked[asked > cut])
        return out

    chance = np.random.default_rng(4)
    for n in (1, 2, 5, 30):
        x, y = chance.integers(30, 40, n) * 100.0, chance.normal(10, 5, n)
        weights = chance.poisson(1.0, (20, n))
        trees = [grow(np.repeat(x, w), np.repeat(y, w), x) for w in weights if w.any()]
        expected = np.mean(trees, axis=0) if trees else np.full(n, y.mean())
        np.testing.assert_allclose(models.forest_predictions(x, y, weights), expected)
    np.testing.assert_allclose(models.forest_predictions(np.array([1.0, 2.0]), np.array([3.0, 5.0]), np.zeros((4, 2), int)), 4.0)


def test_forest_is_reproducible(spark):
    df, rows = make(spark)
    first, again = (sorted(map(tuple, models.fit_random_forest(part, ["download_id"]).select(
        "download_id", "player_id", "prediction").collect())) for part in (df, df.repartition(5, "player_id")))
    assert first == again and len(first) == len(rows)


def test_held_out_errors_match_models_fitted_without_the_fold(spark):
    def tree(xs, ys, asked, depth=4):
        levels = np.unique(xs)
        if depth == 0 or len(levels) < 2 or ys.min() == ys.max():
            return np.full(len(asked), ys.mean())
        sides = [(ys[xs <= c], ys[xs > c]) for c in levels[:-1]]
        at = int(np.argmin([round(sum(((s - s.mean()) ** 2).sum() for s in pair), 7) for pair in sides]))
        cut, out = (levels[at] + levels[at + 1]) / 2, np.empty(len(asked))
        for side, mine in ((xs <= cut, asked <= cut), (xs > cut, asked > cut)):
            out[mine] = tree(xs[side], ys[side], asked[mine], depth - 1)
        return out

    def polynomial(xs, ys, asked, degree):
        degree = min(degree, 1) if len(np.unique(xs)) < 3 else degree
        if len(np.unique(xs)) == 1:
            return np.full(len(asked), ys.mean())
        return np.polyval(np.polyfit((xs - 6000) / 1000, ys, degree), (asked - 6000) / 1000)

    df, rows = make(spark, seed=19, groups=8)
    got = {r.download_id: r for r in models.held_out_errors(df, ["download_id"]).collect()}
    compared = 0
    for g, players in by_group(rows).items():
        ids, x, y = map(np.array, zip(*players))
        if len(set(ids % 5)) < 2:
            assert g not in got
            continue
        errors = {"linear": [], "polynomial": [], "decision_tree": []}
        for fold in set(ids % 5):
            own = ids % 5 == fold
            for name, values in (("linear", polynomial(x[~own], y[~own], x[own], 1)),
                                 ("polynomial", polynomial(x[~own], y[~own], x[own], 2)),
                                 ("decision_tree", tree(x[~own], y[~own], x[own]))):
                errors[name].extend(values - y[own])
        assert got[g].n == len(ids)
        for name, found in errors.items():
            np.testing.assert_allclose(got[g][f"{name}_rmse"], np.sqrt(np.mean(np.square(found))), rtol=1e-6, err_msg=f"{g} {name}")
        assert 0 < got[g].random_forest_rmse < 40
        compared += 1
    assert compared > 4


@pytest.mark.parametrize("fit", [models.fit_decision_tree, models.fit_random_forest])
def test_trees_shuffle_players_once(spark, fit):
    players = spark.range(40).selectExpr("id % 2 as download_id", "id as player_id", "100.0D * id as salary",
                                         "double(id % 7) as avg_points")
    fitted = fit(players, ["download_id"])
    plan = fitted._jdf.queryExecution().sparkPlan().toString() + fitted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert fitted.where("prediction IS NOT NULL").count() == 40
