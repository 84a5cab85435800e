"""Salary-to-points models fitted per player list, all in one Spark job.

Every model has one feature (salary) and is fitted separately for each value
of the key columns (one download, one slate). It predicts all rows but learns only
from those with points. With one feature each model reduces to aggregates and windows
over the key, so thousands of lists are fitted in parallel without a job per
model.
"""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from capstack.session import cut_lineage

MODEL_TYPES = ("linear", "polynomial", "decision_tree", "random_forest")
TREE_DEPTH = 4
FOREST_TREES = 100
FOREST_SEED = 42
# Cuts whose split scores agree to this relative precision count as tied.
TIE_TOLERANCE = 1e-10


def _whole(keys: list[str]) -> Window:
    return Window.partitionBy(*keys)


def _taught(x: str, y: str) -> Column:
    """x of the rows that a model learns from."""
    return F.when(F.col(y).isNotNull(), F.col(x))


def fit_linear(players: DataFrame, keys: list[str], x: str = "salary",
               y: str = "avg_points") -> DataFrame:
    """Least squares y = intercept + slope * x per key; adds intercept, slope
    and prediction. With all x equal the slope is 0 and every prediction is
    the mean of y."""
    w = _whole(keys)
    constant = F.min(_taught(x, y)).over(w) == F.max(_taught(x, y)).over(w)
    return (players
            .withColumn("slope", F.when(constant, F.lit(0.0))
                        .otherwise(F.regr_slope(F.col(y), F.col(x)).over(w)))
            .withColumn("intercept", F.when(constant, F.avg(y).over(w))
                        .otherwise(F.regr_intercept(F.col(y), F.col(x)).over(w)))
            .withColumn("prediction", F.col("intercept") + F.col("slope") * F.col(x)))


def fit_polynomial(players: DataFrame, keys: list[str], x: str = "salary",
                   y: str = "avg_points") -> DataFrame:
    """Least squares on 1, x, x^2 per key; adds prediction.

    Salary is centred and scaled first (raw x^4 is near 1e15), then the fit
    is the projection onto orthogonal polynomials 1, z, z^2 - a z - b, whose
    coefficients are ratios of per-key moments. With fewer than three distinct
    salaries the quadratic term vanishes and the fit equals the linear one.
    """
    w = _whole(keys)
    taught = _taught(x, y)
    ordered = Window.partitionBy(*keys).orderBy(taught.desc_nulls_last())
    df = (players
          .withColumn("_mx", F.avg(taught).over(w))
          .withColumn("_sx", F.stddev_pop(taught).over(w))
          .withColumn("_levels", F.when(taught.isNotNull(), F.dense_rank().over(ordered))))
    z = F.when(F.col("_sx") > 0, (F.col(x) - F.col("_mx")) / F.col("_sx")).otherwise(F.lit(0.0))
    df = df.withColumn("_z", z)
    def power(exponent: int) -> Column:
        return F.when(F.col(y).isNotNull(), F.col("_z") ** exponent)

    df = (df.withColumn("_n", F.count(y).over(w))
          .withColumn("_my", F.avg(y).over(w))
          .withColumn("_s2", F.sum(power(2)).over(w))
          .withColumn("_s3", F.sum(power(3)).over(w))
          .withColumn("_s4", F.sum(power(4)).over(w))
          .withColumn("_syz", F.sum(F.col(y) * F.col("_z")).over(w))
          .withColumn("_syz2", F.sum(F.col(y) * F.col("_z") ** 2).over(w))
          .withColumn("_sy", F.sum(y).over(w))
          .withColumn("_distinct", F.max("_levels").over(w)))
    a = F.col("_s3") / F.col("_s2")
    b = F.col("_s2") / F.col("_n")
    p2 = F.col("_z") ** 2 - a * F.col("_z") - b
    p2_norm = F.col("_s4") - F.col("_s3") ** 2 / F.col("_s2") - F.col("_s2") ** 2 / F.col("_n")
    y_p2 = F.col("_syz2") - a * F.col("_syz") - b * F.col("_sy")
    linear_part = F.when(F.col("_s2") > 0, F.col("_syz") / F.col("_s2") * F.col("_z")).otherwise(0.0)
    quad_part = F.when((F.col("_distinct") >= 3) & (p2_norm > 0), y_p2 / p2_norm * p2).otherwise(0.0)
    return (df.withColumn("prediction", F.col("_my") + linear_part + quad_part)
            .drop("_mx", "_sx", "_levels", "_z", "_n", "_my", "_s2", "_s3", "_s4", "_syz",
                  "_syz2", "_sy", "_distinct"))


def _fitted_by_list(players: DataFrame, keys: list[str], id_col: str, x: str, y: str,
                    fit: Callable[[list[str], np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """players with prediction, which fit returns for the keys, x and y of one list. Its rows
    come in the order of their ids, and y is NaN for those that teach nothing.

    Only the players themselves are shuffled, once. A task holds one player list at a time,
    which is bounded by its file."""
    def add(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in (id_col, x, y)])
        values = fit([str(k.as_py()) for k in key], *(group.column(name).to_numpy().astype(float) for name in (x, y)))
        return group.append_column("prediction", pa.array(values, from_pandas=True))

    schema = StructType([*players.schema, StructField("prediction", DoubleType())])
    return players.groupBy(*keys).applyInArrow(add, schema)


def tree_predictions(x: np.ndarray, y: np.ndarray, depth: int) -> np.ndarray:
    """The mean y of each row's leaf in a squared-error tree. Rows without y teach nothing."""
    levels, at = np.unique(x, return_inverse=True)
    taught = ~np.isnan(y)
    counts = np.bincount(at[taught], minlength=len(levels))
    sums = np.bincount(at[taught], weights=y[taught], minlength=len(levels))
    low, high = np.full(len(levels), np.inf), np.full(len(levels), -np.inf)
    np.minimum.at(low, at[taught], y[taught])
    np.maximum.at(high, at[taught], y[taught])
    means = np.full(len(levels), np.nan)

    def grow(first: int, end: int, depth: int) -> None:
        """Of the levels from first to end."""
        known = first + np.flatnonzero(counts[first:end])
        if not len(known):
            return
        if not depth or len(known) < 2 or low[known].min() == high[known].max():
            means[first:end] = sums[known].sum() / counts[known].sum()
            return
        n, s = np.cumsum(counts[known]), np.cumsum(sums[known])
        gain = s[:-1] ** 2 / n[:-1] + (s[-1] - s[:-1]) ** 2 / (n[-1] - n[:-1])
        best = gain.max()
        cut = int(np.argmax(gain >= best - TIE_TOLERANCE * max(1.0, abs(best))))
        right = int(np.searchsorted(levels, (levels[known[cut]] + levels[known[cut + 1]]) / 2, "right"))
        grow(first, right, depth - 1)
        grow(right, end, depth - 1)

    grow(0, len(levels), depth)
    return means[at]


def fit_decision_tree(players: DataFrame, keys: list[str], id_col: str = "player_id", x: str = "salary",
                      y: str = "avg_points", depth: int = TREE_DEPTH) -> DataFrame:
    """Squared-error regression tree of the given depth per key; adds
    prediction (the mean of the row's leaf).

    Every cut between consecutive salaries of a node is scored, and the best one is kept
    (ties to the lowest cut). A cut lies midway between two salaries that it learned from;
    salaries at or below it go left. A node splits only if it has two or more of those
    and its points are not all equal.
    """
    return _fitted_by_list(players.where(F.col(x).isNotNull()), keys, id_col, x, y,
                           lambda _, levels, points: tree_predictions(levels, points, depth))


def forest_predictions(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The mean prediction for each x of fully grown trees, one for each line of weights,
    which says how often the tree drew each row.

    A fully grown tree of one feature predicts the mean y of its rows at the nearest x that
    it drew, the lower one midway. Trees without rows are left out; without any tree the
    prediction is the mean of all y."""
    levels, at = np.unique(x, return_inverse=True)
    here = np.eye(len(levels))[at]
    drawn, total = weights @ here, (weights * y) @ here
    places, last = np.arange(len(levels)), len(levels) - 1
    below = np.maximum.accumulate(np.where(drawn > 0, places, -1), axis=1)
    above = np.minimum.accumulate(np.where(drawn > 0, places, last + 1)[:, ::-1], axis=1)[:, ::-1]
    midway = (levels[np.maximum(below, 0)] + levels[np.minimum(above, last)]) / 2
    nearest = np.where((above > last) | (below >= 0) & (levels <= midway), below, above)
    grown = drawn.any(axis=1)
    if not grown.any():
        return np.full(len(x), y.mean())
    means = np.divide(total, drawn, out=np.zeros_like(total), where=drawn > 0)
    return np.take_along_axis(means[grown], nearest[grown], axis=1).mean(axis=0)[at]


def fit_random_forest(players: DataFrame, keys: list[str], id_col: str = "player_id",
                      x: str = "salary", y: str = "avg_points", trees: int = FOREST_TREES,
                      seed: int = FOREST_SEED) -> DataFrame:
    """Mean of ``trees`` fully grown bootstrap regression trees per key; adds
    prediction.

    How often a tree draws a player is a Poisson(1) number, seeded by the keys, so that
    reruns agree.
    """
    def fit(key: list[str], levels: np.ndarray, points: np.ndarray) -> np.ndarray:
        draws = np.random.default_rng([seed, crc32(repr(key).encode())])
        taught = ~np.isnan(points)
        weights = draws.poisson(1.0, (trees, len(points))) * taught
        return forest_predictions(levels, np.where(taught, points, points[taught].mean()), weights)

    return _fitted_by_list(players, keys, id_col, x, y, fit)


def predictions(players: DataFrame, keys: list[str], model_type: str) -> DataFrame:
    """Rows of ``players`` with the fitted value of one model as prediction.
    An unknown model name is an error."""
    if model_type == "linear":
        return fit_linear(players, keys).drop("slope", "intercept")
    if model_type == "polynomial":
        return fit_polynomial(players, keys)
    if model_type == "decision_tree":
        return fit_decision_tree(players, keys)
    if model_type == "random_forest":
        return fit_random_forest(players, keys)
    raise ValueError(f"unknown model_type {model_type!r}; expected one of {MODEL_TYPES}")


def score_models(players: DataFrame, keys: list[str], id_col: str = "player_id",
                 model_types: tuple[str, ...] = MODEL_TYPES) -> DataFrame:
    """Long form: one row per (keys, player, model_type) with prediction."""
    players = players.select(*keys, id_col, "salary", "avg_points")  # else names and the like are shuffled too
    out = None
    for m in model_types:
        one = predictions(players, keys, m).select(*keys, id_col, F.lit(m).alias("model_type"),
                                                   "prediction")
        out = one if out is None else out.unionByName(one)
    return out


def held_out_errors(players: DataFrame, keys: list[str], folds: int = 5) -> DataFrame:
    """The root mean squared error of each model on players it did not learn from.

    player_id modulo folds is a player's fold, and each fold is predicted by models of
    the list's other folds. Returns keys, n (players) and a column <model>_rmse for each
    model. Lists whose players all lie in one fold are left out."""
    fold = F.pmod("player_id", F.lit(folds))
    used = F.array_sort(F.collect_set(fold).over(_whole(keys)))
    rounds = (players.select(*keys, "player_id", "salary", "avg_points", used.alias("_folds"))
              .where(F.size("_folds") > 1).withColumn("fold", F.explode("_folds")).drop("_folds"))
    held_out = fold == F.col("fold")
    # Players without points are predicted but teach nothing.
    split = cut_lineage(rounds.withColumn("held_out", F.when(held_out, F.col("avg_points")))
                        .withColumn("avg_points", F.when(~held_out, F.col("avg_points"))))
    scored = score_models(split, [*keys, "fold"]).join(
        split.where("held_out IS NOT NULL").select(*keys, "fold", "player_id", "held_out"), [*keys, "fold", "player_id"])
    error = (F.col("held_out") - F.col("prediction")) ** 2
    return scored.groupBy(*keys).agg(
        F.count_if(F.col("model_type") == MODEL_TYPES[0]).alias("n"),
        *(F.sqrt(F.avg(F.when(F.col("model_type") == m, error))).alias(f"{m}_rmse") for m in MODEL_TYPES))
