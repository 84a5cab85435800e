"""Per-position statistics and the value-over-replacement objective."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def position_means(players: DataFrame, keys: list[str], points: str = "avg_points") -> DataFrame:
    """Mean points and count per (keys, position); null positions are left out
    and positions compare as exact text."""
    return (players.where(F.col("position").isNotNull())
            .groupBy(*keys, "position")
            .agg(F.count(F.lit(1)).alias("players"), F.avg(points).alias("mean_points")))


def with_replacement_level(players: DataFrame, keys: list[str],
                           points: str = "avg_points") -> DataFrame:
    """Add replacement_level, the mean points of the same position among the
    rows sharing ``keys``; null when the position is null.

    A window rather than an aggregate and a join: the rows of one key are
    already together after the shuffle on the keys, so no second pass is needed.
    """
    w = Window.partitionBy(*keys, "position")
    return players.withColumn(
        "replacement_level",
        F.when(F.col("position").isNotNull(), F.avg(points).over(w)))


def with_vorp(players: DataFrame, keys: list[str], points: str = "avg_points") -> DataFrame:
    """Add replacement_level and vorp = points - replacement_level."""
    return (with_replacement_level(players, keys, points)
            .withColumn("vorp", F.col(points) - F.col("replacement_level")))
