"""Lineup requests (scenarios): defaults, fallbacks and exclusion names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capstack.functions.names import normalize_name

METHODS = ("standard", "vorp", "regression")
# Characters Python treats as whitespace; a token made only of these is blank.
NON_BLANK = (r"[^\t\n\x0B\f\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A"
             r"\u2028\u2029\u202F\u205F\u3000]")
MODELS = ("linear", "polynomial", "decision_tree", "random_forest")


def effective_method(method: Column, model: Column) -> Column:
    """The objective actually used: unknown methods, and 'regression' with an
    unknown model, fall back to 'standard'. Null method means 'standard' and
    null model means 'linear'. Matching is exact."""
    m = F.coalesce(method, F.lit("standard"))
    mt = F.coalesce(model, F.lit("linear"))
    return (F.when(~m.isin(*METHODS), F.lit("standard"))
            .when((m == "regression") & ~mt.isin(*MODELS), F.lit("standard"))
            .otherwise(m))


def resolve(scenarios: DataFrame) -> DataFrame:
    """Add effective_method, effective_model (only for regression) and
    fallback (the effective method differs from a given non-null method)."""
    eff = effective_method(F.col("optimization_method"), F.col("model_type"))
    return (scenarios
            .withColumn("effective_method", eff)
            .withColumn("effective_model",
                        F.when(F.col("effective_method") == "regression",
                               F.coalesce(F.col("model_type"), F.lit("linear"))))
            .withColumn("fallback", F.col("optimization_method").isNotNull()
                        & (F.col("effective_method") != F.col("optimization_method"))))


def exclusion_tokens(scenarios: DataFrame) -> DataFrame:
    """One row per kept exclusion token: tokens are the comma-separated pieces
    that are not blank; token_no counts kept tokens from 0 in text order;
    normalized is the matching form (a token of digits becomes '')."""
    pieces = scenarios.select("scenario_id",
                              F.posexplode(F.split(F.coalesce("exclude_players", F.lit("")), ","))
                              .alias("piece_no", "token"))
    # A token is kept when it has a character that is not whitespace in the
    # Unicode sense (as str.strip sees it), so a no-break space alone is blank.
    kept = pieces.where(F.col("token").rlike(NON_BLANK))
    w = Window.partitionBy("scenario_id").orderBy("piece_no")
    return (kept.withColumn("token_no", (F.row_number().over(w) - 1).cast("int"))
            .select("scenario_id", "token_no", "token",
                    normalize_name(F.col("token")).alias("normalized")))


def exclusion_lists(scenarios: DataFrame) -> DataFrame:
    """Per scenario, the normalized tokens in order as an array (empty when
    there are none)."""
    tokens = exclusion_tokens(scenarios)
    per = (tokens.groupBy("scenario_id")
           .agg(F.array_sort(F.collect_list(F.struct("token_no", "normalized"))).alias("_t"))
           .select("scenario_id", F.col("_t.normalized").alias("exclusions")))
    return (scenarios.select("scenario_id").join(per, "scenario_id", "left")
            .select("scenario_id", F.coalesce("exclusions", F.array().cast("array<string>"))
                    .alias("exclusions")))
