"""Jobs over lineup requests: names, exclusions and request resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstack.functions.names import normalize_name
from capstack.operators import cleaning, requests
from capstack.plans.context import Derived


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Matching form of every player name of every ok file."""
    d = Derived(spark, folder)
    return d.lines.select("download_id", "line_no", "name",
                          normalize_name(F.col("name")).alias("normalized_name"))


def parse_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's exclusion text split into normalised names, in order."""
    d = Derived(spark, folder)
    return requests.exclusion_tokens(d.tables.scenarios)


def resolve_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Method, model and exclusions each request actually uses."""
    d = Derived(spark, folder)
    scenarios = requests.resolve(d.tables.scenarios)
    known = d.tables.csv_downloads.select("draft_group_id").distinct().withColumn("_known", F.lit(True))
    return (scenarios.join(requests.exclusion_lists(d.tables.scenarios), "scenario_id", "left")
            .join(known, "draft_group_id", "left")
            .select("scenario_id", "effective_method", "effective_model", "fallback",
                    "exclusions", F.coalesce("_known", F.lit(False)).alias("slate_known")))


def snapshot_names(d: Derived) -> DataFrame:
    """Current clean players with their matching names."""
    return d.snapshot_clean.withColumn("normalized_name", normalize_name(F.col("name")))


def excluded_players(d: Derived, scenarios: DataFrame | None = None,
                     players: DataFrame | None = None, key: str = "draft_group_id") -> DataFrame:
    """(scenario_id, player_id, normalized_name) of every pool player a
    request excludes: all namesakes of an excluded name, any position.

    By default pools are the slates' current clean players; ``players`` and
    ``key`` give other pools (for example one snapshot per request, keyed by
    download_id, with ``scenarios`` carrying that key)."""
    scenarios = d.tables.scenarios if scenarios is None else scenarios
    tokens = (requests.exclusion_tokens(scenarios)
              .select("scenario_id", F.col("normalized").alias("normalized_name")).distinct()
              .join(scenarios.select("scenario_id", key), "scenario_id"))
    pool = snapshot_names(d) if players is None else players.withColumn(
        "normalized_name", normalize_name(F.col("name")))
    return (tokens.join(pool.select(key, "player_id", "normalized_name"), [key, "normalized_name"])
            .select("scenario_id", "player_id", "normalized_name"))


def exclude_players(spark: SparkSession, folder: str) -> DataFrame:
    """Players each request removes from its slate's current pool."""
    return excluded_players(Derived(spark, folder))


def unmatched_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Excluded names of each request that match no player of its slate.

    Names are compared with the current list's players not in a game in
    progress (before numeric cleaning); requests whose method is exactly
    'regression' compare with clean players, as their fit step cleans first.
    """
    d = Derived(spark, folder)
    scen = d.tables.scenarios.select(
        "scenario_id", "draft_group_id",
        F.when(F.col("optimization_method") == "regression", "clean").otherwise("listed").alias("kind"))
    with_rows = d.snapshot_lines.select("draft_group_id").distinct()
    tokens = (requests.exclusion_tokens(d.tables.scenarios)
              .join(scen, "scenario_id").join(with_rows, "draft_group_id", "left_semi"))
    listed = (cleaning.drop_in_progress(d.snapshot_lines)
              .select("draft_group_id", normalize_name(F.col("name")).alias("normalized"),
                      F.lit("listed").alias("kind")))
    clean = snapshot_names(d).select("draft_group_id", F.col("normalized_name").alias("normalized"),
                                     F.lit("clean").alias("kind"))
    names = listed.unionByName(clean).where(F.col("normalized").isNotNull()).distinct()
    return (tokens.join(names, ["draft_group_id", "normalized", "kind"], "left_anti")
            .select("scenario_id", "token_no", "normalized"))


def namesake_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised names shared by two or more current players of a slate."""
    d = Derived(spark, folder)
    named = snapshot_names(d).where(F.col("normalized_name").isNotNull())
    return (named.groupBy("draft_group_id", "normalized_name")
            .agg(F.count(F.lit(1)).alias("players"),
                 F.array_sort(F.collect_list(F.struct("player_id", "position"))).alias("_m"))
            .where(F.col("players") >= 2)
            .select("draft_group_id", "normalized_name", "players",
                    F.col("_m.player_id").alias("player_ids"), F.col("_m.position").alias("positions")))


def request_keys(d: Derived, scenarios: DataFrame | None = None) -> DataFrame:
    """Per scenario, the key that decides its answer: slate, effective method
    and model, and the set of excluded names."""
    scenarios = d.tables.scenarios if scenarios is None else scenarios
    scen = requests.resolve(scenarios)
    lists = requests.exclusion_lists(scenarios)
    return (scen.join(lists, "scenario_id")
            .select("scenario_id", "draft_group_id", "effective_method", "effective_model",
                    F.array_sort(F.array_distinct("exclusions")).alias("exclusion_set"),
                    "exclusions"))


def duplicate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of requests that must get identical answers (two or more)."""
    d = Derived(spark, folder)
    keys = request_keys(d)
    return (keys.groupBy("draft_group_id", "effective_method", "effective_model", "exclusion_set")
            .agg(F.min("scenario_id").alias("representative"),
                 F.array_sort(F.collect_list("scenario_id")).alias("members"),
                 F.count(F.lit(1)).alias("size"))
            .where(F.col("size") >= 2)
            .select("representative", "members", "size"))
