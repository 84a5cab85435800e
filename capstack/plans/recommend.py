"""Request jobs: every scenario against its slate's current player list.

All requests go through one lineup search. Requests that must get the same
answer (same slate, effective method and model, and set of excluded names)
are solved once under their smallest scenario id and the result is joined
back to every member, so a burst of identical requests costs one search.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capstack.operators import lineups as search
from capstack.operators import cleaning, models
from capstack.plans.context import Derived
from capstack.plans.lineups import rules_of
from capstack.plans.requests import excluded_players, request_keys, unmatched_exclusions
from capstack.session import cut_lineage
from capstack.sources import sinks

OBJECTIVES = ("standard", "vorp") + models.MODEL_TYPES


def request_groups(d: Derived) -> DataFrame:
    """scenario_id -> representative (the smallest id with the same key),
    with the key columns, for requests whose slate has a current snapshot."""
    keys = request_keys(d).join(d.snapshots.select("draft_group_id", "download_id"),
                                "draft_group_id")
    w = Window.partitionBy("draft_group_id", "effective_method", _solve_model(), "exclusion_set")
    return keys.withColumn("representative", F.min("scenario_id").over(w))


def _solve_model():
    """The model as far as it changes the objective: only regression
    requests read a model's predictions, so the others share one solve."""
    return F.when(F.col("effective_method") == "regression", F.col("effective_model"))


class Pools(NamedTuple):
    """The pools of requests. All their players together are many times those of the lists, so
    they are never stored or shuffled as a whole.

    requests: one row for each representative, with its player list (download_id), removed
    (ids of excluded players) and means (mean points by position, for the vorp method).
    players: every list's clean players once, with the fitted points of each requested model."""
    requests: DataFrame
    players: DataFrame

    def everyone(self) -> DataFrame:
        """Each request's pool and every player's objective."""
        return _with_objective(_pool_players(self.requests, self.players))

    def chosen(self, found: DataFrame) -> DataFrame:
        """found, rows of representative and player_id, with these players and their objectives."""
        requests = self.requests.withColumnRenamed("request_id", "representative").select(
            "representative", "download_id", "effective_method", "effective_model", "means")
        return _with_objective(found.join(requests, "representative").join(self.players, ["download_id", "player_id"]))


def _pool_players(requests: DataFrame, players: DataFrame) -> DataFrame:
    """Every request with each player of its list whom it does not exclude. A list is joined as
    one row, so that the players of a request stay next to each other."""
    columns = [name for name in players.columns if name != "download_id"]
    lists = players.groupBy("download_id").agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("_list"))
    names = [name for name in requests.columns if name != "removed"]
    pool = requests.join(lists, "download_id").select(*names, "removed", F.inline("_list"))
    return pool.where("removed IS NULL OR NOT array_contains(removed, player_id)").drop("removed")


def _with_objective(pool: DataFrame) -> DataFrame:
    fitted = reduce(lambda rest, model: F.when(F.col("effective_model") == model, F.col(model)).otherwise(rest),
                    models.MODEL_TYPES, F.lit(None).cast("double"))
    objective = (F.when(F.col("effective_method") == "vorp", F.col("avg_points") - F.element_at("means", F.col("position")))
                 .when(F.col("effective_method") == "regression", fitted)
                 .otherwise(F.col("avg_points")))
    return pool.withColumn("objective", objective).drop("means", *models.MODEL_TYPES)


def request_pools(d: Derived, groups: DataFrame, removed: DataFrame | None = None) -> Pools:
    """Per representative request, its pool and each player's objective.

    Pool: the slate's current clean players minus excluded names. Objective:
    average points ('standard'), points minus the pool's position mean
    ('vorp', after exclusions), or the chosen model's fitted value, fitted on
    all clean players of the list before any exclusion ('regression').
    """
    reps = (groups.where(F.col("scenario_id") == F.col("representative"))
            .select(F.col("scenario_id").alias("request_id"), "download_id", "effective_method", "effective_model"))
    players = cut_lineage(_listed_players(d, reps.select("download_id").distinct()))
    removed = excluded_players(d, players=players) if removed is None else removed
    removed = removed.groupBy(F.col("scenario_id").alias("request_id")).agg(F.collect_set("player_id").alias("removed"))
    requests = cut_lineage(reps.join(removed, "request_id", "left"))
    fitted = _requested_fits(players, requests.where("effective_method = 'regression'")).groupBy(
        "download_id", "player_id").agg(*(
            F.max(F.when(F.col("effective_model") == model, F.col("prediction"))).alias(model) for model in models.MODEL_TYPES))
    players = cut_lineage(players.select("download_id", "player_id", "name", "position", "salary", "avg_points")
                          .join(fitted, ["download_id", "player_id"], "left"))
    means = (_pool_players(requests.where("effective_method = 'vorp'"), players.select(
        "download_id", "player_id", "position", "avg_points")).where("position IS NOT NULL")
        .groupBy("request_id", "position").agg(F.avg("avg_points").alias("mean"))
        .groupBy("request_id").agg(F.map_from_entries(F.collect_list(F.struct("position", "mean"))).alias("means")))
    return Pools(cut_lineage(requests.join(means, "request_id", "left")), players)


def _listed_players(d: Derived, wanted: DataFrame) -> DataFrame:
    """Clean players of the wanted downloads. These are picked before repeated lines are
    looked for, so that no other player list is shuffled."""
    rows = d.tables.player_rows.join(wanted, "download_id", "left_semi")
    return cleaning.clean_players(cleaning.ok_download_lines(d.tables.csv_downloads, rows))


def _requested_fits(players: DataFrame, requested: DataFrame) -> DataFrame:
    """(download_id, player_id, effective_model, prediction) of each model, fitted only on
    the player lists for which a request names it."""
    def fit(model: str) -> DataFrame:
        lists = requested.where(F.col("effective_model") == model).select("download_id").distinct()
        return models.score_models(players.join(lists, "download_id", "left_semi"), ["download_id"], model_types=(model,))

    return reduce(DataFrame.unionByName, map(fit, models.MODEL_TYPES)).withColumnRenamed("model_type", "effective_model")


def solve_requests(d: Derived, k: int = 3):
    """(lineups per scenario, pools per representative, groups)."""
    groups = cut_lineage(request_groups(d))
    pools = request_pools(d, groups)
    found = search.top_lineups(pools.everyone(), ["request_id"], rules_of(d), k)
    per_scenario = (groups.select("scenario_id", "representative", "draft_group_id",
                                  "effective_method", "effective_model")
                    .join(found.withColumnRenamed("request_id", "representative"), "representative"))
    return per_scenario, pools, groups


def recommend_lineups(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The three best legal lineups of every request under its objective.

    Under ``output``, or else beside the checkpoints, the job also stores what a caller is
    told besides: unmatched_names (excluded names that match no player), status (one row
    for each request, also for those without lineups) and documents (each request's
    lineups as JSON)."""
    d = Derived(spark, folder)
    found, pools, _ = solve_requests(d)
    found = cut_lineage(found)
    root = sinks.result_folder(spark, output, "recommend_lineups", folder)
    unmatched_exclusions(spark, folder).write.mode("overwrite").parquet(f"{root}/unmatched_names")
    _statuses(d, found).write.mode("overwrite").parquet(f"{root}/status")
    _documents(d, found, pools).write.mode("overwrite").json(f"{root}/documents")
    return found.select("scenario_id", "lineup_rank", "player_ids", "total_salary",
                        "total_points", "effective_method")


def select_objective(spark: SparkSession, folder: str) -> DataFrame:
    """The value each player of each request's pool contributes to the search."""
    d = Derived(spark, folder)
    groups = cut_lineage(request_groups(d))
    pools = request_pools(d, groups).everyone()
    return (groups.select("scenario_id", "representative")
            .join(pools.withColumnRenamed("request_id", "representative"), "representative")
            .select("scenario_id", "player_id", "effective_method",
                    F.col("objective").alias("objective_points")))


def lineup_feasibility(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: lineups found and 'Optimal', 'Infeasible' or 'no_slate'."""
    d = Derived(spark, folder)
    return _statuses(d, solve_requests(d)[0])


def _statuses(d: Derived, found: DataFrame) -> DataFrame:
    counts = found.groupBy("scenario_id").agg(F.count(F.lit(1)).alias("n"))
    has_rows = d.snapshot_lines.select("draft_group_id").distinct().withColumn("_rows", F.lit(True))
    scen = d.tables.scenarios.select("scenario_id", "draft_group_id")
    out = scen.join(has_rows, "draft_group_id", "left").join(counts, "scenario_id", "left")
    n = F.coalesce("n", F.lit(0)).cast("int")
    status = (F.when(F.col("_rows").isNull(), "no_slate")
              .when(n > 0, "Optimal").otherwise("Infeasible"))
    return out.select("scenario_id", n.alias("lineups"), status.alias("status"))


def _members(found: DataFrame, pools: Pools) -> DataFrame:
    return pools.chosen(found.select("scenario_id", "representative", "lineup_rank",
                                     F.explode("player_ids").alias("player_id")))


def lineup_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report text per recommended lineup: number, members, points, salary."""
    d = Derived(spark, folder)
    found, pools, _ = solve_requests(d)
    members = _members(found, pools)
    text = (members.groupBy("scenario_id", "lineup_rank")
            .agg(F.array_sort(F.collect_list(F.struct(
                "player_id", F.format_string("%s (%s)", F.coalesce("name", F.lit("unnamed")), "position").alias("t")))).alias("_m")))
    return (text.join(found.select("scenario_id", "lineup_rank", "total_points", "total_salary"),
                      ["scenario_id", "lineup_rank"])
            .select("scenario_id", "lineup_rank",
                    F.concat(F.lit("Lineup "), F.col("lineup_rank").cast("string")).alias("title"),
                    F.array_join("_m.t", ", ").alias("players"),
                    F.format_string("%.2f", "total_points").alias("points_text"),
                    F.concat(F.lit("$"), F.round("total_salary").cast("bigint").cast("string"))
                    .alias("salary_text"),
                    F.lit("Optimal").alias("status")))


def lineups_json(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One JSON document of lineups per request ({"lineups": []} when none).
    The documents are also stored as JSON files under ``output``, or else under
    beside the checkpoints."""
    d = Derived(spark, folder)
    found, pools, _ = solve_requests(d)
    out = cut_lineage(_documents(d, cut_lineage(found), pools))  # else the search would run again for the caller
    out.write.mode("overwrite").json(sinks.result_folder(spark, output, "lineups_json", folder))
    return out


def _documents(d: Derived, found: DataFrame, pools: Pools) -> DataFrame:
    """(scenario_id, n_lineups, document) of every request."""
    members = _members(found, pools)
    member = F.struct(F.col("player_id").alias("ID"), F.col("name").alias("Name"),
                      F.col("position").alias("Position"), F.col("salary").alias("Salary"),
                      F.col("avg_points").alias("AvgPointsPerGame"),
                      F.col("objective").alias("ObjectivePoints"))
    per_lineup = (members.groupBy("scenario_id", "lineup_rank")
                  .agg(F.array_sort(F.collect_list(F.struct("player_id", member.alias("m"))))
                       .alias("_m"))
                  .join(found.select("scenario_id", "lineup_rank", "total_salary", "total_points"),
                        ["scenario_id", "lineup_rank"]))
    lineup = F.struct(F.col("_m.m").alias("lineup"), "total_salary", "total_points",
                      F.lit("Optimal").alias("solver_status"))
    docs = (per_lineup.groupBy("scenario_id")
            .agg(F.array_sort(F.collect_list(F.struct("lineup_rank", lineup.alias("l")))).alias("_l")))
    return (d.tables.scenarios.select("scenario_id").join(docs, "scenario_id", "left")
            .withColumn("_ls", F.coalesce(F.col("_l.l"), F.array()))
            .select("scenario_id", F.size("_ls").cast("int").alias("n_lineups"),
                    F.to_json(F.struct(F.col("_ls").alias("lineups")), {"ignoreNullFields": "false"})
                    .alias("document")))


def player_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Share of a slate's recommended lineups that contain each player, over
    requests whose lineups are fixed (all but the random forest model)."""
    d = Derived(spark, folder)
    found, _, _ = solve_requests(d)
    fixed = found.where(F.coalesce(F.col("effective_model"), F.lit("")) != "random_forest")
    totals = fixed.groupBy("draft_group_id").agg(F.count(F.lit(1)).alias("total"))
    per = (fixed.select("draft_group_id", F.explode("player_ids").alias("player_id"))
           .groupBy("draft_group_id", "player_id").agg(F.count(F.lit(1)).alias("lineups")))
    return (per.join(totals, "draft_group_id")
            .select("draft_group_id", "player_id", "lineups",
                    (F.col("lineups") / F.col("total")).alias("exposure")))


def exclusion_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per request that removes players: best average-points total with and
    without its exclusions."""
    d = Derived(spark, folder)
    rules = rules_of(d)
    removed = cut_lineage(excluded_players(d))
    current = cut_lineage(d.snapshot_clean)
    counts = removed.groupBy("scenario_id").agg(F.count(F.lit(1)).alias("removed"))
    keys = (request_keys(d).select("scenario_id", "draft_group_id", "exclusion_set")
            .join(counts, "scenario_id"))
    w = Window.partitionBy("draft_group_id", "exclusion_set")
    keys = keys.withColumn("representative", F.min("scenario_id").over(w))
    reps = keys.where(F.col("scenario_id") == F.col("representative")).select(
        F.col("scenario_id").alias("request_id"), "draft_group_id")
    pool = (reps.join(current, "draft_group_id")
            .join(removed.select(F.col("scenario_id").alias("request_id"), "player_id"),
                  ["request_id", "player_id"], "left_anti")
            .withColumn("objective", F.col("avg_points")))
    excluded_best = search.top_lineups(pool, ["request_id"], rules, 1).select(
        F.col("request_id").alias("representative"), F.col("total_points").alias("best_excluded"))
    full = current.join(keys.select("draft_group_id").distinct(), "draft_group_id",
                                 "left_semi").withColumn("objective", F.col("avg_points"))
    full_best = search.top_lineups(full, ["draft_group_id"], rules, 1).select(
        "draft_group_id", F.col("total_points").alias("best_full"))
    return (keys.join(full_best, "draft_group_id")
            .join(excluded_best, "representative", "left")
            .select("scenario_id", F.col("removed").cast("bigint"), "best_full", "best_excluded",
                    (F.col("best_full") - F.col("best_excluded")).alias("loss")))


def objective_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Each slate's best lineup under every objective and model, with its
    real average-points total."""
    d = Derived(spark, folder)
    current = cut_lineage(d.snapshot_clean)  # each model reads the players several times
    fitted = (models.score_models(current, ["download_id"])
              .select("download_id", "player_id", F.col("model_type").alias("objective"),
                      F.col("prediction").alias("objective_value")))
    vorp = F.when(F.col("position").isNotNull(), F.col("avg_points") - F.avg("avg_points").over(
        Window.partitionBy("download_id", "position")))
    plain = current.withColumn("vorp_value", vorp).select(
        "download_id", "player_id",
        F.explode(F.array(
            F.struct(F.lit("standard").alias("objective"),
                     F.col("avg_points").alias("objective_value")),
            F.struct(F.lit("vorp").alias("objective"),
                     F.col("vorp_value").alias("objective_value")))).alias("o")).select(
        "download_id", "player_id", "o.objective", "o.objective_value")
    values = plain.unionByName(fitted)
    pool = (current.join(values, ["download_id", "player_id"])
            .withColumnRenamed("objective", "objective_name")
            .withColumnRenamed("objective_value", "objective"))
    best = search.top_lineups(pool, ["draft_group_id", "objective_name"], rules_of(d), 1)
    real = (best.select("draft_group_id", "objective_name", F.explode("player_ids").alias("player_id"))
            .join(current.select("draft_group_id", "player_id", "avg_points"),
                  ["draft_group_id", "player_id"])
            .groupBy("draft_group_id", "objective_name").agg(F.sum("avg_points").alias("avg_points_total")))
    return (best.join(real, ["draft_group_id", "objective_name"])
            .select("draft_group_id", F.col("objective_name").alias("objective"), "player_ids",
                    "total_salary", F.col("total_points").alias("total_objective"),
                    "avg_points_total"))


def asof_lineups(d: Derived, scenarios: DataFrame, k: int = 3) -> DataFrame:
    """Lineups of each request against the snapshot that was current when it
    was submitted: the latest requested ok or empty download of its slate
    requested and landed by then (ties: larger download id).

    Downloads and requests of a slate are sorted together by the time they
    became visible; a running max of (requested_at, download_id) over the
    downloads seen so far is each request's snapshot.
    """
    downloads = d.tables.csv_downloads.where(F.col("outcome").isin("ok", "empty"))
    seen = F.struct("requested_at", "download_id", "outcome")
    events = downloads.select(
        "draft_group_id", F.greatest("requested_at", "landed_at").alias("ts"), F.lit(0).alias("kind"),
        F.lit(None).cast("bigint").alias("scenario_id"), seen.alias("snap")).unionByName(
        scenarios.select("draft_group_id", F.col("submitted_at").alias("ts"), F.lit(1).alias("kind"),
                         "scenario_id", F.lit(None).cast(
                             "struct<requested_at:timestamp,download_id:bigint,outcome:string>")
                         .alias("snap")))
    w = (Window.partitionBy("draft_group_id").orderBy("ts", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    asof = (events.withColumn("visible", F.max("snap").over(w)).where("kind = 1")
            .where(F.col("visible").isNotNull() & (F.col("visible.outcome") == "ok"))
            .select("scenario_id", F.col("visible.download_id").alias("download_id")))
    keys = request_keys(d, scenarios).join(asof, "scenario_id")
    wk = Window.partitionBy("download_id", "effective_method", _solve_model(), "exclusion_set")
    groups = cut_lineage(keys.withColumn("representative", F.min("scenario_id").over(wk)))
    removed = excluded_players(d, scenarios.join(asof, "scenario_id"), d.clean, "download_id")
    pools = request_pools(d, groups, removed)
    found = search.top_lineups(pools.everyone(), ["request_id"], rules_of(d), k)
    return (groups.select("scenario_id", "representative", "download_id", "effective_method")
            .join(found.withColumnRenamed("request_id", "representative"), "representative")
            .select("scenario_id", "lineup_rank", F.col("download_id").alias("snapshot_download_id"),
                    "player_ids", "total_salary", "total_points", "effective_method"))
