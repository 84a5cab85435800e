"""Streaming refresh jobs: snapshots, slate ids, lineups, fits, as-of requests.

Each job streams its source tables from the data folder into a working folder
under the session's shared checkpoint folder and refreshes, per micro-batch,
only the slates the batch touched. The returned DataFrame is the stored
result after all available input has been processed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstack.operators import cleaning, lineups as search, ordering, snapshots
from capstack.plans import models as model_jobs
from capstack.plans.pages import DEFAULT_CSV_BASE, contest_ids, manifest
from capstack.session import checkpoint_dir
from capstack.sources import sinks
from capstack.sources.tables import read_table
from capstack.streaming.landing import landed, run_landing, stored


def work_root(spark: SparkSession, name: str) -> str:
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("streaming jobs need a shared checkpoint folder (spark.checkpoint.dir)")
    return f"{base.rstrip('/')}/capstack-{name}-{uuid.uuid4().hex[:12]}"


def _source(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


SNAPSHOT_ROW_SCHEMA = ("line_no int, download_id bigint, requested_at timestamp, name string, "
                       "position string, salary string, avg_points string, game_info string, "
                       "draft_group_id string")
LINEUP_SCHEMA = ("lineup_rank int, player_ids array<bigint>, total_salary double, "
                 "total_points double, draft_group_id string")


class SnapshotStore:
    """Current snapshot per slate kept from landed downloads and lines."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def current(self) -> DataFrame | None:
        downloads = landed(self.spark, self.root, "csv_downloads")
        if downloads is None:
            return None
        return snapshots.current_snapshots(downloads)

    def lines(self) -> DataFrame | None:
        rows = landed(self.spark, self.root, "player_rows")
        downloads = landed(self.spark, self.root, "csv_downloads")
        if rows is None or downloads is None:
            return None
        return cleaning.ok_download_lines(downloads, rows)

    def refresh(self, touched: DataFrame) -> DataFrame | None:
        """Rewrite the stored rows of the touched slates whose snapshot
        changed; returns the slates rewritten. Late files, which landed after a
        list requested later, are recorded once each as ignored."""
        current, lines = self.current(), self.lines()
        if current is None or lines is None:
            return None
        slates = touched.select("draft_group_id").where("draft_group_id IS NOT NULL").distinct()
        snap = current.join(slates, "draft_group_id", "left_semi")
        rows = (lines.join(snap.select("download_id", "requested_at"), "download_id")
                .select("draft_group_id", "line_no", "download_id", "requested_at", "name",
                        "position", "salary", "avg_points", "game_info"))
        sinks.write_partitions(rows, f"{self.root}/snapshot_rows", ["draft_group_id"], "parquet")
        snap.select("draft_group_id", "download_id", "requested_at").write.mode("append").parquet(
            f"{self.root}/snapshot_log")
        lists = (landed(self.spark, self.root, "csv_downloads").where(F.col("outcome").isin(*snapshots.SNAPSHOT_OUTCOMES))
                 .join(slates, "draft_group_id", "left_semi"))
        ignored = (ordering.min_of_later(lists, "draft_group_id", "requested_at", "landed_at", "newer_landed_at")
                   .where("newer_landed_at < landed_at")
                   .select("download_id", "draft_group_id", "requested_at", "landed_at"))
        sinks.write_partitions(ignored, f"{self.root}/ignored_late_files", ["draft_group_id"], "parquet")
        return slates

    def final_rows(self) -> DataFrame:
        current = self.current()
        # Slate ids are text: read the partition column with its stored type
        # rather than letting partition discovery turn '0110' into 110.
        rows = self.spark.read.schema(SNAPSHOT_ROW_SCHEMA).parquet(f"{self.root}/snapshot_rows")
        return rows.join(current.select("draft_group_id", "download_id"),
                           ["draft_group_id", "download_id"], "left_semi")


def run_snapshot_streams(spark: SparkSession, folder: str, root: str, after_refresh=None) -> SnapshotStore:
    """Land downloads then lines, refreshing touched slates after each batch."""
    store = SnapshotStore(spark, root)

    def on_downloads(batch: DataFrame, batch_id: int) -> None:
        changed = store.refresh(batch)
        if changed is not None and after_refresh:
            after_refresh(store, changed)

    def on_rows(batch: DataFrame, batch_id: int) -> None:
        changed = store.refresh(batch.select("draft_group_id").distinct())
        if changed is not None and after_refresh:
            after_refresh(store, changed)

    run_landing(spark, _source(folder, "csv_downloads"), "csv_downloads", root, on_downloads)
    run_landing(spark, _source(folder, "player_rows"), "player_rows", root, on_rows)
    return store


def stream_slate_snapshots(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Current player list per slate kept up to date as files land."""
    root = root or work_root(spark, "snapshots")
    store = run_snapshot_streams(spark, folder, root)
    return store.final_rows().select("draft_group_id", "line_no", "download_id", "requested_at",
                                     "name", "position", "salary", "avg_points", "game_info")


def stream_contest_ids(spark: SparkSession, folder: str, root: str | None = None,
                       base: str = DEFAULT_CSV_BASE) -> DataFrame:
    """Slate ids of contest pages as they are stored, with the manifest kept
    current; a slate id seen for the first time goes to the download queue
    once."""
    root = root or work_root(spark, "contest-ids")

    def on_pages(batch: DataFrame, batch_id: int) -> None:
        ids = contest_ids(batch).where("draft_group_id IS NOT NULL")
        ids.write.mode("overwrite").parquet(f"{root}/page_ids/batch_id={batch_id}")
        new = ids.select("draft_group_id").distinct()
        queued = stored(spark, f"{root}/download_queue")
        if queued is not None:
            new = new.join(queued, "draft_group_id", "left_anti")
        new.withColumn("queued_in_batch", F.lit(batch_id)).write.mode("append").parquet(
            f"{root}/download_queue")

    run_landing(spark, _source(folder, "contest_pages"), "contest_pages", root, on_pages)
    pages = spark.read.parquet(f"{root}/page_ids").drop("batch_id").dropDuplicates(["page_id"])
    return manifest(pages, base)


def stream_best_lineups(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Three best lineups per slate, recomputed only for slates whose player
    list changed in a batch."""
    root = root or work_root(spark, "best-lineups")
    rules = search.RosterRules.from_table(read_table(spark, folder, "roster_rules"), 21)

    def recompute(store: SnapshotStore, changed: DataFrame) -> None:
        rows = store.final_rows().join(changed, "draft_group_id", "left_semi")
        clean = cleaning.clean_players(rows.withColumn("site_id", F.lit(None).cast("string")))
        pool = clean.withColumn("objective", F.col("avg_points"))
        found = search.top_lineups(pool, ["draft_group_id"], rules, 3).drop("total_score")
        # Slates without a legal lineup keep an empty marker row so their
        # earlier lineups are replaced too.
        marker = changed.join(found.select("draft_group_id").distinct(), "draft_group_id", "left_anti")
        out = found.unionByName(marker.select(
            "draft_group_id", F.lit(None).cast("int").alias("lineup_rank"),
            F.lit(None).cast("array<bigint>").alias("player_ids"),
            F.lit(None).cast("double").alias("total_salary"),
            F.lit(None).cast("double").alias("total_points")))
        sinks.write_partitions(out, f"{root}/lineups", ["draft_group_id"], "parquet")

    run_snapshot_streams(spark, folder, root, recompute)
    return (spark.read.schema(LINEUP_SCHEMA).parquet(f"{root}/lineups")
            .where("lineup_rank IS NOT NULL")
            .select("draft_group_id", "lineup_rank", "player_ids", "total_salary", "total_points"))


def stream_fit_series(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The four fits and plot series per slate, redone when its list changes."""
    root = root or work_root(spark, "fit-series")

    def refit(store: SnapshotStore, changed: DataFrame) -> None:
        rows = store.final_rows().join(changed, "draft_group_id", "left_semi")
        clean = cleaning.clean_players(rows.withColumn("site_id", F.lit(None).cast("string")))
        series = model_jobs.series(clean, ["draft_group_id"])
        marker = changed.join(series.select("draft_group_id").distinct(), "draft_group_id", "left_anti")
        out = series.unionByName(marker.select(
            "draft_group_id", F.lit(None).cast("string").alias("model_type"),
            F.lit(None).cast("array<double>").alias("salary"),
            F.lit(None).cast("array<double>").alias("avg_points"),
            F.lit(None).cast("array<string>").alias("name"),
            F.lit(None).cast("array<double>").alias("prediction")))
        sinks.write_partitions(out, f"{root}/series", ["draft_group_id"], "json")

    run_snapshot_streams(spark, folder, root, refit)
    return (spark.read.schema("model_type string, salary array<double>, avg_points array<double>, "
                              "name array<string>, prediction array<double>, draft_group_id string")
            .json(f"{root}/series").where("model_type IS NOT NULL")
            .select("draft_group_id", "model_type", "salary", "avg_points", "name", "prediction"))


def asof_recommendations(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each request answered against the player list that was current when
    it was submitted (downloads requested and landed by then)."""
    from capstack.plans.context import Derived
    from capstack.plans import recommend

    root = root or work_root(spark, "asof")
    d = Derived(spark, folder)

    def on_requests(batch: DataFrame, batch_id: int) -> None:
        found = recommend.asof_lineups(d, batch)
        found.write.mode("overwrite").parquet(f"{root}/lineups/batch_id={batch_id}")
        (found.groupBy("scenario_id").agg(F.to_json(F.collect_list(F.struct(
            "lineup_rank", "player_ids", "total_salary", "total_points"))).alias("document"))
         .write.mode("overwrite").json(f"{root}/documents/batch_id={batch_id}"))

    run_landing(spark, _source(folder, "scenarios"), "scenarios", root, on_requests)
    out = stored(spark, f"{root}/lineups")
    if out is None:
        return recommend.asof_lineups(d, d.tables.scenarios.limit(0))
    return out.select("scenario_id", "lineup_rank", "snapshot_download_id", "player_ids",
                      "total_salary", "total_points", "effective_method")
