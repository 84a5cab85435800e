"""Shared derived tables of one data folder, built lazily per job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstack.operators import cleaning, snapshots
from capstack.sources.tables import Tables


class Derived:
    """Lazily built cleaned views over the raw tables of one folder.

    Every property is a lazy DataFrame; Spark reuses shared shuffles between
    them when a job's plan contains the same subtree more than once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = Tables(spark, folder)

    @cached_property
    def lines(self) -> DataFrame:
        """Lines of ok downloads, each (download_id, line_no) once."""
        return cleaning.ok_download_lines(self.tables.csv_downloads, self.tables.player_rows)

    @cached_property
    def clean(self) -> DataFrame:
        """Clean players of every ok download."""
        return cleaning.clean_players(self.lines)

    @cached_property
    def snapshots(self) -> DataFrame:
        """Current snapshot download per slate."""
        return snapshots.current_snapshots(self.tables.csv_downloads)

    @cached_property
    def current_lines(self) -> DataFrame:
        """Lines of the current downloads alone, picked before repeated lines are
        looked for, so that older player lists are not shuffled."""
        current = self.snapshots.select("download_id")
        rows = self.tables.player_rows.join(current, "download_id", "left_semi")
        return cleaning.ok_download_lines(self.tables.csv_downloads, rows)

    @cached_property
    def current_lists(self) -> DataFrame:
        """Current snapshot download per slate with its number of lines, list_lines."""
        lines = self.current_lines.groupBy("download_id").agg(F.count("*").alias("list_lines"))
        return (self.snapshots.join(lines, "download_id", "left")
                .withColumn("list_lines", F.coalesce("list_lines", F.lit(0).cast("bigint"))))

    @cached_property
    def snapshot_lines(self) -> DataFrame:
        """Lines of each slate's current snapshot, with requested_at."""
        return snapshots.snapshot_lines(self.snapshots, self.current_lines)

    @cached_property
    def snapshot_clean(self) -> DataFrame:
        """Clean players of each slate's current snapshot."""
        return cleaning.clean_players(self.current_lines)

    @cached_property
    def rules(self) -> DataFrame:
        return self.tables.roster_rules.where(F.col("contest_type_id") == 21)
