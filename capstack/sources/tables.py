"""Access to the raw input tables of the lineup service.

Each table is one Parquet dataset named after the table inside a folder.
Reads are lazy; Catalyst pushes filters and column pruning into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "contest_pages",
    "csv_downloads",
    "player_rows",
    "scenarios",
    "saved_lineups",
    "roster_rules",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from ``folder`` (a local path or any Hadoop URI)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Tables:
    """Lazily read tables of one data folder."""

    spark: SparkSession
    folder: str

    def _get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def contest_pages(self) -> DataFrame:
        return self._get("contest_pages")

    @property
    def csv_downloads(self) -> DataFrame:
        return self._get("csv_downloads")

    @property
    def player_rows(self) -> DataFrame:
        return self._get("player_rows")

    @property
    def scenarios(self) -> DataFrame:
        return self._get("scenarios")

    @property
    def saved_lineups(self) -> DataFrame:
        return self._get("saved_lineups")

    @property
    def roster_rules(self) -> DataFrame:
        return self._get("roster_rules")
