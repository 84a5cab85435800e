"""Which download is a slate's current player list.

A slate's current snapshot is its newest requested download whose outcome is
'ok' or 'empty' (ties: larger download_id). Failed attempts never replace it
and arrival order (landed_at) does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capstack.operators.cleaning import FAILED_OUTCOMES

SNAPSHOT_OUTCOMES = ("ok", "empty")


def latest_download(downloads: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the download with the latest requested_at (ties: larger id).

    Uses max_by, a partially aggregated reduction, rather than a window: a
    slate refreshed thousands of times is reduced map-side before the shuffle.
    """
    order = F.struct("requested_at", "download_id")
    return (downloads.groupBy(*keys)
            .agg(F.max_by(F.struct("download_id", "requested_at", "outcome", "header"),
                          order).alias("d"))
            .select(*keys, "d.download_id", "d.requested_at", "d.outcome", "d.header"))


def current_snapshots(downloads: DataFrame) -> DataFrame:
    """One row per slate with a snapshot: draft_group_id, download_id,
    requested_at, outcome, header."""
    return latest_download(
        downloads.where(F.col("outcome").isin(*SNAPSHOT_OUTCOMES)), ["draft_group_id"])


def snapshot_lines(snapshots: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of each slate's current snapshot (lines already keyed once)."""
    return lines.join(snapshots.select("download_id", "requested_at"), "download_id")


def is_failed(outcome_col: str = "outcome"):
    return F.col(outcome_col).isin(*FAILED_OUTCOMES)
