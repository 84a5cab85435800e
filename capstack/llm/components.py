"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capstack.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each node can reach.

    links has columns a and b; direction, repeats and links from a node to
    itself do not matter. Returns (node, component) for every node in a link.
    Each round a node takes the smallest label among its neighbours and then
    its label's own label, so long chains shrink quickly. A node with very many
    links is met only by partial minimums and by joins that can be split.
    """
    both = cut_lineage(
        links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct()
    )
    labels = cut_lineage(both.groupBy(F.col("a").alias("node"))
                         .agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        heard = (both.join(labels, F.col("b") == F.col("node"))
                 .groupBy("a").agg(F.min("component").alias("heard")))
        lower = (labels.join(heard, F.col("node") == F.col("a"))
                 .select("node", "component",
                         F.least("component", "heard").alias("lower")))
        above = labels.select(F.col("node").alias("lower"), F.col("component").alias("above"))
        moved = cut_lineage(
            lower.join(above, "lower", "left")
            .select("node", F.least("lower", "above").alias("component"),
                    (F.least("lower", "above") != F.col("component")).alias("moved"))
        )
        labels = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return labels
