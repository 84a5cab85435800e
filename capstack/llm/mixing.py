"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix consists of blocks of BLOCK words. Sources receive blocks one after the
other, each going to the source with the highest quotient target / (2 * blocks +
1). A source's blocks are divided over its shards in the same way. Within a shard
the documents are put in a seeded order and the shard's blocks are taken from its
start, going round again when the quota exceeds the shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capstack.llm.rows import matching, text_hash
from capstack.session import cut_lineage

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
BLOCK = 64
#: Documents of a shard, on average; it bounds the rows that one task orders.
DOCUMENTS_PER_SHARD = 20_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """(source, source_size, documents, target) of a table with source and size.

    The sources in code point order, null last, get the weights in turn. Their
    targets add up to share times all sizes. A target stops at most times its
    source's size, and the others share the excess by weight."""
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    # Sources fill up in the order of size to weight. Where the level of the rest
    # stays below a source's own limit, it holds for this source and all later ones.
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .withColumn("weight", F.array(*map(F.lit, weights))[(F.row_number().over(in_order) - 1) % len(weights)])
        .withColumn("fills_at", most * F.col("source_size") / F.col("weight"))
        .withColumn("level", (share * F.sum("source_size").over(everything)
                              - most * F.coalesce(F.sum("source_size").over(earlier), F.lit(0)))
                    / F.sum("weight").over(later))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", F.col("source").isNull().alias("last"), "source", "level")))
                    .over(everything)["level"])
        .select("source", "source_size", "documents",
                F.least(most * F.col("source_size"), F.coalesce("level", F.lit(float("inf"))) * F.col("weight"))
                .cast("double").alias("target"))
    )


def apportion(claims: DataFrame, within: list[str], unit: str, seats: Column) -> DataFrame:
    """claims with a column quota: whole seats by the highest quotients.

    claims has a column claim. The claims with equal columns `within` share the
    given number of seats. Rounding each claim's part gives its seats but for a
    few; only the quotients near that number are ranked."""
    group = Window.partitionBy(*within)
    ranked = Window.partitionBy(*within).orderBy(F.desc("quotient"), F.col(unit).asc_nulls_last(), "seat")
    part = F.col("claim") / F.sum("claim").over(group)
    near = (
        claims.withColumn("seats", seats.cast("long"))
        .withColumn("part", F.when(F.sum("claim").over(group) > 0, part).otherwise(0.0))
        .withColumn("reach", F.ceil(1 + F.col("part") * F.count("*").over(group)))
        .withColumn("sure", F.greatest(F.lit(0), F.round(F.col("part") * F.col("seats")) - F.col("reach")).cast("long"))
        .withColumn("open", F.col("seats") - F.sum("sure").over(group))
    )
    won = (
        near.withColumn("seat", F.explode(F.sequence(F.col("sure"), F.col("sure") + 2 * F.col("reach") + 1)))
        .withColumn("quotient", F.col("claim") / (2 * F.col("seat") + 1))
        .withColumn("won", ((F.row_number().over(ranked) <= F.col("open")) & (F.col("claim") > 0)).cast("long"))
    )
    return won.groupBy(*claims.columns).agg((F.first("sure") + F.sum("won")).alias("quota"))


def mix_sources(docs: DataFrame, seed: int = 7) -> DataFrame:
    """How many words of every document the mix takes.

    Returns one row for each row of docs: doc_id, text_hash, size, source_size,
    target and taken. A document counts at most twice, and rows with equal
    content are taken independently. Null texts have size 0. A null source is a
    source of its own, the last in order. The seed fixes the choice.
    """
    sizes = cut_lineage(docs.select(
        "doc_id", "source", text_hash(),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = source_targets(sizes)
    blocks = F.round(F.sum("claim").over(Window.partitionBy()) / BLOCK)
    sources = cut_lineage(
        apportion(targets.withColumn("claim", F.col("target")), [], "source", blocks)
        .withColumn("shards", F.ceil(F.col("documents") / DOCUMENTS_PER_SHARD)).drop("claim"))
    same_source = F.col("s.source").eqNullSafe(F.col("d.source"))
    # There is one row for each source; Spark sends them to all tasks when they are few.
    placed = cut_lineage(
        sizes.alias("d").join(sources.alias("s"), same_source).select("d.*", "source_size", "target", "quota", "shards")
        .withColumn("shard", F.pmod(F.xxhash64("doc_id", "text_hash"), "shards")))
    shards = placed.groupBy("source", "shard").agg(
        F.sum("size").alias("claim"), F.first("quota").alias("source_quota"))
    quotas = apportion(shards, ["source"], "shard", F.col("source_quota")).select(
        F.col("source").alias("quota_source"), F.col("shard").alias("quota_shard"),
        F.col("claim").alias("shard_size"),
        F.least(F.col("quota") * BLOCK, F.col("claim") * MOST_REPEATS).alias("words"))
    seeded = Window.partitionBy("source", "shard").orderBy(
        F.xxhash64("doc_id", "text_hash", F.lit(seed)), "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("words") / F.col("shard_size"))).otherwise(0)
    rest = F.col("words") - rounds * F.col("shard_size")
    part = F.greatest(F.lit(0), F.least(F.col("end"), rest) - F.col("end") + F.col("size"))
    return (
        placed.withColumn("end", F.sum("size").over(seeded))
        .join(quotas, F.col("source").eqNullSafe(F.col("quota_source")) & (F.col("shard") == F.col("quota_shard")))
        .select("doc_id", "text_hash", "size", "source_size", "target",
                (rounds * F.col("size") + part).cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mix as documents: each row of docs as often as the mix takes it.

    The one document of a shard that the mix takes in part is there if at least
    half of its words are taken."""
    repeats = F.round(F.col("taken") / F.col("size")).cast("int")
    taken = (mix_sources(docs, seed).where("taken > 0").withColumn("_repeats", repeats).where("_repeats > 0")
             .groupBy("doc_id", "text_hash").agg(F.max("_repeats").alias("_repeats")))
    return (matching(docs, taken).withColumn("_repeat", F.explode(F.sequence(F.lit(1), F.col("_repeats"))))
            .select(*docs.columns))
