"""Exact duplicates by a minimal perfect hash over known text digests.

Texts are equal when they are identical without ASCII white space. Their SHA-256
digests are dealt over shards. Each shard of the known digests gets a minimal
perfect hash: a function that sends its n digests to the slots 0 to n - 1. A slot
holds the full digest and says which document stays for it. A lookup computes one
slot and compares the digest there, so a digest outside the index is never taken
for a member.

The function is a cascade of bit arrays. A digest that is alone at its position
in the first array stays there; the others go on to the next, smaller one. The
slot is the number of set bits before the position.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstack.llm.rows import keep_once, text_hash
from capstack.llm.schemas import with_columns
from capstack.llm.shingles import mix
from capstack.session import cut_lineage

DIGESTS_PER_SHARD = 100_000
#: Bits of an array for each digest that reaches it.
BITS_PER_DIGEST = 2
WHITE_SPACE = " \t\n\x0b\x0c\r"


class PerfectHash:
    """Slots 0 to n - 1 for n distinct digests of 32 bytes."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0] + [int(level.sum()) for level in levels])

    @staticmethod
    def _positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        halves = digests.view("<u8").reshape(len(digests), 4)
        return (mix(halves[:, 0] + np.uint64(level) * halves[:, 1]) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, digests: np.ndarray) -> PerfectHash:
        levels = []
        while len(digests):
            size = BITS_PER_DIGEST * len(digests) + 1
            at = cls._positions(digests, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            digests = digests[~alone[at]]
        return cls(levels)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Each digest's slot; -1 where it is surely not a member."""
        slots = np.full(len(digests), -1, np.int64)
        left = np.arange(len(digests))
        for number, level in enumerate(self.levels):
            at = self._positions(digests[left], number, len(level))
            here = level[at]
            slots[left[here]] = self.before[number] + (np.cumsum(level) - 1)[at[here]]
            left = left[~here]
        return slots


def _matrix(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint8).reshape(len(digests), 32)


def text_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, points, digest) of every row; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text_hash(), F.length(text).cast("long").alias("points"),
                       F.unhex(F.sha2(F.translate(text, WHITE_SPACE, ""), 256)).alias("digest"))


def _stays() -> Column:
    """Of equal texts the longest original stays, then the smallest doc_id."""
    return F.min(F.struct((-F.col("points")).alias("points"), F.col("doc_id").isNull().alias("missing"),
                          "doc_id", "text_hash"))


def _groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(_stays().alias("stays"), F.count("*").alias("copies")).select(
        "digest", F.col("stays.doc_id").alias("keep_id"), F.col("stays.text_hash").alias("keep_hash"), "copies")


def digest_index(digests: DataFrame) -> DataFrame:
    """The index over the distinct digests of a table made by text_digests: one
    row for each slot, with its shard, slot, digest and group, and in slot 0
    the bit arrays of the shard's perfect hash."""
    groups = cut_lineage(_groups(digests))
    shards = max(1, round(groups.count() / DIGESTS_PER_SHARD))
    schema = with_columns(groups, "shards int, shard int, slot long, bits array<binary>")

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        digests = _matrix(shard["digest"])
        hashed = PerfectHash.build(digests)
        shard = shard.assign(slot=hashed.slots(digests), bits=None).sort_values("slot", ignore_index=True)
        shard.at[0, "bits"] = [level.tobytes() for level in hashed.levels]
        return shard

    return (groups.withColumn("shards", F.lit(shards)).withColumn("shard", _shard(F.lit(shards)))
            .groupBy("shard").applyInPandas(build, schema))


def _shard(shards: Column) -> Column:
    return F.pmod(F.xxhash64("digest"), shards).cast("int")


def look_up(digests: DataFrame, index: DataFrame) -> DataFrame:
    """(digest, keep_id, keep_hash, copies, known) for each distinct digest of a table.

    A digest in the index gets the document and count recorded there. Any other
    digest forms a group of its own rows."""
    found_schema = with_columns(index.select("digest", "keep_id", "keep_hash", "copies"), "known boolean")

    columns = found_schema.names

    def find(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if asked.empty:
            return asked.assign(known=False)[columns]
        found = np.zeros(len(asked), bool)
        if len(known):
            known = known.sort_values("slot", ignore_index=True)
            hashed = PerfectHash([np.frombuffer(level, bool) for level in known["bits"].iloc[0]])
            digests = _matrix(asked["digest"])
            slots = hashed.slots(digests)
            found = (slots >= 0) & (_matrix(known["digest"])[slots] == digests).all(axis=1)
            for column in ("keep_id", "keep_hash", "copies"):
                recorded = known[column].to_numpy()[np.maximum(slots, 0)]
                asked[column] = np.where(found, recorded, asked[column].to_numpy())
        return asked.assign(known=found)[columns]

    shards = index.agg(F.coalesce(F.max("shards"), F.lit(1))).first()[0]
    return (_groups(digests).withColumn("shard", _shard(F.lit(shards))).groupBy("shard")
            .cogroup(index.groupBy("shard")).applyInPandas(find, found_schema))


def exact_duplicate_groups(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """The group of equal texts that each row of docs belongs to.

    history is the table whose documents are known already; without one, docs
    itself is. Returns (doc_id, keep_id, group_size, kept, text_sha256, text_hash),
    one row for each row of docs. keep_id is the document that stays: the known one for
    a known text, otherwise the longest original text among the new rows, then
    the smallest doc_id. group_size counts the rows it was chosen from. Null
    texts count as empty and are equal to each other.
    """
    digests = cut_lineage(text_digests(docs))
    index = cut_lineage(digest_index(digests if history is None else text_digests(history)))
    return (
        digests.join(look_up(digests, index), "digest")
        .select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("text_hash") == F.col("keep_hash"))
                 & (F.lit(history is None) | ~F.col("known"))).alias("kept"),
                F.lower(F.hex("digest")).alias("text_sha256"), "text_hash")
    )


def drop_exact_duplicates(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """The rows of docs that stay, one for each text that history lacks."""
    return keep_once(docs, exact_duplicate_groups(docs, history).where("kept"))
