"""Near-duplicate documents by bottom-k sketches of word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets is
at least 0.75. One hash function gives every shingle a number; a document's
sketch is its SKETCH smallest numbers. The steps are:

1. Documents with equal shingle sets form one node, so exact copies cost
   nothing later.
2. Inverted lists say which nodes retain each number. Linked nodes share at
   least SHARED retained numbers (it fails for fewer than one linked pair in
   100,000), so a node needs to appear only in the lists of its rarest numbers:
   frequent passages in otherwise different texts bring no candidates. Of lists
   with the same members, one stands for all.
3. Each node is compared with its lists' most typical node. That links most
   members of a family of copies without comparing them all.
4. What the links of step 3 have not joined is compared in full: short lists
   pair by pair, long lists in blocks that return links only.

A comparison first estimates the similarity from the sketch of the union and
then confirms it on the full sets. No list, family or partner count is capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstack.llm.components import connected_components
from capstack.llm.rows import keep_once, text_hash
from capstack.llm.shingles import shingle_sets
from capstack.session import cut_lineage

SKETCH = 64
SHARED = SKETCH // 2
#: A linked pair's estimate lies below this less than once in 100,000 times.
LEAST_ESTIMATE = 0.5
#: Lists up to this length are compared pair by pair, longer ones in blocks.
SHORT_LIST = 32
BLOCK = 512
#: So many document ids (about 40 MB) are sent to all tasks to pick texts; more are joined.
SENT_TO_ALL = 2_000_000


def _node(shingles: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def shingle_sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_shingles, node, sketch) of every row of docs.

    node names the shingle set; it is null and the sketch empty for a text that
    is null or has no words."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(len(s), _node(s) if len(s) else None, s[:SKETCH].view(np.int64))
                    for s in shingle_sets(batch["text"].tolist())]
            sizes, nodes, sketches = zip(*rows) if rows else ((), (), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "n_shingles": sizes,
                                "node": pd.array(nodes, "Int64"), "sketch": sketches})

    return docs.select("doc_id", text_hash(), "text").mapInPandas(
        sketch, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                "text_hash long, n_shingles long, node long, sketch array<long>")


def _rare_values(nodes: DataFrame) -> DataFrame:
    """(value, node, typical, length, pivot): the inverted lists, each node only
    in those of its rarest retained numbers, and only different lists of two or more."""
    values = nodes.select("node", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    frequent = values.groupBy("value").agg(F.count("*").alias("df")).where("df > 1")
    shared = (
        values.join(frequent, "value")
        .groupBy("node", "kept").agg(F.array_sort(F.collect_list(F.struct("df", "value"))).alias("shared"))
    )
    # A node's unshared numbers are its rarest ones and use up their places first.
    places = F.col("kept") - F.greatest(F.lit(1), F.floor(F.col("kept") * SHARED / SKETCH)) + 1
    rows = cut_lineage(
        shared.withColumn("typical", F.aggregate("shared", F.lit(0.0), lambda s, x: s + F.log(x["df"])))
        .withColumn("free", (places - F.col("kept") + F.size("shared")).cast("int"))
        .where("free > 0")
        .select("node", "typical", F.explode(F.slice("shared", F.lit(1), F.col("free"))).alias("entry"))
        .select("node", "typical", F.col("entry.value").alias("value"))
    )
    lists = rows.groupBy("value").agg(
        F.count("*").alias("length"), F.max(F.struct("typical", "node"))["node"].alias("pivot"),
        F.bit_xor(F.xxhash64("node")).alias("members"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("members_again"))
    different = (lists.where("length > 1").groupBy("length", "pivot", "members", "members_again")
                 .agg(F.min("value").alias("value")).select("value", "length", "pivot"))
    return cut_lineage(rows.join(different, "value"))


def _full_sets(docs: DataFrame, nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """(node, shingles) of the nodes that occur in a list, read from one text each."""
    wanted = cut_lineage(
        nodes.join(rows.select("node").distinct(), "node", "left_semi").select(F.col("doc_id").alias("wanted")).distinct())
    if wanted.count() <= SENT_TO_ALL:
        wanted = F.broadcast(wanted)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [s for s in shingle_sets(batch["text"].tolist()) if len(s)]
            yield pd.DataFrame({"node": np.array([_node(s) for s in sets], np.int64),
                                "shingles": [s.tobytes() for s in sets]})

    # Texts without an id are found too.
    found = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi").mapInPandas(
        read, "node long, shingles binary")
    return cut_lineage(found.dropDuplicates(["node"]))


def _similar(x: np.ndarray, y: np.ndarray) -> bool:
    kept = min(SKETCH, max(len(x), len(y)))
    union = np.union1d(x[:SKETCH], y[:SKETCH])[:kept]
    both = np.isin(union, x[:SKETCH], assume_unique=True) & np.isin(union, y[:SKETCH], assume_unique=True)
    if both.mean() < LEAST_ESTIMATE:
        return False
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= 75 * (len(x) + len(y) - common)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose documents are similar."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = [_similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64))
                      for x, y in zip(batch["x"], batch["y"])]
            yield batch.loc[np.array(linked, bool), ["a", "b"]]

    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"), F.length("shingles").alias("x_size"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"), F.length("shingles").alias("y_size"))
    # Sets whose sizes differ by more than a quarter cannot be similar enough.
    sized = (F.least("x_size", "y_size") * 100 >= F.greatest("x_size", "y_size") * 75)
    return (pairs.join(first, "a").join(second, "b").where(sized)
            .select("a", "b", "x", "y").mapInPandas(compare, "a long, b long"))


def _incidence(sets: list[np.ndarray], known: np.ndarray) -> np.ndarray:
    found = np.zeros((len(sets), len(known)), np.float32)
    for i, shingles in enumerate(sets if len(known) else []):
        at = np.searchsorted(known, shingles)
        at[at == len(known)] = 0
        found[i, at[known[at] == shingles]] = 1
    return found


def _block_links(group: pd.DataFrame) -> pd.DataFrame:
    """Links between the loose members and all members of one pair of blocks."""
    left, right = group[group["loose_side"]], group[~group["loose_side"]]
    if left.empty or right.empty:
        return pd.DataFrame({"a": [], "b": []}).astype("int64")
    x = [np.frombuffer(s, np.uint64) for s in left["shingles"]]
    y = [np.frombuffer(s, np.uint64) for s in right["shingles"]]
    known, times = np.unique(np.concatenate(x + y), return_counts=True)
    known = known[times > 1]
    common = _incidence(x, known) @ _incidence(y, known).T
    total = np.array([len(s) for s in x])[:, None] + np.array([len(s) for s in y])[None, :]
    apart = left["component"].to_numpy()[:, None] != right["component"].to_numpy()[None, :]
    i, j = np.nonzero((100 * common >= 75 * (total - common)) & apart)
    return pd.DataFrame({"a": left["node"].to_numpy()[i], "b": right["node"].to_numpy()[j]})


def _long_list_links(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between components within long lists.

    The members outside a list's largest component are its loose ones; every
    loose member meets every member, in blocks, and only links leave a block."""
    parts = rows.groupBy("value", "component").agg(F.count("*").alias("members"))
    largest = parts.groupBy("value").agg(
        F.max(F.struct("members", "component")).alias("largest"), F.sum("members").alias("length"))

    def blocks(size: Column) -> Column:
        return F.greatest(F.lit(1), F.ceil(size / BLOCK)).cast("int")

    placed = (
        rows.join(largest, "value")
        .withColumn("loose_blocks", blocks(F.col("length") - F.col("largest.members")))
        .withColumn("all_blocks", blocks(F.col("length")))
        .withColumn("place", F.xxhash64("node"))
    )
    members = placed.select(
        "value", "node", "component", F.explode(F.sequence(F.lit(0), F.col("loose_blocks") - 1)).alias("i"),
        F.pmod("place", "all_blocks").cast("int").alias("j"), F.lit(False).alias("loose_side"))
    loose = placed.where("component != largest.component").select(
        "value", "node", "component", F.pmod("place", "loose_blocks").cast("int").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("all_blocks") - 1)).alias("j"), F.lit(True).alias("loose_side"))
    return (members.unionByName(loose).join(sets, "node")
            .groupBy("value", "i", "j").applyInPandas(_block_links, "a long, b long"))


def _links(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links (a, b) that join all similar nodes into their components."""
    rows = _rare_values(nodes)
    sets = _full_sets(docs, nodes, rows)
    stars = rows.where("node != pivot").select(
        F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()
    links = cut_lineage(_confirmed(stars, sets))
    joined = connected_components(links)
    rows = (rows.join(joined, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))
    mixed = (rows.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("value"))
    rows = cut_lineage(rows.join(mixed, "value", "left_semi"))

    short = rows.where(F.col("length") <= SHORT_LIST).select("value", "node", "component")
    other = short.toDF("value", "other", "other_component")
    pairs = (short.join(other, "value").where("node < other and component != other_component")
             .select(F.col("node").alias("a"), F.col("other").alias("b")).distinct())
    long = rows.where(F.col("length") > SHORT_LIST).select("value", "node", "component")
    return links.union(_confirmed(pairs, sets)).union(_long_list_links(long, sets))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of similar documents that each row of docs belongs to.

    Returns (doc_id, text_hash, n_shingles, component_id, kept), one row for each
    row of docs. component_id is the smallest doc_id that links can reach, the
    document itself included, and kept tells whether that is its own id. Texts
    that are null or have no words are linked with nothing. Rows that repeat a
    doc_id are documents of their own. A null doc_id counts as the largest.
    """
    sketches = cut_lineage(shingle_sketches(docs))
    nodes = cut_lineage(
        sketches.where("node is not null").groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")))
    joined = connected_components(_links(docs, nodes))
    lowest = nodes.select("node", "doc_id").join(joined, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    component_ids = lowest.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_node = lowest.join(component_ids, "component").select("node", "component_id")
    return (
        sketches.select("doc_id", "text_hash", "n_shingles", "node").join(by_node, "node", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "text_hash", "n_shingles", "component_id",
                F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of docs that stay, one document of each group."""
    return keep_once(docs, near_duplicate_groups(docs).where("kept"))
