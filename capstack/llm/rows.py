"""Choosing whole rows of a table by what operators decided about them."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstack.session import checkpoint_dir, cut_lineage


def text_hash() -> Column:
    """With doc_id it tells rows apart where a table repeats a doc_id."""
    return F.xxhash64("text").alias("text_hash")


def matching(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of docs whose doc_id and text_hash occur in chosen, joined with
    the other columns of chosen, whose names must start with an underscore."""
    chosen = chosen.withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash"))
    return docs.join(chosen, same)


def keep_once(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The chosen rows of docs, one of each set of rows with equal id and text.

    Only rows that really repeat are grouped, with partial results per task."""
    counted = chosen.groupBy("doc_id", "text_hash").agg(F.count("*").alias("_rows"))
    found = matching(docs, counted)
    again = found.where("_rows > 1").dropDuplicates(["_doc_id", "_text_hash"])
    return found.where("_rows = 1").unionByName(again).select(*docs.columns)


def stored(df: DataFrame) -> DataFrame:
    """df written as a Parquet table beside the checkpoints, which takes much less room
    than a checkpoint, and read again. Without a checkpoint folder it is kept by Spark."""
    folder = checkpoint_dir(df.sparkSession)
    if not folder:
        return cut_lineage(df)
    path = f"{folder}/table-{uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
