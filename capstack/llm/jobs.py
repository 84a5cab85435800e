"""Jobs that apply the operators of this package to the tables of a folder.

Each job is a function of (spark, folder) and covers every row and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstack.llm import (
    exact_duplicates,
    licenses,
    main_text,
    mixing,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    ranked_search,
    secrets,
    token_counts,
    toxicity,
)

TOKENIZER_FILE = "byte_bpe_50k.json"
#: One of so many labelled documents is kept back to test the toxicity classifier.
TOXICITY_FOLDS = 5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under the trusted text, and the verdict."""
    judged = quality_model.judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", "lang", "perplexity", "perplexity_limit", "good_quality")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_path())


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the equal text that stays for it."""
    groups = exact_duplicates.exact_duplicate_groups(table(spark, folder, "documents"))
    return groups.drop("text_hash")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of similar texts that it belongs to."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents")).drop("text_hash")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word, line and symbol counts and the rules' verdict."""
    judged = quality_rules.apply_rules(table(spark, folder, "documents").select("doc_id", "text"))
    return judged.drop("text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    return mixing.mix_sources(table(spark, folder, "documents")).drop("text_hash")


def toxicity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labels that are not held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(TOXICITY_FOLDS)) == 0
    labels = table(spark, folder, "labels").where(~held_out)
    scored = toxicity.toxicity_scores(table(spark, folder, "documents").select("doc_id", "text"), labels)
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def license_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of a document that reads like a licence notice."""
    return licenses.license_notices(table(spark, folder, "documents"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Everything in a document that may be a leaked secret, with the forest's verdict."""
    return secrets.scan(table(spark, folder, "documents"))


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens every document has, and whether it exceeds a context of 512."""
    counted = token_counts.count_tokens(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_path())
    return counted.drop("text")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item, to find where it leaked from."""
    return ranked_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
