"""A toxicity classifier over character n-grams.

A text's features are its runs of LENGTHS characters, hashed to FEATURES numbers
and counted as often as they occur. Each feature is scaled by its naive Bayes log-count ratio, the logarithm
of how much more common it is in toxic than in other texts, and a logistic
regression is fitted on the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstack.session import cut_lineage

LENGTHS = (4, 5)
FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
#: The model is fitted on at most this many labelled documents, drawn by a hash
#: of their ids. It bounds what the driver holds to about 50 MB.
TRAINING_DOCUMENTS = 4000
#: The fit goes through them in parts, which bounds its working memory.
DOCUMENTS_AT_ONCE = 200
STEPS = 40
STEP_SIZE = 0.05
PENALTY = 1e-4

_FACTORS = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(max(LENGTHS))], np.uint64)
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)


def features(text: str | None) -> np.ndarray:
    """The feature of every run of a text, with a space before and behind it."""
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    runs, found = np.zeros(len(points), np.uint64), []
    for i in range(max(LENGTHS)):
        kept = max(0, len(points) - i)
        runs = runs[:kept] + points[i:] * _FACTORS[i]
        if i + 1 in LENGTHS:
            found.append(runs)
    runs = np.concatenate(found)
    return (((runs ^ (runs >> np.uint64(29))) * _SPREAD) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def _training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(toxic, features, counts) of the documents that the model is fitted on."""
    chosen = (labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counted = [np.unique(features(t), return_counts=True) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "features": [f.tobytes() for f, _ in counted],
                                "counts": [c.astype(np.int32).tobytes() for _, c in counted]})

    # The chosen labels have a fixed bound, so every task can hold them.
    return cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
                       .mapInPandas(extract, "toxic int, features binary, counts binary")
                       .where("length(features) > 0"))


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Feature weights and the constant term of the classifier.

    labels has doc_id and toxic. Texts too short for a feature teach nothing. If
    the rest do not hold both classes, every text gets the share of toxic texts,
    or 0 without any labels."""
    parts = []
    for rows in batched(_training_rows(docs, labels).toLocalIterator(), DOCUMENTS_AT_ONCE):
        sizes = np.array([len(r["features"]) // 4 for r in rows])
        parts.append((np.array([r["toxic"] for r in rows], float), sizes, np.cumsum(sizes) - sizes,
                      np.frombuffer(b"".join(r["features"] for r in rows), np.int32),
                      np.frombuffer(b"".join(r["counts"] for r in rows), np.int32).astype(np.float32)))
    n_toxic = sum(toxic.sum() for toxic, *_ in parts)
    n_other = sum((1 - toxic).sum() for toxic, *_ in parts)
    if not (n_toxic and n_other):
        return np.zeros(FEATURES, np.float32), 20.0 if n_toxic else -20.0
    sides = np.ones((2, FEATURES))
    for toxic, sizes, _, found, times in parts:
        sides[0] += np.bincount(found, times * np.repeat(toxic, sizes), FEATURES)
        sides[1] += np.bincount(found, times * np.repeat(1 - toxic, sizes), FEATURES)
    ratio = np.log(sides[0] / sides[0].sum()) - np.log(sides[1] / sides[1].sum())
    for _, sizes, starts, found, times in parts:  # from here on times holds the scaled features
        times *= ratio[found] / np.repeat(np.sqrt(np.add.reduceat(times, starts)), sizes)

    # Both classes weigh the same; Adam steps need no tuning to the scale.
    weights = np.append(np.ones(FEATURES), 0.0)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        slope = np.append(PENALTY * weights[:-1], 0.0)
        for toxic, sizes, starts, found, scaled in parts:
            margin = np.add.reduceat(scaled * weights[found], starts) + weights[-1]
            share = np.where(toxic > 0, 0.5 / n_toxic, 0.5 / n_other)
            error = share * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic)
            slope[:-1] += np.bincount(found, scaled * np.repeat(error, sizes), FEATURES)
            slope[-1] += error.sum()
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= STEP_SIZE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return (weights[:-1] * ratio).astype(np.float32), float(weights[-1])


def toxicity_scores(docs: DataFrame, labels: DataFrame, text: Column | str = "text") -> DataFrame:
    """docs with a column toxicity from 0 to 1, higher for likelier toxic texts.

    labels are the labelled documents to learn from. Null texts score as empty
    ones. A column of docs named toxicity is replaced."""
    weights, constant = fit(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = [features(t) for t in texts]
        margin = np.array([shared.value[f].sum() / max(1, len(f)) ** 0.5 for f in found]) + constant
        return pd.Series(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

    return docs.withColumn("toxicity", score(text))
