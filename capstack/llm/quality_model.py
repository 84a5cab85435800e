"""A quality classifier: perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney model, trained on all trusted text.
It scores every word given the two words before it, and falls back from runs of three
words to pairs, to single words and to a model over runs of four characters, which
also knows words that were never seen.

The logarithm of a text's probability is a sum of weights, one for each run of one to
three words that the model knows. So texts and model meet in one join by run.

- Runs that make up more than one in FREQUENT of the trusted text are sent to all
  tasks. There can be no more than FREQUENT of each length, whatever the corpus.
- All other runs of the documents are joined with the weights, spread by run.
- Characters fall into 48 symbols, so the character model has 48^4 probabilities
  (21 MB), and every task can hold it.

A document is rejected when its perplexity per character is above a quantile of
the trusted text of its own language. The quantile is taken on trusted documents
that the model has not seen, and drawn towards that of all languages, the more so
the fewer documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstack.llm.rows import stored
from capstack.llm.shingles import hashed_runs, mix
from capstack.session import cut_lineage

ORDER = 4
SYMBOLS = 48
#: The part of trusted documents that sets the thresholds instead of the model.
HELD_OUT = 0.2
#: Trusted text that may lie above its language's threshold.
QUANTILE = 0.995
#: The threshold of all languages counts like so many documents in that of each one.
SHARED_DOCUMENTS = 20
TEXTS_PER_COUNT = 500
#: Runs of words at least this frequent, one in so many, are looked up without a join.
FREQUENT = 1_000_000
#: So many ids of trusted documents (about 40 MB) are sent to all tasks; more are joined.
SENT_TO_ALL = 2_000_000
#: Stand for the start and the end of a text among its words.
START, END = np.uint64(1), np.uint64(2)
_FIRST, _PAIR = np.uint64(0x9FB21C651E98DF25), np.uint64(0xD6E8FEB86659FD93)


def _symbol(character: str) -> int:
    """White space is 0, then a-z, capitals, digits, full stop and comma; other
    letters share 12 symbols and other characters 5, by code point."""
    if character.isspace():
        return 0
    if "a" <= character <= "z":
        return ord(character) - ord("a") + 1
    if character.isupper():
        return 27
    if character.isdigit():
        return 28
    if character in ".,":
        return 29 + ".,".index(character)
    return 31 + ord(character) % 12 if character.isalpha() else 43 + ord(character) % 5


_FIRST_SYMBOLS = np.array([_symbol(chr(c)) for c in range(0x3000)], np.int32)


def character_runs(text: str | None) -> np.ndarray:
    """For every character of a text the number of the run of four that ends there.

    A run does not reach back over white space, so a word is always spelled alike.
    Two spaces are added, one that closes the last word and one for the text's end."""
    if not text:
        return np.zeros(0, np.int32)
    points = _points(text + "  ")
    known = points < len(_FIRST_SYMBOLS)
    symbols = np.where(known, _FIRST_SYMBOLS[np.where(known, points, 0)], 31 + points % 12).astype(np.int32)
    runs, in_word, letters = symbols.copy(), np.ones(len(points), bool), ~_is_space(points)
    for back in range(1, ORDER):
        in_word[back:] &= letters[:-back]
        runs[back:] += np.where(in_word[back:], symbols[:-back], 0) * SYMBOLS ** back
    return runs


def _points(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")


def _is_space(points: np.ndarray) -> np.ndarray:
    return (points == 32) | (points >= 9) & (points <= 13)


def _words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, start and end of every word of a text."""
    points = _points(text)
    space = np.concatenate([[True], _is_space(points), [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    return hashed_runs(points, edges[::2], edges[1::2]), edges[::2], edges[1::2]


def _word_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of a text with its start and end, and the hashes of all runs of two and three."""
    words = np.concatenate([[START, START], words, [END]]).astype(np.uint64)
    pairs = mix(words[:-1] * _FIRST + words[1:])
    return words, pairs, mix(pairs[:-1] * _PAIR + words[2:])


def _spelled(text: str | None, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Every word with the logarithm of its characters and the space behind it, and that of the text."""
    words, first, end = _words(text)
    sums = np.concatenate([[0.0], np.cumsum(characters[character_runs(text)], dtype=float)])
    return words, sums[end + 1] - sums[first] if len(words) else np.zeros(0), sums[-1]


def trusted_counts(docs: DataFrame) -> DataFrame:
    """(of_words, context, middle, last, times) of all runs of three words and all runs
    of characters in one pass over the texts; each task adds up its own first.

    Of three words context is the hash of the first two. Of characters it is the run."""
    names = ["context", "middle", "last"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SYMBOLS ** ORDER, np.int64)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_PER_COUNT):
                texts = [t for t in batch["text"].iloc[start:start + TEXTS_PER_COUNT] if t]
                if not texts:
                    continue
                total += np.bincount(np.concatenate([character_runs(t) for t in texts]), minlength=len(total))
                runs = [_word_runs(_words(t)[0]) for t in texts]
                every, *columns = [np.concatenate(c).view(np.int64) for c in zip(
                    *((triples, pairs[:-1], words[1:-1], words[2:]) for words, pairs, triples in runs))]
                _, at, times = np.unique(every, return_index=True, return_counts=True)
                yield pd.DataFrame({"of_words": True} | {n: c[at] for n, c in zip(names, columns)} | {"times": times})
        run = np.flatnonzero(total)
        yield pd.DataFrame({"of_words": False, "context": run, "middle": 0, "last": 0, "times": total[run]})

    parts = docs.select("text").mapInPandas(
        count, "of_words boolean, context long, middle long, last long, times long")
    return parts.groupBy("of_words", "context", "last").agg(F.max("middle").alias("middle"), F.sum("times").alias("times"))


def _with_hashes(counts: DataFrame) -> DataFrame:
    """Counts of three words with run, their hash, and lower, that of the last two. They
    follow from the other columns, so they are neither shuffled nor stored."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            context, middle, last = (batch[n].to_numpy().view(np.uint64) for n in ("context", "middle", "last"))
            yield batch.assign(run=mix(context * _PAIR + last).view(np.int64),
                               lower=mix(middle * _FIRST + last).view(np.int64))

    return counts.select("context", "middle", "last", "times").mapInPandas(
        add, "context long, middle long, last long, times long, run long, lower long")


def _discounts(counts: DataFrame) -> list[float]:
    """The amounts taken from runs counted once, twice and more often."""
    n1, n2, n3, n4 = counts.agg(*(F.count_if(F.col("count") == k) for k in (1, 2, 3, 4))).first()
    if not (n1 and n2 and n3):
        return [0.5, 0.5, 0.5]  # too few rare runs to estimate them
    y = n1 / (n1 + 2 * n2)
    amounts = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return [min(max(amount, 0.05), k - 0.05) for k, amount in enumerate(amounts, 1)]


def _taken(counts: DataFrame) -> Column:
    amounts = _discounts(counts)
    return reduce(lambda rest, k: F.when(F.col("count") == k, amounts[k - 1]).otherwise(rest),
                  (2, 1), F.lit(amounts[2]))


def _order_terms(counts: DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Of one order: each run's discounted share of its context, and the weight
    that each context leaves to the next lower order."""
    taken = _taken(counts)
    counts = counts.select("run", "count", taken.alias("taken"), F.expr(f"run div {SYMBOLS}").alias("context"))
    contexts = counts.groupBy("context").agg(
        F.sum("count").alias("total"), (F.sum("taken") / F.sum("count")).alias("left"))
    shares = counts.join(contexts, "context").select(
        "run", ((F.col("count") - F.col("taken")) / F.col("total")).alias("share"))
    return shares.toPandas(), contexts.select("context", "left").toPandas()


def fit_characters(counts: DataFrame) -> np.ndarray:
    """The natural logarithm of each run's probability given its first characters.

    Without any text all characters are equally likely."""
    terms = []
    for order in range(ORDER, 0, -1):
        terms.append(_order_terms(counts))
        # A lower order counts in how many different contexts a run occurs.
        counts = cut_lineage(counts.groupBy((F.col("run") % SYMBOLS ** (order - 1)).alias("run"))
                             .agg(F.count("*").alias("count")))
    probability = np.full(1, 1 / SYMBOLS, np.float32)
    for order, (shares, contexts) in enumerate(reversed(terms), 1):
        left = np.ones(SYMBOLS ** (order - 1), np.float32)
        left[contexts["context"]] = contexts["left"]
        lower = np.broadcast_to(probability, SYMBOLS) if order == 1 else np.tile(probability, SYMBOLS)
        probability = np.repeat(left, SYMBOLS) * lower
        probability[shares["run"]] += shares["share"].to_numpy(np.float32)
    return np.log(probability)


class Model(NamedTuple):
    """characters: logarithms by run. weights: (run, weight) of every known run of
    one to three words. frequent and frequent_weights: the most frequent of them,
    sorted. rest: the logarithm of what the discounts leave to the characters."""
    characters: np.ndarray
    weights: DataFrame
    frequent: np.ndarray
    frequent_weights: np.ndarray
    rest: float


def _spellings(docs: DataFrame, characters: np.ndarray) -> DataFrame:
    """(run, logarithm) of every different word, and of the end of a text, by its characters."""
    shared = docs.sparkSession.sparkContext.broadcast(characters)

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_PER_COUNT):
                found = [_spelled(t, shared.value)[:2] for t in batch["text"].iloc[start:start + TEXTS_PER_COUNT]]
                words, at = np.unique(np.concatenate([[END], *(w for w, _ in found)]).astype(np.uint64), return_index=True)
                logarithms = np.concatenate([shared.value[:1], *(x for _, x in found)])
                yield pd.DataFrame({"run": words.view(np.int64), "logarithm": logarithms[at]})

    # Sums of different texts round differently, so the least is taken.
    return docs.select("text").mapInPandas(spell, "run long, logarithm double").groupBy("run").agg(
        F.min("logarithm").alias("logarithm"))


def _weigh(counts: DataFrame, contexts: DataFrame, taken: Column, lower: DataFrame) -> DataFrame:
    """(run, logarithm, weight, times): the probability of each run's last word, and
    what it gains over the next shorter run."""
    rest = F.log("left") + F.col("lower_logarithm")
    return (
        counts.withColumn("kept", F.col("count") - taken).join(contexts.drop("times"), "context")
        .join(lower.select(F.col("run").alias("lower"), F.col("logarithm").alias("lower_logarithm")), "lower")
        .withColumn("rest", rest).withColumn("logarithm", F.log(F.col("kept") / F.col("total") + F.exp("rest")))
        .select("run", "logarithm", (F.col("logarithm") - F.col("rest")).alias("weight"), "times"))


def fit(docs: DataFrame) -> Model:
    """The model of all texts of docs; without any, all characters are equally likely."""
    both = stored(trusted_counts(docs))
    characters = fit_characters(both.where("not of_words").select(
        F.col("context").alias("run"), F.col("times").alias("count")))
    triples = _with_hashes(both.where("of_words")).withColumn("count", F.col("times"))
    # A shorter run counts after how many different words it occurs.
    pairs = stored(triples.groupBy(F.col("lower").alias("run")).agg(
        F.max("middle").alias("context"), F.max("last").alias("lower"), F.count("*").alias("count"),
        F.sum("times").alias("times")))
    words = stored(pairs.groupBy(F.col("lower").alias("run")).agg(
        F.count("*").alias("count"), F.sum("times").alias("times"))
        .withColumns({"context": F.lit(0), "lower": F.col("run")}))
    lower, weights, rest, total = _spellings(docs, characters), [], 0.0, 0
    for counts in (words, pairs, triples):
        taken = _taken(counts)
        contexts = counts.groupBy("context").agg(
            F.sum("count").alias("total"), (F.sum(taken) / F.sum("count")).alias("left"), F.sum("times").alias("times"))
        if counts is words:
            whole = contexts.first()
            rest, total = (float(np.log(whole["left"])), whole["times"]) if whole else (0.0, 0)
            contexts = F.broadcast(contexts)
        else:
            weights.append(contexts.select(F.col("context").alias("run"), F.log("left").alias("weight"), "times"))
        lower = _weigh(counts, contexts, taken, lower)
        if counts is not triples:
            lower = stored(lower)
        weights.append(lower.select("run", "weight", "times"))
    known = stored(reduce(DataFrame.unionByName, weights).groupBy("run").agg(
        F.sum("weight").alias("weight"), F.max("times").alias("times")))
    frequent = known.where(F.col("times") > total / FREQUENT).select("run", "weight").toArrow()
    runs, values = (frequent[name].to_numpy() for name in ("run", "weight"))
    order = np.argsort(runs)
    return Model(characters, known.select("run", "weight"), runs[order], values[order], rest)


def document_key() -> Column:
    """Rows with equal id and text share a key; their perplexity is the same."""
    return F.xxhash64("doc_id", "text")


def perplexities(docs: DataFrame, model: Model) -> DataFrame:
    """(key, perplexity) of every different document; 1 for a text without characters."""
    shared = docs.sparkSession.sparkContext.broadcast((*model[:1], *model[2:]))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row for each document with all that is known in the task, under its
        own key as run, and one for each different run whose weight must be looked up.
        Amounts are shares of a character."""
        characters, frequent, weights, rest = shared.value
        for batch in batches:
            for start in range(0, len(batch), TEXTS_PER_COUNT):
                rows = []
                for key, text in zip(batch["key"].iloc[start:start + TEXTS_PER_COUNT],
                                     batch["text"].iloc[start:start + TEXTS_PER_COUNT]):
                    if not text:
                        rows.append((np.array([key]), np.zeros(1), key))
                        continue
                    words, _, spelled = _spelled(text, characters)
                    every, pairs, triples = _word_runs(words)
                    runs, times = np.unique(np.concatenate([every[1:], pairs, triples]).view(np.int64), return_counts=True)
                    at = np.searchsorted(frequent, runs)
                    known = np.append(frequent, 0)[at] == runs
                    known &= at < len(frequent)
                    total = spelled + rest * (len(words) + 1) + (weights[at[known]] * times[known]).sum()
                    rows.append((np.append(runs[~known], key), np.append(times[~known], total) / len(text), key))
                sizes = [len(runs) for runs, *_ in rows]
                yield pd.DataFrame({
                    "key": np.repeat([key for *_, key in rows], sizes), "run": np.concatenate([r[0] for r in rows]),
                    "amount": np.concatenate([r[1] for r in rows]),
                    "whole": np.isin(np.arange(sum(sizes)), np.cumsum(sizes) - 1)})

    parts = docs.select(document_key().alias("key"), "text").mapInPandas(
        score, "key long, run long, amount double, whole boolean")
    logarithm = F.when(F.col("whole"), F.col("amount")).otherwise(F.col("amount") * F.coalesce("weight", F.lit(0.0)))
    return (parts.join(model.weights, "run", "left").groupBy("key")
            .agg(F.exp(-F.sum(logarithm) / F.count_if("whole")).alias("perplexity")))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """docs with the columns perplexity, perplexity_limit and good_quality.

    labels has doc_id and quality, 1 for trusted documents. Null and empty texts
    have perplexity 1 and pass. Without trusted documents everything passes.
    Columns of docs with these names are replaced.
    """
    trusted = (labels.where("quality = 1").select("doc_id").distinct()
               .withColumn("held_out", F.pmod(F.xxhash64("doc_id"), F.lit(1000)) < 1000 * HELD_OUT))
    taught = trusted.where("not held_out")
    if taught.count() <= SENT_TO_ALL:
        taught = F.broadcast(taught)
    model = fit(docs.select("doc_id", "text").join(taught, "doc_id", "left_semi"))
    scores = stored(perplexities(docs, model)).withColumnRenamed("key", "_key")
    judged = docs.drop("perplexity").withColumn("_document", document_key()).join(
        scores, F.col("_document") == F.col("_key")).drop("_document", "_key")
    # One row for each language and one for all of them.
    limits = (
        judged.select("doc_id", "lang", F.log("perplexity").alias("logarithm"))
        .join(trusted.where("held_out"), "doc_id", "left_semi")
        .rollup("lang").agg(F.percentile_approx("logarithm", QUANTILE, 10_000).alias("limit"),
                            F.count("*").alias("documents"), F.grouping("lang").alias("overall")).collect()
    )
    overall = next((r["limit"] for r in limits if r["overall"] and r["limit"] is not None), float("inf"))
    limit = F.lit(float(overall))
    for r in limits:
        if not r["overall"] and r["lang"] is not None:
            drawn = (r["documents"] * r["limit"] + SHARED_DOCUMENTS * overall) / (r["documents"] + SHARED_DOCUMENTS)
            limit = F.when(F.col("lang") == r["lang"], drawn).otherwise(limit)
    return (judged.withColumn("perplexity_limit", F.exp(limit))
            .withColumn("good_quality", F.col("perplexity") <= F.greatest("perplexity_limit", F.lit(1.0))))
