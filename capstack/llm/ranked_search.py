"""Ranked lexical search by branch and bound over trees of documents.

Every query is held against all documents, and its best ones are returned by score. A
document is first reduced to the terms that occur in some query. Each task then puts its
documents into trees like those of frequent pattern mining: a document's terms, the most
frequent first, are its path from the root, so documents with equal beginnings share it.
A branch knows the highest frequency of every term below it and the lowest length factor.
Together they bound the score of every document below. The search of a query goes depth
first into the branch with the highest bound and leaves out branches that cannot reach
the best documents found so far, so most documents are never scored.

The score of a document is a sum over the terms of the query, with repeats:

    weight * (10^9 * times div (1000 * times + 8 * m))
    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    m      = 25 + 75 * n * N div L

times counts the term in the document and df the documents that hold it. n is the number
of terms of the document, N the number of documents with terms and L the sum of their n.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, pairwise
from math import ceil, floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capstack.session import cut_lineage

BEST = 10
#: Queries searched in one pass; more take further passes. It bounds what tasks hold.
QUERIES_AT_ONCE = 5000
#: Branches with at most so many documents are not divided.
LEAF = 100

#: Long texts are cut into words in parts of about so many bytes.
BYTES_AT_ONCE = 1 << 20
#: Keeps letters, digits and everything beyond ASCII in UTF-8, with A-Z in lower case.
_TERMS_ONLY = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> Iterator[bytes]:
    """The terms of a text in order, with A-Z in lower case; none for null."""
    spaced = (text or "").encode("utf-8", "surrogatepass").translate(_TERMS_ONLY)

    def parts() -> Iterator[list[bytes]]:
        start = 0
        while start < len(spaced):
            end = spaced.find(b" ", start + BYTES_AT_ONCE)
            end = len(spaced) if end < 0 else end
            yield spaced[start:end].split(b" ")
            start = end

    return filter(None, chain.from_iterable(parts()))


def term_vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, times) of every row of docs that has a term: how many it has,
    the numbers of those in numbers, and how often each occurs, as 32-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = Counter(map(shared.value.get, terms(text.as_py())))
                n = found.total()
                found.pop(None, None)
                rows.append((n, np.array([*found], "<u4").tobytes(), np.array([*found.values()], "<u4").tobytes()))
            n, known, times = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(known, pa.binary()), pa.array(times, pa.binary())],
                names=["doc_id", "n", "terms", "times"])

    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, terms binary, times binary").where("n > 0")


class Statistics(NamedTuple):
    """N, L and, by term number, df."""
    documents: int
    length: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([floor(1000 * log((2 * self.documents + 2) / (2 * df + 1))) for df in self.holding.tolist()], np.int64)


def statistics(vectors: DataFrame, n_terms: int) -> Statistics:
    """Each task adds up its own documents, so only sums are shuffled."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms + 2, np.int64)
        for batch in batches:
            total[:n_terms] += np.bincount(_numbers(batch["terms"]), minlength=n_terms)
            total[n_terms:] += batch.num_rows, np.sum(batch["n"].to_numpy())
        kept = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(total[kept])], names=["number", "total"])

    total = np.zeros(n_terms + 2, np.int64)
    for row in vectors.mapInArrow(add, "number long, total long").groupBy("number").agg(F.sum("total").alias("total")).collect():
        total[row["number"]] = row["total"]
    return Statistics(int(total[-2]), int(total[-1]), total[:-2])


def _numbers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").astype(np.int64)


def _parts_of_score(times: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What each term adds to a score for one unit of weight."""
    return (1_000_000_000 * times // (1000 * times + 8 * m)).astype(np.int32)


class Branch(NamedTuple):
    """A range of documents. parts has a row for each term that occurs below and a column for
    each of the branch's own branches, or for each document where it has none."""
    low: int
    high: int
    below: list[Branch]
    terms: np.ndarray
    parts: np.ndarray

    def scores(self, wanted: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The score of each document, or the highest that each branch can hold."""
        at = self.terms.searchsorted(wanted)
        at[at == len(self.terms)] = 0
        known = self.terms[at] == wanted
        return weights[known] @ self.parts[at[known]]


class DocumentTree:
    """The tree of some documents."""

    def __init__(self, m: np.ndarray, sizes: np.ndarray, ranks: np.ndarray, times: np.ndarray):
        """m and sizes hold each document's length factor and number of terms. ranks and
        times hold the terms of all documents, with ranks that ascend in a document."""
        ends = np.cumsum(sizes)
        paths = [path.tobytes() for path in np.split(ranks.astype(">u4"), ends[:-1])]
        #: The documents in the order of their paths; branches are ranges of it.
        self.order = np.array(sorted(range(len(m)), key=paths.__getitem__), np.int64)
        self.m, sizes = m[self.order], sizes[self.order]
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        moved = np.repeat(ends[self.order] - self.starts[1:], sizes) + np.arange(len(ranks))
        self.ranks, self.times = ranks[moved], times[moved]
        self.root, *_ = self._grow(0, len(m))

    def _grow(self, low: int, high: int) -> tuple[Branch, np.ndarray, int]:
        """A branch, the highest frequency below it of each of its terms, and the least m."""
        grown = [self._grow(*part) for part in self._divide(low, high)]
        if grown:
            found = np.concatenate([branch.terms for branch, *_ in grown])
            times = np.concatenate([highest for _, highest, _ in grown])
            rows = np.repeat(np.arange(len(grown)), [len(branch.terms) for branch, *_ in grown])
            m = np.array([least for *_, least in grown])
        else:
            inside = slice(self.starts[low], self.starts[high])
            found, times, m = self.ranks[inside], self.times[inside], self.m[low:high]
            rows = np.repeat(np.arange(high - low), np.diff(self.starts[low:high + 1]))
        terms, columns = np.unique(found, return_inverse=True)
        parts = np.zeros((len(terms), len(m)), np.int32)
        parts[columns, rows] = _parts_of_score(times, m[rows])
        highest = np.zeros(len(terms), np.int64)
        np.maximum.at(highest, columns, times)
        return Branch(low, high, [branch for branch, *_ in grown], terms, parts), highest, m.min()

    def _divide(self, low: int, high: int) -> list[tuple[int, int]]:
        """The branches of the documents low to high, where their paths first differ;
        small neighbours stay together. None for few documents and for equal paths."""
        if high - low <= LEAF:
            return []
        first, last = (self.ranks[self.starts[i]:self.starts[i + 1]] for i in (low, high - 1))
        shorter = min(len(first), len(last))
        differ = np.flatnonzero(first[:shorter] != last[:shorter])
        at = self.starts[low:high] + (differ[0] if len(differ) else shorter)
        steps = np.where(at < self.starts[low + 1:high + 1], self.ranks[np.minimum(at, len(self.ranks) - 1)], -1)
        cuts = low + np.flatnonzero(np.diff(steps)) + 1
        parts = [[low, low]]
        for start, end in pairwise([low, *cuts.tolist(), high]):
            if end - parts[-1][0] <= LEAF or parts[-1][0] == start:
                parts[-1][1] = end
            else:
                parts.append([start, end])
        return [tuple(part) for part in parts] if len(parts) > 1 else []

    def search(self, wanted: np.ndarray, weights: np.ndarray, doc_ids: list, best: list[tuple]) -> list[tuple]:
        """The BEST highest (score, doc_id) of these documents and of best."""
        waiting = [(np.inf, self.root)]
        while waiting:
            bound, branch = waiting.pop()
            least = best[-1][0] if len(best) == BEST else 1
            if bound < least:
                continue
            scores = branch.scores(wanted, weights)
            reached = np.flatnonzero(scores >= least)
            if branch.below:
                # The highest bound comes last and is taken next.
                waiting += [(scores[i], branch.below[i]) for i in reached[np.argsort(scores[reached])]]
            elif len(reached):
                found = [(int(scores[i]), doc_ids[self.order[branch.low + i]]) for i in reached]
                best = sorted(best + found, key=lambda x: (-x[0], x[1] is None, x[1]))[:BEST]
        return best


def _search_part(docs: DataFrame, queries: list[tuple], id_type: str) -> DataFrame:
    """(query, item_id, doc_id, score) of each query's best documents in each task."""
    counted = [(item_id, Counter(terms(text))) for item_id, text in queries]
    numbers = {term: i for i, term in enumerate(sorted({t for _, found in counted for t in found}))}
    vectors = cut_lineage(term_vectors(docs, numbers))
    known = statistics(vectors, len(numbers))
    rank = np.argsort(np.argsort(-known.holding, kind="stable"))
    weights = known.weights()
    asked = []
    for item_id, found in counted:
        wanted = np.array([numbers[t] for t in found], np.int64)
        asked.append((item_id, rank[wanted], weights[wanted] * np.array([*found.values()], np.int64)))
    shared = docs.sparkSession.sparkContext.broadcast((asked, rank))
    schema = f"query long, item_id {id_type}, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, rank = shared.value
        best: list[list[tuple]] = [[] for _ in asked]
        columns = None
        for batch in batches:
            columns = batch.schema
            sizes = np.array([len(x) // 4 for x in batch["terms"].to_pylist()], np.int64)
            ranks, rows = rank[_numbers(batch["terms"])], np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((ranks, rows))
            m = 25 + 75 * batch["n"].to_numpy() * known.documents // known.length
            tree = DocumentTree(m, sizes, ranks[order], _numbers(batch["times"])[order])
            doc_ids = batch["doc_id"].to_pylist()
            for i, (_, wanted, weights) in enumerate(asked):
                best[i] = tree.search(wanted, weights, doc_ids, best[i])
        if columns is not None:
            found = [(i, asked[i][0], doc_id, score) for i, rows in enumerate(best) for score, doc_id in rows]
            numbers, items, doc_ids, scores = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_pydict({
                "query": pa.array(numbers, pa.int64()), "item_id": pa.array(items, item_type),
                "doc_id": pa.array(doc_ids, columns.field("doc_id").type), "score": pa.array(scores, pa.int64())})

    item_type = pa.array([item_id for item_id, _ in queries]).type if queries else pa.int64()
    return vectors.where("length(terms) > 0").mapInArrow(search, schema)


def search(docs: DataFrame, queries: DataFrame) -> DataFrame:
    """(item_id, rank, doc_id, score) of the BEST documents for each query.

    docs has doc_id and text, queries has item_id and text. Only scores above 0 count;
    equal scores rank by doc_id, null last. Null texts have no terms: they are never found
    and find nothing. Rows of docs that repeat are documents of their own. Equal rows of
    queries count once, and other texts under the same item_id are queries of their own."""
    asked = cut_lineage(queries.select("item_id", "text").distinct())
    parts = max(1, ceil(asked.count() / QUERIES_AT_ONCE))
    id_type = queries.schema["item_id"].dataType.simpleString()
    found = None
    for part in range(parts):
        chosen = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        best = _search_part(docs, [tuple(row) for row in chosen], id_type).withColumn("part", F.lit(part))
        found = best if found is None else found.unionByName(best)
    ranked = Window.partitionBy("part", "query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= BEST).select(
        "item_id", "rank", "doc_id", "score")


# Reference query (DuckDB): search(documents, benchmark), where doc_id has no nulls or repeats.
RANKED_DOCUMENTS_SQL = r"""WITH terms AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents),
lengths AS (SELECT doc_id, count(*) AS n FROM terms GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS total FROM lengths),
vectors AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
weights AS (
  SELECT term, CAST(floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM vectors, totals GROUP BY term),
asked AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM (SELECT DISTINCT item_id, text FROM benchmark)),
scores AS (
  SELECT item_id, doc_id,
         CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // total)))) AS BIGINT) AS score
  FROM asked JOIN vectors USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
  GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""
