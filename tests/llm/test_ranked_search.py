"""Ranked search against the reference query, which scores every document."""
import random

import duckdb
import pytest

from capstack.llm import ranked_search
from capstack.llm.ranked_search import RANKED_DOCUMENTS_SQL, search, terms


def queries_of(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def reference(docs, items):
    connection = duckdb.connect()
    connection.register("documents", docs.toArrow())
    connection.register("benchmark", items.toArrow())
    return sorted(connection.sql(RANKED_DOCUMENTS_SQL).fetchall())


def test_terms():
    assert [t.decode() for t in terms("It's ÉTÉ, a1_b2\x7f中文…x")] == ["it", "s", "ÉtÉ", "a1", "b2", "中文…x"]
    assert list(terms(None)) == []


@pytest.mark.parametrize("leaf", [2, 100])
def test_equals_scoring_every_document(spark, documents, monkeypatch, leaf):
    monkeypatch.setattr(ranked_search, "LEAF", leaf)
    chance = random.Random(5)
    words = [f"w{int(chance.paretovariate(0.6))}" for _ in range(400)]
    texts = [" ".join(chance.choices(words, k=chance.randint(1, 60))) for _ in range(300)]
    texts += texts[:5] * 12 + [None, "", "...", " ".join(words * 30)]
    docs = documents(list(enumerate(texts))).repartition(3)
    items = queries_of(spark, [(i, " ".join(chance.choices(words, k=12))) for i in range(25)]
                       + [(25, texts[3]), (26, None), (27, "absent"), (28, "w1 w1 W2")])
    found = sorted(map(tuple, search(docs, items).collect()))
    assert found == reference(docs, items)
    assert {item for item, *_ in found} == {*range(29)} - {26, 27}


def test_queries_in_several_passes(spark, documents, monkeypatch):
    docs = documents([(i, f"common x{i % 7} y{i % 3}") for i in range(60)])
    items = queries_of(spark, [(i, f"common x{i} y1") for i in range(9)])
    expected = reference(docs, items)
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 2)
    assert sorted(map(tuple, search(docs, items).collect())) == expected


def test_repeats_nulls_and_empty_tables(spark, documents):
    docs = documents([(None, "same text"), (2 ** 60 + 1, "same text"), (2 ** 60 + 1, "same text"), (7, "other")])
    items = queries_of(spark, [(1, "same"), (1, "same"), (None, "other")])
    rows = {(r["item_id"], r["rank"], r["doc_id"]) for r in search(docs, items).collect()}
    assert rows == {(1, 1, 2 ** 60 + 1), (1, 2, 2 ** 60 + 1), (1, 3, None), (None, 1, 7)}
    assert search(docs, items.limit(0)).count() == search(docs.limit(0), items).count() == 0
