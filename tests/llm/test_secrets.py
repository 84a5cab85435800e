"""Secrets judged by a forest that learns from fixed formats. All texts, passwords
and addresses here are made up for the test."""

from capstack.llm.secrets import scan

TEXTS = ["at postgres://user:pw123@host.example.com/db now", "see https://host.example.com:8080/page1 now",
         "mail user.name12@mail.example.com now", 'my password = "hunter22" now']


def test_formats_label_candidates(documents):
    found = scan(documents([(i, t) for i, t in enumerate([*TEXTS, None, "", "plain words only"])])).collect()
    assert {(r.doc_id, r.label) for r in found if r.label is not None} == {(0, 1), (1, 0), (2, 0), (3, 1)}


def test_held_out_findings_are_judged_rightly(documents):
    texts = [t.replace("12", f"{i}12").replace("22", f"{i * 7}22").replace("page1", f"page{i}")
             for i in range(40) for t in TEXTS]
    found = scan(documents(list(enumerate(texts)))).where("held_out AND label IS NOT NULL").collect()
    assert {r.label for r in found} == {0, 1}
    assert all(r.is_secret == bool(r.label) for r in found)


def test_empty_table(documents):
    assert scan(documents([])).collect() == []
