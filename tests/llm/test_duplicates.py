"""Exact and near duplicates against brute force on small made-up texts."""
import random
from itertools import combinations

import numpy as np

from capstack.llm.exact_duplicates import PerfectHash, drop_exact_duplicates, exact_duplicate_groups
from capstack.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def varied_texts(count=90, seed=3):
    """Families of texts that differ from their first member by some words."""
    pick = random.Random(seed)
    texts = []
    for _ in range(count // 6):
        base = [f"w{pick.randrange(4000)}" for _ in range(pick.choice([3, 40, 90]))]
        for changes in (0, 0, 1, 2, 4, 12):
            words = list(base)
            for _ in range(changes):
                words[pick.randrange(len(words))] = f"x{pick.randrange(4000)}"
            texts.append(" ".join(words))
    return texts + [None, "", " \n\t", "one", "ONE", "one"]


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(documents):
    texts = varied_texts()
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        common = len(sets[i] & sets[j])
        if common and 100 * common >= 75 * len(sets[i] | sets[j]):
            low, high = sorted((component[i], component[j]))
            component = [low if c == high else c for c in component]
    rows = near_duplicate_groups(documents(list(enumerate(texts)))).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in range(len(texts))}


def test_near_duplicates_keep_one_of_repeated_rows(documents):
    text = " ".join(f"w{i}" for i in range(30))
    docs = documents([(1, text), (1, text), (2, text + " more"), (3, None), (None, "another text")])
    assert sorted(r["doc_id"] or 0 for r in drop_near_duplicates(docs).collect()) == [0, 1, 3]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_duplicates_of_texts_without_ids(documents):
    words = [f"w{i}" for i in range(60)]
    docs = documents([(1, " ".join(words)), (None, " ".join([*words, "end"])), (None, "something else")])
    groups = {r["n_shingles"]: (r["component_id"], r["kept"]) for r in near_duplicate_groups(docs).collect()}
    assert groups == {56: (1, True), 57: (1, False), 1: (None, True)}


def test_exact_duplicates_keep_the_longest_then_the_lowest_id(documents):
    docs = documents([(5, "a b"), (2, "a  b"), (1, "ab"), (9, "a  b"), (3, None), (4, ""), (7, "A b"), (7, "A b")])
    groups = {(r["doc_id"], r["keep_id"], r["group_size"]) for r in exact_duplicate_groups(docs).collect()}
    assert groups == {(5, 2, 4), (2, 2, 4), (1, 2, 4), (9, 2, 4), (3, 3, 2), (4, 3, 2), (7, 7, 2)}
    assert sorted(r["doc_id"] for r in drop_exact_duplicates(docs).collect()) == [2, 3, 7]


def test_known_texts_are_dropped_and_new_ones_grouped(documents):
    history = documents([(1, "known text"), (2, "other")])
    arriving = documents([(10, "knowntext"), (11, "new one"), (12, "newone"), (13, "")])
    found = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in exact_duplicate_groups(arriving, history).collect()}
    assert found == {10: (1, False), 11: (11, True), 12: (11, False), 13: (13, True)}


def test_perfect_hash_fills_every_slot():
    digests = np.random.default_rng(1).integers(0, 256, (5000, 32), dtype=np.uint8)
    assert sorted(PerfectHash.build(digests).slots(digests)) == list(range(5000))
