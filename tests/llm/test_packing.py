"""Token ids, and packing as an exact round trip."""
import os
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from capstack.llm.packing import best_fit_decreasing, pack_documents
from capstack.llm.tokens import token_ids

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(PATH)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aeTx 's\n\t\x1c\x85\xa0é中1,.😀|<>"), max_size=40))
def test_ids_equal_the_tokenizer_library(text):
    assert token_ids(text, PATH).tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids


def test_special_token_in_a_text():
    assert token_ids("a <|endoftext|> b", PATH).tolist() == [64, 220, 50256, 275]


@given(st.lists(st.integers(1, 64), max_size=80))
def test_pieces_go_to_the_tightest_open_window(lengths):
    lengths.sort(reverse=True)
    rooms, expected = [], []
    for length in lengths:
        fitting = [room for room in rooms if room >= length]
        room = min(fitting, default=64)
        if fitting:
            rooms.remove(room)
        rooms.append(room - length)
        expected.append(64 - room)
    assert best_fit_decreasing(lengths, 64)[1] == expected


def test_round_trip(documents):
    texts = {1: "short", 2: "word " * 300, 3: None, 4: "", 5: "other words " * 90}
    rows = pack_documents(documents(list(texts.items())), PATH, window=64).collect()
    for doc_id, text in texts.items():
        ids = np.array([*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"])
        assert [r["start"] for r in pieces] == list(range(0, len(ids), 64))
        assert all(r["ids_crc32"] == crc32(ids[r["start"]:r["start"] + r["length"]]) for r in pieces)
    for sequence in {r["sequence_id"] for r in rows}:
        placed = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence)
        assert [o for o, _ in placed] == [sum(n for _, n in placed[:i]) for i in range(len(placed))]
        assert sum(n for _, n in placed) <= 64
