"""Token counts against the tokenizers library, which encodes whole texts."""
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from capstack.llm.token_counts import PieceSizes, count_tokens, whole_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(PATH)
WHOLE = whole_tokens(PATH)


def expected(text):
    return len(TOKENIZER.encode(text or "", add_special_tokens=False).ids)


def test_every_whole_token_encodes_alone():
    assert len(WHOLE) > 40_000
    assert all(expected(string) == 1 for string in WHOLE[::97])


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("aeThn's é中1."), min_size=1, max_size=12).filter(lambda s: not s.endswith(" ")))
def test_pieces_add_up(word):
    sizes = PieceSizes(WHOLE, PATH)
    pieces = [p for p, _ in TOKENIZER.pre_tokenizer.pre_tokenize_str(word)]
    spans = [span for _, span in TOKENIZER.pre_tokenizer.pre_tokenize_str(word)]
    assert sum(sizes[word[a:b]] for a, b in spans) == expected(word), pieces


def test_counts_of_odd_texts(spark):
    texts = [None, "", " ", "\n\n  x\x1c\x85 y ", "it's we'll 12三四 ''s 😀😀", "a  <|endoftext|> b<|endoftext|>",
             "new letter \U000323b0 a", "word " * 600, "word " * 600, "x" * 200_000]
    docs = spark.createDataFrame([(i if i else None, t, "kept", 5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n string, n_tokens int")
    rows = count_tokens(docs, PATH).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = row["text"] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), expected(text))
        assert row["over_limit"] == (row["n_tokens"] > 512) and row["n"] == "kept"


def test_empty_table(documents, spark):
    assert count_tokens(documents([(1, "a")]).limit(0), PATH).count() == 0
