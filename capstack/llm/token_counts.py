"""Token counts of whole texts, with a shortcut for pieces that are whole tokens.

A byte-level tokenizer splits a text into pieces, words with the space before them for
the most part, and merges the bytes of each piece into tokens. Many pieces end as one
token. Which strings do so is proved once: every string of the vocabulary is encoded
alone, and those that give one token are sent to all tasks. There a piece among them
counts as one, and only the other pieces are merged, each different one once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter
from unicodedata import category

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from capstack.llm import tokens

LIMIT = 512
#: Merged pieces that a task remembers, which bounds its memory to about 100 MB.
REMEMBERED = 1_000_000

_PIECE = regex.compile(tokens.SPLIT)


@lru_cache(maxsize=2)
def _library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def whole_tokens(path: str) -> list[str]:
    """The strings of a tokenizer's vocabulary that encode alone as one token."""
    strings = []
    for token in tokens.load(path).token_byte_values():
        try:
            strings.append(token.decode())
        except UnicodeDecodeError:
            continue  # part of a character, which is never a piece
    encoded = _library(path).encode_batch(strings, add_special_tokens=False)
    return [string for string, found in zip(strings, encoded) if len(found.ids) == 1]


class PieceSizes(dict):
    """How many tokens each piece of a text becomes; unknown pieces are merged."""

    def __init__(self, whole: list[str], path: str):
        super().__init__(dict.fromkeys(whole, 1))
        self.merge = tokens.load(path).encode_ordinary
        self.most = len(whole) + REMEMBERED

    def __missing__(self, piece: str) -> int:
        size = len(self.merge(piece))
        if len(self) < self.most:
            self[piece] = size
        return size


def _is_unassigned(text: str) -> bool:
    return not text.isascii() and any(category(c) == "Cn" for c in set(text))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """docs with the columns n_bytes, n_tokens and over_limit.

    tokenizer is the path of a byte-level tokenizer file. The counts are those of the
    tokenizers library for whole texts, without added tokens: a special token's string
    within a text counts as that token. n_bytes is the length in UTF-8, and over_limit
    tells whether a text has more than limit tokens. A null text counts as empty and has
    none. Repeated rows stay, and columns of docs with these names are replaced."""
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(tokenizer))
    special = [t.content for t in _library(tokenizer).get_added_tokens_decoder().values()]
    between = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sizes = PieceSizes(whole.value, tokenizer)
        for texts in batches:
            yield pd.Series([_count(text, sizes, between, tokenizer) for text in texts], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"n_bytes": F.octet_length(text).cast("long"), "n_tokens": count(text)}).withColumn(
        "over_limit", F.col("n_tokens") > limit)


def _count(text: str, sizes: PieceSizes, between: re.Pattern, path: str) -> int:
    if _is_unassigned(text):
        # Newer characters may be letters to one Unicode version and symbols to another.
        return len(_library(path).encode(text, add_special_tokens=False).ids)
    parts = between.split(text)
    return len(parts) - 1 + sum(
        sum(map(sizes.__getitem__, map(itemgetter(0), _PIECE.finditer(part)))) for part in parts)
