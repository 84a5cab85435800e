"""Token ids of whole texts under a public byte-level BPE tokenizer file.

The file is the JSON format of the tokenizers library. tiktoken does the merging
here, from the vocabulary in that file, because it gives the same ids in a fifth
of the time; the tests compare the two.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

#: How a byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a vocabulary entry stands for: printable
    bytes are written as themselves, the others as the code points from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {chr(b if b in printable else next(others)): b for b in range(256)}


@lru_cache(maxsize=2)
def load(path: str) -> tiktoken.Encoding:
    """The encoder of a tokenizer file; each worker process reads it once."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    letters = _byte_letters()
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ranks = {bytes(letters[c] for c in entry): rank
             for entry, rank in stored["model"]["vocab"].items() if entry not in special}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str | None, path: str) -> np.ndarray:
    """The ids of a text as unsigned 32-bit numbers; none for null."""
    return load(path).encode_to_numpy(text or "", allowed_special="all", disallowed_special=())
