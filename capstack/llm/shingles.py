"""Vectorised hashing of word shingles.

Words are runs of characters other than the six ASCII white-space characters,
with A-Z lower-cased. A text's shingles are its distinct runs of five words; a
text of one to four words has its whole word sequence as its only shingle, and
a text without words has none. Hashes are 64 bits wide and depend on the words
alone, so they agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS_PER_SHINGLE = 5
#: Texts are hashed together until they hold this many bytes, which bounds memory.
CHUNK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
_LOWERED = bytes.maketrans(_UPPER, _LOWER)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _chunks(texts: list[str | None]) -> Iterator[list[bytes]]:
    chunk, held = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").translate(_LOWERED)
        if chunk and held + len(data) > CHUNK_BYTES:
            yield chunk
            chunk, held = [], 0
        chunk.append(data)
        held += len(data) + 1
    if chunk:
        yield chunk


def hashed_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each run values[start:end], wherever the run lies."""
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * _powers(_BASE, len(values)), out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * _powers(_INVERSE, len(values) + 1)[starts])


def _word_hashes(chunk: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and each text's first word as a position there."""
    data = np.frombuffer(b" " + b" ".join(chunk) + b" ", np.uint8)
    space = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    words = hashed_runs(data, starts, ends)
    offsets = np.cumsum([1] + [len(x) + 1 for x in chunk])
    return words, np.searchsorted(starts, offsets)


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text its distinct shingle hashes in ascending order."""
    factors = _powers(0xD6E8FEB86659FD93, WORDS_PER_SHINGLE)
    for chunk in _chunks(texts):
        words, first = _word_hashes(chunk)
        n = max(0, len(words) - WORDS_PER_SHINGLE + 1)
        runs = np.zeros(n, np.uint64)
        for i, factor in enumerate(factors):
            runs += words[i:i + n] * factor
        runs = mix(runs)
        for start, end in zip(first[:-1], first[1:]):
            if end - start >= WORDS_PER_SHINGLE:
                yield np.unique(runs[start:end - WORDS_PER_SHINGLE + 1])
            elif end > start:
                short = words[start:end] * factors[:end - start]
                yield mix(short.sum(keepdims=True, dtype=np.uint64) + np.uint64(end - start))
            else:
                yield np.empty(0, np.uint64)
