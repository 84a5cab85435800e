"""Packing documents into training sequences by best-fit decreasing.

Every document becomes its token ids followed by one end id. Documents longer
than a window are first cut into full windows, which need no partner. The
remaining pieces are packed longest first, each into the open window with the
least room that still holds it. Pieces are dealt over shards of about
PIECES_PER_SHARD pieces, which bounds the work of a task; a shard leaves at most
its last few windows badly filled.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capstack.llm.schemas import with_columns
from capstack.llm.tokens import token_ids
from capstack.session import cut_lineage

WINDOW = 2048
END_ID = 1
PIECES_PER_SHARD = 20_000


class OpenWindows:
    """Open windows by remaining room, with a segment tree over the rooms.

    A tree node tells whether any room below it has an open window, so the
    tightest fitting window is found in one walk up and one down."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.by_room[room].append(sequence)
        node = room + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) of the tightest window with at
        least this much room, or None."""
        node = length + self.leaves
        if not self.filled[node]:
            while node & 1 or not self.filled[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.filled[node] = 0
            while node > 1 and not self.filled[node ^ 1]:
                node >>= 1
                self.filled[node] = 0
        return room, sequence


def best_fit_decreasing(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """Sequence and offset of every piece; lengths must be in descending order."""
    open_windows, sequences, offsets, opened = OpenWindows(window), [], [], 0
    for length in lengths:
        room, sequence = open_windows.take(length) or (window, opened)
        opened = max(opened, sequence + 1)
        sequences.append(sequence)
        offsets.append(window - room)
        if room > length:
            open_windows.add(room - length, sequence)
    return sequences, offsets


def token_pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens) of every piece of docs."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(token_ids(text, tokenizer), np.uint32(END_ID)).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window]
                    pieces.append((doc_id, start, len(piece), crc32(piece), len(ids)))
            columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pd.DataFrame(pieces, columns=columns).astype({"doc_id": batch["doc_id"].dtype})

    return docs.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, "
             "ids_crc32 long, doc_tokens long")


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Where each piece of each document lies in the training sequences.

    docs has doc_id and text; tokenizer is the path of a tokenizer file. Returns
    the columns of token_pieces with sequence_id and offset. A null or empty text
    is a piece with the end id alone. Repeated rows are packed once each, and an
    empty table gives no rows.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer, window))
    shards = max(1, round(pieces.count() / PIECES_PER_SHARD))
    schema = with_columns(pieces, "shard int, sequence_id long, offset long")

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        sequences, offsets = best_fit_decreasing(shard["length"].tolist(), window)
        # Shards own separate ranges of sequence numbers.
        numbers = (int(shard["shard"].iloc[0]) << 32) + np.array(sequences, np.int64)
        return shard.assign(sequence_id=numbers, offset=offsets)

    return (
        pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(shards)).cast("int"))
        .groupBy("shard").applyInPandas(pack, schema).drop("shard")
    )
