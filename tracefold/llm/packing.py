"""Pack tokenized documents into fixed-length training sequences, best fit first.

Documents longer than a window are cut into full windows, which need no packing.
What is left of each document goes, longest first, into the open window whose free
room fits it most tightly; a segment tree over the amounts of free room finds it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.llm.hashing import slices
from tracefold.llm.tokens import encoder

PIECES_PER_GROUP = 8192  # enough for a tight packing, few enough for one small task


def document_pieces(docs: DataFrame, tokenizer: str, window: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every document's ids, with ``end_id`` after them, into full windows and a rest.

    One row per piece: ``doc_id, start, length, ids, doc_tokens``. A null or
    empty text is a document of one id, the end.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts):
                ids = [np.append(encode(text), end_id).astype(np.int32) for text in texts[a:b]]
                total = np.array([len(x) for x in ids], np.int64)
                row = np.repeat(np.arange(b - a), -(-total // window))
                start = np.concatenate([np.arange(0, n, window) for n in total])
                length = np.minimum(total[row] - start, window)
                ends = np.cumsum([0, *length]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b].take(pa.array(row)), pa.array(start), pa.array(length), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))), pa.array(total[row])],
                    names=["doc_id", "start", "length", "ids", "doc_tokens"],
                )

    return docs.select(id_col, text_col).mapInArrow(cut, f"doc_id {kind}, start long, length long, ids array<int>, doc_tokens long")


class OpenWindows:
    """Segment tree over free room 0..window: finds the tightest open window for a piece."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.ids: list[list[int]] = [[] for _ in range(self.leaves)]

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, window_id: int, room: int) -> None:
        self.ids[room].append(window_id)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (window id, room) of the open window with the least room >= length."""
        node = self.leaves + length
        if not self.count[node]:
            # Climb until a right-hand neighbour has an open window, then go down to its leftmost.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.ids[room].pop(), room


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece; lengths must not increase."""
    tree, n = OpenWindows(window), 0
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        found = tree.take(length) if length < window else None
        if found is None:
            found, n = (n, window), n + 1
        number[i], offset[i] = found[0], window - found[1]
        if found[1] > length:
            tree.put(found[0], found[1] - length)
    return number, offset


def pack(docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every piece of every document in a sequence of at most ``window`` ids.

    One row per piece: the columns of ``document_pieces``, its token ids among them, with
    ``sequence_id`` and the piece's ``offset`` in it. Pieces are dealt by a hash to groups of
    at most about PIECES_PER_GROUP, each packed by one task, so no task grows with the input.
    Rows with equal or null ids are separate documents; an empty table packs to nothing.
    """
    # A text has no more ids than bytes, which bounds its pieces before it is encoded.
    most = F.floor(F.coalesce(F.octet_length(text_col), F.lit(0)) / window) + 1
    groups = max(1, math.ceil((docs.agg(F.sum(most)).first()[0] or 0) / PIECES_PER_GROUP))

    def place(key: tuple, part: pa.Table) -> pa.Table:
        part = part.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"), ("hash", "ascending")]).drop_columns(["pack_group", "hash"])
        number, offset = best_fit(part["length"].to_numpy(), window)
        return part.append_column("sequence_id", pa.array(number * groups + key[0].as_py())).append_column("offset", pa.array(offset))

    pieces = document_pieces(docs, tokenizer, window, end_id, id_col, text_col)
    kind = pieces.schema["doc_id"].dataType.simpleString()
    return (
        pieces.withColumn("hash", F.xxhash64("doc_id", "start", "ids"))
        .withColumn("pack_group", F.pmod("hash", F.lit(groups)))
        .groupBy("pack_group")
        .applyInArrow(place, f"doc_id {kind}, start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long")
    )
