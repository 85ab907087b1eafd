"""Exact token counts per document, with bounded memory for huge documents.

A document longer than one chunk is encoded as overlapping chunks. Token byte
offsets of two neighbours are compared inside their overlap, and the counts are
spliced at a boundary that both have and that no text further left or right can
move: a single space between a sign and a letter always starts a new word. If the
overlap holds no such boundary, it is widened.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tracefold.llm.tokens import Encoder, encoder

STABLE = re.compile(rb"(?<=[!-~]) (?=[A-Za-z])")


def token_ends(encode: Encoder, data: bytes) -> np.ndarray:
    """Byte offsets at which the tokens of a chunk end. A character cut in two at
    the chunk's edges is left out of the text, but not of the offsets."""
    lead = next((i for i in range(min(4, len(data))) if data[i] & 0xC0 != 0x80), 0)
    return lead + np.cumsum(encode.width[encode(data[lead:].decode("utf-8", "ignore"))])


def common_boundary(data: bytes, left: np.ndarray, right: np.ndarray, start: int, end: int) -> int | None:
    """The first stable boundary in ``data[start:end]`` where a token ends in both
    chunks. The outermost bytes, which one of the chunks may see cut, don't count."""
    for m in STABLE.finditer(data, start + 64, max(start + 64, end - 64)):
        at = m.start()
        if all(i < len(ends) and ends[i] == at for ends in (left, right) for i in [np.searchsorted(ends, at)]):
            return at
    return None


def count_tokens(encode: Encoder, text: str | None, chunk: int = 1 << 16, overlap: int = 1 << 10) -> int:
    """Number of tokens of a text, encoding about ``chunk`` bytes at a time."""
    text = text or ""
    if len(text) <= chunk:
        return len(encode(text))
    data = text.encode("utf-8")
    total, begin, start, end = 0, 0, 0, chunk
    ends = token_ends(encode, data[:end])
    while end < len(data):
        shared = overlap
        while True:
            # Widening past the chunk's start means that the two chunks have to become one.
            next_start = max(end - shared, start)
            next_end = min(len(data), end + chunk)
            following = next_start + token_ends(encode, data[next_start:next_end])
            at = common_boundary(data, ends, following, max(next_start, begin), end)
            if at is not None:
                total += int(np.searchsorted(ends, at, "right") - np.searchsorted(ends, begin, "right"))
                begin = at
                break
            if next_start == start:
                break
            shared *= 4
        start, end, ends = next_start, next_end, following
        chunk = chunk if at is not None else 2 * chunk
    return total + len(ends) - int(np.searchsorted(ends, begin, "right"))


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    One row per input row, repeated ids included. A null or empty text has no
    bytes and no tokens. Other columns are ignored. ``tokenizer`` is the path of
    a byte-level tokenizer file that every executor can read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            texts = batch.column(1)
            n_tokens = [count_tokens(encode, t.as_py()) for t in texts]
            n_bytes = [0 if not t.is_valid else t.as_buffer().size for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64()), pa.array([n > limit for n in n_tokens], pa.bool_())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
