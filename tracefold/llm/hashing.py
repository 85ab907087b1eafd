"""Vectorised 64-bit hashes of words and word windows inside Arrow batches."""

from __future__ import annotations

import numpy as np

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
POWERS = np.cumprod(np.full(4096, 0xD6E8FEB86659FD93, np.uint64), dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so unequal values stay unequal)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One hash per span ``codes[start : start + length]``; spans are ascending and not empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    total = int(lengths.sum())
    first = np.cumsum(lengths) - lengths
    offset = np.arange(total) - np.repeat(first, lengths)
    if total != len(codes):
        codes = codes[offset + np.repeat(starts, lengths)]
    value = (codes.astype(np.uint64) + np.uint64(1)) * MULTIPLIER
    value ^= value >> np.uint64(32)
    value *= POWERS[offset & 4095]
    return mix(np.add.reduceat(value, first) + lengths.astype(np.uint64))


def text_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and each text's word count.

    Words are runs of characters other than space and U+0009 to U+000D, with
    A-Z lower-cased. A null text has no words.
    """
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    blob = np.frombuffer(b" ".join(data) + b" ", np.uint8)
    upper = (blob >= 65) & (blob <= 90)
    blob = blob + (upper.view(np.uint8) << 5)
    inside = (blob != 32) & ((blob < 9) | (blob > 13))
    edge = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0)))
    starts, ends = edge[::2], edge[1::2]
    bounds = np.cumsum([len(d) + 1 for d in data])
    counts = np.diff(np.searchsorted(starts, bounds), prepend=0)
    return span_hashes(blob, starts, ends - starts), counts


def slices(texts: list[str | None], chars: int = 1 << 18):
    """Ranges of consecutive texts with about ``chars`` characters each, so that
    the arrays made from them stay small whatever the batch holds."""
    first = size = 0
    for i, t in enumerate(texts):
        n = len(t or "")
        if size and size + n > chars:
            yield first, i
            first, size = i, 0
        size += n + 1
    if first < len(texts):
        yield first, len(texts)
