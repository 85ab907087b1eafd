"""Shingle sets of texts, and the segment signatures that find similar sets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tracefold.llm.hashing import MULTIPLIER, mix, text_words


class Sets(NamedTuple):
    """Distinct shingle hashes of several texts, one after the other, ascending in each."""

    values: np.ndarray
    sizes: np.ndarray

    @property
    def ends(self) -> np.ndarray:
        return np.cumsum(self.sizes)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum of ``weights``, one per value, for each set (modulo 2**64)."""
        sums = np.concatenate([[np.uint64(0)], np.cumsum(weights, dtype=np.uint64)])
        return sums[self.ends] - sums[self.ends - self.sizes]

    def keys(self) -> np.ndarray:
        """One hash per set: equal sets have equal keys."""
        return mix(self.totals(mix(self.values)) + self.sizes.astype(np.uint64) * MULTIPLIER)


def shingle_sets(texts: list[str | None], width: int = 5) -> Sets:
    """The distinct ``width``-word shingles of each text.

    A text with fewer words has its whole word sequence as one shingle, and a text
    without words has none.
    """
    words, counts = text_words(texts)
    text = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = np.repeat(counts, counts) - place
    first = (left >= width) | (place == 0)
    hashes = np.zeros(len(words), np.uint64)
    for i in range(width):
        shifted = np.zeros_like(words)
        shifted[: len(words) - i] = words[i:]
        hashes = np.where(left > i, mix(hashes + shifted) * MULTIPLIER, hashes)
    text, hashes = text[first], hashes[first]
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return Sets(hashes[new], np.bincount(text[new], minlength=len(texts)))
