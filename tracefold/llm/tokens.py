"""Fast encoding with the vocabulary of a byte-level tokenizer file."""

from __future__ import annotations

import functools
import json
import re

import numpy as np

# How a byte-level tokenizer cuts a text into words before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

LONG_BLANK = re.compile(r"\s{10000}")  # the fast encoder gives up on much longer ones


def byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file:
    printable Latin-1 bytes stand for themselves, the others follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Gives the ids that ``tokenizers`` gives for the same file without added
    special tokens, several times as fast. Special strings inside a text become
    their own ids, as they do there."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        cut = spec.get("pre_tokenizer") or {}
        if cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True) or spec.get("normalizer"):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        names = byte_names()
        ranks = {bytes(names[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
        self.path = path
        self.coding = tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.width = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)  # bytes of each token
        for table in (ranks, {s.encode(): i for s, i in special.items()}):
            self.width[list(table.values())] = [len(w) for w in table]

    def __call__(self, text: str | None) -> np.ndarray:
        """Token ids of one text; a null text has none."""
        if text and LONG_BLANK.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.coding.encode_to_numpy(text or "", allowed_special="all")

    @functools.cached_property
    def library(self):
        """The slower tokenizer, which takes white space of any length."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)


@functools.lru_cache(1)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker."""
    return Encoder(path)
