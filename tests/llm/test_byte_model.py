"""Text scores against a plain statement of prediction by partial matching."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tracefold.llm import byte_model
from tracefold.llm.byte_model import END, ORDER, START, score_texts

TEXTS = ["The cat sat on the mat", "the dog sat on the cat", "a dog\tand a cat", None, "", "été à la mer", "xq zv", "the the the", "on the mat sat", "7 cats, 7 dogs"] * 4 + ["the sea \U0001f30a", "zzzzzzzz"]


def _held_out(i):
    return zlib.crc32(str(i).encode()) % 7 == 2


def _places(text):
    data = [START] * ORDER + list((text or "").encode()) + [END]
    return [(tuple(data[i - ORDER:i]), data[i]) for i in range(ORDER, len(data))]


def _plain_scores(texts):
    seen = defaultdict(Counter)
    for i, text in enumerate(texts):
        for context, byte in [] if _held_out(i) else _places(text):
            for k in range(ORDER + 1):
                seen[context[ORDER - k:]][byte] += 1

    def log10(context, byte):
        total, excluded = 0.0, set()
        for k in range(ORDER, -1, -1):
            found = seen.get(context[ORDER - k:], {})
            left = {b: n for b, n in found.items() if b not in excluded}
            if left:
                mass = sum(left.values()) + len(left)
                if byte in left:
                    return total + math.log10(left[byte] / mass)
                total += math.log10(len(left) / mass)
            excluded |= set(found)
        return total - math.log10(257 - len(excluded))

    return [sum(log10(*place) for place in _places(text)) for text in texts]


def _plain_base(texts):
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    counts = Counter(w for i, ws in enumerate(tokens) if not _held_out(i) for w in ws)
    size = counts.total() + len(counts) + 1
    return [(len(ws), sum(w in counts for w in ws), counts.total(), sum(math.log10((counts[w] + 1) / size) for w in ws)) for ws in tokens]


@pytest.mark.parametrize("common", [0, 40, byte_model.COMMON])
def test_scores_match_plain_python(spark, monkeypatch, common):
    """However few words and strings are looked up without a join."""
    monkeypatch.setattr(byte_model, "COMMON", common)
    df = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(TEXTS)], "doc_id long, text string, row int, item int")
    got = {r.doc_id: r for r in score_texts(df).collect()}
    assert len(got) == len(TEXTS)
    for i, (score, base) in enumerate(zip(_plain_scores(TEXTS), _plain_base(TEXTS))):
        assert got[i].held_out == _held_out(i)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == base[:3]
        assert got[i].base_score == pytest.approx(base[3]) and got[i].score == pytest.approx(score)


def test_strings_are_priced_alike_in_small_groups(spark, monkeypatch):
    """Tasks get their settings with the code, so the group size is set on the function that runs there."""
    import numpy as np
    import pyarrow as pa

    strings, n = np.unique(byte_model.byte_strings(TEXTS)[0], return_counts=True)
    ending = (strings >> np.uint64(8)) & np.uint64(0xFFFFFF)
    order = np.argsort(ending, kind="stable")
    rows = pa.table({"item": strings[order].view(np.int64), "n": n[order], "ending": ending[order].view(np.int64)})
    price = byte_model.string_prices(byte_model.summed([byte_model.last_bytes(strings, 3)], [n]))
    whole = pa.Table.from_batches(price(iter(rows.to_batches())))
    monkeypatch.setattr(byte_model, "PRICED_AT_ONCE", 5)
    assert pa.Table.from_batches(price(iter(rows.to_batches(3)))).equals(whole) and len(whole) == len(strings)


def test_a_lookup_keeps_no_second_copy_of_its_pairs():
    keys = np.arange(1, 5000)
    table = byte_model.Lookup(keys, keys / 2)
    found = table.find(np.append(keys, 9999))
    assert (found[:-1] == keys / 2).all() and np.isnan(found[-1])
    assert table.keys is None and table.values is None
