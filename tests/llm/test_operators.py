"""The training-data operators on small made-up rows, against plain Python.

The rows hold nulls, empty texts, repeated rows and columns whose names clash with the
operators' own. Personal data in them is invented for the test.
"""

from __future__ import annotations

import itertools
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tracefold.llm.byte_model import score_texts
from tracefold.llm.licenses import license_scan
from tracefold.llm.mixing import mix_sources
from tracefold.llm.packing import best_fit, pack
from tracefold.llm.private_data import emails, mask_private_data, private_spans, proposed_spans
from tracefold.llm.quality import keep_good_documents, quality_rules
from tracefold.llm.sharding import shard_documents
from tracefold.llm.shingles import shingle_sets
from tracefold.llm.similar_texts import keep_one_of_each, open_segments, parity_sketches, similar_groups
from tracefold.llm.token_counts import count_tokens, token_counts
from tracefold.llm.tokens import Encoder
from tracefold.llm.top_products import top_products

COLUMNS = "doc_id long, text string, source string, key long, size long, rank int"


def _texts() -> list[str | None]:
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(200)]
    base = [rng.choices(words, k=n) for n in (60, 80, 120)]
    near = [[*b[:30], "changed", *b[31:]] for b in base]
    far = [[*b[:20], *rng.choices(words, k=len(b) - 20)] for b in base]
    return [None, "", " \n", "two words", "Two  WORDS", *(" ".join(t) for t in [*base, *near, *far]), " ".join(base[0])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, i, i, i) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, (None, "text without an id", None, None, None, None)], COLUMNS).repartition(2)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_groups_match_all_pairs(docs):
    sets = {i: _shingles(t) for i, t in enumerate(_texts())}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(docs).where("doc_id is not null").collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted({*group.values()})


def test_segments_with_the_same_texts_are_kept_once(spark):
    rows = [(s, k, k) for s in (1, 2, 3) for k in (10, 11)] + [(4, 10, 10), (4, 12, 12), (5, 10, 7), (5, 11, 7)]
    found = open_segments(spark.createDataFrame(rows, "signature long, key long, root long")).orderBy("signature", "key").collect()
    assert [(r.signature, r.key) for r in found] == [(1, 10), (1, 11), (4, 10), (4, 12)]


def test_sketches_differ_in_no_more_bits_than_sets_in_values():
    words = [f"w{i}" for i in range(3000)]
    sets = shingle_sets([" ".join(words[a:b]) for a, b in ((0, 100), (0, 120), (50, 3000), (90, 91))])
    values, bits = np.split(sets.values, sets.ends[:-1]), [np.unpackbits(s.view(np.uint8)) for s in parity_sketches(sets)]
    for i, j in itertools.combinations(range(4), 2):
        assert 0 < (bits[i] != bits[j]).sum() <= len(np.setxor1d(values[i], values[j]))


def test_one_text_of_each_group_stays_though_ids_repeat(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(5, a), (5, b), (3, b), (7, a), (7, a), (None, c), (None, c), (8, None), (8, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(str(Row(doc_id=i, text=t)) for i, t in [(5, a), (3, b), (None, c), (8, None), (8, None)])


def test_tokens_and_packing_match_the_library(docs, nothing, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(_texts())}
    counted = token_counts(docs, tokenizer, limit=50).where("doc_id is not null").collect()
    assert {r["doc_id"]: r["n_tokens"] for r in counted} == want
    assert all(r["over_limit"] == (r["n_tokens"] > 50) for r in counted)
    rows = pack(docs, tokenizer, window=64).collect()
    lengths = {i: sum(r["length"] for r in rows if r["doc_id"] == i) for i in want}
    assert lengths == {i: n + 1 for i, n in want.items()}
    for _, pieces in itertools.groupby(sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])), key=lambda r: r["sequence_id"]):
        end = 0
        for r in pieces:
            assert r["offset"] == end
            end += r["length"]
        assert end <= 64
    ids = {i: [x for r in sorted(rows, key=lambda r: r["start"]) if r["doc_id"] == i for x in r["ids"]] for i in want}
    assert ids == {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(_texts())}
    assert pack(nothing, tokenizer).count() == token_counts(nothing, tokenizer).count() == 0


def test_chunked_counts_equal_whole_counts(tokenizer):
    encode, rng = Encoder(tokenizer), random.Random(3)
    for alphabet in ("ab c, d. é漢x  \n'st", "a", "é漢 x", " \n"):
        for n in (499, 501, 5000):
            text = "".join(rng.choices(alphabet, k=n)) + " and<|endoftext|> so on"
            assert count_tokens(encode, text, 500, 150) == len(encode(text))


def test_best_fit_takes_the_tightest_window():
    number, offset = best_fit(np.array([7, 6, 4, 3]), 10)
    assert number.tolist() == [0, 1, 1, 0] and offset.tolist() == [0, 0, 6, 7]


def test_shards_are_even_and_slots_gapless(docs, nothing):
    sharded = shard_documents(docs.union(docs).union(docs), shards=3)
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    assert sharded.select(docs.columns).exceptAll(docs.union(docs).union(docs)).isEmpty()
    rows = [r.asDict() | {"size": len((r["text"] or "").encode()) + 1} for r in sharded.collect()]
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(3)]
    assert len(rows) == 3 * docs.count() and max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    for s in range(3):
        slots = sorted(r["slot"] for r in rows if r["shard"] == s)
        assert slots == list(range(len(slots)))
    assert shard_documents(nothing).count() == 0


def test_quality_statistics_and_common_lines(spark, nothing):
    unique = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    banner = " ".join(f"menu{j}" for j in range(90))
    texts = [unique(0), None, "", "a b c a b c x", *(f"{banner}\n{i} {i}a" for i in range(30, 60))]
    df = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in quality_rules(df).collect()}
    assert got[0]["kept"] and not got[1]["kept"] and not got[2]["kept"]
    assert (got[3]["n_words"], got[3]["n_repeat_words"], got[3]["word_chars"]) == (7, 6, 7)
    assert sum(r["kept"] for i, r in got.items() if i > 3) == 1  # one text keeps the common line
    assert keep_good_documents(df).count() == 2
    assert quality_rules(nothing).count() == 0


def test_common_lines_leave_kept_texts_in_sources_of_any_size(spark):
    letters = str.maketrans("0123456789", "abcdefghij")  # lines that differ only in digits are equal
    own = lambda i: " ".join(f"{i}x{j}" for j in range(60)).translate(letters)
    banner = lambda i: f"\n Subscribe to our  letter {10 + i}"
    texts = [f"{own(i)}\n{banner(i)}\n{own(5000 + i)}" if i < 30 else own(i) for i in range(4000)]
    df = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    kept = {r["doc_id"]: r["text"] for r in keep_good_documents(df).collect()}
    changed = [i for i in kept if kept[i] != texts[i]]
    assert len(kept) == 4000 and len(changed) == 29  # one text keeps the line
    assert all(kept[i] == texts[i].replace(banner(i), "") for i in changed)


def test_mix_keeps_every_document_and_limits_repeats(docs, nothing):
    counts = mix_sources(docs, max_repeats=2.0).groupBy("text", "doc_id").count().collect()
    assert len(counts) == docs.count() and max(r["count"] for r in counts) <= 2
    assert mix_sources(nothing).count() == 0


def test_private_data_is_found_and_masked(spark, nothing):
    texts = ["write to jo.doe@mail.example.com or +1 (555) 555-0100", "10.0.0.1 and 10.0.0.999", "card 4111 1111 1111 1111.", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"] : s["end"]]) for s in r["spans"]] for r in private_spans(df).collect()}
    assert found == {0: [("email", "jo.doe@mail.example.com"), ("phone", "+1 (555) 555-0100")], 1: [("ip", "10.0.0.1")], 2: [("card", "4111 1111 1111 1111")], 3: [], 4: []}
    masked = {r["doc_id"]: r["text"] for r in mask_private_data(df).collect()}
    assert masked == {0: "write to <email> or <phone>", 1: "<ip> and 10.0.0.999", 2: "card <card>.", 3: None, 4: ""}
    assert private_spans(nothing).count() == 0


def test_secrets_of_letters_are_proposed_without_digits_around():
    text = "the password=correcthorsebattery is made up for this test"
    assert [text[s:e] for s, e, *_ in proposed_spans(text, [])] == ["correcthorsebattery"]
    assert proposed_spans("no sign and no number here", []) == []


def test_license_labels(spark):
    texts = ["Under the MIT License, under the MIT license", "GNU GPL v3; all rights reserved", None, "mit und ohne"]
    rows = license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["n_base"], r["first_word"], r["last_word"], r["labels"]) for r in rows] == [(2, 0, 4, "mit"), (0, None, None, "all-rights-reserved,gpl-3"), (0, None, None, ""), (0, None, None, "")]


def test_scores_prefer_text_like_the_training_texts(spark, nothing):
    texts = [*["the cat sat on the mat and the dog sat on the cat"] * 40, "the dog sat on the mat", "xq zv kj wq pf gb xz qq", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in score_texts(df).collect()}
    assert len(rows) == len(texts) and rows[40]["score"] > rows[41]["score"]
    assert rows[42]["n_tokens"] == 1 and all(np.isfinite(r["score"]) for r in rows.values())
    assert score_texts(nothing).count() == 0


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = {i: (rng.integers(-3, 4, 4) / 4 * (1 + i % 7)).tolist() for i in range(60)}
    rows = [*vectors.items(), (100, None), (101, [None, 1.0, 1.0, 1.0]), (102, [float("nan")] * 4), (None, [1.0] * 4)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_products(df, F.col("vec_id") % 20 == 0, k=5).collect()}
    whole = {i: np.floor(64 * np.array(v)) for i, v in vectors.items()}
    want = {}
    for q in (0, 20, 40):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, r): (i, -s) for r, (s, i) in enumerate(best, 1)}
    assert got == want


def test_very_long_texts_take_seconds(spark, tokenizer):
    """Texts of a megabyte, made up of what could make the searches repeat their work."""
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    blank = " " * 1_000_000 + "x"
    assert Encoder(tokenizer)(blank).tolist() == library.encode(blank, add_special_tokens=False).ids
    texts = [blank, "x" * 1_000_000 + " a@b", "7" * 1_000_000, "a.b@c.example 10.0.0.1 key=abcdefghijkl12 " * 25_000, "licensed under the mit license, gnu gpl v3; " * 25_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    start = time.monotonic()
    found = {r["doc_id"]: r for r in private_spans(df).select("doc_id", "n_email", "n_ip").collect()}
    assert (found[1]["n_email"], found[3]["n_email"], found[3]["n_ip"]) == (0, 25_000, 25_000)
    licenses = {r["doc_id"]: (r["n_base"], r["labels"]) for r in license_scan(df).collect()}
    assert licenses[4] == (25_000, "gpl-3,mit")
    assert time.monotonic() - start < 60


def test_addresses_are_those_of_the_plain_pattern():
    rng = random.Random(2)
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(rng.choices("ab@@.. -é", k=30))
        assert list(emails(text)) == [m.span() for m in pattern.finditer(text)]


def test_equal_texts_share_a_shard_and_shards_stay_even(spark):
    rng = random.Random(4)
    texts = [*(["the same text again " * 40] * 60), *(["another one " * 30] * 25), *("w" * rng.randint(1, 400) + str(i) for i in range(1500))]
    rows = shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards=4).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    assert all(len({r["shard"] for r in rows if r["text"] == t}) == 1 for t in (texts[0], texts[70]))
    sizes = [sum(len(r["text"]) + 1 for r in rows if r["shard"] == s) for s in range(4)]
    assert max(sizes) - min(sizes) < sum(sizes) / 4 / 20
    for s in range(4):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))


def test_mixing_passes_on_columns_of_any_name(spark):
    names = ["doc_id", "text", "source", "passes", "mix_source", "mix_place", "last_turn", "last_place", "rest", "tokens", "record"]
    df = spark.createDataFrame([(i, "a b c", "xy"[i > 2], *[i] * 8) for i in range(12)], names)
    mixed = mix_sources(df, max_repeats=2.0)
    assert mixed.columns == [*names, "mix_pass", "mix_turn"]
    assert mixed.select(names).distinct().count() == 12 and mixed.where("source = 'x'").count() == 6
