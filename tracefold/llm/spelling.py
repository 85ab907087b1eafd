"""Group spelling variants: words that differ by one character, each led to its common form.

Pairs are found by pivotal grams. Bigrams are ranked from rare to frequent. A word's prefix
is its three rarest bigrams, and two of them that don't overlap are its pivots. One edit
spoils at most one pivot, so of two near words, the one whose prefix ends earlier has a
pivot in the other's prefix. The edit lies on one side of that pivot and in one half of that side,
so the pivot's distance from one end and all other characters agree, which makes a selective join key.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.session import checkpoint_root

LETTERS = "A-Za-zÀ-ÿ"  # 90 characters once A-Z is lower case, so at most 8,100 bigrams
UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}
HELD_WORDS = 1 << 19  # distinct words that a task counts before it sends them
PREFIX = 3  # bigrams of which two never overlap


def noisy(doc_id: object, run: str, every: int) -> str:
    """``run`` as it is, or, for one of ``every`` pairs of document and run, less one character."""
    h = zlib.crc32(f"{doc_id}:{run}".encode())
    return run if h % every else run[: h % len(run)] + run[h % len(run) + 1 :]


def counted(words: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], names=["word", "n"])


def word_counts(docs: DataFrame, shortest: int, drop_every: int | None, id_col: str, text_col: str) -> DataFrame:
    """``word, n`` of all whole texts: runs of letters with at least ``shortest`` characters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = re.compile(f"[{LETTERS}]{{{shortest},}}")
        held: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for run, n in Counter(runs.findall((text.as_py() or "").translate(UPPER_TO_LOWER))).items():
                    word = noisy(doc_id, run, drop_every) if drop_every else run
                    if len(word) >= shortest:
                        held[word] += n
                if len(held) > HELD_WORDS:
                    yield counted(held)
                    held.clear()
        yield counted(held)

    return docs.select(F.col(id_col).cast("string"), text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def cheapest_pivots(places: list[int], costs: list[int]) -> tuple[int, int]:
    """Indexes of two bigrams that don't overlap, with the least total cost. Places ascend."""
    best_before, best = [0], (float("inf"), 0, 0)
    for j in range(1, len(places)):
        # The cheapest bigram that ends before this one starts.
        usable = [i for i in range(len(best_before)) if places[i] + 1 < places[j]]
        if usable:
            i = best_before[usable[-1]]
            best = min(best, (costs[i] + costs[j], i, j))
        best_before.append(min(best_before[-1], j, key=lambda i: costs[i]))
    return best[1:]


def gram_prefixes(words: DataFrame) -> DataFrame:
    """``word, n, last, grams``: the rank that ends each word's prefix, and its bigrams by place with a mark for pivots."""
    starts = F.sequence(F.lit(1), F.length("word") - 1)
    grams = F.array_distinct(F.transform(starts, lambda i: F.substr("word", i, F.lit(2))))
    sizes = words.select(F.explode(grams).alias("gram")).groupBy("gram").count().collect()  # at most 8,100 bigrams
    ranked = sorted((r["count"], r["gram"]) for r in sizes)
    rank, cost = {g: i for i, (_, g) in enumerate(ranked)}, {g: n for n, g in ranked}

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lasts, grams = [], []
            for word in batch.column(0).to_pylist():
                all_grams = [word[i : i + 2] for i in range(len(word) - 1)]
                last = sorted(rank[g] for g in all_grams)[PREFIX - 1]
                # Equal bigrams enter together, since an edit may have shifted them.
                chosen = [i for i, g in enumerate(all_grams) if rank[g] <= last]
                pivots = cheapest_pivots(chosen, [cost[all_grams[i]] for i in chosen])
                lasts.append(last)
                grams.append([{"at": i, "pivot": k in pivots} for k, i in enumerate(chosen)])
            kind = pa.list_(pa.struct([("at", pa.int32()), ("pivot", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lasts, pa.int32()), pa.array(grams, kind)], names=["word", "n", "last", "grams"])

    return words.select("word", "n").mapInArrow(choose, "word string, n long, last int, grams array<struct<at:int,pivot:boolean>>")


def alignment_keys(at: Column, length: Column) -> Column:
    """Join keys of a bigram at place ``at`` (from 0), if the pivot's word has ``length`` characters.

    There is one key for each half of each side in which the edit may lie. It
    holds all characters but those of that half. Both words cut the halves by the pivot word's length.
    """
    word, own = F.col("word"), F.length("word")
    piece = lambda start, end: F.substr(word, start + 1, end - start)
    after = length - at - 2  # characters behind the pivot
    near_half = at + 2 + F.floor(after / 2).cast("int")
    far_end = own - (length - near_half)
    before = at + length - own  # characters before the pivot in its own word
    half = F.floor(before / 2).cast("int")
    key = lambda kind, fits, *parts: F.when(fits, F.xxhash64(F.lit(kind), length, *parts))
    zero = F.lit(0)
    return F.array_compact(F.array(
        key(0, (after >= 0) & (near_half <= own), piece(zero, near_half)),
        key(1, (after >= 0) & (far_end >= at + 2), piece(zero, at + 2), piece(far_end, own)),
        key(2, (before >= 0) & (half <= at), piece(zero, half), piece(at, own)),
        key(3, (before >= 0) & (at >= before - half), piece(at - before + half, own)),
    ))


def near_pairs(words: DataFrame) -> DataFrame:
    """``a, b, n`` for all words ``a`` and ``b`` that differ by one character, in both directions; ``n`` is that of ``b``."""
    prefixes = gram_prefixes(words).checkpoint()
    grams = prefixes.select("word", "n", "last", F.explode("grams").alias("gram"))
    pivots = grams.where("gram.pivot").select(F.explode(alignment_keys(F.col("gram.at"), F.length("word"))).alias("key"), F.struct("word", "n", "last").alias("p"))
    lengths = grams.withColumn("length", F.explode(F.array(*(F.length("word") + d for d in (-1, 0, 1)))))
    index = lengths.select(F.explode(alignment_keys(F.col("gram.at"), F.col("length"))).alias("key"), F.struct("word", "n", "last").alias("q"))
    one_edit = (F.col("p.last") <= F.col("q.last")) & (F.col("p.word") != F.col("q.word")) & (F.levenshtein("p.word", "q.word", 1) == 1)
    found = pivots.join(index.hint("merge"), (pivots["key"] == index["key"]) & one_edit).select("p", "q")
    sides = F.array(F.struct("p.word", "q.word", "q.n"), F.struct("q.word", "p.word", "p.n"))
    return found.select(F.inline(sides).alias("a", "b", "n")).distinct()


def spelling_variants(
    docs: DataFrame, shortest: int = 7, least: int = 2, factor: int = 10, drop_every: int | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Words of a collection with the more common word that each is a variant of.

    Words are runs of letters (A-Z lower-cased) of at least ``shortest`` characters (4 or more) and ``least``
    occurrences. Two are near if one inserted, deleted or replaced character turns one into the
    other. A word's ``form`` is its most frequent near word, if that is at least ``factor`` (2 or more) times as
    frequent, and ``root`` is what its forms lead to in the end. ``drop_every`` first removes a character
    from one in so many words of each document, to measure how well variants are led back.

    Returns ``word, form, root, n, n_near, form_n``. Null and empty texts have no words, repeated rows count
    each time, other columns are ignored, and an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    words = word_counts(docs, shortest, drop_every, id_col, text_col).where(F.col("n") >= least).checkpoint()
    best = F.min(F.struct((-F.col("n")).alias("n"), "b"))  # ties to the smallest word
    near = near_pairs(words).groupBy("a").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= factor * F.col("n")
    forms = words.join(near, words["word"] == near["a"], "left").select(
        "word", F.when(is_form, F.col("best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, -F.col("best.n")).alias("form_n")
    ).checkpoint()

    # Counts grow by the factor with each step, which bounds the length of a chain; each round doubles the steps taken.
    steps, most = 0, (words.agg(F.max("n")).first()[0] or 0) // least
    while most >= factor:
        steps, most = steps + 1, most // factor
    led = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(max(steps - 1, 0).bit_length()):
        onward = led.select(F.col("word").alias("root"), F.col("root").alias("next"))
        led = led.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return forms.join(led, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
