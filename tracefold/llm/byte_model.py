"""Score texts with a byte model trained on the collection: prediction by partial matching.

The model is a trie of all byte contexts of the training texts. A byte is predicted from the
longest context seen there; a context that hasn't seen it gives way to the next shorter one, at the
price of an escape probability, and bytes that the longer context could have predicted are then excluded.

A byte's probability depends on the ORDER bytes before it and nothing else. So each distinct string of
ORDER + 1 bytes is priced once, on Spark, and a text's score is the sum of its strings' prices.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.llm.hashing import MULTIPLIER, slices, text_words
from tracefold.session import checkpoint_root

ORDER = 5  # longest context, in bytes
START, END = 0xFE, 0xFF  # bytes that UTF-8 never uses
SHARED = 3  # strings up to this length, 2^24 at most, are sent to all tasks
PRICED_AT_ONCE = 1 << 20
SCORED_AT_ONCE = 1 << 18  # characters; each takes some hundred bytes while its strings are looked up
COMMON = 1 << 21  # at most so many words, and so many strings, are looked up without a join
WORD, STRING = 0, 1
TEXT_END = 0
COUNTS = pa.schema([("kind", pa.int32()), ("item", pa.int64()), ("n", pa.int64())])
PRICES = pa.schema([("item", pa.int64()), ("n", pa.int64()), ("price", pa.float64())])


def byte_strings(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The last ORDER + 1 bytes at every place of the texts and their ends, as one number each, and the places per text."""
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    lead = bytes([START] * ORDER)
    blob = np.frombuffer(b"".join(lead + d + bytes([END]) for d in data), np.uint8).astype(np.uint64)
    places = np.array([len(d) + 1 for d in data], np.int64)
    last = np.zeros(len(blob), np.uint64)
    for i in range(ORDER + 1):
        last[i:] |= blob[: len(blob) - i] << np.uint64(8 * i)
    starts = np.cumsum(places + ORDER) - places
    return last[np.repeat(starts - np.cumsum(places) + places, places) + np.arange(places.sum())], places


def is_held_out(doc_id: object) -> bool:
    """A fixed seventh of the ids isn't trained on. A null id counts as an empty text."""
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 7 == 2


def summed(items: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    values, back = np.unique(np.concatenate(items), return_inverse=True)
    return values, np.bincount(back, np.concatenate(counts), len(values)).astype(np.int64)


def last_bytes(strings: np.ndarray, length: int) -> np.ndarray:
    return strings & np.uint64((1 << 8 * length) - 1)


def count_corpus(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the training texts hold each word and byte string. Strings of the other texts come with a count of 0."""
    held: dict[int, tuple[list, list]] = {WORD: ([], []), STRING: ([], [])}

    def merge() -> int:
        for items, counts in held.values():
            if len(items) > 1:
                items[:], counts[:] = ([x] for x in summed(items, counts))
        return sum(len(x) for items, _ in held.values() for x in items)

    def send() -> Iterator[pa.RecordBatch]:
        merge()
        for kind, (items, counts) in held.items():
            for values, n in zip(items, counts):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), kind, np.int32)), pa.array(values.view(np.int64)), pa.array(n)], schema=COUNTS)
            items.clear(), counts.clear()

    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for trained in (True, False):
            chosen = [t for i, t in zip(ids, texts) if is_held_out(i) != trained]
            for a, b in slices(chosen, 1 << 21):
                found = {STRING: byte_strings(chosen[a:b])[0]}
                if trained:
                    found[WORD] = np.append(text_words(chosen[a:b])[0], np.full(b - a, TEXT_END, np.uint64))
                for kind, items in found.items():
                    values, n = np.unique(items, return_counts=True)
                    held[kind][0].append(values), held[kind][1].append(n * trained)
                if sum(len(x) for items, _ in held.values() for x in items) > 1 << 22 and merge() > 1 << 21:
                    yield from send()
    yield from send()


class ByteModel:
    """A trie, or the part of it whose contexts end alike. Level ``i`` holds the byte strings of length ``i + 1`` in order, with their counts."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        self.strings, self.counts = zip(*levels)
        self.contexts = [np.unique(s >> np.uint64(8)) for s in self.strings]
        self.unseen = 257 - len(self.strings[0])
        self.plain, self.excluding = [], []
        for i, (s, n) in enumerate(levels):
            context = np.searchsorted(self.contexts[i], s >> np.uint64(8))
            size = len(self.contexts[i])
            distinct = np.bincount(context, minlength=size)
            # Probability mass of a context: what it has seen, and once more for each distinct byte to escape.
            self.plain.append((np.bincount(context, n, size) + distinct, distinct))
            if i:
                # The same for the shorter context, less the bytes that this one holds.
                shorter = self.contexts[i - 1].searchsorted(last_bytes(self.contexts[i], i - 1))
                same = self.strings[i - 1].searchsorted(last_bytes(s, i))
                seen = np.bincount(context, self.counts[i - 1][same], size)
                mass, escape = self.plain[i - 1]
                self.excluding.append((mass[shorter] - seen - distinct, escape[shorter] - distinct))

    def log10(self, strings: np.ndarray) -> np.ndarray:
        """Log probability of the last byte of each string after the bytes before it."""
        out = np.zeros(len(strings))
        left, longer = np.arange(len(strings)), np.full(len(strings), -1)
        for i in range(len(self.strings) - 1, -1, -1):
            if not len(left) or not len(self.contexts[i]):
                continue
            s = last_bytes(strings[left], i + 1)
            at = np.minimum(self.contexts[i].searchsorted(s >> np.uint64(8)), len(self.contexts[i]) - 1)
            known = self.contexts[i][at] == s >> np.uint64(8)
            mass, escape = (x[at].astype(float) for x in self.plain[i])
            if i < len(self.strings) - 1:
                came = longer >= 0
                for x, y in zip((mass, escape), self.excluding[i]):
                    x[came] = y[longer[came]]
            where = np.minimum(self.strings[i].searchsorted(s), len(self.strings[i]) - 1)
            hit = self.strings[i][where] == s
            out[left[hit]] += np.log10(self.counts[i][where[hit]] / mass[hit])
            # Without mass, the longer context has excluded all that this one could add.
            missed = known & ~hit & (mass > 0)
            out[left[missed]] += np.log10(escape[missed] / mass[missed])
            longer = np.where(known, at, -1)[~hit]
            left = left[~hit]
        out[left] -= np.log10(max(self.unseen, 1))
        return out


def levels_of(strings: np.ndarray, counts: np.ndarray, shortest: int, longest: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The trie's levels from strings of the longest length, by adding up the counts of those that end alike."""
    return [summed([last_bytes(strings, length)], [counts]) for length in range(shortest, longest + 1)]


def string_prices(short: tuple[np.ndarray, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that prices strings which come ordered by the last SHARED bytes of their context.

    The longer contexts of a string end in the same bytes, so they come together with it. Such a
    group has 2^24 strings at most.
    """
    def price(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        items, n = rows["item"].to_numpy().astype(np.uint64), rows["n"].to_numpy()
        seen = n > 0
        model = ByteModel(levels_of(*short, 1, SHARED) + levels_of(items[seen], n[seen], SHARED + 1, ORDER + 1))
        yield from pa.table([rows["item"], rows["n"], model.log10(items)], schema=PRICES).to_batches(1 << 16)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, limit = [], 0, PRICED_AT_ONCE
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size < limit:
                continue
            rows = pa.Table.from_batches(held)
            ending = rows["ending"].to_numpy()
            whole = int(np.searchsorted(ending, ending[-1]))
            if whole:
                yield from price(rows[:whole])
            held = rows[whole:].to_batches()
            size -= whole
            limit = max(PRICED_AT_ONCE, 2 * size)
        if size:
            yield from price(pa.Table.from_batches(held))

    return run


def priced_strings(counts: DataFrame) -> DataFrame:
    """``item, n, price``: the log10 probability of every string's last byte, by the strings counted in the training texts."""
    strings = counts.where(F.col("kind") == STRING)
    short = strings.where("n > 0").groupBy(F.col("item").bitwiseAND((1 << 8 * SHARED) - 1).alias("item")).agg(F.sum("n").alias("n")).toArrow()
    price = string_prices((short["item"].to_numpy().astype(np.uint64), short["n"].to_numpy().astype(np.int64)))
    ending = F.shiftright("item", 8).bitwiseAND((1 << 8 * SHARED) - 1).alias("ending")
    return strings.select("item", "n", ending).repartition("ending").sortWithinPartitions("ending").mapInArrow(price, "item long, n long, price double")


def slot_of(keys: np.ndarray, bits: int, table: int) -> np.ndarray:
    """Each key's slot among 2^bits; every table spreads the keys in its own way."""
    factor = np.uint64(int(MULTIPLIER) * (2 * table + 1) % (1 << 64))
    return (keys.view(np.uint64) * factor >> np.uint64(64 - bits)).view(np.int64)


class Lookup:
    """Values by 64-bit key, in hash tables with one key a slot. A key whose slot is taken goes to the next, smaller table.

    Each worker builds the tables when it first needs them, since they take several times the space of the pairs sent to it.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values

    @cached_property
    def tables(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        tables, keys, values = [], self.keys, self.values
        self.keys = self.values = None  # held by the tables from here on
        while len(keys):
            bits = len(keys).bit_length() + 1
            slot_keys, slot_values = np.zeros(1 << bits, np.int64), np.full(1 << bits, np.nan)
            slot = slot_of(keys, bits, len(tables))
            slot_keys[slot], slot_values[slot] = keys, values
            tables.append((bits, slot_keys, slot_values))
            left = slot_keys[slot] != keys
            keys, values = keys[left], values[left]
        return tables

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The keys' values, NaN for those not held."""
        out = np.full(len(keys), np.nan)
        left = np.arange(len(keys))
        for number, (bits, slot_keys, slot_values) in enumerate(self.tables):
            asked = keys[left]
            slot = slot_of(asked, bits, number)
            same = slot_keys[slot] == asked
            out[left[same]] = slot_values[slot[same]]
            left = left[~same]
        return out


def most_frequent(items: DataFrame, value: Column) -> Lookup:
    """The values of all items above some count, chosen so that there are COMMON at most."""
    size = F.floor(8 * F.log2("n"))
    total, least = 0, None
    for row in items.where("n > 0").groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        total += row["count"]
        if total > COMMON:
            break
        least = row["size"]
    found = items.where((F.col("n") > 0) & (size >= F.lit(least))).select("item", value.alias("value")).toArrow()
    return Lookup(found["item"].to_numpy().astype(np.int64), found["value"].to_numpy())


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text by words and by bytes, learning from six sevenths of the documents.

    Returns per input row ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``: tokens
    are the words and one end; ``base_score`` is the log10 probability by word frequencies (plus one), and
    ``score`` that of the bytes by the trained model. A null text counts as empty; very long texts are
    scored whole; other columns are ignored. Frequent words and strings are sent to all tasks; the others are joined.
    """
    checkpoint_root(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    counts = docs.select(F.col(id_col).cast("string"), text_col).mapInArrow(count_corpus, "kind int, item long, n long").groupBy("kind", "item").agg(F.sum("n").alias("n")).checkpoint()
    words = counts.where(F.col("kind") == WORD).select("item", "n")
    n_train, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    strings = priced_strings(counts).checkpoint()
    shared = context.broadcast((most_frequent(words, F.log10(F.col("n") + 1)), most_frequent(strings, F.col("price"))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_words, common_strings = shared.value
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in slices(texts, SCORED_AT_ONCE):
                docs = np.arange(b - a)
                found, size = text_words(texts[a:b])
                found = np.append(found, np.full(b - a, TEXT_END, np.uint64)).view(np.int64)
                bytes_, places = byte_strings(texts[a:b])
                sums, rare = [], []
                for table, items, doc in ((common_words, found, np.append(np.repeat(docs, size), docs)), (common_strings, bytes_.view(np.int64), np.repeat(docs, places))):
                    values = table.find(items)
                    known = ~np.isnan(values)
                    sums.append((np.bincount(doc[known], minlength=b - a), np.bincount(doc[known], values[known], b - a)))
                    left = doc[~known]
                    order = np.argsort(left, kind="stable")
                    offsets = np.append(0, np.cumsum(np.bincount(left, minlength=b - a))).astype(np.int32)
                    rare.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(items[~known][order])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array([is_held_out(i) for i in ids[a:b]]), pa.array(size + 1), pa.array(sums[0][0]), pa.array(sums[0][1].astype(float)), pa.array(sums[1][1].astype(float)), *rare],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "logs", "score", "rare_words", "rare_strings"],
                )

    kind = docs.select(id_col).schema[0].dataType
    columns = "doc_id string, held_out boolean, n_tokens long, n_known long, logs double, score double, rare_words array<long>, rare_strings array<long>"
    scored = docs.select(F.col(id_col).cast("string"), text_col).mapInArrow(score, columns).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = scored.select("row", F.lit(WORD).alias("kind"), F.explode("rare_words").alias("item")).unionByName(
        scored.select("row", F.lit(STRING).alias("kind"), F.explode("rare_strings").alias("item")))
    none = F.lit(0.0)
    values = words.select(F.lit(WORD).alias("kind"), "item", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("logs"), none.alias("price")).unionByName(
        strings.select(F.lit(STRING).alias("kind"), "item", F.lit(0).alias("known"), none.alias("logs"), "price"))
    more = rare.join(values, ["kind", "item"]).groupBy("row").agg(F.sum("known").alias("more_known"), F.sum("logs").alias("more_logs"), F.sum("price").alias("more_score"))
    base = F.col("logs") + F.coalesce("more_logs", none) - F.col("n_tokens") * F.log10(F.lit(float(n_train + n_distinct + 1)))
    return scored.join(more, "row", "left").select(
        F.col("doc_id").cast(kind).alias("doc_id"), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"), base.alias("base_score"), (F.col("score") + F.coalesce("more_score", none)).alias("score"))
