"""Join texts whose word shingles are similar, exactly, by partitioning their universe.

The Jaccard similarity of two sets bounds how many shingles differ. All possible shingles
are hashed to more segments than that, so similar sets agree on whole segments.
Sets are compared within bands of similar size, each with its own number of segments.

Of its segments, a set keeps only the rarest, one more than two similar sets can differ in:
segments inside widespread passages cost the most and tell the least. A set with too few
segments for that is also indexed by each segment less one shingle. Candidates are verified
on the full sets.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracefold.llm.components import components
from tracefold.llm.hashing import MULTIPLIER, mix, slices
from tracefold.llm.joins import broadcast_if_small
from tracefold.llm.shingles import Sets, shingle_sets
from tracefold.session import checkpoint_root

BAND = 3  # sizes of a band span a factor of 2**BAND
ENTRIES_PER_RANGE = 1 << 20
ENTRIES_PER_BLOCK = 1 << 21  # entries that a task gathers before it sends them
MEMBERS_PER_BLOCK = 1 << 16
LOCAL = 8  # entries of a signature that one block sends through the index
FREQUENT = 1 << 30
PIVOTS = (1, 8, 32, 128)  # per segment, by round
SKETCH_BITS = 2048
FEW_SKETCHES = 50_000  # up to so many travel to the pairs, about 13 MB; else the pairs travel to them
FEW_LINKS = 1000  # after the first round, so few new links save less than regrouping costs


class Index(NamedTuple):
    """Signatures of segments with the member each belongs to. A member is a set in one of
    its bands; it may leave out its ``spare`` most frequent segments."""

    signature: np.ndarray
    member: np.ndarray
    key: np.ndarray
    spare: np.ndarray


def segment_index(sets: Sets, percent: int) -> Index:
    """Index sets by their segments. The lowest bit of a signature tells apart the bands of a set."""
    n = sets.sizes
    largest = n * 100 // percent  # a partner's largest size
    own = np.floor(np.log2(np.maximum(n, 1)) / BAND).astype(np.int64)
    signatures, members, spares = [], [], []
    for above in (0, 1):
        band = own + above
        lowest, highest = 1 << (band * BAND), (1 << ((band + 1) * BAND)) - 1
        # Sets of sizes a and b with similarity p differ in at most (1-p)/(1+p) * (a+b) shingles.
        differ = (n + np.minimum(largest, highest)) * (100 - percent) // (100 + percent)
        segments = np.where(highest < 64, 1 << 40, highest * 3 // 5).astype(np.uint64)
        joined = np.repeat((n > 0) & ((above == 0) | (largest >= lowest)), n)
        at, value = np.repeat(np.arange(len(n)), n)[joined], sets.values[joined]
        salt = band.astype(np.uint64) * MULTIPLIER
        segment = mix(value + salt[at]) % segments[at]
        order = np.lexsort((segment, at))
        at, value, segment = at[order], mix(value[order]), segment[order]
        start = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(segment, prepend=np.uint64(0)) != 0))
        total = np.add.reduceat(value, start) if len(start) else value
        count = np.bincount(at[start], minlength=len(n))

        def add(sums: np.ndarray, of: np.ndarray) -> None:
            signatures.append((mix(sums + salt[of]) & ~np.uint64(1)) | (band[of] & 1).astype(np.uint64))
            members.append(of + above * len(n))

        add(total, at[start])
        short = (count <= differ)[at]
        if short.any():
            less_one = np.repeat(total, np.diff(start, append=len(at)))[short] - value[short]
            add(less_one[less_one != 0], at[short][less_one != 0])
        spares.append(np.maximum(count - differ - 1, 0))
    return Index(np.concatenate(signatures), np.concatenate(members), np.tile(sets.keys(), 2), np.concatenate(spares))


def profiles(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, key``: texts with equal shingle sets have equal keys."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts):
                sets = shingle_sets(texts[a:b], width)
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], batch.column(2)[a:b], pa.array(sets.sizes), pa.array(sets.keys().view(np.int64))], names=["doc_id", "text_hash", "n_shingles", "key"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col, F.xxhash64(text_col)).mapInArrow(describe, f"doc_id {kind}, text_hash long, n_shingles long, key long")


BLOCK = "span long, aside long, low binary, member binary, frequent binary, key binary, spare binary"


def blocks(parts: list[Index], ranges: int) -> Iterator[dict]:
    """Pack entries by range of signatures. Of a signature with many entries here, only
    LOCAL go to its range; the others are known to be shared and go aside."""
    signature = np.concatenate([p.signature for p in parts])
    before = np.cumsum([0, *(len(p.key) for p in parts)])
    member = np.concatenate([p.member + b for p, b in zip(parts, before)])
    key, spare = np.concatenate([p.key for p in parts]), np.concatenate([p.spare for p in parts]).astype(np.uint32)
    span, low = ((signature >> np.uint64(32)) % np.uint64(ranges)).astype(np.int64), signature.astype(np.uint32)
    order = np.argsort((span.astype(np.uint64) << np.uint64(32)) | low, kind="stable")
    span, low, member = span[order], low[order], member[order]
    start = np.flatnonzero((np.diff(span, prepend=-1) != 0) | (np.diff(low, prepend=np.uint32(0)) != 0))
    size = np.diff(start, append=len(span))
    frequent, around = np.repeat(size > LOCAL, size), np.arange(len(span)) - np.repeat(start, size) >= LOCAL
    for aside in (False, True):
        chosen = np.flatnonzero(around == aside)
        cuts = np.flatnonzero(np.diff(span[chosen], prepend=-1)).tolist()
        for first, last in zip(cuts, [*cuts[1:], len(chosen)]):
            i = chosen[first:last]
            named, at = np.unique(member[i], return_inverse=True)
            yield {
                "span": int(span[i[0]]),
                "aside": 1 + int(key[named[0]] >> np.uint64(44)) if aside else 0,  # spread at random
                "low": low[i].tobytes(), "member": at.astype(np.uint16 if len(named) <= 1 << 16 else np.uint32).tobytes(),
                "frequent": np.packbits(frequent[i]).tobytes(), "key": key[named].tobytes(), "spare": spare[named].tobytes(),
            }


def unpacked(block: dict) -> tuple[np.ndarray, ...]:
    low, key = np.frombuffer(block["low"], np.uint32), np.frombuffer(block["key"], np.int64)
    at = np.frombuffer(block["member"], np.uint16 if len(key) <= 1 << 16 else np.uint32)
    flag = np.unpackbits(np.frombuffer(block["frequent"], np.uint8), count=len(low))
    return low, key[at], np.frombuffer(block["spare"], np.uint32)[at], flag


def shared_segments(docs: DataFrame, text_col: str, width: int, percent: int, ranges: int) -> DataFrame:
    """``signature, key, spare, frequency`` of the segments that several texts share.

    Entries travel as packed arrays, and a task sends only a few of equal ones to their range,
    so no range grows with the number of equal entries.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.binary()) for c in BLOCK.split(", ")])
        parts: list[Index] = []
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for a, b in slices(texts):
                sets = shingle_sets(texts[a:b], width)
                keys = sets.keys()
                new = np.zeros(len(keys), bool)
                new[np.unique(keys, return_index=True)[1]] = True
                new &= (sets.sizes > 0) & ~np.isin(keys, seen)
                seen = np.concatenate([seen, keys[new]])
                parts.append(segment_index(Sets(sets.values[np.repeat(new, sets.sizes)], sets.sizes[new]), percent))
                if sum(len(p.signature) for p in parts) > ENTRIES_PER_BLOCK or sum(len(p.key) for p in parts) > MEMBERS_PER_BLOCK:
                    yield pa.RecordBatch.from_pylist(list(blocks(parts, ranges)), schema=schema)
                    parts = []
        if parts:
            yield pa.RecordBatch.from_pylist(list(blocks(parts, ranges)), schema=schema)

    def match(group: tuple, table: pa.Table) -> pa.Table:
        low, key, spare, flag = (np.concatenate(x) for x in zip(*map(unpacked, table.to_pylist())))
        if group[1].as_py():
            frequency = np.full(len(low), FREQUENT)
        else:
            order = np.lexsort((key, low))
            low, key, spare, flag = low[order], key[order], spare[order], flag[order]
            new = (np.diff(low, prepend=np.uint32(0)) != 0) | (np.diff(key, prepend=np.int64(0)) != 0)
            low, key, spare, flag = low[new], key[new], spare[new], flag[new]
            start = np.flatnonzero(np.diff(low, prepend=~low[:1]))
            size = np.diff(start, append=len(low))
            frequency = np.repeat(np.where(np.maximum.reduceat(flag, start) > 0, FREQUENT, size), size)
            shared = frequency > 1
            low, key, spare, frequency = low[shared], key[shared], spare[shared], frequency[shared]
        signature = (np.int64(group[0].as_py()) << 32) | low.astype(np.int64)
        return pa.table({"signature": signature, "key": key, "spare": spare.astype(np.int64), "frequency": frequency.astype(np.int64)})

    sent = docs.select(text_col).mapInArrow(send, BLOCK)
    return sent.groupBy("span", "aside").applyInArrow(match, "signature long, key long, spare long, frequency long")


def parity_sketches(sets: Sets) -> list[np.ndarray]:
    """Per set, for each of ``SKETCH_BITS`` bins of values, whether it holds an odd number of them.

    Two sets differ in at least as many values as their sketches in bits.
    """
    bins = np.repeat(np.arange(len(sets.sizes)), sets.sizes) * SKETCH_BITS + (sets.values % np.uint64(SKETCH_BITS)).astype(np.int64)
    odd = np.bincount(bins, minlength=len(sets.sizes) * SKETCH_BITS) & 1
    return list(np.packbits(odd.astype(bool)).view(np.int64).reshape(len(sets.sizes), -1))


def shingles_of(docs: DataFrame, text_col: str, width: int, wanted: DataFrame) -> DataFrame:
    """``key, sketch, shingles`` of the texts whose ``text_hash`` is wanted, each once."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for a, b in slices(texts):
                sets = shingle_sets(texts[a:b], width)
                key, values, ends, sketches = sets.keys().view(np.int64), sets.values.view(np.int64), sets.ends, parity_sketches(sets)
                chosen = [i for i in range(b - a) if not (key[i] in done or done.add(key[i]))]
                shingles = [values[ends[i] - sets.sizes[i] : ends[i]] for i in chosen]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[chosen]), pa.array([sketches[i] for i in chosen], pa.list_(pa.int64())), pa.array(shingles, pa.list_(pa.int64()))], names=["key", "sketch", "shingles"])

    texts = docs.select(text_col, F.xxhash64(text_col).alias("text_hash")).join(broadcast_if_small(wanted), "text_hash", "left_semi")
    return texts.select(text_col).mapInArrow(collect, "key long, sketch array<long>, shingles array<long>").groupBy("key").agg(F.first("sketch").alias("sketch"), F.first("shingles").alias("shingles"))


def open_segments(members: DataFrame) -> DataFrame:
    """The members of segments whose texts aren't yet known to belong together.

    Segments with the same texts would give the same pairs, so one of them stays for all.
    """
    texts = F.sum(F.xxhash64("key").cast("decimal(20,0)")).alias("texts")
    segments = members.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high"), texts).where("low != high")
    return members.join(segments.groupBy("low", "high", "texts").agg(F.min("signature").alias("signature")).select("signature"), "signature")


def maybe_similar(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` can be similar, by their sizes and sketches."""
    unlike = F.aggregate(F.zip_with("x", "y", lambda i, j: F.bit_count(i.bitwiseXOR(j))), F.lit(0), lambda total, n: total + n)
    near_sizes = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    return near_sizes & ((F.col("size_a") + F.col("size_b")) * (100 - percent) >= unlike * (100 + percent))


def near_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a, ra, b, rb``) that their sketches don't rule out."""
    sketches = broadcast_if_small(sketches, FEW_SKETCHES)
    x, y = sketches.toDF("a", "size_a", "x"), sketches.toDF("b", "size_b", "y")
    return pairs.join(x, "a").join(y, "b").where(maybe_similar(percent)).select("a", "ra", "b", "rb")


def remaining_pairs(left: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """All pairs of the texts ``left`` (``key, root``) that may be similar and aren't yet known to belong together."""
    left = left.join(sketches, "key").checkpoint()
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    x, y = left.toDF("a", "ra", "size_a", "x").repartition(tasks, "a"), left.toDF("b", "rb", "size_b", "y")
    return x.join(F.broadcast(y), (F.col("a") < F.col("b")) & (F.col("ra") != F.col("rb")) & maybe_similar(percent)).select("a", "ra", "b", "rb")


def similar_pairs(near: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose texts are similar, by their whole sets."""
    near = broadcast_if_small(near.checkpoint())
    x, y = texts.select(F.col("key").alias("a"), F.col("shingles").alias("x")), texts.select(F.col("key").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    similar = common * (100 + percent) >= (F.size("x") + F.size("y")) * percent
    return near.join(x, "a").join(y.join(near, "b", "left_semi"), "b").where(similar).select("a", "ra", "b", "rb")


def linked_keys(docs: DataFrame, text_col: str, width: int, percent: int, total_shingles: int, hashes: DataFrame) -> DataFrame:
    """``node, root`` of the text keys that have a similar partner, by connected component.

    In each round, the texts that share a segment are compared with pivots of that segment,
    which then leave it. Only segments whose texts aren't yet known to belong together go on, so a
    large group of near copies is settled at once and no group is expanded into pairs. A round joins only the
    groups that its own links connect. Once comparing all remaining texts with each other takes no more
    comparisons than another round, that ends the search.
    """
    ranges = max(1, total_shingles // ENTRIES_PER_RANGE)
    order = Window.partitionBy("key", F.col("signature").bitwiseAND(1)).orderBy(F.desc("frequency"), "signature")
    members = shared_segments(docs, text_col, width, percent, ranges).withColumn("rank", F.row_number().over(order)).where("rank > spare")
    members = open_segments(members.select("signature", "key", F.col("key").alias("root")).checkpoint()).checkpoint()
    wanted = hashes.join(members.select("key").distinct(), "key").select("text_hash").checkpoint()
    texts = shingles_of(docs, text_col, width, wanted).checkpoint()
    sketches = texts.select("key", F.size("shingles").alias("size"), "sketch").checkpoint()
    members = members.join(sketches.select("key", "size"), "key")
    links, number = [], 0
    while True:
        left = members.select("key", "root").distinct()
        if number and left.count() ** 2 <= PIVOTS[-1] * members.count():
            links.append(similar_pairs(remaining_pairs(left, sketches, percent), texts, percent).select("a", "b").checkpoint())
            return components(functools.reduce(DataFrame.union, links))
        several = PIVOTS[min(number, len(PIVOTS) - 1)]
        drawn = members.withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(several)))) if several > 1 else members.withColumn("i", F.lit(1))
        drawn = drawn.groupBy("signature", "i").agg(F.min(F.struct(F.xxhash64("key", "i").alias("h"), "key", "root", "size")).alias("pivot"))
        pivots = drawn.groupBy("signature").agg(F.collect_set(F.struct("pivot.key", "pivot.root", "pivot.size")).alias("pivots"))
        members = members.join(pivots, "signature")
        other = F.explode(F.filter("pivots", lambda p: (p["root"] != F.col("root")) & (F.least(p["size"], "size") * 100 >= F.greatest(p["size"], "size") * percent))).alias("p")
        pairs = members.select(F.struct("key", "root").alias("m"), other).select("m", F.struct("p.key", "p.root").alias("p"))
        pairs = pairs.select(F.least("m", "p").alias("m"), F.greatest("m", "p").alias("p")).distinct()
        pairs = pairs.select(F.col("m.key").alias("a"), F.col("m.root").alias("ra"), F.col("p.key").alias("b"), F.col("p.root").alias("rb"))
        found = similar_pairs(near_pairs(pairs, sketches, percent), texts, percent).checkpoint()
        links.append(found.select("a", "b"))
        members = members.where(~F.exists("pivots", lambda p: p["key"] == F.col("key"))).select("signature", "key", "root", "size")
        if found.count() > (FEW_LINKS if number else 0):
            settled = components(found.select("ra", "rb").distinct(), "ra", "rb").toDF("root", "now")
            members = members.join(settled, "root", "left").select("signature", "key", F.coalesce("now", "root").alias("root"), "size")
        members = open_segments(members).checkpoint()
        if members.isEmpty():
            return components(functools.reduce(DataFrame.union, links))
        number += 1


def rooted_texts(docs: DataFrame, percent: int, width: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """The profiles of all rows, and ``key, first, root``: each text key's smallest id and its group."""
    checkpoint_root(docs.sparkSession)
    rows = profiles(docs, id_col, text_col, width).checkpoint()
    texts = rows.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("n"), F.min("text_hash").alias("text_hash")).checkpoint()
    roots = linked_keys(docs, text_col, width, percent, texts.agg(F.sum("n")).first()[0] or 0, texts.select("key", "text_hash"))
    return rows, texts.join(roots, texts["key"] == roots["node"], "left").select("key", "first", F.coalesce("root", "key").alias("root"))


def similar_groups(docs: DataFrame, percent: int = 75, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are linked by similar shingle sets, directly or through others.

    Two texts are linked if the Jaccard similarity of their sets of ``width``-word shingles is at
    least ``percent`` / 100. Returns ``doc_id, n_shingles, component_id`` per input row, the last
    being the smallest id in its group. A null text or one without words is linked with nothing.
    """
    rows, grouped = rooted_texts(docs, percent, width, id_col, text_col)
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "root").select("key", "component_id")
    named = rows.join(named, "key", "left")
    return named.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, percent: int = 75, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, less all but one of each group of similar texts.

    The row with the smallest id stays; a null id comes last. Rows are told apart by id and text,
    so ids may repeat. Texts without words are in no group, and all stay.
    """
    rows, grouped = rooted_texts(docs, percent, width, id_col, text_col)
    # Rows by id and text; the smallest of each text, then of each group.
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    named = rows.where("n_shingles > 0").groupBy("key", "doc_id", "text_hash").agg(F.count("*").alias("times")).withColumn("row", row)
    best = named.groupBy("key").agg(F.min("row").alias("row")).join(grouped, "key").groupBy("root").agg(F.min("row").alias("best"))
    best = best.select("best.doc_id", "best.text_hash", F.lit(True).alias("stays"))
    same = named["doc_id"].eqNullSafe(best["doc_id"]) & (named["text_hash"] == best["text_hash"])
    dropped = named.join(best, same, "left").where("stays is null or times > 1").select(named["doc_id"], named["text_hash"], F.col("stays").isNotNull().alias("once")).checkpoint()

    def found(some: DataFrame) -> Column:
        return docs[id_col].eqNullSafe(some["doc_id"]) & (F.xxhash64(docs[text_col]) == some["text_hash"])

    kept = docs.join(broadcast_if_small(dropped), found(dropped), "left_anti")
    once = dropped.where("once").select("doc_id", "text_hash")
    if once.isEmpty():
        return kept
    return kept.union(docs.join(broadcast_if_small(once), found(once), "left_semi").dropDuplicates([id_col, text_col]))
