"""Mine phrases whose words stand together more often than chance explains.

Counting reads the texts three times. The first two passes find words and word pairs that
may be frequent; they are summed by hash and kept as a bitmap of fixed size, which may
let too many through but never too few. The third pass counts the phrases made of them by their text.

The counts are then streams in two orders. Sorted by the words before a cut, each phrase meets the
count of its left part; sorted by the words behind it, that of its right part. Longer phrases
meet the parts they extend in the same way. Each step merges two sorted streams in lockstep.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracefold.llm.hashing import MULTIPLIER, mix, slices, span_hashes
from tracefold.session import checkpoint_root

FILTER_BITS = 1 << 27  # 16 MB, whatever the size of the collection
GAPS, PIECE_ENDS = b"\t ", b".,;:!?\n\x0b\x0c\r"
SALTS = 64
BATCH_CHARS = 1 << 22  # text that a task handles at once
IS_GAP, IS_END = (np.isin(np.arange(256), list(chars)) for chars in (GAPS + PIECE_ENDS, PIECE_ENDS))


class Words:
    """The words of several texts in order: hash, language, piece of text, and place in ``blob``."""

    def __init__(self, texts: list[str | None], langs: list[str]):
        data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        blob = np.frombuffer(b"\n".join([*data, b""]), np.uint8)
        self.blob = blob + (((blob >= 65) & (blob <= 90)).view(np.uint8) << 5)
        edge = np.flatnonzero(np.diff(~IS_GAP[self.blob], prepend=False))
        self.starts, self.ends = edge[::2], edge[1::2]
        self.names, number = np.unique(np.array(langs, object), return_inverse=True)
        text = np.searchsorted(np.cumsum([len(d) + 1 for d in data]), self.starts, "right")
        self.lang = number[text]
        self.piece = np.cumsum(IS_END[self.blob])[self.starts]
        salt = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest()) for n in self.names], np.uint64)
        self.hashes = mix(span_hashes(self.blob, self.starts, self.ends - self.starts) + salt[self.lang])

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every phrase of so many words inside one piece."""
        n = max(len(self.hashes) - length + 1, 0)
        first = np.flatnonzero(self.piece[:n] == self.piece[length - 1 : length - 1 + n])
        total = self.hashes[first]
        for i in range(1, length):
            total = mix(total * MULTIPLIER + self.hashes[first + i])
        return first, total

    def text(self, first: int, length: int) -> str:
        return b" ".join(self.blob[self.starts[first] : self.ends[first + length - 1]].tobytes().split()).decode("utf-8", "surrogatepass")


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes % np.uint64(FILTER_BITS)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def frequent_hashes(texts: DataFrame, length: int, least: int, words_filter: np.ndarray | None) -> np.ndarray:
    """Bitmap of the hashes of words (``length`` 1) or pairs (2) that occur ``least`` times or more."""
    shared = texts.sparkSession.sparkContext.broadcast(words_filter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, all_texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in slices(all_texts, BATCH_CHARS):
                words = Words(all_texts[a:b], langs[a:b])
                first, hashes = words.phrases(length)
                if shared.value is not None:
                    known = passes(shared.value, words.hashes)
                    hashes = hashes[known[first] & known[first + length - 1]]
                values, n = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n.astype(np.int32))], names=["hash", "n"])

    frequent = texts.mapInArrow(count, "hash long, n int").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = F.pmod("hash", F.lit(FILTER_BITS))  # the hash is read as signed there, which a power of two doesn't mind
    rows = frequent.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 32768).alias("block")).agg(F.bitmap_construct_agg(F.col("bit") % 32768).alias("bits")).collect()
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in rows:  # at most 4,096 blocks of 4 kB
        bitmap[r["block"] * 4096 : (r["block"] + 1) * 4096] = np.frombuffer(r["bits"], np.uint8)
    return bitmap


def counts_of(langs: pa.Array, size: int, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([langs, pa.array(np.full(len(n), size, np.int32)), phrases, pa.array(n.astype(np.int64))], names=["lang", "size", "phrase", "f"])


def frequent_phrases(langs: list[str], texts: list[str | None], longest: int, words_filter: np.ndarray, pairs_filter: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``lang, size, phrase, f`` of the phrases that may be frequent, one size at a time, since their texts take the most memory."""
    words = Words(texts, langs)
    known = passes(words_filter, words.hashes)
    names, rare = pa.array(words.names.tolist(), pa.string()), np.bincount(words.lang[~known], minlength=len(words.names))
    yield counts_of(names, 1, pa.nulls(len(rare), pa.string()), rare)
    linked = np.zeros(len(known), bool)  # whether a word and the next one may be a frequent pair
    first, hashes = words.phrases(2)
    linked[first] = known[first] & known[first + 1] & passes(pairs_filter, hashes)
    for size in range(1, longest + 1):
        first, hashes = words.phrases(size)
        fits = known[first]
        for i in range(size - 1):
            fits = fits & linked[first + i]
        _, at, n = np.unique(hashes[fits], return_index=True, return_counts=True)
        first = first[fits][at]
        yield counts_of(names.take(pa.array(words.lang[first])), size, pa.array((words.text(i, size) for i in first.tolist()), pa.string()), n)


def phrase_counts(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, size, phrase, f`` of all words, and of all phrases of up to ``longest`` words that occur ``least`` times or more.

    Words below that stand together in one row per language with a null phrase. Inside BATCH_CHARS of text, equal phrases are
    told by 64-bit hashes.
    """
    words_filter = frequent_hashes(texts, 1, least, None)
    shared = texts.sparkSession.sparkContext.broadcast((words_filter, frequent_hashes(texts, 2, least, words_filter)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, all_texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in slices(all_texts, BATCH_CHARS):
                yield from frequent_phrases(langs[a:b], all_texts[a:b], longest, *shared.value)

    counted = texts.mapInArrow(count, "lang string, size int, phrase string, f long")
    return counted.groupBy("lang", "size", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("size") == 1))


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would by chance.

    Texts (A-Z lower-cased) are cut into pieces at punctuation and line ends, and pieces into words at spaces and tabs. A
    phrase of 2 to ``longest`` words that occurs ``a`` >= ``least`` times is cut in two where that explains it
    best: ``score`` is the smallest floor(1000 * a * n / (l * r)), with ``l`` and ``r`` the counts of the parts and ``n`` all words
    of the language. A phrase that occurs only inside one longer phrase is left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``, ties by ``a`` and then by phrase. A null language is
    ``und``; null and empty texts have no words; repeated rows count each time; other columns are ignored; an
    empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = phrase_counts(texts, longest, least).checkpoint()
    totals = counts.where("size = 1").groupBy("lang").agg(F.sum("f").alias("n"))
    counts = counts.where(F.col("f") >= least).where("phrase is not null")
    candidates = counts.where("size > 1")

    def part(name: str) -> DataFrame:
        return counts.select(F.col("lang").alias("of"), F.col("phrase").alias(name), F.col("f").alias(name[0])).hint("merge")

    words = F.split("phrase", " ")
    cuts = candidates.select("lang", "phrase", F.col("f").alias("a"), words.alias("words"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"), F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"))
    for name in ("left", "right"):
        counted = part(name)
        cuts = cuts.join(counted, (cuts["lang"] == counted["of"]) & (cuts[name] == counted[name])).drop("of", name)

    # A phrase that one more word on either side always follows or precedes is only a part of it.
    longer = candidates.where("size > 2").select("lang", "f", F.explode(F.array(F.array_join(F.slice(words, F.lit(1), F.col("size") - 1), " "), F.array_join(F.slice(words, F.lit(2), F.col("size")), " "))).alias("phrase"))
    inner = longer.groupBy("lang", "phrase").agg(F.max("f").alias("extended"))
    whole = F.col("n").cast("decimal(19,0)")
    score = F.expr("(cast(1000 * a as decimal(19,0)) * n) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = cuts.join(F.broadcast(totals), "lang").withColumn("n", whole).withColumn("score", score)  # one row per language
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", F.col("n").cast("long").alias("n"))).alias("cut"))
    best = best.join(inner.hint("merge"), ["lang", "phrase"], "left").where("extended is null or extended < cut.a").select("lang", "phrase", "cut.*")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    salted = best.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    first = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
