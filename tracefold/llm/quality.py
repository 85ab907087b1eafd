"""Quality rules: text statistics, and lines that too many documents of a source share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.llm.joins import broadcast_if_small
from tracefold.session import checkpoint_root

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def bound(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice in the text."""

    def covered(windows: Column) -> Column:
        # Sort windows with their positions; a repeated one equals a neighbour.
        pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bound(pairs, lambda p: F.filter(p, lambda x, i: (x["h"] == F.get(p, i - 1)["h"]) | (x["h"] == F.get(p, i + 1)["h"])))
        at = F.array_sort(F.transform(repeated, lambda x: x["i"]))
        steps = bound(at, lambda a: F.transform(a, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(a, i + 1) - x, F.lit(3)))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = bound(hashes, lambda h: F.slice(F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))), F.lit(1), F.greatest(F.size(h) - 2, F.lit(0))))
    return bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))


def text_statistics(docs: DataFrame, text: Column) -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of the text, and
    ``lines``: hash and word count of each distinct normalised line (trimmed, lower
    case, digits as 0). A null text has none of them."""
    text = F.coalesce(text, F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    n_words = lambda line: F.size(F.split(F.btrim(line, F.lit(SPACES)), "[ \\t-\\r]+"))
    counted = bound(words_of(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words")))
    lined = bound(filled, lambda lines: F.struct(
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.transform(lines, lambda x: F.struct(normal_line(x).alias("line"), n_words(x).alias("words"))).alias("lines"),
    ))
    return docs.select(
        "*",
        counted.alias("counted"),
        lined.alias("lined"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    ).select("*", "counted.*", "lined.*").drop("counted", "lined")


def hashed_source(source_col: str) -> Column:
    """Sources by hash; a null source is a source of its own."""
    return F.xxhash64(F.coalesce(F.col(source_col).cast("string"), F.lit("\x00")))


def normal_line(line: Column) -> Column:
    """Hash of a line without case, outer spaces and the values of its digits."""
    return F.xxhash64(F.lower(F.btrim(F.translate(line, "123456789", "000000000"), F.lit(SPACES))))


def judged_texts(docs: DataFrame, most_documents: int, min_left: float, id_col: str, text_col: str, source_col: str) -> tuple[DataFrame, DataFrame]:
    """The verdict on every row, and the common lines to take from each text: ``source_hash, text_hash, words, common_lines``."""
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), hashed_source(source_col).alias("source_hash"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    rows = text_statistics(rows, F.col("text")).drop("text").checkpoint()

    text = ["source_hash", "text_hash"]
    texts = rows.groupBy(text).agg(F.count("*").alias("copies"))
    lines = rows.select(*text, F.explode("lines").alias("x")).select(*text, "x.*").groupBy(*text, "line").agg(F.sum("words").alias("words"))
    common = lines.groupBy("source_hash", "line").agg(F.count("*").alias("documents"), F.min("text_hash").alias("owner")).where(F.col("documents") > most_documents)
    taken = lines.join(common.drop("documents"), ["source_hash", "line"]).where("text_hash != owner").groupBy(text).agg(F.sum("words").alias("words"), F.collect_list("line").alias("common_lines")).checkpoint()
    common_words = taken.join(texts, text).select(*text, F.floor(F.col("words") / F.col("copies")).alias("common"))

    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    n_common = F.coalesce("common", F.lit(0))
    judged = rows.join(common_words, text, "left").select(
        "doc_id", *text, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        n_common.alias("n_common_words"),
        (~base_failed & (F.col("n_words") - n_common >= min_left * F.col("n_words"))).alias("kept"),
    )
    return judged, taken


def quality_rules(docs: DataFrame, most_documents: int = 20, min_left: float = 0.2, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Judge every document by its text and by how common its lines are in its source.

    A line is common if more than ``most_documents`` distinct texts of the source hold it,
    whatever the source's size; exact copies count once. Common lines are
    taken away from all texts but one, and a document with less than ``min_left`` of its
    words left is rejected. Too short or repetitive documents (``base_failed``) are
    rejected in any case.

    One row per input row: the id, ``source_hash`` and ``text_hash``, the statistics,
    ``base_failed``, ``n_common_words`` and ``kept``. A null source is a source of its own;
    a null text has no words and fails.
    """
    return judged_texts(docs, most_documents, min_left, id_col, text_col, source_col)[0]


def keep_good_documents(docs: DataFrame, most_documents: int = 20, min_left: float = 0.2, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns and without
    the common lines in their texts."""
    judged, taken = judged_texts(docs, most_documents, min_left, id_col, text_col, source_col)
    text = ["source_hash", "text_hash"]
    rejected = judged.where("not kept").select(text).distinct().withColumn("rejected", F.lit(True))
    changes = taken.join(rejected, text, "full").select(*text, "common_lines", "rejected").checkpoint()
    same = (hashed_source(source_col) == changes["source_hash"]) & (F.xxhash64(text_col) == changes["text_hash"])
    left = F.array_join(F.filter(F.split(docs[text_col], "\n"), lambda line: ~F.array_contains(changes["common_lines"], normal_line(line))), "\n")
    cleaned = F.when(changes["common_lines"].isNull(), docs[text_col]).otherwise(left)
    found = docs.join(broadcast_if_small(changes, 100_000), same, "left").where(changes["rejected"].isNull())
    return found.select(*(cleaned.alias(c) if c == text_col else docs[c] for c in docs.columns))
