"""Named queries over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.llm.byte_model import score_texts
from tracefold.llm.collocations import collocations
from tracefold.llm.licenses import license_scan
from tracefold.llm.mixing import mix_sources
from tracefold.llm.packing import pack
from tracefold.llm.private_data import private_spans
from tracefold.llm.quality import quality_rules
from tracefold.llm.sharding import shard_documents
from tracefold.llm.similar_texts import similar_groups
from tracefold.llm.spelling import spelling_variants
from tracefold.llm.token_counts import token_counts
from tracefold.llm.top_products import top_products

# Which pages to take, by host and start of the path.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ids_crc32(ids: pd.Series) -> pd.Series:
    """CRC-32 of token ids as little-endian numbers of four bytes."""
    return ids.map(lambda x: zlib.crc32(np.asarray(x, "<u4").tobytes()))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.75 or more."""
    return similar_groups(documents(spark, base_dir), percent=75, width=5)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    placed = shard_documents(documents(spark, base_dir), shards=8)
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    return placed.select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    return quality_rules(documents(spark, base_dir))


def private_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document, its spans as text ``kind:start:end``."""
    found = private_spans(documents(spark, base_dir))
    listed = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return found.withColumn("spans", F.array_join(listed, ","))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probabilities of every document by word frequencies and by the trained byte model."""
    return score_texts(documents(spark, base_dir))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 1024 tokens, the ids of each piece as a checksum."""
    packed = pack(documents(spark, base_dir), tokenizer_file(), window=1024)
    checksum = F.pandas_udf(ids_crc32, "long")
    return packed.select("doc_id", "start", "length", checksum("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    return top_products(spark.read.parquet(f"{base_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0, k=20)


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh up to twice as much, without their texts."""
    mixed = mix_sources(documents(spark, base_dir), max_repeats=2.0)
    return mixed.select("doc_id", "source", "mix_pass", "mix_turn")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return token_counts(documents(spark, base_dir), tokenizer_file(), limit=1024)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices found in every document."""
    return license_scan(documents(spark, base_dir))


def spelling_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of all documents, a few of them damaged on purpose, with the common word that each is a variant of."""
    return spelling_variants(documents(spark, base_dir), drop_every=31)


def language_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together more often than by chance."""
    return collocations(documents(spark, base_dir), top=2000)
