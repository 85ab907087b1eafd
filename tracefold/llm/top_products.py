"""Exact top-k search by inner product, in buckets of vectors of similar length.

A product is at most the product of the two lengths. Each query first meets the bucket of
the longest vectors, which gives it a score to beat. Another bucket is left out if even its
longest vector can't beat that; if only vectors that point much the same way can, a
query's largest coordinate rules out most of the others before products are computed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracefold.session import checkpoint_root

VECTORS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 1024
NARROW = 0.8  # cosine above which the largest coordinate is tested first
BLOCK = "length double, ids binary, vectors binary"


def packed(rows: DataFrame, group: str, width: int) -> DataFrame:
    """One row per group with its ids in order and its vectors, padded with zeros to ``width``."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        vectors = np.zeros((len(table), width))
        for i, v in enumerate(table["vector"].to_pylist()):
            vectors[i, : len(v)] = v
        length = float(np.sqrt((vectors**2).sum(1)).max())
        return pa.table({group: table[group][:1], "length": [length], "ids": [table["id"].to_numpy().astype(np.int64).tobytes()], "vectors": [vectors.tobytes()]})

    return rows.select(group, "id", "vector").groupBy(group).applyInArrow(pack, f"{group} long, {BLOCK}")


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, least: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the ids and scores of its k best vectors that reach its ``least`` score."""
    lengths = np.sqrt((vectors**2).sum(1))
    own = np.sqrt((queries**2).sum(1))
    reach = own * lengths.max()
    safe = reach * (1 + 1e-12)
    alive = np.flatnonzero(safe >= least)
    cosine = np.where(reach > 0, least / np.maximum(reach, 1e-300), -1)
    for i in alive[cosine[alive] > NARROW].tolist():
        # Length of the parts along and across the query's largest coordinate bounds the product.
        c = int(np.abs(queries[i]).argmax())
        across = math.sqrt(max(own[i] ** 2 - queries[i, c] ** 2, 0)) * np.sqrt(np.maximum(lengths**2 - vectors[:, c] ** 2, 0))
        near = np.flatnonzero((queries[i, c] * vectors[:, c] + across) * (1 + 1e-12) + 1e-6 >= least[i])
        yield from best(query_ids[i : i + 1], queries[i : i + 1] @ vectors[near].T, ids[near], k)
    wide = alive[cosine[alive] <= NARROW]
    if len(wide):
        yield from best(query_ids[wide], queries[wide] @ vectors.T, ids, k)


def best(query_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The k highest scores of each row, ties to the smaller id; ids ascend. A query doesn't find itself."""
    scores = np.where(query_ids[:, None] == ids[None, :], -np.inf, scores)
    for q, row in zip(query_ids.tolist(), scores):
        if len(row) > k:
            border = np.partition(row, len(row) - k)[len(row) - k]
            above, ties = np.flatnonzero(row > border), np.flatnonzero(row == border)
            at = np.concatenate([above, ties[: k - len(above)]])
        else:
            at = np.arange(len(row))
        at = at[row[at] > -np.inf]
        yield q, ids[at], row[at]


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", scale: float = 64.0) -> DataFrame:
    """For each query row, the ``k`` rows with the highest inner product, itself aside.

    Components are first turned into whole numbers, ``floor(scale * x)``, so scores are exact.
    Returns ``query_id, rank, vec_id, score``, ties to the smaller id. Vectors that are null
    or hold null or non-finite components, and rows with a null id, take no part;
    shorter vectors count as filled up with zeros. An empty table gives an empty result.
    """
    checkpoint_root(vectors.sparkSession)
    usable = F.col(id_col).isNotNull() & F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"), is_query.alias("is_query"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    rows = rows.withColumn("bucket", F.floor(4 * F.log2(length + 1))).checkpoint()
    width, n_queries = rows.agg(F.max(F.size("vector")), F.count_if("is_query")).first()
    width = width or 1

    sizes = rows.groupBy("bucket").agg(F.ceil(F.count("*") / VECTORS_PER_BLOCK).alias("parts"))
    split = rows.join(F.broadcast(sizes), "bucket")  # a few buckets per doubling of length
    split = split.withColumn("block", F.xxhash64("bucket", F.pmod(F.xxhash64("id"), F.col("parts"))))
    blocks = packed(split, "block", width).checkpoint()
    queries = packed(rows.where("is_query").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(math.ceil(n_queries / QUERIES_PER_BLOCK) or 1))), "part", width)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                query_ids, ids = np.frombuffer(r["query_ids"], np.int64), np.frombuffer(r["ids"], np.int64)
                least = np.frombuffer(r["least"]) if r["least"] else np.full(len(query_ids), -np.inf)
                found = list(best_in_block(query_ids, np.frombuffer(r["queries"]).reshape(-1, width), ids, np.frombuffer(r["vectors"]).reshape(-1, width), least, k))
                counts = [len(f[1]) for f in found]
                if sum(counts):
                    yield pa.RecordBatch.from_arrays([pa.array(np.repeat([f[0] for f in found], counts)), pa.array(np.concatenate([f[1] for f in found])), pa.array(np.concatenate([f[2] for f in found]).astype(np.int64))], names=["query_id", "vec_id", "score"])

    def first_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = batch.to_pylist()
            for r in out:
                query_ids = np.frombuffer(r["query_ids"], np.int64)
                least = dict.fromkeys(query_ids.tolist(), -np.inf)
                for q, _, scores in best_in_block(query_ids, np.frombuffer(r["queries"]).reshape(-1, width), np.frombuffer(r["ids"], np.int64), np.frombuffer(r["vectors"]).reshape(-1, width), np.full(len(query_ids), -np.inf), k):
                    least[q] = scores.min() if len(scores) == k else -np.inf
                r["least"] = np.array([least[q] for q in query_ids.tolist()]).tobytes()
            yield pa.RecordBatch.from_pylist([{c: r[c] for c in ("query_ids", "queries", "least")} for r in out], schema=pa.schema([(c, pa.binary()) for c in ("query_ids", "queries", "least")]))

    # Every block of queries meets every block of vectors: both are packed, one row for thousands.
    numbered = blocks.select("block", "length").orderBy(F.desc("length")).collect()  # one row per block
    if not numbered or not n_queries:
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("score")).limit(0)
    asked = queries.select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    meet = lambda q, names: q.withColumn("block", F.explode(F.array(*map(F.lit, names)))).join(blocks, "block")
    asked = meet(asked, [numbered[0]["block"]]).select("query_ids", "queries", "ids", "vectors").mapInArrow(first_scores, "query_ids binary, queries binary, least binary").checkpoint()
    found = meet(asked, [b["block"] for b in numbered]).select("query_ids", "queries", "least", "ids", "vectors").repartition(F.xxhash64("query_ids", "ids")).mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
