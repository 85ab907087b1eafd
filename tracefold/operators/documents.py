"""Trace summaries as JSON documents for a document store, and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.session import checkpoint_root
from tracefold.sources.schemas import SUMMARY_COLUMNS, SUMMARY_SCHEMA


def trace_docs(traces: DataFrame) -> DataFrame:
    """``(traceId, doc)``: each summary as one JSON object; id lists as
    arrays, per-service figures as an object keyed by service name."""
    return traces.select("traceId", F.to_json(F.struct(*SUMMARY_COLUMNS)).alias("doc"))


def parse_trace_docs(docs: DataFrame) -> DataFrame:
    return docs.select(F.from_json("doc", SUMMARY_SCHEMA).alias("s")).select("s.*")


def _comparable(traces: DataFrame) -> DataFrame:
    """Summaries in a form that set operations can compare (maps are not
    comparable in Spark; their sorted entries are)."""
    return traces.select(
        *[c for c in SUMMARY_COLUMNS if c != "serverSpan"],
        F.array_sort(F.map_entries("serverSpan")).alias("serverSpan"),
    )


def export_trace_documents(spark: SparkSession, traces: DataFrame, path: str) -> DataFrame:
    """Write the documents to ``path``, read them back and check that they
    parse to exactly the summaries. Returns the documents as read back.
    The summaries are computed once, for both the documents and the check."""
    checkpoint_root(spark)
    traces = traces.checkpoint()
    trace_docs(traces).write.mode("overwrite").parquet(path)
    back = spark.read.parquet(path)
    expected = _comparable(traces).withColumn("times", F.lit(1))
    got = _comparable(parse_trace_docs(back)).withColumn("times", F.lit(-1))
    differing = expected.unionByName(got).groupBy(*SUMMARY_COLUMNS).agg(F.sum("times").alias("times")).where("times != 0")
    if not differing.isEmpty():
        raise ValueError(f"trace documents at {path} do not read back as the summaries")
    return back.select("traceId", "doc")
