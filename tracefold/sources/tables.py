"""Batch readers for the trace tables, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracefold.session import configure
from tracefold.sources import schemas as S

TABLE_SCHEMAS = {
    "span_messages": S.MESSAGE_SCHEMA,
    "stored_traces": S.SUMMARY_SCHEMA,
    "span_detail_store": S.DETAIL_SCHEMA,
    "consumer_commits": S.COMMIT_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema (no inference)."""
    configure(spark)
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "span_messages")


def stored_traces(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stored_traces")


def detail_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "span_detail_store")


def commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "consumer_commits")
