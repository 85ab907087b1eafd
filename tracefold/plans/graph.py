"""Named queries over trace trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracefold.operators import graph as G
from tracefold.session import checkpoint_root
from tracefold.sources import tables


def _nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return G.span_nodes(tables.messages(spark, base_dir)).checkpoint()


def span_depths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth and root of every span in its trace tree."""
    return G.span_depths(_nodes(spark, base_dir))


def orphan_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spans whose parent never arrived or was rejected."""
    return G.orphan_spans(_nodes(spark, base_dir))


def service_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service call graph: parent-child span pairs across services."""
    return G.service_dependencies(tables.messages(spark, base_dir))


def trace_critical_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per root span: the chain of last-ending child spans that sets its latency."""
    return G.critical_paths(_nodes(spark, base_dir))


def service_fan_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per service: spans, child calls in all, and mean and largest children per span."""
    return G.service_fan_out(_nodes(spark, base_dir))
