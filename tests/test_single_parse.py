"""Results that several steps use are computed and stored once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tracefold.operators import documents as DC
from tracefold.operators import graph as G
from tracefold.sources.schemas import SUMMARY_SCHEMA


def _summaries(spark, n):
    return spark.createDataFrame([(f"t{i}", i, i, 1, ["u"], [], {"Shop ": (1, i)}) for i in range(n)], SUMMARY_SCHEMA)


def _counted(spark, df):
    """``df`` and a counter of how often its rows are computed."""
    count = spark.sparkContext.accumulator(0)

    def passing(batches):
        for batch in batches:
            count.add(batch.num_rows)
            yield batch

    return df.mapInArrow(passing, df.schema), count


def test_critical_paths_read_the_nodes_no_more_often_for_deeper_trees(spark):
    # A made-up chain of calls, each inside the one before it.
    def reads(depth):
        rows = [("t", str(i), str(i - 1) if i else None, "s", i, 1000 - i) for i in range(depth)]
        nodes, count = _counted(spark, spark.createDataFrame(rows, "traceId string, id string, parent string, service string, start long, end long"))
        assert [r.hops for r in G.critical_paths(nodes).collect()] == [depth - 1]
        return count.value / depth

    assert reads(6) == reads(2)


def test_exported_summaries_are_computed_once(spark, tmp_path):
    traces, count = _counted(spark, _summaries(spark, 50))
    assert DC.export_trace_documents(spark, traces, str(tmp_path / "docs")).count() == count.value == 50


def test_an_export_that_reads_back_otherwise_fails(spark, tmp_path, monkeypatch):
    parse = DC.parse_trace_docs
    monkeypatch.setattr(DC, "parse_trace_docs", lambda docs: parse(docs).withColumn("spanTotal", F.col("spanTotal") + 1))
    with pytest.raises(ValueError):
        DC.export_trace_documents(spark, _summaries(spark, 5), str(tmp_path / "docs"))
