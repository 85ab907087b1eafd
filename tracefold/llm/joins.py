"""Joins whose small side is broadcast only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """Hint a broadcast if ``df`` has at most ``rows`` rows; else Spark shuffles the join.

    The frame should be narrow and checkpointed, since it is counted first.
    """
    return F.broadcast(df) if df.count() <= rows else df
