"""Merging trace fragments into trace summaries.

Across records of a trace: ``maxDuration`` is summed (the name is historical),
``timestamp`` is the maximum, ``spanTotal`` is summed, per service both
figures take the maximum, and id lists are unioned. The merge is associative
and commutative, so it runs as ordinary Spark aggregations with map-side
partial aggregation.

A fragment is split into *parts* keyed by ``(traceId, kind, key)``: one
totals part, one part per service and one per user or order id. Parts are
combined per key first, which spreads even a trace holding a third of all
records over many tasks, and then folded into one row per trace. The fold
holds, per trace, only one totals row, its services and its distinct ids,
which is the size of the output row itself.

``keys`` adds leading grouping columns (a window end, a session) to every step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.sources.schemas import SUMMARY_COLUMNS

TOTALS, SERVICE, USER, ORDER = "t", "s", "u", "o"

PART_FIGURES = ["dur_sum", "ts_max", "spans_sum", "frags", "svc_spans_max", "svc_dur_max"]


_SERVER_SPAN_TYPE = "map<string,struct<subSpanTotal:bigint,subMaxDuration:bigint>>"
_PART_TYPE = (
    "struct<kind:string,key:string,dur_sum:bigint,ts_max:bigint,spans_sum:bigint,frags:bigint,"
    "svc_spans_max:bigint,svc_dur_max:bigint>"
)


def _part(kind: str, key: Column, dur=None, ts=None, spans=None, frags=None, svc_spans=None, svc_dur=None) -> Column:
    vals = [dur, ts, spans, frags, svc_spans, svc_dur]
    return F.struct(
        F.lit(kind).alias("kind"),
        key.cast("string").alias("key"),
        *[(v if v is not None else F.lit(None)).cast("bigint").alias(n) for v, n in zip(vals, PART_FIGURES)],
    ).cast(_PART_TYPE)


def _explode_parts(df: DataFrame, keys: list[str], totals: Column, services: Column,
                   users: Column, orders: Column) -> DataFrame:
    """One pass over the input: all parts of a row as one array, exploded."""
    parts = F.concat(F.array(totals), services, users, orders)
    return df.select(*keys, "traceId", F.explode(parts).alias("p")).select(*keys, "traceId", "p.*")


def _id_parts(ids: Column, kind: str) -> Column:
    return F.transform(F.coalesce(ids, F.array().cast("array<string>")), lambda i: _part(kind, i))


def fragment_parts(frags: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Split fragments ``(traceId, timestamp, maxDuration, spanTotal, userIds,
    orderIds, services)`` into parts."""
    keys = list(keys)
    totals = _part(TOTALS, F.lit(None), dur=F.col("maxDuration"), ts=F.col("timestamp"),
                   spans=F.col("spanTotal"), frags=F.lit(1))
    services = F.transform("services", lambda e: _part(
        SERVICE, e["service"], svc_spans=e["subSpanTotal"], svc_dur=e["subMaxDuration"]))
    return _explode_parts(frags, keys, totals, services,
                          _id_parts(F.col("userIds"), USER), _id_parts(F.col("orderIds"), ORDER))


def summary_parts(summaries: DataFrame, keys: Sequence[str] = (), count_as_fragment: bool = False) -> DataFrame:
    """Split stored summaries (``SUMMARY_COLUMNS``) into parts. A null
    timestamp is ignored and null id lists count as empty."""
    keys = list(keys)
    totals = _part(TOTALS, F.lit(None), dur=F.col("maxDuration"), ts=F.col("timestamp"),
                   spans=F.col("spanTotal"), frags=F.lit(1 if count_as_fragment else 0))
    services = F.transform(
        F.map_entries(F.coalesce(F.col("serverSpan"), F.create_map().cast(_SERVER_SPAN_TYPE))),
        lambda e: _part(SERVICE, e["key"], svc_spans=e["value"]["subSpanTotal"], svc_dur=e["value"]["subMaxDuration"]),
    )
    return _explode_parts(summaries, keys, totals, services,
                          _id_parts(F.col("userIds"), USER), _id_parts(F.col("orderIds"), ORDER))


def combine_parts(parts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Combine parts with equal ``(keys, traceId, kind, key)``. Re-applying it
    to its own output changes nothing, so it can run at several levels."""
    return parts.groupBy(*keys, "traceId", "kind", "key").agg(
        F.sum("dur_sum").alias("dur_sum"),
        F.max("ts_max").alias("ts_max"),
        F.sum("spans_sum").alias("spans_sum"),
        F.sum("frags").alias("frags"),
        F.max("svc_spans_max").alias("svc_spans_max"),
        F.max("svc_dur_max").alias("svc_dur_max"),
    )


def fold_parts(parts: DataFrame, keys: Sequence[str] = (), with_fragments: bool = False) -> DataFrame:
    """Fold combined parts into one summary row per ``(keys, traceId)``."""
    kind = F.col("kind")
    is_totals = kind == TOTALS
    service = F.when(kind == SERVICE, F.struct(
        F.col("key").alias("key"),
        F.struct(F.col("svc_spans_max").alias("subSpanTotal"), F.col("svc_dur_max").alias("subMaxDuration")).alias("value"),
    ))
    aggs = [
        F.coalesce(F.sum(F.when(is_totals, F.col("dur_sum"))), F.lit(0).cast("bigint")).alias("maxDuration"),
        F.max(F.when(is_totals, F.col("ts_max"))).alias("timestamp"),
        F.coalesce(F.sum(F.when(is_totals, F.col("spans_sum"))), F.lit(0).cast("bigint")).alias("spanTotal"),
        F.array_sort(F.collect_list(F.when(kind == USER, F.col("key")))).alias("userIds"),
        F.array_sort(F.collect_list(F.when(kind == ORDER, F.col("key")))).alias("orderIds"),
        F.map_from_entries(F.array_sort(F.collect_list(service))).alias("serverSpan"),
    ]
    if with_fragments:
        aggs.append(F.coalesce(F.sum(F.when(is_totals, F.col("frags"))), F.lit(0).cast("bigint")).alias("fragments"))
    return parts.groupBy(*keys, "traceId").agg(*aggs)


def merge_fragments(frags: DataFrame, keys: Sequence[str] = (), with_fragments: bool = False) -> DataFrame:
    """All fragments of each ``(keys, traceId)`` merged into one summary."""
    combined = combine_parts(fragment_parts(frags, keys), keys)
    return fold_parts(combined, keys, with_fragments).select(
        *keys, *SUMMARY_COLUMNS, *(["fragments"] if with_fragments else [])
    )


def merge_totals(frags: DataFrame) -> DataFrame:
    """Per trace: summed ``maxDuration``, latest ``timestamp``, summed
    ``spanTotal`` and the number of fragments. One aggregation with map-side
    partial sums; no collection of rows per trace."""
    return frags.groupBy("traceId").agg(
        F.sum("maxDuration").alias("maxDuration"),
        F.max("timestamp").alias("timestamp"),
        F.sum("spanTotal").alias("spanTotal"),
        F.count(F.lit(1)).alias("fragments"),
    )


def merge_services(frags: DataFrame) -> DataFrame:
    """Per trace and service: the largest per-record span count and the
    longest span."""
    df = frags.select("traceId", F.inline("services"))
    return df.groupBy("traceId", "service").agg(
        F.max("subSpanTotal").alias("subSpanTotal"),
        F.max("subMaxDuration").alias("subMaxDuration"),
    )


def merge_id_sets(frags: DataFrame) -> DataFrame:
    """Per trace: sorted distinct unions of user ids and of order ids."""
    parts = fragment_parts(frags).where(F.col("kind").isin(TOTALS, USER, ORDER))
    folded = fold_parts(combine_parts(parts))
    return folded.select("traceId", "userIds", "orderIds")
