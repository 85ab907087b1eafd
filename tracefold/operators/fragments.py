"""Per-record trace fragments: the summary of one valid record.

A fragment is built inside the record row from its span array, so it needs no
shuffle; only the narrow fragment rows are shuffled to remove copies.
Within a record, ``traceId`` and ``timestamp`` are span 0's, ``maxDuration``
is the longest span (at least 0), ``spanTotal`` the element count, and each
service (that of a span's first tag) gets its span count and longest span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.operators.records import one_per_record, screened_records

FRAGMENT_COLUMNS = ["msg_id", "traceId", "timestamp", "maxDuration", "spanTotal", "userIds", "orderIds", "services"]


def _sorted_ids(spans: Column, field: str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.transform(spans, lambda s: s[field]))))


def service_entries(spans: Column) -> Column:
    """``array<struct<service, subSpanTotal, subMaxDuration>>`` sorted by
    service, over spans that have a service."""
    names = F.sort_array(F.array_distinct(
        F.filter(F.transform(spans, lambda s: s["service"]), lambda x: x.isNotNull())
    ))

    def durations(name: Column) -> Column:
        mine = F.filter(spans, lambda s: s["service"] == name)
        return F.struct(name.alias("service"), F.transform(mine, lambda s: s["duration"]).alias("durations"))

    return F.transform(F.transform(names, durations), lambda e: F.struct(
        e["service"].alias("service"),
        F.size(e["durations"]).cast("bigint").alias("subSpanTotal"),
        F.array_max(e["durations"]).alias("subMaxDuration"),
    ))


def entries_to_map(entries: Column) -> Column:
    """Service entries to ``map<service, struct<subSpanTotal, subMaxDuration>>``."""
    return F.map_from_entries(F.transform(
        entries,
        lambda e: F.struct(
            e["service"].alias("key"),
            F.struct(e["subSpanTotal"].alias("subSpanTotal"), e["subMaxDuration"].alias("subMaxDuration")).alias("value"),
        ),
    ))


def fragment_fields() -> list[Column]:
    """The figures of a parsed record's fragment."""
    spans = F.col("spans")
    first = F.get(spans, 0)
    return [
        first["traceId"].alias("traceId"),
        first["timestamp"].alias("timestamp"),
        F.greatest(F.lit(0).cast("bigint"), F.array_max(F.transform(spans, lambda s: s["duration"]))).alias("maxDuration"),
        F.col("n_spans").cast("bigint").alias("spanTotal"),
        _sorted_ids(spans, "user_ids").alias("userIds"),
        _sorted_ids(spans, "order_ids").alias("orderIds"),
        service_entries(spans).alias("services"),
    ]


def fragment_rows(messages: DataFrame, *record_cols: str) -> DataFrame:
    """Fragments of valid records, copies included, plus the requested record
    columns. ``services`` holds the per-service figures as sorted entries."""
    df = screened_records(messages).where(F.col("reject_reason").isNull())
    return df.select("msg_id", *record_cols, *fragment_fields())


def screened_fragments(messages: DataFrame) -> DataFrame:
    """Every record, copies included, with either its ``fragment`` or a ``reject_reason`` and the original ``value``."""
    accepted = F.col("reject_reason").isNull()
    return screened_records(messages).select(
        "msg_id", "kafka_partition", "kafka_offset", F.when(~accepted, F.col("value")).alias("value"), "arrival_ts", "reject_reason",
        F.when(accepted, F.struct(*fragment_fields())).alias("fragment"),
    )


def fragments(messages: DataFrame, *record_cols: str) -> DataFrame:
    """One fragment per distinct valid record."""
    return one_per_record(fragment_rows(messages, *record_cols))


def message_stats(messages: DataFrame) -> DataFrame:
    cols = ["msg_id", "traceId", "timestamp", "maxDuration", "spanTotal"]
    return one_per_record(fragment_rows(messages).select(*cols))


def service_stats(messages: DataFrame) -> DataFrame:
    df = fragment_rows(messages).select("msg_id", F.inline("services"))
    return one_per_record(df.select("msg_id", "service", "subSpanTotal", "subMaxDuration"))


def business_ids(messages: DataFrame) -> DataFrame:
    return one_per_record(fragment_rows(messages).select("msg_id", "userIds", "orderIds"))


def summarize_messages(messages: DataFrame) -> DataFrame:
    df = fragments(messages)
    return df.select(
        "msg_id", "traceId", "timestamp", "maxDuration", "spanTotal", "userIds", "orderIds",
        entries_to_map(F.col("services")).alias("serverSpan"),
    )
