"""Declared schemas of the topic records and the stores the jobs keep."""

from __future__ import annotations

from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

SERVICE_FIGURES = T.StructType([
    T.StructField("subSpanTotal", T.LongType()),
    T.StructField("subMaxDuration", T.LongType()),
])

SUMMARY_SCHEMA = T.StructType([
    T.StructField("traceId", T.StringType()),
    T.StructField("maxDuration", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("spanTotal", T.LongType()),
    T.StructField("userIds", T.ArrayType(T.StringType())),
    T.StructField("orderIds", T.ArrayType(T.StringType())),
    T.StructField("serverSpan", T.MapType(T.StringType(), SERVICE_FIGURES)),
])

SUMMARY_COLUMNS = [f.name for f in SUMMARY_SCHEMA.fields]

DETAIL_SCHEMA = T.StructType([
    T.StructField("day", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("serverCenter", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("doc", T.StringType()),
])

DETAIL_COLUMNS = [f.name for f in DETAIL_SCHEMA.fields]

COMMIT_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])
