"""Reports over records, spans and merged traces: volume, skew, quality,
latency, URL parameters and lookup indexes.

Counting distinct values is done in two aggregation steps (distinct pairs,
then count), which keeps map-side partial aggregation and never gathers one
key's rows into a single task. Top-k reports use ``orderBy().limit()``,
which Spark runs as a per-partition top-k followed by a small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracefold.functions import time as TM
from tracefold.functions import urls as U
from tracefold.operators import fragments as FR
from tracefold.operators import merge as MG
from tracefold.operators import spans as SP
from tracefold.operators.records import one_per_record, screened_records


def ranked(df: DataFrame, k: int, order: list, rank_col: str = "top_rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank. The limit is
    applied before ranking, so the window only sees ``k`` rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def value_digest(value):
    """SHA-256 of a record text, standing in for the text in shuffles."""
    return F.sha2(value, 256)


# Records -------------------------------------------------------------------

def duplicate_records(messages: DataFrame) -> DataFrame:
    """Replayed records (a msg_id read more than once) and re-sent values (the
    same text under several msg_ids). Values are compared by SHA-256 digest,
    so only 32 bytes per record are shuffled. A record without a value goes by
    its own id, which keeps such records apart."""
    digest = F.first(value_digest(F.col("value")), ignorenulls=True)
    per_msg = messages.groupBy("msg_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.coalesce(digest, F.concat(F.lit("id "), "msg_id")).alias("digest"),
    )
    per_value = per_msg.where(F.col("digest").isNotNull()).groupBy("digest").agg(
        F.count(F.lit(1)).alias("same_value_msgs")
    )
    joined = per_msg.join(per_value, "digest", "left")
    out = joined.select(
        "msg_id", "copies", F.coalesce("same_value_msgs", F.lit(1)).cast("bigint").alias("same_value_msgs")
    )
    return out.where((F.col("copies") > 1) | (F.col("same_value_msgs") > 1))


def partition_load(messages: DataFrame) -> DataFrame:
    """Per topic partition: records, bytes, keyed records, distinct keys and
    the share of the busiest key, over distinct records."""
    recs = one_per_record(messages.select(
        "kafka_partition", "msg_id", "key", F.coalesce(F.octet_length("value"), F.lit(0)).alias("bytes")
    ))
    per_key = recs.groupBy("kafka_partition", "key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes")
    )
    keyed = F.col("key").isNotNull()
    out = per_key.groupBy("kafka_partition").agg(
        F.sum("n").alias("records"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.coalesce(F.sum(F.when(keyed, F.col("n"))), F.lit(0)).cast("bigint").alias("keyed"),
        F.count(F.when(keyed, F.lit(1))).cast("bigint").alias("distinct_keys"),
        F.max(F.when(keyed, F.col("n"))).alias("top_n"),
    )
    share = F.coalesce(F.col("top_n") / F.col("records"), F.lit(0.0)).cast("double")
    return out.select("kafka_partition", "records", "bytes", "keyed", "distinct_keys", share.alias("top_key_share"))


def hourly_volume(messages: DataFrame) -> DataFrame:
    """Per UTC arrival hour: records, bytes, summary-path rejects and the spans
    of accepted records."""
    df = screened_records(messages).select(
        "msg_id",
        F.date_trunc("hour", "arrival_ts").alias("hour"),
        F.coalesce(F.octet_length("value"), F.lit(0)).alias("bytes"),
        F.col("reject_reason").isNotNull().alias("rejected"),
        F.coalesce(F.col("n_spans"), F.lit(0)).alias("spans"),
    )
    recs = one_per_record(df)
    return recs.groupBy("hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.count(F.when(F.col("rejected"), F.lit(1))).cast("bigint").alias("rejected"),
        F.sum("spans").cast("bigint").alias("spans"),
    )


def shipper_volume(messages: DataFrame) -> DataFrame:
    """Per log-shipper host of accepted records (null for bare arrays):
    records and spans."""
    df = screened_records(messages).where(F.col("spans").isNotNull())
    recs = one_per_record(df.select("msg_id", "hostname", "n_spans"))
    return recs.groupBy("hostname").agg(
        F.count(F.lit(1)).alias("records"), F.sum("n_spans").cast("bigint").alias("spans")
    )


def key_mismatches(messages: DataFrame) -> DataFrame:
    """Keyed records whose key is not the trace id of their first span."""
    df = screened_records(messages).where(F.col("spans").isNotNull())
    first = F.get(F.col("spans"), 0)
    df = df.where(first["is_object"] & F.col("key").isNotNull()).select(
        "msg_id", "kafka_partition", "key", first["traceId"].alias("span0_trace")
    )
    df = df.where(F.col("span0_trace").isNull() | (F.col("span0_trace") != F.col("key")))
    return one_per_record(df)


def foreign_spans(messages: DataFrame) -> DataFrame:
    """Spans whose trace id differs from that of span 0 of their record."""
    df = screened_records(messages).where(F.col("spans").isNotNull())
    first = F.get(F.col("spans"), 0)
    df = df.where(first["is_object"] & first["traceId"].isNotNull()).select(
        "msg_id", first["traceId"].alias("span0_trace"), F.inline("spans")
    )
    df = df.where(F.col("is_object") & F.col("traceId").isNotNull() & (F.col("traceId") != F.col("span0_trace")))
    return one_per_record(df.select("msg_id", "pos", "traceId", "span0_trace", "id"))


def arrival_lag(messages: DataFrame, border_minutes: float = 3) -> DataFrame:
    """Records arriving more than ``border`` after their span-0 time (late) or
    before it (future)."""
    frags = FR.fragment_rows(messages, "arrival_ts")
    lag = TM.epoch_millis(F.col("arrival_ts")) - TM.floor_millis(F.col("timestamp"))
    border_ms = int(border_minutes * 60_000)
    df = frags.select("msg_id", "traceId", lag.alias("lag_ms"))
    kind = F.when(F.col("lag_ms") > border_ms, F.lit("late")).when(F.col("lag_ms") < 0, F.lit("future"))
    return one_per_record(df.select("msg_id", "traceId", "lag_ms", kind.alias("kind")).where(F.col("kind").isNotNull()))


# Spans of valid records -----------------------------------------------------

def valid_record_spans(messages: DataFrame) -> DataFrame:
    """Object spans of records that yield a fragment, one row per (msg_id, pos)."""
    df = screened_records(messages).where(F.col("reject_reason").isNull())
    spans = df.select("msg_id", F.inline("spans")).where(F.col("is_object"))
    return one_per_record(spans.select("msg_id", "pos", "traceId", "id", "parentId", "service", "duration"))


def service_totals(messages: DataFrame) -> DataFrame:
    """Per service over valid records: spans, traces touched, longest and total
    span duration."""
    spans = valid_record_spans(messages).where(F.col("service").isNotNull())
    per_trace = spans.groupBy("service", "traceId").agg(
        F.count(F.lit(1)).alias("n"), F.max("duration").alias("mx"), F.sum("duration").alias("tot")
    )
    return per_trace.groupBy("service").agg(
        F.sum("n").cast("bigint").alias("spans"),
        F.count("traceId").cast("bigint").alias("traces"),
        F.max("mx").alias("max_duration"),
        F.sum("tot").cast("bigint").alias("total_duration"),
    )


def service_latency_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 span duration per service, from Spark's
    mergeable quantile sketch (rank error about 1/accuracy of the count)."""
    spans = valid_record_spans(messages).where(F.col("service").isNotNull() & F.col("duration").isNotNull())
    q = F.percentile_approx("duration", [0.5, 0.95, 0.99], accuracy)
    out = spans.groupBy("service").agg(F.count(F.lit(1)).alias("spans"), q.alias("q"))
    return out.select(
        "service", "spans",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p95"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def distinct_users_per_hour(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct user ids per arrival hour, by HyperLogLog++."""
    frags = FR.fragment_rows(messages, "arrival_ts").select(
        "msg_id", F.date_trunc("hour", "arrival_ts").alias("hour"), "userIds"
    )
    ids = frags.select("hour", F.explode_outer("userIds").alias("userId"))
    return ids.groupBy("hour").agg(F.approx_count_distinct("userId", rsd).cast("bigint").alias("users"))


def duration_reconciliation(messages: DataFrame) -> DataFrame:
    """Merged figures beside true per-trace figures from the spans themselves."""
    merged = MG.merge_totals(FR.fragments(messages)).select(
        "traceId", F.col("maxDuration").alias("merged_max"), F.col("spanTotal").alias("merged_spans")
    )
    spans = valid_record_spans(messages).where(F.col("traceId").isNotNull())
    per_id = spans.groupBy("traceId", "id").agg(F.max("duration").alias("mx"))
    truth = per_id.groupBy("traceId").agg(
        F.max("mx").alias("true_max"), F.count("id").cast("bigint").alias("distinct_span_ids")
    )
    out = merged.join(truth, "traceId", "left")
    return out.select(
        "traceId", "merged_max", "true_max", "merged_spans",
        F.coalesce("distinct_span_ids", F.lit(0)).cast("bigint").alias("distinct_span_ids"),
        (F.col("true_max").isNull() | (F.col("merged_max") != F.col("true_max"))).alias("differs"),
    )


def slowest_traces(messages: DataFrame, k: int = 100) -> DataFrame:
    rec = duration_reconciliation(messages).where(F.col("true_max").isNotNull())
    top = ranked(rec, k, [F.col("true_max").desc(), F.col("traceId").asc()])
    return top.select("top_rank", "traceId", "true_max", "distinct_span_ids")


def busiest_traces(messages: DataFrame, k: int = 20) -> DataFrame:
    totals = MG.merge_totals(FR.fragments(messages))
    top = ranked(totals, k, [F.col("fragments").desc(), F.col("traceId").asc()])
    return top.select("top_rank", "traceId", "fragments", "spanTotal")


# URLs ----------------------------------------------------------------------

def distinct_urls(messages: DataFrame) -> DataFrame:
    """Distinct non-null values of ``http.url`` tags in accepted records."""
    tags = SP.span_objects(messages).select(F.explode("objects").alias("span")).select(F.explode("span.binaryAnnotations").alias("t"))
    urls = tags.where((F.col("t.key") == "http.url") & F.col("t.value").isNotNull())
    return urls.select(F.col("t.value").alias("url")).distinct()


def url_parts(messages: DataFrame) -> DataFrame:
    u = F.col("url")
    return distinct_urls(messages).select(
        "url", U.base_url(u).alias("base_url"), U.query_of(u).alias("query"), U.label_of(u).alias("label")
    )


def url_params(messages: DataFrame) -> DataFrame:
    """One row per (url, name): the decoded value of the last kept piece."""
    pairs = distinct_urls(messages).select(
        "url", F.posexplode(U.query_pairs(U.query_of(F.col("url")))).alias("i", "p")
    )
    last = pairs.groupBy("url", F.col("p.name").alias("name")).agg(F.max_by(F.col("p.value"), F.col("i")).alias("value"))
    return last.select("url", "name", "value")


# Trace indexes -------------------------------------------------------------

def _trace_index(traces: DataFrame, ids: str, out: str) -> DataFrame:
    return traces.select(F.explode(ids).alias(out), "traceId", "timestamp", "spanTotal")


def user_trace_index(traces: DataFrame) -> DataFrame:
    return _trace_index(traces, "userIds", "userId")


def order_trace_index(traces: DataFrame) -> DataFrame:
    return _trace_index(traces, "orderIds", "orderId")


def user_activity(traces: DataFrame) -> DataFrame:
    idx = user_trace_index(traces)
    return idx.groupBy("userId").agg(
        F.count(F.lit(1)).alias("traces"),
        F.sum("spanTotal").cast("bigint").alias("spans"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


# Failed HTTP calls ---------------------------------------------------------

def marked_spans(messages: DataFrame, tz: str = "UTC", *record_cols: str) -> DataFrame:
    """Kept detail spans, one per (msg_id, pos), with day, service and marks."""
    spans = SP.kept_detail_spans(messages, *record_cols)
    center, status = SP.marks()
    df = spans.select(
        "msg_id", *record_cols, "pos", "traceId", "id", "service",
        TM.day_of_micros(F.col("timestamp"), tz).alias("day"), center, status,
    )
    return one_per_record(df)


def top_error_endpoints(messages: DataFrame, k: int = 20) -> DataFrame:
    marked = marked_spans(messages).where(F.col("serverCenter").isNotNull())
    per_trace = marked.groupBy("serverCenter", "traceId").agg(
        F.count(F.lit(1)).alias("n"), F.max("status").alias("st")
    )
    per_center = per_trace.groupBy("serverCenter").agg(
        F.sum("n").cast("bigint").alias("error_spans"),
        F.count("traceId").cast("bigint").alias("traces"),
        F.max("st").cast("int").alias("worst_status"),
    )
    top = ranked(per_center, k, [F.col("error_spans").desc(), F.col("serverCenter").asc()])
    return top.select("top_rank", "serverCenter", "error_spans", "traces", "worst_status")


def endpoint_status_counts(messages: DataFrame) -> DataFrame:
    http = SP.span_http(messages).where(F.col("host").isNotNull() & (F.col("host") != ""))
    return http.groupBy("host", "path", "status").agg(F.count(F.lit(1)).alias("spans"))


def error_rate_by_service(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    spans = marked_spans(messages, tz).where(F.col("service").isNotNull())
    out = spans.groupBy("day", "service").agg(
        F.count(F.lit(1)).alias("spans"),
        F.count("serverCenter").cast("bigint").alias("error_spans"),
    )
    return out.withColumn("error_rate", (F.col("error_spans") / F.col("spans")).cast("double"))


# DuckDB statements of two reports over the same tables, used as test oracles.
DUPLICATE_RECORDS_SQL = """
WITH m AS (
  SELECT msg_id, count(*) AS copies, any_value(value) AS value FROM span_messages GROUP BY msg_id
), v AS (
  SELECT value, count(*) AS n FROM m WHERE value IS NOT NULL GROUP BY value
)
SELECT m.msg_id, m.copies, coalesce(v.n, 1) AS same_value_msgs
FROM m LEFT JOIN v ON m.value = v.value
WHERE m.copies > 1 OR coalesce(v.n, 1) > 1
"""

PARTITION_LOAD_SQL = """
WITH r AS (
  SELECT DISTINCT kafka_partition, msg_id, key, coalesce(strlen(value), 0) AS bytes FROM span_messages
), k AS (
  SELECT kafka_partition, key, count(*) AS n, sum(bytes) AS b FROM r GROUP BY kafka_partition, key
)
SELECT kafka_partition,
       sum(n) AS records,
       sum(b) AS bytes,
       coalesce(sum(n) FILTER (WHERE key IS NOT NULL), 0) AS keyed,
       count(key) AS distinct_keys,
       coalesce(max(n) FILTER (WHERE key IS NOT NULL) / sum(n), 0.0) AS top_key_share
FROM k GROUP BY kafka_partition
"""


def endpoint_latency_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 span duration per (host, path) of spans
    with a usable URL in accepted records, so slow endpoints stand out even
    inside a busy service. Quantiles come from Spark's mergeable sketch."""
    spans = SP.span_rows(messages).where(
        F.col("is_object") & F.col("host").isNotNull() & (F.col("host") != "") & F.col("duration").isNotNull()
    )
    spans = one_per_record(spans.select("msg_id", "pos", "host", "path", "duration"))
    q = F.percentile_approx("duration", [0.5, 0.95, 0.99], accuracy)
    out = spans.groupBy("host", "path").agg(F.count(F.lit(1)).alias("spans"), q.alias("q"))
    return out.select(
        "host", "path", "spans",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p95"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )
