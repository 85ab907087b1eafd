"""Structured Streaming jobs over topic records.

Every job takes its settings by name (group id, batch interval, starting
offsets, app name, checkpoint location) and keeps its progress in the
checkpoint, so a restart resumes after the last finished micro-batch. Writes
go through ``foreachBatch`` into replay-safe stores (see ``sources.sinks``):
Spark records a batch as finished only after the function returns, and
re-running a batch rewrites the same rows.

* ``ingest_job``: lands records, one folder per batch.
* ``span_detail_job``: marked span details upserted into the daily store.
* ``trace_state_job``: all-time summaries, optionally seeded from stored ones.
* ``trace_summary_job``: 20-minute sliding windows, freshness filter, upsert.
* ``record_lines_job``: the records as text lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tracefold.operators import fragments as FR
from tracefold.operators import merge as MG
from tracefold.operators import spans as SP
from tracefold.operators import windows as WN
from tracefold.operators.records import one_per_record
from tracefold.sources.schemas import SUMMARY_COLUMNS
from tracefold.session import list_dir, mark, path_exists
from tracefold.sources.sinks import DetailStore, TraceTable
from tracefold.streaming.source import RecordSource, StreamSettings, read_records

def start_query(df: DataFrame, settings: StreamSettings, batch_fn, output_mode: str = "append") -> StreamingQuery:
    query = (
        df.writeStream.foreachBatch(batch_fn)
        .outputMode(output_mode)
        .option("checkpointLocation", settings.checkpoint_location)
        .queryName(settings.app_name)
        .trigger(**settings.trigger())
        .start()
    )
    if settings.available_now:
        query.awaitTermination()
    return query


def distinct_records(records: DataFrame, delay: str | None = None) -> DataFrame:
    """Drop copies of a record across micro-batches.

    Without ``delay`` the dedup is exact and its state keeps every msg_id
    (use the RocksDB state store for large topics). With ``delay``, copies
    are assumed to arrive within that time of each other: keying on msg_id
    and arrival time lets the watermark expire the state, but records later
    than the watermark are dropped.
    """
    if delay is None:
        return records.dropDuplicates(["msg_id"])
    return records.withWatermark("arrival_ts", delay).dropDuplicates(["msg_id", "arrival_ts"])


# Landing -------------------------------------------------------------------

def ingest_job(spark: SparkSession, source: RecordSource, out_path: str, settings: StreamSettings) -> StreamingQuery:
    """Land the topic as Parquet, one folder per micro-batch, each record once."""
    out_path = out_path.rstrip("/")

    def land(df: DataFrame, batch_id: int) -> None:
        df.distinct().write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    return start_query(distinct_records(read_records(spark, source, settings)), settings, land)


def landed_records(spark: SparkSession, out_path: str) -> DataFrame:
    from tracefold.sources.schemas import MESSAGE_SCHEMA
    df = spark.read.schema(T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("batch", T.LongType())])).parquet(out_path)
    return df.drop("batch").distinct()


def record_lines_job(spark: SparkSession, source: RecordSource, out_path: str, settings: StreamSettings) -> StreamingQuery:
    """Echo each record as ``key value`` to a text sink."""
    recs = distinct_records(read_records(spark, source, settings))
    line = F.concat(F.coalesce("key", F.lit("null")), F.lit(" "), F.coalesce("value", F.lit("null")))
    query = (
        recs.select(line.alias("value")).writeStream.format("text")
        .option("path", out_path)
        .option("checkpointLocation", settings.checkpoint_location)
        .queryName(settings.app_name)
        .trigger(**settings.trigger())
        .start()
    )
    if settings.available_now:
        query.awaitTermination()
    return query


# Span details --------------------------------------------------------------

def first_batch(spark: SparkSession, settings: StreamSettings, store: DetailStore) -> int:
    """What to add to a stream's batch numbers so that they follow those in the store.

    It is kept in the checkpoint, so a restarted job repeats its last batch under the same number, while a job
    with a new checkpoint doesn't replace what earlier ones have written.
    """
    folder = f"{settings.checkpoint_location.rstrip('/')}/first_batch"
    if not path_exists(spark, folder):
        mark(spark, f"{folder}/{store.next_batch()}")
    return next(int(n) for n in list_dir(spark, folder) if n.isdigit())


def detail_rows(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """Span details of distinct records with the columns that order them in a store."""
    return one_per_record(SP.detail_rows(records, tz, "arrival_ts", "kafka_partition", "kafka_offset"))


def span_detail_job(spark: SparkSession, source: RecordSource, store_path: str, settings: StreamSettings,
                    seed: DataFrame | None = None, tz: str = "UTC", compact_every: int = 100) -> StreamingQuery:
    """Spans before the first bad span of each record, failed HTTP calls
    marked, upserted into the daily store by day and span id. Every
    ``compact_every`` batches a snapshot bounds what readers merge."""
    store = DetailStore(spark, store_path)
    if seed is not None:
        store.seed(seed)
    first = first_batch(spark, settings, store)

    def upsert(df: DataFrame, batch_id: int) -> None:
        store.apply(detail_rows(df, tz), first + batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            store.compact(first + batch_id + 1)

    return start_query(distinct_records(read_records(spark, source, settings)), settings, upsert)


# Trace state ---------------------------------------------------------------

def trace_state_job(spark: SparkSession, source: RecordSource, table_path: str, settings: StreamSettings,
                    seed: DataFrame | None = None, compact_every: int = 100) -> StreamingQuery:
    """All-time running summary per trace. The trace table is the state: each
    batch merges its fragments into the current rows of the traces it
    touches and records the changed traces as a new version. A replayed batch
    reads only the versions before its own, so it writes the same rows.
    Every ``compact_every`` batches a snapshot bounds what later batches read."""
    table = TraceTable(spark, table_path)
    if seed is not None:
        table.seed(seed)

    def merge(df: DataFrame, batch_id: int) -> None:
        frags = FR.fragments(df).persist(StorageLevel.MEMORY_AND_DISK)
        touched = frags.select("traceId").distinct()
        version = batch_id + 1
        prior = table.current(below=version, touched=touched) if (seed is not None or batch_id > 0) else None
        parts = MG.fragment_parts(frags)
        if prior is not None:
            parts = parts.unionByName(MG.summary_parts(prior))
        table.upsert(MG.fold_parts(MG.combine_parts(parts)), batch_id)
        frags.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact(version + 1)

    return start_query(distinct_records(read_records(spark, source, settings)), settings, merge)


# Windowed summaries --------------------------------------------------------

WINDOW_END = T.StructField("window_end", T.TimestampType())


BUCKET = T.StructField("bucket", T.LongType())


def trace_summary_job(spark: SparkSession, source: RecordSource, table_path: str, settings: StreamSettings,
                      window: dt.timedelta = WN.WINDOW, slide: dt.timedelta | None = None,
                      border: dt.timedelta = WN.BORDER, compact_every: int = 100) -> StreamingQuery:
    """Fresh per-trace summaries over a sliding arrival-time window, upserted
    by traceId. The slide defaults to the batch interval. Every
    ``compact_every`` batches both tables get a snapshot.

    State is a table of per-trace slide-bucket summaries beside the trace
    table. Each batch merges its fragments into the buckets they fall in,
    finds each touched trace's latest fresh tick (a trace is fresh at ``T``
    when one of its fragments in the window is; see
    ``windows.latest_fresh_tick``), keeps the later of that and the stored
    tick, and rebuilds just that one window from the bucket summaries. So a
    batch costs work in proportion to the traces it touches, not to the
    ``W / S`` windows each record lies in. Per batch, the number of touched
    traces and of those fresh at some tick are written beside the table.
    """
    slide = slide or dt.timedelta(seconds=settings.batch_seconds)
    w_us = WN.micros(window)
    table = TraceTable(spark, table_path, extra=[WINDOW_END])
    buckets = TraceTable(spark, table_path.rstrip("/") + "_buckets", extra=[BUCKET], keys=["traceId", "bucket"])
    metrics_path = table_path.rstrip("/") + "_counts"
    records = distinct_records(read_records(spark, source, settings))

    def upsert(df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        frags = FR.fragments(df, "arrival_ts").persist(StorageLevel.MEMORY_AND_DISK)
        new_b = WN.bucket_summaries(frags, window, slide)
        touched_b = new_b.select("traceId", "bucket")
        parts = [new_b.select(*buckets.columns)]
        if batch_id > 0:
            parts.append(buckets.current(below=version, touched=touched_b))
        merged_b = parts[0] if len(parts) == 1 else WN.merge_summaries(parts[0].unionByName(parts[1]), ["bucket"])
        buckets.write_version(merged_b.select(*buckets.columns), version)

        tick = WN.latest_fresh_tick(F.col("arrival_ts"), F.col("timestamp"), window, slide, border)
        batch_ticks = frags.groupBy("traceId").agg(F.max(tick).alias("end_us"))
        touched = batch_ticks.select("traceId")
        ticks = batch_ticks
        if batch_id > 0:
            stored = table.current(below=version, touched=touched).select(
                "traceId", F.unix_micros("window_end").alias("end_us"))
            ticks = ticks.unionByName(stored).groupBy("traceId").agg(F.max("end_us").alias("end_us"))
        ticks = ticks.where(F.col("end_us").isNotNull())
        counts = batch_ticks.agg(
            F.lit(batch_id).cast("bigint").alias("batch"),
            F.count(F.lit(1)).alias("traces"),
            F.count("end_us").alias("fresh_traces"),
        )
        counts.write.mode("overwrite").parquet(f"{metrics_path}/batch={batch_id}")
        state = buckets.current(below=version + 1, touched=ticks.select("traceId")).join(ticks, "traceId")
        inside = state.where((F.col("bucket") >= F.col("end_us") - w_us) & (F.col("bucket") < F.col("end_us")))
        rows = WN.merge_summaries(inside.drop("bucket"), ["end_us"])
        table.upsert(rows.select(F.timestamp_micros("end_us").alias("window_end"), *SUMMARY_COLUMNS), batch_id)
        frags.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            buckets.compact(version + 1)
            table.compact(version + 1)

    return start_query(records, settings, upsert)


def trace_summary_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Per batch of the windowed job: traces before and after the freshness filter."""
    return spark.read.parquet(table_path.rstrip("/") + "_counts")
