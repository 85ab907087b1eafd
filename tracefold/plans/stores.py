"""Named queries that write stores or run the streaming jobs over a folder of
tables, then read back the final result.

Each run gets a fresh folder under the session's checkpoint root
(``spark.checkpoint.dir``), holding the job's checkpoint and its stores.
Streams read ``span_messages`` as a file stream and run until the table is
consumed (``availableNow``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.operators import commits as CM
from tracefold.operators import documents as DC
from tracefold.operators import fragments as FR
from tracefold.operators import merge as MG
from tracefold.operators import reports as RP
from tracefold.operators import store as ST
from tracefold.operators import upkeep as UK
from tracefold.operators import windows as WN
from tracefold.session import configure, scratch_dir
from tracefold.sources import tables
from tracefold.sources.sinks import DetailStore, TraceTable
from tracefold.streaming import completed, jobs, resume, screening, sessions
from tracefold.streaming.source import StreamSettings, table_source

def _settings(spark: SparkSession, name: str) -> tuple[str, StreamSettings]:
    configure(spark)
    run = scratch_dir(spark, name)
    return run, StreamSettings(
        group_id=name, app_name=f"{name}-{run.rsplit('-', 1)[-1]}",
        checkpoint_location=f"{run}/checkpoint", available_now=True,
    )


def _detail_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.detail_rows(tables.messages(spark, base_dir))


# Batch stores --------------------------------------------------------------

def upsert_trace_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored summaries, replaced whole by the all-time merge of the records."""
    run, _ = _settings(spark, "upsert-trace-store")
    table = TraceTable(spark, f"{run}/traces")
    table.seed(tables.stored_traces(spark, base_dir))
    table.upsert(MG.merge_fragments(FR.fragments(tables.messages(spark, base_dir))), 0)
    return table.current()


def _backfilled(spark: SparkSession, base_dir: str, name: str) -> DetailStore:
    run, _ = _settings(spark, name)
    store = DetailStore(spark, f"{run}/store")
    store.seed(tables.detail_store(spark, base_dir))
    store.apply(_detail_rows(spark, base_dir), 0)
    return store


def backfill_span_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily store after one backfill batch of all records."""
    return _backfilled(spark, base_dir, "backfill-span-details").rows()


def reindex_span_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored daily spans, rebuilt for the days of time zone +08:00."""
    run, _ = _settings(spark, "reindex-span-store")
    store = DetailStore(spark, f"{run}/store")
    store.seed(tables.detail_store(spark, base_dir))
    UK.reindex_store(store, "+08:00")
    return store.rows()


def thin_span_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trace of the backfilled daily store, whether thinning keeps it: failed and slow ones, and a tenth of the others."""
    return UK.thin_store(_backfilled(spark, base_dir, "thin-span-store"))


def detail_upsert_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per surviving new detail row: insert or replace, and whether a replaced document changed."""
    survivors = ST.surviving_details(_detail_rows(spark, base_dir))
    return ST.detail_audit(tables.detail_store(spark, base_dir), survivors)


def daily_detail_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of the detail store after the backfill: rows, rows with an id, marked rows."""
    return ST.daily_counts(backfill_span_details(spark, base_dir))


def trace_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged summaries exported as JSON documents, read back and verified."""
    run, _ = _settings(spark, "trace-documents")
    traces = MG.merge_fragments(FR.fragments(tables.messages(spark, base_dir)))
    return DC.export_trace_documents(spark, traces, f"{run}/documents")


# Streams -------------------------------------------------------------------

def ingest_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the record table as a stream, once per record, and read the landed table back."""
    run, st = _settings(spark, "ingest")
    jobs.ingest_job(spark, table_source(base_dir), f"{run}/landed", st)
    return jobs.landed_records(spark, f"{run}/landed")


def span_detail_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the detail job as a stream over the records and return the final daily store."""
    run, st = _settings(spark, "span-detail")
    jobs.span_detail_job(spark, table_source(base_dir), f"{run}/store", st, seed=tables.detail_store(spark, base_dir))
    return DetailStore(spark, f"{run}/store").rows()


def resume_detail_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resume the stopped detail consumer: per topic partition, where it started and ended, and what it stored."""
    run, st = _settings(spark, "resume-detail")
    st.group_id = "span-detail"
    store, ledger = DetailStore(spark, f"{run}/store"), resume.OffsetLedger(spark, f"{run}/commits")
    store.seed(tables.detail_store(spark, base_dir))
    ledger.seed(tables.commits(spark, base_dir))
    done = resume.resume_details_job(spark, table_source(base_dir), store, ledger, st)
    starts = CM.partition_ends(tables.messages(spark, base_dir)).join(resume.starting_offsets(spark, ledger, st), "kafka_partition", "left")
    none = F.lit(0).cast("long")
    start = F.coalesce("from_offset", "first_offset")
    return starts.join(done, "kafka_partition", "left").select(
        "kafka_partition", start.alias("from_offset"), F.coalesce("next_offset", start).alias("next_offset"), *(F.coalesce(c, none).alias(c) for c in ("records", "spans", "failed_spans")))


def trace_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the seeded running-summary job as a stream and return the final trace table."""
    run, st = _settings(spark, "trace-state")
    jobs.trace_state_job(spark, table_source(base_dir), f"{run}/traces", st, seed=tables.stored_traces(spark, base_dir))
    return TraceTable(spark, f"{run}/traces").current()


def running_traces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the running-summary job without a seed and return each trace's last summary."""
    run, st = _settings(spark, "running-traces")
    jobs.trace_state_job(spark, table_source(base_dir), f"{run}/traces", st)
    return TraceTable(spark, f"{run}/traces").current()


def seeded_traces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the seeded running-summary job and return the traces the stream touched."""
    run, st = _settings(spark, "seeded-traces")
    jobs.trace_state_job(spark, table_source(base_dir), f"{run}/traces", st, seed=tables.stored_traces(spark, base_dir))
    return TraceTable(spark, f"{run}/traces").changed_since_seed()


def trace_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the windowed job as a stream and return each trace's summary at its latest fresh tick."""
    run, st = _settings(spark, "trace-summary")
    jobs.trace_summary_job(spark, table_source(base_dir), f"{run}/traces", st)
    table = TraceTable(spark, f"{run}/traces", extra=[jobs.WINDOW_END])
    return table.current().drop("window_end")


def windowed_vs_alltime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traces whose windowed summary holds fewer spans than the all-time merge."""
    windowed = trace_summary_job(spark, base_dir).select(
        "traceId", F.col("spanTotal").alias("windowed_spans"), F.col("maxDuration").alias("windowed_max"))
    alltime = MG.merge_totals(FR.fragments(tables.messages(spark, base_dir))).select(
        "traceId", F.col("spanTotal").alias("alltime_spans"), F.col("maxDuration").alias("alltime_max"))
    out = windowed.join(alltime, "traceId").where(F.col("windowed_spans") < F.col("alltime_spans"))
    return out.select("traceId", "windowed_spans", "alltime_spans", "windowed_max", "alltime_max")


def message_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that yield no trace fragment, as a screening stream puts them aside, with reason and original text."""
    run, st = _settings(spark, "quarantine")
    return screening.screening_job(spark, table_source(base_dir), f"{run}/screened", st).quarantine()


def recover_rejected_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records rejected only for their wrapping, mended and merged into the stored traces."""
    run, st = _settings(spark, "recover")
    table = TraceTable(spark, f"{run}/traces")
    table.seed(tables.stored_traces(spark, base_dir))
    return screening.recover(screening.screening_job(spark, table_source(base_dir), f"{run}/screened", st), table, run)


def trace_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trace, its fragments merged into sessions that close after a 20-minute quiet gap, as the stream leaves them."""
    run, st = _settings(spark, "sessions")
    return sessions.trace_sessions_job(spark, table_source(base_dir), f"{run}/sessions", st).latest()


def sliding_traces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trace summaries of every 20-minute window sliding by 10 seconds, each emitted by the stream once complete."""
    run, st = _settings(spark, "sliding-traces")
    return completed.window_summaries(completed.sliding_traces_job(spark, table_source(base_dir), f"{run}/windows", st))


def _marked_rows(records: DataFrame) -> DataFrame:
    spans = RP.marked_spans(records, "UTC", "arrival_ts").where(F.col("serverCenter").isNotNull())
    return spans.select("arrival_ts", "serverCenter", F.lit(1).cast("bigint").alias("error_spans"), F.col("status").alias("worst_status"))


def _service_rows(records: DataFrame) -> DataFrame:
    spans = FR.fragment_rows(records, "arrival_ts").select("arrival_ts", F.inline("services"))
    return spans.select("arrival_ts", "service", F.col("subSpanTotal").alias("spans"), F.col("subMaxDuration").alias("max_duration"))


def _window_counts(spark: SparkSession, base_dir: str, name: str, rows_of, columns: list[str], window: dt.timedelta, least: int = 1) -> DataFrame:
    run, st = _settings(spark, name)
    table = completed.window_counts_job(spark, table_source(base_dir), f"{run}/windows", st, rows_of, *columns, window, least)
    return table.latest().select(F.timestamp_micros(F.col("end_us") - WN.micros(window)).alias("window_start"), *columns)


def error_alerts_stream(spark: SparkSession, base_dir: str, threshold: int = 5) -> DataFrame:
    """Endpoints with at least ``threshold`` failed calls in a five-minute arrival window, emitted once it is complete."""
    return _window_counts(spark, base_dir, "error-alerts", _marked_rows, ["serverCenter", "error_spans", "worst_status"], dt.timedelta(minutes=5), threshold)


def windowed_service_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-minute span counts and longest span per service, by arrival, each minute emitted once complete."""
    return _window_counts(spark, base_dir, "service-minutes", _service_rows, ["service", "spans", "max_duration"], dt.timedelta(minutes=1))
