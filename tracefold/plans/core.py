"""Named queries over a folder of trace tables.

Each function takes a session and the folder holding the tables
(``span_messages.parquet`` and the stores) and returns a DataFrame. They are
the batch entry points of the library; the streaming jobs reuse the same
operators on streaming input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracefold.operators import causes as CS
from tracefold.operators import commits as CM
from tracefold.operators import fragments as FR
from tracefold.operators import merge as MG
from tracefold.operators import records as R
from tracefold.operators import reports as RP
from tracefold.operators import spans as SP
from tracefold.operators import windows as WN
from tracefold.sources import tables


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.messages(spark, base_dir)


# Records -------------------------------------------------------------------

def unwrap_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted records (a span array, bare or in an envelope) with their span elements as JSON texts."""
    return R.unwrap_messages(_messages(spark, base_dir))


def screen_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct record with the reason it yields no trace fragment, or null when it yields one."""
    return R.screen_messages(_messages(spark, base_dir))


def json_object_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose value is one JSON object, with their key."""
    return R.json_object_records(_messages(spark, base_dir))


def record_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct record as the text line 'key value'."""
    return R.record_lines(_messages(spark, base_dir))


# Spans ---------------------------------------------------------------------

def parse_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per span element of every accepted record, in array order."""
    return SP.parse_spans(_messages(spark, base_dir))


def span_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per tag of every object span, in order, with the service of the tag's endpoint."""
    return SP.span_tags(_messages(spark, base_dir))


def span_http(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host and path of each span's last URL tag and status of its last status tag."""
    return SP.span_http(_messages(spark, base_dir))


def valid_span_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail path: the spans of each record before its first bad span."""
    return SP.valid_span_prefix(_messages(spark, base_dir))


def mark_error_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail spans with the failing endpoint and status of failed HTTP calls."""
    return SP.mark_error_spans(_messages(spark, base_dir))


def route_spans_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail spans with their storage day and daily target name."""
    return SP.route_spans_by_day(_messages(spark, base_dir))


def span_defects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality report: every bad span element, its first defect and the paths it spoils."""
    return SP.span_defects(_messages(spark, base_dir))


def span_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each detail span as a JSON document with all its fields plus its failure marks."""
    return SP.span_documents(_messages(spark, base_dir))


# Fragments and merge -------------------------------------------------------

def message_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per valid record: span-0 trace id and time, longest span, span count."""
    return FR.message_stats(_messages(spark, base_dir))


def service_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per valid record and service: span count and longest span."""
    return FR.service_stats(_messages(spark, base_dir))


def business_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per valid record: sorted user ids and order ids named in its URLs."""
    return FR.business_ids(_messages(spark, base_dir))


def summarize_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One trace fragment per valid record: totals, per-service figures and ids."""
    return FR.summarize_messages(_messages(spark, base_dir))


def merge_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trace: summed durations and spans, latest time and number of fragments."""
    return MG.merge_totals(FR.fragments(_messages(spark, base_dir)))


def merge_services(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trace and service: largest per-record span count and longest span."""
    return MG.merge_services(FR.fragment_rows(_messages(spark, base_dir)))


def merge_id_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trace: union of user ids and of order ids."""
    return MG.merge_id_sets(FR.fragment_rows(_messages(spark, base_dir)))


def merge_traces(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time trace summaries: every fragment of a trace merged into one row."""
    return MG.merge_fragments(FR.fragments(_messages(spark, base_dir)))


# Reports -------------------------------------------------------------------

def duplicate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records read more than once, and values re-sent under several msg_ids."""
    return RP.duplicate_records(tables.read_table(spark, base_dir, "span_messages"))


def partition_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: records, bytes, keys and the busiest key's share."""
    return RP.partition_load(_messages(spark, base_dir))


def hourly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival hour: records, bytes, rejects and spans."""
    return RP.hourly_volume(_messages(spark, base_dir))


def shipper_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per log-shipper host: accepted records and spans."""
    return RP.shipper_volume(_messages(spark, base_dir))


def key_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed records whose key is not their first span's trace id."""
    return RP.key_mismatches(_messages(spark, base_dir))


def foreign_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spans carried by a record of another trace."""
    return RP.foreign_spans(_messages(spark, base_dir))


def arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records arriving more than the freshness border after their span-0 time, or before it."""
    return RP.arrival_lag(_messages(spark, base_dir))


def service_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per service over valid records: spans, traces, longest and total duration."""
    return RP.service_totals(_messages(spark, base_dir))


def service_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per service: approximate median, 95th and 99th percentile span duration."""
    return RP.service_latency_quantiles(_messages(spark, base_dir))


def distinct_users_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival hour: approximate number of distinct user ids."""
    return RP.distinct_users_per_hour(_messages(spark, base_dir))


def duration_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged trace figures beside the true figures from the spans themselves."""
    return RP.duration_reconciliation(_messages(spark, base_dir))


def slowest_traces(spark: SparkSession, base_dir: str) -> DataFrame:
    """The traces with the longest single span (top 100)."""
    return RP.slowest_traces(_messages(spark, base_dir))


def busiest_traces(spark: SparkSession, base_dir: str) -> DataFrame:
    """The traces with the most fragments (top 20)."""
    return RP.busiest_traces(_messages(spark, base_dir))


def service_self_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per service: the time its spans spend themselves rather than in the calls inside them."""
    return CS.service_self_time(_messages(spark, base_dir))


def failure_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per endpoint where failures begin: how many traces, users and orders they hit."""
    return CS.failure_impact(_messages(spark, base_dir))


def url_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct request URL split into base, query string and fragment label."""
    return RP.url_parts(_messages(spark, base_dir))


def url_params(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct request URL's decoded parameters, the last duplicate winning."""
    return RP.url_params(_messages(spark, base_dir))


def user_trace_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup of traces by user id."""
    return RP.user_trace_index(merge_traces(spark, base_dir))


def order_trace_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup of traces by order id."""
    return RP.order_trace_index(merge_traces(spark, base_dir))


def user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: traces, spans, and first and last trace time."""
    return RP.user_activity(merge_traces(spark, base_dir))


def top_error_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """The endpoints with the most failed HTTP calls (top 20)."""
    return RP.top_error_endpoints(_messages(spark, base_dir))


def endpoint_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request counts per host, path and status."""
    return RP.endpoint_status_counts(_messages(spark, base_dir))


def error_rate_by_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and service: spans, failed calls and failure rate on the detail path."""
    return RP.error_rate_by_service(_messages(spark, base_dir))


# Consumer offsets ----------------------------------------------------------

def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per consumer group and partition: committed offset, end of topic and lag."""
    return CM.consumer_lag(tables.read_table(spark, base_dir, "span_messages"), tables.commits(spark, base_dir))


def resume_after_commit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per consumer group: the records a restarted job still has to process."""
    return CM.resume_after_commit(tables.read_table(spark, base_dir, "span_messages"), tables.commits(spark, base_dir))


def commit_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offset commits that moved a consumer group backwards."""
    return CM.commit_regressions(tables.commits(spark, base_dir))


# Arrival windows -----------------------------------------------------------

def window_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trace summaries of the records that arrived in the 20 minutes before an instant."""
    return WN.window_snapshot(_messages(spark, base_dir))


def fresh_traces(spark: SparkSession, base_dir: str) -> DataFrame:
    """The window snapshot less traces older than the 3-minute freshness border."""
    return WN.fresh_traces(_messages(spark, base_dir))


def freshness_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many traces the window holds and how many are fresh."""
    return WN.freshness_counts(_messages(spark, base_dir))


def sample_traces(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first few trace ids of the window, before and after the freshness filter."""
    return WN.sample_traces(_messages(spark, base_dir))


def endpoint_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per host and path: approximate median, 95th and 99th percentile span duration."""
    return RP.endpoint_latency_quantiles(_messages(spark, base_dir))
