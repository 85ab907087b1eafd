"""Span-level views of accepted records: one row per span element, or per tag.

Rows are exploded from the typed span array of each record row (a narrow
``Generate``, no shuffle) and copies of a record are removed on the exploded,
narrow rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.functions import json as J
from tracefold.functions import time as TM
from tracefold.functions.spans import SPAN_TYPE
from tracefold.operators.records import materialize, one_per_record, opened_records, parsed_records, span_array, span_elements

DEFAULT_DAY_PREFIX = "span-detail"


def _accepted(messages: DataFrame) -> DataFrame:
    return parsed_records(messages).where(F.col("spans").isNotNull())


def span_objects(messages: DataFrame) -> DataFrame:
    """``msg_id, value, objects``: the span elements of accepted records as sent, with their
    tags but without the figures of typed spans. An element that is no object is null."""
    return materialize(opened_records(messages), ["msg_id", "value"], objects=span_array(SPAN_TYPE)).where(F.col("objects").isNotNull())


def span_rows(messages: DataFrame, *record_cols: str) -> DataFrame:
    """Every span element of every accepted record, copies included, with the
    typed span fields as columns plus the requested record columns."""
    df = _accepted(messages).select("msg_id", *record_cols, F.inline("spans"))
    return df


def parse_spans(messages: DataFrame) -> DataFrame:
    """Typed span rows, one per element of each accepted record, in array order.
    Non-object elements keep a row with ``is_object`` false."""
    cols = ["msg_id", "pos", "is_object", "traceId", "id", "parentId", "name", "timestamp", "duration",
            "n_tags", "service"]
    return one_per_record(span_rows(messages).select(*cols))


def span_tags(messages: DataFrame) -> DataFrame:
    """Every tag of every object span, in order, with its own endpoint's service.
    A tag that is not an object keeps a row of nulls. Numbers keep their JSON text."""
    records = materialize(span_objects(messages), ["msg_id", "objects"], quoted=span_elements(J.quoted_numbers(F.col("value"))))
    spans = records.select("msg_id", F.posexplode("objects").alias("pos", "span"), "quoted").where("span.binaryAnnotations is not null")
    raw = J.as_array(J.vget(F.get("quoted", F.col("pos")), "$.binaryAnnotations"))
    df = materialize(spans, ["msg_id", "pos", "span"], raw=raw).select("msg_id", "pos", F.posexplode("span.binaryAnnotations").alias("tag_pos", "tag"), "raw")

    def text(parsed: str, path: str) -> Column:
        # Only a text or a number is a string there; other values keep their usual text.
        quoted = J.vget(F.get("raw", F.col("tag_pos")), path)
        return F.when(F.schema_of_variant(quoted) == "STRING", J.vtext(quoted)).otherwise(F.col(parsed))

    return one_per_record(df.select(
        "msg_id", "pos", "tag_pos",
        text("tag.key", "$.key").alias("key"),
        text("tag.value", "$.value").alias("value"),
        text("tag.endpoint.serviceName", "$.endpoint.serviceName").alias("service"),
    ))


def span_http(messages: DataFrame) -> DataFrame:
    """Host and path of each span's last URL tag and the status of its last
    status tag, for object spans with a tag array."""
    spans = span_rows(messages).where(F.col("is_object") & F.col("n_tags").isNotNull())
    return one_per_record(spans.select("msg_id", "pos", "host", "path", "status"))


def kept_detail_spans(messages: DataFrame, *record_cols: str) -> DataFrame:
    """Detail path: each accepted record's spans before its first detail-bad
    span, copies included."""
    spans = F.col("spans")
    first_bad = F.array_position(F.transform(spans, lambda s: s["bad_detail"]), F.lit(True))
    n_kept = F.when(first_bad == 0, F.size(spans)).otherwise((first_bad - 1).cast("int"))
    df = _accepted(messages).select("msg_id", *record_cols, "spans", "elements", n_kept.alias("n_kept"))
    # Each span travels with its own element only, not with all of the record's.
    df = df.select("msg_id", *record_cols, "n_kept", F.inline(F.arrays_zip("spans", "elements"))).where(F.col("spans.pos") < F.col("n_kept"))
    return df.select("msg_id", *record_cols, "spans.*", F.col("elements").alias("element"))


def valid_span_prefix(messages: DataFrame) -> DataFrame:
    return one_per_record(kept_detail_spans(messages).select("msg_id", "pos", "traceId", "id"))


def marks(host: str = "host", path: str = "path", status: str = "status"):
    """``(serverCenter, status)`` of a failed HTTP call, else nulls. A path
    starting with ``//`` loses one slash."""
    marked = (F.col(host) != "") & (F.col(status) >= 300)
    center = F.concat(F.col(host), F.regexp_replace(F.col(path), "^//", "/"))
    return (
        F.when(marked, center).alias("serverCenter"),
        F.when(marked, F.col(status)).cast("int").alias("status"),
    )


def mark_error_spans(messages: DataFrame) -> DataFrame:
    spans = kept_detail_spans(messages)
    center, status = marks()
    return one_per_record(spans.select("msg_id", "pos", "id", center, status))


def route_spans_by_day(messages: DataFrame, tz: str = "UTC", prefix: str = DEFAULT_DAY_PREFIX) -> DataFrame:
    """Each kept span's storage day (``yyyy.MM.dd`` of its millisecond time in
    zone ``tz``) and daily target name ``<prefix>-<day>``."""
    spans = kept_detail_spans(messages)
    day = TM.day_of_micros(F.col("timestamp"), tz)
    out = spans.select("msg_id", "pos", "id", day.alias("day"))
    return one_per_record(out.withColumn("target", F.concat(F.lit(prefix + "-"), F.col("day"))))


def span_defects(messages: DataFrame) -> DataFrame:
    """Every span element that is bad on either path, with its first defect."""
    spans = span_rows(messages).where(F.col("bad_summary") | F.col("bad_detail"))
    return one_per_record(spans.select("msg_id", "pos", "defect", "bad_summary", "bad_detail"))


def span_document(element, server_center, status):
    """The span's own JSON object with ``serverCenter`` and ``status`` set when
    marked (replacing fields of those names), all other fields unchanged."""
    fields = F.try_variant_get(element, "$", "map<string,variant>")
    added = F.map_from_arrays(
        F.array(F.lit("serverCenter"), F.lit("status")),
        F.array(server_center.cast("variant"), status.cast("variant")),
    )
    kept = F.map_filter(fields, lambda k, v: ~k.isin("serverCenter", "status"))
    return F.when(server_center.isNull(), F.to_json(element)).otherwise(F.to_json(F.map_concat(kept, added)))


def detail_rows(messages: DataFrame, tz: str = "UTC", *record_cols: str) -> DataFrame:
    """Detail documents of kept spans, copies included:
    ``(msg_id, pos, day, id, serverCenter, status, doc)`` plus record columns."""
    spans = kept_detail_spans(messages, *record_cols)
    center, status = marks()
    df = spans.select("msg_id", *record_cols, "pos", "id", "timestamp", "element", center, status)
    return df.select(
        "msg_id", *record_cols, "pos",
        TM.day_of_micros(F.col("timestamp"), tz).alias("day"),
        "id", "serverCenter", "status",
        span_document(F.col("element"), F.col("serverCenter"), F.col("status")).alias("doc"),
    )


def span_documents(messages: DataFrame) -> DataFrame:
    """Each kept span as a JSON document with all its fields plus its marks."""
    return one_per_record(detail_rows(messages).select("msg_id", "pos", "id", "doc"))
