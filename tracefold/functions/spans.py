"""Column builders that turn a record's span elements into typed span structs.

A record's spans stay an array inside the record row until its fragment is
built, so per-record figures need no shuffle. The builders work in stages of
``transform``: each stage reads fields of the previous stage's struct, so an
element's VARIANT is cast once rather than once per derived field (lambda
bodies get no common-subexpression elimination).

Defect rules differ by path. On the summary path one bad span rejects the
whole record; on the detail path a bad span and those after it are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracefold.functions import json as J
from tracefold.functions import urls as U

# The fields read from a span element. One cast reads them all: every VARIANT taken out of
# another one is built anew, so only the numbers, whose kind matters, stay one.
TAG_TYPE = "struct<key: string, value: string, endpoint: struct<serviceName: string>>"
SPAN_TYPE = (
    "struct<traceId: string, id: string, parentId: string, name: string, timestamp: variant, duration: variant, "
    f"binaryAnnotations: array<{TAG_TYPE}>>"
)

URL_KEY = "http.url"
STATUS_KEY = "http.status"
DEFAULT_STATUS = 200
# Spans whose microsecond timestamp is below this cannot be routed to a day.
MIN_DETAIL_TIMESTAMP = 1000

# Defects in the order a span is judged, first match reported.
DEFECT_ORDER = [
    "not_object",
    "no_tags",
    "null_tag",
    "bad_url",
    "bad_status",
    "bad_duration",
    "bad_timestamp",
    "no_trace_id",
    "no_endpoint",
    "bad_escape",
]


def _url_facts(u: Column) -> Column:
    """One URL's trimmed text and kept query parameters, computed once."""
    return F.struct(
        u.alias("url"),
        U.trimmed(u).alias("trimmed"),
        U.url_pairs(u).alias("pairs"),
    )


def _url_verdict(x: Column) -> Column:
    """Whether a URL is usable, whether a kept parameter has a broken escape,
    and the user and order ids it names."""
    pairs = x["pairs"]
    return F.struct(
        x["url"].alias("url"),
        x["trimmed"].alias("trimmed"),
        x["trimmed"].rlike(U.USABLE_URL).alias("usable"),
        F.exists(pairs, lambda p: p["value"].isNull()).alias("broken_escape"),
        U.ids_from_pairs(pairs, "userId", "userIds").alias("user_ids"),
        U.ids_from_pairs(pairs, "orderId", "orderIds").alias("order_ids"),
    )


_BASE_FIELDS = [
    "pos", "is_object", "traceId", "id", "parentId", "name", "timestamp", "duration",
    "has_tags", "n_tags", "null_tag", "service", "first_endpoint_ok",
]


def _span_base(o: Column, pos: Column) -> Column:
    """Stage 1: scalar fields and tag-derived facts of a span, each URL trimmed and split once."""
    tags = o["binaryAnnotations"]
    first = F.get(tags, 0)
    urls = F.transform(F.filter(tags, lambda t: t["key"] == F.lit(URL_KEY)), lambda t: _url_facts(t["value"]))
    return F.struct(
        pos.alias("pos"),
        o.isNotNull().alias("is_object"),
        *[o[f].alias(f) for f in ("traceId", "id", "parentId", "name")],
        J.vlong(o["timestamp"]).alias("timestamp"),
        J.vlong(o["duration"]).alias("duration"),
        tags.isNotNull().alias("has_tags"),
        F.size(tags).alias("n_tags"),
        F.exists(tags, lambda t: t.isNull()).alias("null_tag"),
        first["endpoint"]["serviceName"].alias("service"),
        ((F.size(tags) == 0) | first["endpoint"].isNotNull()).alias("first_endpoint_ok"),
        F.transform(urls, _url_verdict).alias("facts"),
        F.transform(F.filter(tags, lambda t: t["key"] == F.lit(STATUS_KEY)), lambda t: J.text_int(t["value"])).alias("statuses"),
    )


def _span_http_view(s: Column) -> Column:
    """Stage 2: URL and status figures, defects and ids of a span."""
    facts = s["facts"]
    statuses = s["statuses"]
    has_url = F.size(facts) > 0
    has_status = F.size(statuses) > 0
    last = F.try_element_at(facts, F.lit(-1))
    status_int = F.try_element_at(statuses, F.lit(-1))
    url_ok = ~has_url | F.coalesce(last["usable"], F.lit(False))
    status_ok = ~has_status | status_int.isNotNull()
    http_ok = url_ok & status_ok
    bad_url = F.coalesce(F.exists(facts, lambda x: x["url"].isNull() | ~x["usable"]), F.lit(False))
    bad_status = F.coalesce(F.exists(statuses, lambda v: v.isNull()), F.lit(False))
    bad_escape = F.coalesce(F.exists(facts, lambda x: x["url"].isNotNull() & x["broken_escape"]), F.lit(False))
    return F.struct(
        *[s[f].alias(f) for f in _BASE_FIELDS],
        F.when(http_ok, F.when(has_url, F.regexp_extract(last["trimmed"], U.USABLE_URL, 1)).otherwise(F.lit(""))).alias("host"),
        F.when(http_ok, F.when(has_url, F.regexp_extract(last["trimmed"], U.USABLE_URL, 2)).otherwise(F.lit(""))).alias("path"),
        F.when(http_ok, F.when(has_status, status_int).otherwise(F.lit(DEFAULT_STATUS))).alias("status"),
        bad_url.alias("bad_url"),
        bad_status.alias("bad_status"),
        bad_escape.alias("bad_escape"),
        F.flatten(F.transform(facts, lambda x: F.coalesce(x["user_ids"], F.array().cast("array<string>")))).alias("user_ids"),
        F.flatten(F.transform(facts, lambda x: F.coalesce(x["order_ids"], F.array().cast("array<string>")))).alias("order_ids"),
    )


def _span_verdict(s: Column) -> Column:
    """Stage 3: the defect flags of each path and the first defect."""
    not_object = ~s["is_object"]
    no_tags = F.coalesce(~s["has_tags"], F.lit(True))
    null_tag = F.coalesce(s["null_tag"], F.lit(False))
    bad_duration = s["duration"].isNull()
    bad_timestamp = s["timestamp"].isNull() | (s["timestamp"] < MIN_DETAIL_TIMESTAMP)
    first_pos = s["pos"] == 0
    no_trace_id = first_pos & s["traceId"].isNull()
    span0_bad_ts = first_pos & s["timestamp"].isNull()
    no_endpoint = ~F.coalesce(s["first_endpoint_ok"], F.lit(False))
    structural = not_object | no_tags | null_tag
    bad_summary = (
        structural | s["bad_url"] | s["bad_status"] | bad_duration | no_trace_id
        | span0_bad_ts | no_endpoint | s["bad_escape"]
    )
    bad_detail = structural | s["bad_url"] | s["bad_status"] | bad_timestamp
    checks = {
        "not_object": not_object,
        "no_tags": no_tags,
        "null_tag": null_tag,
        "bad_url": s["bad_url"],
        "bad_status": s["bad_status"],
        "bad_duration": bad_duration,
        "bad_timestamp": bad_timestamp,
        "no_trace_id": no_trace_id,
        "no_endpoint": no_endpoint,
        "bad_escape": s["bad_escape"],
    }
    defect = F.lit(None).cast("string")
    for name in reversed(DEFECT_ORDER):
        defect = F.when(F.coalesce(checks[name], F.lit(False)), F.lit(name)).otherwise(defect)
    names = [
        "pos", "is_object", "traceId", "id", "parentId", "name", "timestamp", "duration",
        "n_tags", "service", "host", "path", "status", "user_ids", "order_ids",
    ]
    return F.struct(
        *[s[f].alias(f) for f in names],
        F.coalesce(bad_summary, F.lit(True)).alias("bad_summary"),
        F.coalesce(bad_detail, F.lit(True)).alias("bad_detail"),
        defect.alias("defect"),
    )


def typed_spans(objects: Column) -> Column:
    """An array of ``SPAN_TYPE`` (null for an element that is no object) to an array of
    typed span structs with their HTTP figures, ids and defect verdicts, in array order.

    Later stages only read fields of the previous stage's struct."""
    base = F.transform(objects, _span_base)
    return F.transform(F.transform(base, _span_http_view), _span_verdict)
