"""Worked examples on small records built here. All hosts, ids and services
below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tracefold.operators import fragments as FR
from tracefold.operators import merge as MG
from tracefold.operators import records as R
from tracefold.operators import spans as SP
from tracefold.sources.schemas import MESSAGE_SCHEMA, SUMMARY_SCHEMA

T0 = dt.datetime(2026, 3, 15, 0, 0, 0, tzinfo=dt.timezone.utc)


def ep(service):
    return {"serviceName": service, "ipv4": "10.0.0.1", "port": 80}


def span(trace="t1", sid="s1", ts=1550406964911335, dur=100, tags=None, **extra):
    out = {"traceId": trace, "id": sid, "parentId": "p", "name": "n", "timestamp": ts, "duration": dur,
           "annotations": [], "binaryAnnotations": tags if tags is not None else [
               {"key": "sa", "value": True, "endpoint": ep("svc")}]}
    out.update(extra)
    return out


def url_tag(url, service="web"):
    return {"key": "http.url", "value": url, "endpoint": ep(service)}


def status_tag(status, service="web"):
    return {"key": "http.status", "value": status, "endpoint": ep(service)}


def records(spark, values, arrivals=None):
    rows = []
    for i, v in enumerate(values):
        arrival = arrivals[i] if arrivals else T0 - dt.timedelta(minutes=1)
        rows.append((f"m{i}", "topic", 0, i, None, v, arrival))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def twelve_span_request():
    """One request: eleven cache spans, then the root web span last."""
    durs = [387, 423, 577, 563, 533, 577, 653, 953, 1994, 1095, 512]
    spans = []
    for i, d in enumerate(durs):
        tags = [{"key": "sa", "value": True, "endpoint": ep("cache")},
                {"key": "db.statement", "value": "SELECT 1", "endpoint": ep("web")},
                {"key": "db.type", "value": "redis", "endpoint": ep("web")}]
        spans.append(span(sid=f"c{i}", ts=1550406964911335 + i, dur=d, tags=tags))
    root_tags = [url_tag("http://shop.example.com/list?uid=7&page=1"), {"key": "path", "value": "/list",
                                                                         "endpoint": ep("web")}]
    spans.append(span(sid="root", ts=1550406964907563, dur=14225, tags=root_tags))
    envelope = {"@timestamp": "2019-02-17T12:36:04Z", "beat": {"hostname": "node-1.example", "name": "n",
                                                               "version": "6"},
                "input_type": "log", "message": spans, "offset": 1, "source": "/var/log/x", "type": "log"}
    # The URL's "&" is written as a JSON unicode escape, as some shippers do.
    return json.dumps(envelope).replace("&", "\\u0026")


def test_twelve_span_fragment(spark):
    df = records(spark, [twelve_span_request()])
    frag = FR.summarize_messages(df).collect()
    assert len(frag) == 1
    f = frag[0]
    assert (f.spanTotal, f.maxDuration, f.timestamp) == (12, 14225, 1550406964911335)
    assert {k: (v.subSpanTotal, v.subMaxDuration) for k, v in f.serverSpan.items()} == {
        "cache": (11, 1994), "web": (1, 14225)}
    assert f.userIds == [] and f.orderIds == []


def test_twelve_span_details(spark):
    df = records(spark, [twelve_span_request()])
    rows = SP.route_spans_by_day(df).collect()
    assert len(rows) == 12 and {r.day for r in rows} == {"2019.02.17"}
    marks = SP.mark_error_spans(df).collect()
    assert all(r.serverCenter is None and r.status is None for r in marks)


def test_merge_two_fragments(spark):
    a = ("x", 5419, 1550010847543641, 6, ["a", "b"], ["o1", "o2"], {"db": (1, 1419), "web": (5, 5419)})
    b = ("x", 6419, 2550010847543641, 2, ["a", "c"], ["o2"], {"db": (2, 2345), "web": (15, 5800)})
    summaries = spark.createDataFrame([a, b], SUMMARY_SCHEMA)
    merged = MG.fold_parts(MG.combine_parts(MG.summary_parts(summaries))).collect()[0]
    assert (merged.maxDuration, merged.timestamp, merged.spanTotal) == (11838, 2550010847543641, 8)
    assert merged.userIds == ["a", "b", "c"] and merged.orderIds == ["o1", "o2"]
    assert {k: (v.subSpanTotal, v.subMaxDuration) for k, v in merged.serverSpan.items()} == {
        "db": (2, 2345), "web": (15, 5800)}


ID_CASES = [
    ("?userId=1&userId=2", ["2"]),
    ("?userId=1&userId=", ["1"]),
    ("?userId=1,2", ["1,2"]),
    ("?userIds=1%2C2&userId=2", ["1", "2"]),
    ("?userIds=1,,2,,", ["", "1", "2"]),
    ("?userIds=,", []),
    ("?userId=a+b#top", ["a b"]),
    ("?userId=1==", ["1"]),
    ("?userId=1=2", []),
    ("?userid=1", []),
    ("#/page?userId=1", ["1"]),
]


@pytest.mark.parametrize("ending,expected", ID_CASES)
def test_user_ids_from_urls(spark, ending, expected):
    value = json.dumps([span(tags=[url_tag("http://h.example/p" + ending)])])
    got = FR.business_ids(records(spark, [value])).collect()
    assert len(got) == 1 and got[0].userIds == expected


def test_broken_escape_rejects_record(spark):
    value = json.dumps([span(tags=[url_tag("http://h.example/p?x=%zz&userId=1")])])
    got = R.screen_messages(records(spark, [value])).collect()
    assert got[0].reject_reason == "bad_span"


MARK_CASES = [
    ("http://h.example/a", [], None),
    ("http://h.example/a", ["299"], None),
    ("http://h.example:8080/a?x=1", ["300"], "h.example/a"),
    ("http://h.example//a", ["404"], "h.example/a"),
    ("http://h.example///a", ["500"], "h.example//a"),
    ("http://my_svc", ["500"], "my_svc"),
    ("http://h.example/a", ["500", "200"], None),
    (None, ["500"], None),
]


@pytest.mark.parametrize("url,statuses,center", MARK_CASES)
def test_error_marks(spark, url, statuses, center):
    tags = [{"key": "sa", "value": True, "endpoint": ep("web")}]
    if url is not None:
        tags.append(url_tag(url))
    tags += [status_tag(s) for s in statuses]
    value = json.dumps([span(tags=tags)])
    got = SP.mark_error_spans(records(spark, [value])).collect()
    assert len(got) == 1 and got[0].serverCenter == center


ENVELOPE_CASES = [
    (json.dumps([span()]), None),
    (json.dumps({"message": [span()]}), None),
    (json.dumps([span(), span(trace="t2")]), None),
    (None, "no_value"),
    ("", "no_value"),
    ("plain text", "not_json"),
    (" " + json.dumps([span()]), "not_json"),
    ("﻿" + json.dumps([span()]), "not_json"),
    (json.dumps({"message": json.dumps([span()])}), "no_array"),
    (json.dumps({"message": None}), "no_array"),
    (json.dumps({"other": 1}), "no_array"),
    ("[]", "empty"),
    (json.dumps([span()])[:-5], "not_json"),
    (json.dumps({"message": [span()]})[:-3], "not_json"),
    (json.dumps([span(trace="")]), "no_trace"),
    (json.dumps([span()]) + "\n", None),
]


@pytest.mark.parametrize("value,reason", ENVELOPE_CASES)
def test_envelopes(spark, value, reason):
    got = R.screen_messages(records(spark, [value])).collect()
    assert len(got) == 1 and got[0].reject_reason == reason


def _three(mid):
    return json.dumps([span(sid="a", ts=5_000_000), mid, span(sid="c", ts=5_000_000)])


DEFECT_CASES = [
    ("null element", None, "not_object", True, True),
    ("no tags", {k: v for k, v in span(sid="b").items() if k != "binaryAnnotations"}, "no_tags", True, True),
    ("null tag", span(sid="b", tags=[None]), "null_tag", True, True),
    ("bad url", span(sid="b", tags=[url_tag("gopher://h/x")]), "bad_url", True, True),
    ("bad port", span(sid="b", tags=[url_tag("http://h:8x/x")]), "bad_url", True, True),
    ("bad status", span(sid="b", tags=[url_tag("http://h/x"), status_tag("OK")]), "bad_status", True, True),
    ("text duration", span(sid="b", dur="n/a"), "bad_duration", True, False),
    ("short timestamp", span(sid="b", ts=999), "bad_timestamp", False, True),
    ("no endpoint", span(sid="b", tags=[{"key": "sa", "value": True}]), "no_endpoint", True, False),
    ("bad escape", span(sid="b", tags=[url_tag("http://h/x?a=%z1")]), "bad_escape", True, False),
]


@pytest.mark.parametrize("label,mid,defect,bad_summary,bad_detail", DEFECT_CASES)
def test_defect_in_the_middle(spark, label, mid, defect, bad_summary, bad_detail):
    df = records(spark, [_three(mid)])
    defects = SP.span_defects(df).collect()
    assert [(r.pos, r.defect, r.bad_summary, r.bad_detail) for r in defects] == [(1, defect, bad_summary, bad_detail)]
    reason = R.screen_messages(df).collect()[0].reject_reason
    assert reason == ("bad_span" if bad_summary else None)
    kept = SP.valid_span_prefix(df).collect()
    assert len(kept) == (1 if bad_detail else 3)


def test_quoted_integers_count(spark):
    value = json.dumps([span(ts="1550406964911335", dur="42")])
    got = FR.message_stats(records(spark, [value])).collect()[0]
    assert (got.timestamp, got.maxDuration) == (1550406964911335, 42)


def test_duplicate_keys_keep_last_value(spark):
    text = '[{"traceId":"t1","traceId":"t9","id":"a","timestamp":5000000,"duration":1,"binaryAnnotations":[]}]'
    got = FR.message_stats(records(spark, [text])).collect()[0]
    assert got.traceId == "t9"
    doc = SP.span_documents(records(spark, [text])).collect()[0].doc
    assert json.loads(doc)["traceId"] == "t9"


def test_span_document_keeps_fields_and_adds_marks(spark):
    tags = [url_tag("http://h.example/a"), status_tag(503)]
    value = json.dumps([span(tags=tags, extra_field={"k": [1, 2]}, status="old")])
    doc = json.loads(SP.span_documents(records(spark, [value])).collect()[0].doc)
    assert doc["extra_field"] == {"k": [1, 2]} and doc["serverCenter"] == "h.example/a" and doc["status"] == 503
    assert doc["annotations"] == []


def _ts_micros(t):
    return int(t.timestamp() * 1_000_000)


def test_copies_count_once_resends_count_again(spark):
    value = json.dumps([span(trace="x", dur=7)])
    rows = [("m1", "t", 0, 1, None, value, T0), ("m1", "t", 0, 1, None, value, T0),
            ("m2", "t", 0, 2, None, value, T0)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = MG.merge_totals(FR.fragments(df)).collect()[0]
    assert (got.fragments, got.spanTotal, got.maxDuration) == (2, 2, 14)


def test_no_python_udfs_in_core_plans(spark):
    df = records(spark, [twelve_span_request()])
    plan = MG.merge_fragments(FR.fragments(df))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "partial_sum" in plan or "partial_" in plan


def test_status_with_trailing_newline_is_not_an_integer(spark):
    value = json.dumps([span(tags=[url_tag("http://h.example/a"), status_tag("500\n")])])
    got = R.screen_messages(records(spark, [value])).collect()[0]
    assert got.reject_reason == "bad_span"
