"""Record screening, fragments and the trace merge against the plain-Python
statement of the rules, on the small table with odd rows and at sf0.01."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from tests import brute
from tests.conftest import table_dir
from tracefold.plans import core

FOLDERS = ["odd", "sf0.01"]


def _records(folder):
    t = pq.read_table(f"{table_dir(folder)}/span_messages.parquet", columns=["msg_id", "value"])
    return brute.distinct_records(t.to_pylist())


def _expected(folder):
    out = {}
    for r in _records(folder):
        out[r["msg_id"]] = brute.screen(r["value"])
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_screen_messages(spark, folder):
    exp = {k: v[0] for k, v in _expected(folder).items()}
    got = {r.msg_id: r.reject_reason for r in core.screen_messages(spark, table_dir(folder)).collect()}
    assert len(got) == len(exp)
    diff = {k: (got.get(k), exp[k]) for k in exp if got.get(k) != exp[k]}
    assert not diff, list(diff.items())[:10]


@pytest.mark.parametrize("folder", FOLDERS)
def test_summarize_messages(spark, folder):
    exp = {k: v[1] for k, v in _expected(folder).items() if v[1] is not None}
    rows = core.summarize_messages(spark, table_dir(folder)).collect()
    got = {}
    for r in rows:
        got[r.msg_id] = {
            "traceId": r.traceId, "timestamp": r.timestamp, "maxDuration": r.maxDuration,
            "spanTotal": r.spanTotal, "userIds": list(r.userIds), "orderIds": list(r.orderIds),
            "serverSpan": {k: (v.subSpanTotal, v.subMaxDuration) for k, v in r.serverSpan.items()},
        }
    assert len(rows) == len(got) == len(exp)
    diff = [(k, got.get(k), exp[k]) for k in exp if got.get(k) != exp[k]]
    assert not diff, diff[:5]


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_traces(spark, folder):
    frags = [v[1] for v in _expected(folder).values() if v[1] is not None]
    exp = brute.merge(frags)
    got = {}
    for r in core.merge_traces(spark, table_dir(folder)).collect():
        got[r.traceId] = {
            "maxDuration": r.maxDuration, "timestamp": r.timestamp, "spanTotal": r.spanTotal,
            "userIds": list(r.userIds), "orderIds": list(r.orderIds),
            "serverSpan": {k: (v.subSpanTotal, v.subMaxDuration) for k, v in r.serverSpan.items()},
        }
    for t in exp.values():
        t.pop("fragments")
    assert set(got) == set(exp)
    diff = [(k, got[k], exp[k]) for k in exp if got[k] != exp[k]]
    assert not diff, diff[:3]


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_totals_counts_fragments(spark, folder):
    frags = [v[1] for v in _expected(folder).values() if v[1] is not None]
    exp = brute.merge(frags)
    got = {r.traceId: (r.maxDuration, r.timestamp, r.spanTotal, r.fragments)
           for r in core.merge_totals(spark, table_dir(folder)).collect()}
    want = {k: (t["maxDuration"], t["timestamp"], t["spanTotal"], t["fragments"]) for k, t in exp.items()}
    assert got == want


def _accepted(folder):
    out = {}
    for r in _records(folder):
        wrapped, elements = brute.unwrap(r["value"])
        if elements is not None:
            out[r["msg_id"]] = (wrapped, elements)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_unwrap_messages(spark, folder):
    exp = {k: (w, len(e), [brute.loads(json.dumps(x)) for x in e]) for k, (w, e) in _accepted(folder).items()}
    got = {r.msg_id: (r.wrapped, r.n_spans, [brute.loads(x) for x in r.raw_spans])
           for r in core.unwrap_messages(spark, table_dir(folder)).collect()}
    assert got == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_span_views(spark, folder):
    facts = {}
    for k, (_, elements) in _accepted(folder).items():
        for i, e in enumerate(elements):
            facts[(k, i)] = brute.span_facts(e, i)
    parsed = {(r.msg_id, r.pos): r for r in core.parse_spans(spark, table_dir(folder)).collect()}
    assert set(parsed) == set(facts)
    for key, f in facts.items():
        r = parsed[key]
        assert r.is_object == f["is_object"], key
        if f["is_object"]:
            assert (r.traceId, r.id, r.parentId, r.timestamp, r.duration, r.n_tags, r.service) == (
                f["traceId"], f["id"], f["parentId"], f["timestamp"], f["duration"], f["n_tags"], f["service"]), key
    http = {(r.msg_id, r.pos): (r.host, r.path, r.status) for r in core.span_http(spark, table_dir(folder)).collect()}
    want_http = {k: (f["host"], f["path"], f["status"]) for k, f in facts.items()
                 if f["is_object"] and f["n_tags"] is not None}
    assert http == want_http
    defects = {(r.msg_id, r.pos): (r.defect, r.bad_summary, r.bad_detail)
               for r in core.span_defects(spark, table_dir(folder)).collect()}
    want_defects = {k: (f["defect"], f["bad_summary"], f["bad_detail"]) for k, f in facts.items()
                    if f["bad_summary"] or f["bad_detail"]}
    assert defects == want_defects


@pytest.mark.parametrize("folder", FOLDERS)
def test_detail_prefix_and_marks(spark, folder):
    kept = {}
    for k, (_, elements) in _accepted(folder).items():
        for i, e in enumerate(elements):
            f = brute.span_facts(e, i)
            if f["bad_detail"]:
                break
            center = None
            if f["host"] and f["status"] >= 300:
                path = f["path"][1:] if f["path"].startswith("//") else f["path"]
                center = f["host"] + path
            kept[(k, i)] = (f["traceId"], f["id"], center, f["status"] if center else None)
    prefix = {(r.msg_id, r.pos): (r.traceId, r.id) for r in core.valid_span_prefix(spark, table_dir(folder)).collect()}
    assert prefix == {k: v[:2] for k, v in kept.items()}
    marks = {(r.msg_id, r.pos): (r.id, r.serverCenter, r.status)
             for r in core.mark_error_spans(spark, table_dir(folder)).collect()}
    assert marks == {k: (v[1], v[2], v[3]) for k, v in kept.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_span_tags(spark, folder):
    exp = {}
    for k, (_, elements) in _accepted(folder).items():
        for i, e in enumerate(elements):
            if isinstance(e, dict) and isinstance(e.get("binaryAnnotations"), list):
                for j, t in enumerate(e["binaryAnnotations"]):
                    if isinstance(t, dict):
                        ep = t.get("endpoint")
                        svc = brute.text(ep.get("serviceName")) if isinstance(ep, dict) else None
                        exp[(k, i, j)] = (brute.text(t.get("key")), brute.text(t.get("value")), svc)
                    else:
                        exp[(k, i, j)] = (None, None, None)
    got = {(r.msg_id, r.pos, r.tag_pos): (r.key, r.value, r.service)
           for r in core.span_tags(spark, table_dir(folder)).collect()}
    assert got == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_object_records(spark, folder):
    exp = set()
    for r in _records(folder):
        v = r["value"]
        if v is None:
            continue
        t = v.strip(" \t\r\n")
        if t.startswith("{"):
            try:
                if isinstance(brute.loads(t), dict):
                    exp.add(r["msg_id"])
            except (ValueError, brute._Bad):
                pass
    got = {r.msg_id for r in core.json_object_records(spark, table_dir(folder)).collect()}
    assert got == exp


def _full_records(folder):
    t = pq.read_table(f"{table_dir(folder)}/span_messages.parquet")
    return brute.distinct_records(t.to_pylist())


@pytest.mark.parametrize("folder", FOLDERS)
def test_hourly_and_shipper_volume(spark, folder):
    hours, hosts = {}, {}
    for r in _full_records(folder):
        h = r["arrival_ts"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        reason, _ = brute.screen(r["value"])
        wrapped, elements = brute.unwrap(r["value"])
        n = len(elements) if elements is not None else 0
        rec = hours.setdefault(h, [0, 0, 0, 0])
        rec[0] += 1
        rec[1] += len(r["value"].encode("utf-8")) if r["value"] is not None else 0
        rec[2] += reason is not None
        rec[3] += n
        if elements is not None:
            host = None
            if wrapped:
                beat = brute.loads(r["value"]).get("beat")
                host = brute.text(beat.get("hostname")) if isinstance(beat, dict) else None
            hr = hosts.setdefault(host, [0, 0])
            hr[0] += 1
            hr[1] += n
    got = {r.hour.replace(tzinfo=None): [r.records, r.bytes, r.rejected, r.spans]
           for r in core.hourly_volume(spark, table_dir(folder)).collect()}
    assert got == hours
    got_hosts = {r.hostname: [r.records, r.spans] for r in core.shipper_volume(spark, table_dir(folder)).collect()}
    assert got_hosts == hosts


@pytest.mark.parametrize("folder", FOLDERS)
def test_url_params(spark, folder):
    urls = set()
    for _, elements in _accepted(folder).values():
        for e in elements:
            if isinstance(e, dict) and isinstance(e.get("binaryAnnotations"), list):
                for t in e["binaryAnnotations"]:
                    if isinstance(t, dict) and t.get("key") == "http.url" and t.get("value") is not None:
                        urls.add(brute.text(t["value"]))
    exp = {}
    for u in urls:
        for name, _, value in brute.query_pairs(u):
            exp[(u, name)] = value
    got = {(r.url, r.name): r.value for r in core.url_params(spark, table_dir(folder)).collect()}
    assert got == exp
    parts = {r.url for r in core.url_parts(spark, table_dir(folder)).collect()}
    assert parts == urls


@pytest.mark.parametrize("folder", FOLDERS)
def test_service_totals_and_reconciliation(spark, folder):
    spans = {}
    for r in _records(folder):
        reason, _ = brute.screen(r["value"])
        if reason is not None:
            continue
        _, elements = brute.unwrap(r["value"])
        for i, e in enumerate(elements):
            spans[(r["msg_id"], i)] = brute.span_facts(e, i)
    totals = {}
    for f in spans.values():
        if f["service"] is None:
            continue
        t = totals.setdefault(f["service"], [0, set(), None, 0])
        t[0] += 1
        if f["traceId"] is not None:
            t[1].add(f["traceId"])
        t[2] = f["duration"] if t[2] is None else max(t[2], f["duration"])
        t[3] += f["duration"]
    exp = {k: (v[0], len(v[1]), v[2], v[3]) for k, v in totals.items()}
    got = {r.service: (r.spans, r.traces, r.max_duration, r.total_duration)
           for r in core.service_totals(spark, table_dir(folder)).collect()}
    assert got == exp
    truth = {}
    for f in spans.values():
        if f["traceId"] is None:
            continue
        t = truth.setdefault(f["traceId"], [None, set()])
        if f["duration"] is not None:
            t[0] = f["duration"] if t[0] is None else max(t[0], f["duration"])
        if f["id"] is not None:
            t[1].add(f["id"])
    merged = brute.merge([v[1] for v in _expected(folder).values() if v[1] is not None])
    exp = {}
    for tid, m in merged.items():
        true_max, ids = truth.get(tid, [None, set()])
        exp[tid] = (m["maxDuration"], true_max, m["spanTotal"], len(ids), true_max is None or true_max != m["maxDuration"])
    got = {r.traceId: (r.merged_max, r.true_max, r.merged_spans, r.distinct_span_ids, r.differs)
           for r in core.duration_reconciliation(spark, table_dir(folder)).collect()}
    assert got == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_key_mismatches_and_foreign_spans(spark, folder):
    keys, foreign = {}, {}
    for r in _full_records(folder):
        _, elements = brute.unwrap(r["value"])
        if not elements or not isinstance(elements[0], dict):
            continue
        t0 = brute.text(elements[0].get("traceId"))
        if r["key"] is not None and t0 != r["key"]:
            keys[r["msg_id"]] = (r["kafka_partition"], r["key"], t0)
        if t0 is None:
            continue
        for i, e in enumerate(elements):
            if isinstance(e, dict):
                tid = brute.text(e.get("traceId"))
                if tid is not None and tid != t0:
                    foreign[(r["msg_id"], i)] = (tid, t0, brute.text(e.get("id")))
    got = {r.msg_id: (r.kafka_partition, r.key, r.span0_trace) for r in core.key_mismatches(spark, table_dir(folder)).collect()}
    assert got == keys
    got = {(r.msg_id, r.pos): (r.traceId, r.span0_trace, r.id) for r in core.foreign_spans(spark, table_dir(folder)).collect()}
    assert got == foreign


def test_endpoint_latency_quantiles_within_rank_error(spark):
    folder = "sf0.01"
    durations = {}
    for k, (_, elements) in _accepted(folder).items():
        for i, e in enumerate(elements):
            f = brute.span_facts(e, i)
            if f["is_object"] and f.get("host") and f["duration"] is not None:
                durations.setdefault((f["host"], f["path"]), []).append(f["duration"])
    rows = core.endpoint_latency_quantiles(spark, table_dir(folder)).collect()
    assert {(r.host, r.path) for r in rows} == set(durations)
    for r in rows:
        values = sorted(durations[(r.host, r.path)])
        n = len(values)
        assert r.spans == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= max(1.0, 0.01 * n) + 1


def test_trace_sessions(spark):
    import datetime as dt
    folder = "odd"
    gap = dt.timedelta(minutes=20)
    frags = {}
    for r in _full_records(folder):
        reason, frag = brute.screen(r["value"])
        if frag is not None:
            frags.setdefault(frag["traceId"], []).append((r["arrival_ts"].replace(tzinfo=None), frag))
    want = {}
    for tid, items in frags.items():
        items.sort(key=lambda x: x[0])
        sessions, cur = [], [items[0]]
        for prev, item in zip(items, items[1:]):
            if item[0] - prev[0] >= gap:
                sessions.append(cur)
                cur = []
            cur.append(item)
        sessions.append(cur)
        for sess in sessions:
            m = brute.merge([f for _, f in sess])[tid]
            want[(tid, sess[0][0])] = (sess[-1][0] + gap, m["maxDuration"], m["spanTotal"], m["userIds"],
                                       sorted(m["serverSpan"].items()))
    got = {}
    for r in core_sessions(spark, folder):
        got[(r.traceId, r.session_start.replace(tzinfo=None))] = (
            r.session_end.replace(tzinfo=None), r.maxDuration, r.spanTotal, list(r.userIds),
            sorted((k, (v.subSpanTotal, v.subMaxDuration)) for k, v in r.serverSpan.items()))
    assert got == want


def core_sessions(spark, folder):
    from tracefold.plans import stores
    return stores.trace_sessions(spark, table_dir(folder)).collect()


@pytest.mark.parametrize("folder", FOLDERS)
def test_arrival_lag(spark, folder):
    want = {}
    for r in _full_records(folder):
        _, frag = brute.screen(r["value"])
        if frag is None:
            continue
        arrival_ms = int(r["arrival_ts"].timestamp() * 1000)
        lag = arrival_ms - frag["timestamp"] // 1000
        if lag > 180_000:
            want[r["msg_id"]] = (frag["traceId"], lag, "late")
        elif lag < 0:
            want[r["msg_id"]] = (frag["traceId"], lag, "future")
    got = {r.msg_id: (r.traceId, r.lag_ms, r.kind) for r in core.arrival_lag(spark, table_dir(folder)).collect()}
    assert got == want


def _kept_spans(folder):
    import datetime as dt
    out = {}
    for k, (_, elements) in _accepted(folder).items():
        for i, e in enumerate(elements):
            f = brute.span_facts(e, i)
            if f["bad_detail"]:
                break
            marked = bool(f["host"]) and f["status"] >= 300
            path = f["path"][1:] if f["path"].startswith("//") else f["path"]
            day = dt.datetime.fromtimestamp((f["timestamp"] // 1000) / 1000, dt.timezone.utc).strftime("%Y.%m.%d")
            out[(k, i)] = dict(f, day=day, center=(f["host"] + path) if marked else None, element=e)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_route_days_error_rates_and_documents(spark, folder):
    kept = _kept_spans(folder)
    days = {(r.msg_id, r.pos): (r.day, r.target) for r in core.route_spans_by_day(spark, table_dir(folder)).collect()}
    assert days == {k: (v["day"], "span-detail-" + v["day"]) for k, v in kept.items()}
    rates = {}
    for v in kept.values():
        if v["service"] is None:
            continue
        c = rates.setdefault((v["day"], v["service"]), [0, 0])
        c[0] += 1
        c[1] += v["center"] is not None
    got = {(r.day, r.service): [r.spans, r.error_spans] for r in core.error_rate_by_service(spark, table_dir(folder)).collect()}
    assert got == rates
    docs = {(r.msg_id, r.pos): json.loads(r.doc) for r in core.span_documents(spark, table_dir(folder)).collect()}
    for k, v in kept.items():
        want = dict(v["element"])
        if v["center"] is not None:
            want["serverCenter"] = v["center"]
            want["status"] = v["status"]
        assert docs[k] == json.loads(json.dumps(want)), k
    assert set(docs) == set(kept)


@pytest.mark.parametrize("folder", FOLDERS)
def test_endpoint_status_counts(spark, folder):
    want = {}
    for k, (_, elements) in _accepted(folder).items():
        for i, e in enumerate(elements):
            f = brute.span_facts(e, i)
            if f["is_object"] and f.get("host"):
                key = (f["host"], f["path"], f["status"])
                want[key] = want.get(key, 0) + 1
    got = {(r.host, r.path, r.status): r.spans for r in core.endpoint_status_counts(spark, table_dir(folder)).collect()}
    assert got == want
