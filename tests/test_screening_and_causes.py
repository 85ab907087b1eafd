"""The screening stream, mended records, self times and failure origins against plain Python."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import table_dir
from tracefold.plans import core, stores
from tracefold.session import scratch_dir
from tracefold.sources import tables
from tracefold.sources.schemas import MESSAGE_SCHEMA, SUMMARY_SCHEMA
from tracefold.sources.sinks import TraceTable
from tracefold.streaming import screening
from tracefold.streaming.source import RecordSource, StreamSettings, table_source

FOLDERS = ["odd", "sf0.01"]
BLANK = " \t\r\n﻿"


def _records(folder):
    return brute.distinct_records(pq.read_table(f"{table_dir(folder)}/span_messages.parquet").to_pylist())


def _elements(folder):
    """Every span of every accepted record, repeated records aside, with its facts."""
    for r in _records(folder):
        _, elements = brute.unwrap(r["value"])
        yield [(e, brute.span_facts(e, i)) for i, e in enumerate(elements or [])]


def _mend(value):
    trimmed = (value or "").lstrip(BLANK)
    try:
        doc = brute.loads(trimmed)
        doc["message"] = brute.loads(doc["message"].lstrip(BLANK))
        return json.dumps(doc), "unquoted"
    except (ValueError, TypeError, KeyError, AttributeError, brute._Bad):
        return trimmed, "trimmed"


def test_quarantine_fragments_and_counts_add_up_also_after_a_replay(spark):
    run = scratch_dir(spark, "screening")
    tables.read_table(spark, table_dir("odd"), "span_messages").repartition(3).write.parquet(f"{run}/records")
    source = RecordSource(path=f"{run}/records")
    want = {r["msg_id"]: (brute.screen(r["value"])[0], r["value"]) for r in _records("odd")}
    for attempt in ("first", "again"):  # the second run repeats all batches into the same folders
        st = StreamSettings(checkpoint_location=f"{run}/{attempt}", available_now=True, max_per_trigger=1, app_name=f"screening-{attempt}")
        screened = screening.screening_job(spark, source, f"{run}/screened", st)
        assert {r.msg_id: (r.reject_reason, r.value) for r in screened.quarantine().collect()} == {k: v for k, v in want.items() if v[0]}
        assert sorted(r.msg_id for r in screened.fragments().collect()) == sorted(k for k, v in want.items() if not v[0])
        counts = {r.reason: r.n for r in screened.counts().groupBy("reason").agg(F.sum("records").alias("n")).collect()}
        reasons = [v[0] or "accepted" for v in want.values()]
        assert counts == {r: reasons.count(r) for r in counts} and sum(counts.values()) == len(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_recovered_records_match_plain_mending(spark, folder):
    want = {}
    for r in _records(folder):
        if brute.screen(r["value"])[0]:
            value, repair = _mend(r["value"])
            _, frag = brute.screen(value)
            if frag is not None:
                want[r["msg_id"]] = {"repair": repair, **frag}
    got = {}
    for r in stores.recover_rejected_records(spark, table_dir(folder)).collect():
        row = r.asDict()
        row["serverSpan"] = {k: tuple(v) for k, v in r.serverSpan.items()}
        got[row.pop("msg_id")] = row
    assert got == want


def test_recovery_counts_once_and_leaves_the_rest_in_quarantine(spark):
    span = {"traceId": "a", "id": "1", "timestamp": 5000, "duration": 7, "binaryAnnotations": []}
    quoted = json.dumps({"message": f" {json.dumps([span])}"})
    # Made up for the test: a quoted array, a leading blank, a string that only looks right inside an object, plain text.
    values = [quoted, f"﻿{json.dumps([span])}", json.dumps({"message": '[],"message":[1]'}), "text", json.dumps([span])]
    run = scratch_dir(spark, "recovery")
    rows = [(f"t-0-{i}", "t", 0, i, None, v, None) for i, v in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{run}/span_messages.parquet")
    st = StreamSettings(checkpoint_location=f"{run}/ck", available_now=True, app_name="recovery")
    screened = screening.screening_job(spark, table_source(run), f"{run}/screened", st)
    table = TraceTable(spark, f"{run}/traces")
    table.seed(spark.createDataFrame([("a", 100, None, 1, None, None, {})], SUMMARY_SCHEMA))
    for _ in range(2):
        assert {r.msg_id: r.repair for r in screening.recover(screened, table, run).collect()} == {"t-0-0": "unquoted", "t-0-1": "trimmed"}
        assert [tuple(r) for r in table.current().select("traceId", "maxDuration", "spanTotal").collect()] == [("a", 114, 3)]
        assert sorted(r.msg_id for r in spark.read.parquet(f"{run}/quarantine").collect()) == ["t-0-2", "t-0-3"]


def _covered(start, end, intervals):
    total, at = 0, start
    for a, b in sorted(intervals):
        a, b = max(a, at), min(b, end)
        if b > a:
            total, at = total + b - a, b
    return total


@pytest.mark.parametrize("folder", FOLDERS)
def test_self_times_match_a_plain_sweep(spark, folder):
    rows, children, servers = [], {}, {}
    for e, f in (x for record in _elements(folder) for x in record):
        if not f["is_object"] or None in (f["traceId"], f["id"], f["timestamp"], f["duration"]) or f["timestamp"] < 1000 or f["duration"] < 0:
            continue
        notes = e.get("annotations") if isinstance(e.get("annotations"), list) else []
        signs = {n.get("value") for n in notes if isinstance(n, dict) and isinstance(n.get("value"), str)}
        half = "server" if "sr" in signs else "client" if "cs" in signs else None
        span = (f["timestamp"], f["timestamp"] + f["duration"])
        rows.append((f, half, span))
        if f["parentId"] is not None and f["parentId"] != f["id"]:
            children.setdefault((f["traceId"], f["parentId"]), []).append(span)
        if half == "server":
            servers.setdefault((f["traceId"], f["id"]), []).append(span)
    want = {}
    for f, half, span in rows:
        if f["service"] is not None:
            key = f["traceId"], f["id"]
            inside = children.get(key, []) + (servers.get(key, []) if half == "client" else [])
            t = want.setdefault(f["service"], [0, 0, 0])
            t[0] += 1
            t[1] += span[1] - span[0]
            t[2] += span[1] - span[0] - _covered(*span, inside)
    got = {r.service: [r.spans, r.total_us, r.self_us] for r in core.service_self_time(spark, table_dir(folder)).collect()}
    assert got == want and any(t[2] < t[1] for t in want.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_failure_impact_matches_plain_sets(spark, folder):
    failed = []
    for record in _elements(folder):
        for _, f in record:
            if f["bad_detail"]:
                break
            if f["host"] and f["status"] >= 300 and f["traceId"] is not None and f["id"] is not None:
                failed.append((f["traceId"], f["id"], f["parentId"], f["host"] + (f["path"][1:] if f["path"].startswith("//") else f["path"])))
    passed_up = {(t, p) for t, i, p, _ in failed if p is not None and p != i}
    merged = brute.merge([frag for r in _records(folder) if (frag := brute.screen(r["value"])[1]) is not None])
    hit = {}
    for t, i, _, center in failed:
        if (t, i) not in passed_up:
            hit.setdefault(center, set()).add((t, i))
    want = {}
    for center, calls in hit.items():
        traces = {t for t, _ in calls}
        ids = [{i for t in traces if t in merged for i in merged[t][kind]} for kind in ("userIds", "orderIds")]
        want[center] = (len(calls), len(traces), *map(len, ids))
    got = {r.serverCenter: tuple(r)[1:] for r in core.failure_impact(spark, table_dir(folder)).collect()}
    assert got == want != {}
