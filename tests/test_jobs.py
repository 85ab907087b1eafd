"""Streams equal batch results, replays change nothing, and tree depths match
a plain walk."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from tests.conftest import table_dir
from tracefold.operators import fragments as FR
from tracefold.operators import graph as G
from tracefold.operators import merge as MG
from tracefold.operators import spans as SP
from tracefold.operators.records import one_per_record
from tracefold.plans import core, stores
from tracefold.session import scratch_dir
from tracefold.sources import tables
from tracefold.sources.sinks import DetailStore, TraceTable
from tracefold.sources.schemas import SUMMARY_COLUMNS
from tracefold.streaming import jobs
from tracefold.streaming.source import RecordSource, StreamSettings

FOLDER = "odd"


def _rows(df, cols):
    out = []
    for r in df.select(*cols).collect():
        d = r.asDict()
        if "serverSpan" in d and d["serverSpan"] is not None:
            d["serverSpan"] = sorted((k, tuple(v)) for k, v in d["serverSpan"].items())
        out.append(repr(sorted(d.items())))
    return sorted(out)


def _split_source(spark, name, parts=4):
    """The record table written as several files, so a stream sees several
    micro-batches."""
    out = scratch_dir(spark, name)
    tables.read_table(spark, table_dir(FOLDER), "span_messages").repartition(parts).write.parquet(f"{out}/records")
    return RecordSource(path=f"{out}/records"), out


def test_running_traces_equal_the_batch_merge(spark):
    source, run = _split_source(spark, "running")
    st = StreamSettings(checkpoint_location=f"{run}/ck", available_now=True, max_per_trigger=1, app_name="running-test")
    jobs.trace_state_job(spark, source, f"{run}/traces", st)
    got = TraceTable(spark, f"{run}/traces").current()
    assert TraceTable(spark, f"{run}/traces").versions().select("version").distinct().count() > 1
    want = core.merge_traces(spark, table_dir(FOLDER))
    assert _rows(got, SUMMARY_COLUMNS) == _rows(want, SUMMARY_COLUMNS)


def test_snapshots_leave_the_running_state_unchanged(spark):
    source, run = _split_source(spark, "snapshots")
    st = StreamSettings(checkpoint_location=f"{run}/ck", available_now=True, max_per_trigger=1, app_name="snap-test")
    jobs.trace_state_job(spark, source, f"{run}/traces", st, compact_every=1)
    table = TraceTable(spark, f"{run}/traces")
    assert len(table.snapshots()) > 1
    want = core.merge_traces(spark, table_dir(FOLDER))
    assert _rows(table.current(), SUMMARY_COLUMNS) == _rows(want, SUMMARY_COLUMNS)


def test_seeded_state_merges_stored_rows(spark):
    got = stores.trace_state_job(spark, table_dir(FOLDER))
    stored = tables.stored_traces(spark, table_dir(FOLDER))
    frags = FR.fragments(tables.messages(spark, table_dir(FOLDER)))
    parts = MG.fragment_parts(frags).unionByName(
        MG.summary_parts(stored.join(frags.select("traceId").distinct(), "traceId", "left_semi")))
    merged = MG.fold_parts(MG.combine_parts(parts))
    untouched = stored.join(frags.select("traceId").distinct(), "traceId", "left_anti")
    want = merged.select(*SUMMARY_COLUMNS).unionByName(untouched.select(*SUMMARY_COLUMNS))
    assert _rows(got, SUMMARY_COLUMNS) == _rows(want, SUMMARY_COLUMNS)


def test_detail_stream_equals_backfill_and_replay_is_idempotent(spark):
    source, run = _split_source(spark, "details")
    st = StreamSettings(checkpoint_location=f"{run}/ck", available_now=True, max_per_trigger=1, app_name="detail-test")
    stored = tables.detail_store(spark, table_dir(FOLDER))
    jobs.span_detail_job(spark, source, f"{run}/store", st, seed=stored)
    streamed = DetailStore(spark, f"{run}/store").rows()
    cols = ["day", "id", "serverCenter", "status", "doc"]
    backfill = stores.backfill_span_details(spark, table_dir(FOLDER))
    assert _rows(streamed, cols) == _rows(backfill, cols)

    store = DetailStore(spark, f"{run}/again")
    store.seed(stored)
    rows = one_per_record(SP.detail_rows(tables.messages(spark, table_dir(FOLDER)), "UTC",
                                         "arrival_ts", "kafka_partition", "kafka_offset"))
    store.apply(rows, 0)
    first = _rows(store.rows(), cols)
    store.apply(rows, 0)
    assert _rows(store.rows(), cols) == first


def test_ingest_lands_each_record_once_across_restarts(spark):
    source, run = _split_source(spark, "ingest", parts=3)
    st = StreamSettings(checkpoint_location=f"{run}/ck", available_now=True, max_per_trigger=1, app_name="ingest-test")
    jobs.ingest_job(spark, source, f"{run}/landed", st)
    jobs.ingest_job(spark, source, f"{run}/landed", st)
    landed = jobs.landed_records(spark, f"{run}/landed")
    distinct = tables.read_table(spark, table_dir(FOLDER), "span_messages").select("msg_id").distinct().count()
    assert landed.count() == distinct == landed.select("msg_id").distinct().count()


def test_upsert_trace_store_rerun_changes_nothing(spark):
    run = scratch_dir(spark, "upsert")
    table = TraceTable(spark, f"{run}/t")
    table.seed(tables.stored_traces(spark, table_dir(FOLDER)))
    new = core.merge_traces(spark, table_dir(FOLDER))
    table.upsert(new, 0)
    first = _rows(table.current(), SUMMARY_COLUMNS)
    table.upsert(new, 0)
    assert _rows(table.current(), SUMMARY_COLUMNS) == first


def _walk_depths(folder):
    t = pq.read_table(f"{table_dir(folder)}/span_messages.parquet", columns=["msg_id", "value"]).to_pylist()
    from tests import brute
    parents = {}
    for r in brute.distinct_records(t):
        _, elements = brute.unwrap(r["value"])
        if not isinstance(elements, list):
            continue
        for e in elements:
            if not isinstance(e, dict):
                continue
            tid, sid = brute.text(e.get("traceId")), brute.text(e.get("id"))
            if tid is None or sid is None:
                continue
            p = brute.text(e.get("parentId"))
            key = (tid, sid)
            cur = parents.get(key, "∅")
            if cur == "∅":
                parents[key] = p
            elif p is not None and (cur is None or p < cur):
                parents[key] = p
    out = {}
    for (tid, sid) in parents:
        seen, node, depth = set(), sid, 0
        while True:
            p = parents.get((tid, node), "missing")
            if p == "missing" or node in seen:
                out[(tid, sid)] = (None, None)
                break
            if p is None:
                out[(tid, sid)] = (depth, node)
                break
            seen.add(node)
            node, depth = p, depth + 1
    return out


def test_span_depths_match_a_plain_walk(spark):
    got = {(r.traceId, r.id): (r.depth, r.root_id)
           for r in G.span_depths(G.span_nodes(tables.messages(spark, table_dir(FOLDER)))).collect()}
    assert got == _walk_depths(FOLDER)


def _span_rows(folder):
    from tests import brute
    t = pq.read_table(f"{table_dir(folder)}/span_messages.parquet", columns=["msg_id", "value"]).to_pylist()
    rows = []
    for r in brute.distinct_records(t):
        _, elements = brute.unwrap(r["value"])
        if not isinstance(elements, list):
            continue
        for i, e in enumerate(elements):
            f = brute.span_facts(e, i)
            if f["is_object"]:
                rows.append(f)
    return rows


def test_orphans_are_nodes_with_missing_parents(spark):
    parents = {}
    for f in _span_rows(FOLDER):
        if f["traceId"] is None or f["id"] is None:
            continue
        key = (f["traceId"], f["id"])
        p = f["parentId"]
        if key not in parents or (p is not None and (parents[key] is None or p < parents[key])):
            parents[key] = p
    want = {(t, i, p) for (t, i), p in parents.items() if p is not None and (t, p) not in parents}
    nodes = G.span_nodes(tables.messages(spark, table_dir(FOLDER)))
    got = {(r.traceId, r.id, r.parentId) for r in G.orphan_spans(nodes).collect()}
    assert got == want


def test_service_dependencies_match_row_pairs(spark):
    rows = [f for f in _span_rows(FOLDER) if f["traceId"] is not None and f["id"] is not None and f["service"] is not None]
    by_id = {}
    for p in rows:
        by_id.setdefault((p["traceId"], p["id"]), set()).add(p["service"])
    calls, traces = {}, {}
    for c in rows:
        if c["parentId"] is None:
            continue
        for ps in by_id.get((c["traceId"], c["parentId"]), ()):
            if ps != c["service"]:
                calls.setdefault((ps, c["service"]), set()).add((c["traceId"], c["id"]))
                traces.setdefault((ps, c["service"]), set()).add(c["traceId"])
    want = {k: (len(v), len(traces[k])) for k, v in calls.items()}
    got = {(r.parent_service, r.child_service): (r.calls, r.traces)
           for r in G.service_dependencies(tables.messages(spark, table_dir(FOLDER))).collect()}
    assert got == want



def test_record_lines_job_writes_the_batch_lines(spark):
    source, run = _split_source(spark, "lines", parts=2)
    st = StreamSettings(checkpoint_location=f"{run}/ck", available_now=True, max_per_trigger=1, app_name="lines-test")
    jobs.record_lines_job(spark, source, f"{run}/lines", st)
    # Values may hold newlines, so compare the bytes of the written files
    # with the expected lines, each followed by a newline, as multisets of
    # newline-separated pieces.
    folder = f"{run}/lines".removeprefix("file:")
    raw = b"".join(open(os.path.join(folder, f), "rb").read() for f in os.listdir(folder) if f.endswith(".txt"))
    lines = [r.line for r in core.record_lines(spark, table_dir(FOLDER)).collect()]
    want = "".join(line + "\n" for line in lines).encode("utf-8")
    assert len(raw) == len(want)
    assert sorted(raw.split(b"\n")) == sorted(want.split(b"\n"))


def test_critical_paths_follow_the_last_ending_child(spark):
    nodes = G.span_nodes(tables.messages(spark, table_dir(FOLDER)))
    rows = {(r.traceId, r.id): r for r in nodes.collect()}
    children = {}
    for (t, i), r in rows.items():
        if r.parent is not None and r.end is not None:
            children.setdefault((t, r.parent), []).append(r)
    want = {}
    for (t, i), r in rows.items():
        if r.parent is not None:
            continue
        path, cur = [i], i
        while (t, cur) in children:
            nxt = min(children[(t, cur)], key=lambda c: (-c.end, c.id)).id
            if nxt in path:
                break
            path.append(nxt)
            cur = nxt
        want[(t, i)] = path
    got = {(r.traceId, r.root_id): list(r.path) for r in G.critical_paths(nodes).collect()}
    assert got == want


def test_service_fan_out_counts_children_per_node(spark):
    nodes = G.span_nodes(tables.messages(spark, table_dir(FOLDER)))
    rows = nodes.collect()
    children = {}
    for r in rows:
        if r.parent is not None:
            children[(r.traceId, r.parent)] = children.get((r.traceId, r.parent), 0) + 1
    per = {}
    for r in rows:
        if r.service is None:
            continue
        per.setdefault(r.service, []).append(children.get((r.traceId, r.id), 0))
    want = {s: (len(v), sum(v), max(v)) for s, v in per.items()}
    got = {r.service: (r.spans, r.calls, r.max_children) for r in G.service_fan_out(nodes).collect()}
    assert got == want
