"""Windows of a stream come out once complete, and again only for late records."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import table_dir
from tracefold.operators.sessions import trace_sessions
from tracefold.plans import stores
from tracefold.session import scratch_dir
from tracefold.sources import tables
from tracefold.sources.schemas import MESSAGE_SCHEMA
from tracefold.streaming import sessions
from tracefold.streaming.source import RecordSource, StreamSettings

FOLDER = "odd"
US = dt.timedelta(microseconds=1)
EPOCH = dt.datetime(1970, 1, 1)


def _arrivals(folder):
    """Arrival (epoch µs) and value of each distinct record."""
    rows = brute.distinct_records(pq.read_table(f"{table_dir(folder)}/span_messages.parquet").to_pylist())
    return [((r["arrival_ts"].replace(tzinfo=None) - EPOCH) // US, r["value"]) for r in rows]


def _windows(folder, w, s):
    """Every window's merged traces, by going through the windows of each record."""
    held = defaultdict(list)
    for at, value in _arrivals(folder):
        _, frag = brute.screen(value)
        if frag is not None:
            for end in range((at // s + 1) * s, at + w + 1, s):
                held[end].append(frag)
    return {(end, t): _figures(m) for end, frags in held.items() for t, m in brute.merge(frags).items()}


def _figures(m):
    return m["maxDuration"], m["timestamp"], m["spanTotal"], tuple(m["userIds"]), tuple(m["orderIds"]), tuple(sorted(m["serverSpan"].items()))


def _rows(df):
    out = {}
    for r in df.collect():
        m = r.asDict() | {"serverSpan": {k: tuple(v) for k, v in r.serverSpan.items()}}
        out[r.end_us, r.traceId] = _figures(m)
    return out


def _split(spark, name, order, parts=4):
    """The records as files that a stream reads one by one, in the given order."""
    run = scratch_dir(spark, name)
    rows = tables.read_table(spark, table_dir(FOLDER), "span_messages").orderBy(order).collect()
    size = -(-len(rows) // parts)
    for i in range(parts):
        spark.createDataFrame(rows[i * size : (i + 1) * size], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/records")
    return RecordSource(path=f"{run}/records"), run


def _settings(run, app):
    return StreamSettings(checkpoint_location=f"{run}/ck", available_now=True, max_per_trigger=1, app_name=app)


def test_service_minutes_and_alerts_match_plain_counts(spark):
    minutes, failed = {}, {}
    for at, value in _arrivals(FOLDER):
        _, frag = brute.screen(value)
        for name, (n, longest) in (frag or {"serverSpan": {}})["serverSpan"].items():
            old = minutes.get((at // 60_000_000, name), (0, longest))
            minutes[at // 60_000_000, name] = (old[0] + n, max(old[1], longest))
        _, elements = brute.unwrap(value)
        for i, e in enumerate(elements or []):
            f = brute.span_facts(e, i)
            if f["bad_detail"]:
                break
            if f["host"] and f["status"] >= 300:
                key = at // 300_000_000, f["host"] + (f["path"][1:] if f["path"].startswith("//") else f["path"])
                failed[key] = (failed.get(key, (0, 0))[0] + 1, max(failed.get(key, (0, 0))[1], f["status"]))
    number = lambda t, size: (t.replace(tzinfo=None) - EPOCH) // dt.timedelta(minutes=size)
    got = {(number(r[0], 1), r[1]): tuple(r)[2:] for r in stores.windowed_service_stats(spark, table_dir(FOLDER)).collect()}
    assert got == minutes
    got = {(number(r[0], 5), r[1]): tuple(r)[2:] for r in stores.error_alerts_stream(spark, table_dir(FOLDER), threshold=2).collect()}
    assert got == {k: v for k, v in failed.items() if v[0] >= 2} != {}


@pytest.mark.parametrize("order", ["arrival_ts", "msg_id"])
def test_streamed_sessions_equal_the_batch_and_leave_the_state(spark, order):
    source, run = _split(spark, "sessions", order)
    gap = dt.timedelta(minutes=5)
    table = sessions.trace_sessions_job(spark, source, f"{run}/sessions", _settings(run, f"sessions-{order}"), gap)
    show = lambda df: sorted(map(str, df.withColumn("serverSpan", F.array_sort(F.map_entries("serverSpan"))).collect()))
    want = show(trace_sessions(tables.messages(spark, table_dir(FOLDER)), gap))
    assert show(table.latest()) == want
    assert not table.open(table.reached()[0]).isEmpty()
    last = tables.read_table(spark, table_dir(FOLDER), "span_messages").agg(F.max("arrival_ts")).first()[0]
    empty = [("made-up-0", "t", 0, 0, None, "[]", last + dt.timedelta(hours=1))]  # made up to move time on
    spark.createDataFrame(empty, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(source.path)
    sessions.trace_sessions_job(spark, source, f"{run}/sessions", _settings(run, f"sessions-{order}"), gap)
    assert table.open(table.reached()[0]).isEmpty()
    assert show(table.latest()) == want
