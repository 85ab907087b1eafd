"""Rebuilding and thinning the daily span store, against plain Python on the stored documents."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from tests import brute
from tests.conftest import table_dir
from tracefold.operators.upkeep import reindex_store, thin_store
from tracefold.session import scratch_dir
from tracefold.sources import tables
from tracefold.sources.sinks import DetailStore


def _store(spark, rows):
    store = DetailStore(spark, scratch_dir(spark, "upkeep") + "/store")
    store.seed(rows)
    return store


def _odd_rows(spark):
    """Stored rows of the odd tables, and some made up for the test."""
    def doc(**fields):
        return json.dumps({"traceId": "t", "timestamp": 1_773_500_000_000_000, "binaryAnnotations": [], **fields})

    failed = [{"key": "http.url", "value": "http://a.b//c"}, {"key": "http.status", "value": "503"}]
    made = [
        ("2026.03.14", "same", "old", 500, doc(serverCenter="old", status=500, x=1)),
        ("2026.03.15", "same", None, None, doc(x=2)),
        ("2026.03.14", None, None, None, doc()), ("2026.03.14", None, None, None, doc()),
        ("2026.03.14", "broken", None, None, "{"), ("2026.03.14", "two", None, None, "{} {}"),
        ("2026.03.14", "list", None, None, "[]"), ("2026.03.14", "early", None, None, doc(timestamp=999)),
        ("2026.03.14", "failed", None, None, doc(binaryAnnotations=failed)),
    ]
    stored = tables.detail_store(spark, table_dir("odd"))
    return stored.unionByName(spark.createDataFrame(made, stored.schema))


def _span(doc):
    try:
        fields = brute.loads(doc)
    except ValueError:
        return None
    return {k: v for k, v in fields.items() if k not in ("serverCenter", "status")} if isinstance(fields, dict) else None


def _seen(rows):
    return Counter((r.day, r.id, r.serverCenter, r.status, json.dumps(json.loads(r.doc), sort_keys=True)) for r in rows)


def test_reindexed_store_matches_plain_python_and_stays(spark):
    rows = _odd_rows(spark)
    stored = rows.collect()
    aside, unkeyed, keyed = [], [], defaultdict(list)
    for r in stored:
        span = _span(r.doc)
        facts = span is not None and brute.span_facts(span, 0)
        if not facts or facts["bad_detail"]:
            aside.append(r)
            continue
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=facts["timestamp"] // 1000, hours=8)).strftime("%Y.%m.%d")
        center = status = None
        if facts["host"] and facts["status"] >= 300:
            center, status = facts["host"] + facts["path"].replace("//", "/", 1 if facts["path"].startswith("//") else 0), facts["status"]
            span |= {"serverCenter": center, "status": status}
        new = (day, r.id, center, status, json.dumps(span, sort_keys=True))
        unkeyed.append(new) if r.id is None else keyed[day, r.id].append((facts["timestamp"], r.doc.encode(), new))
    want = Counter(unkeyed + [max(v)[2] for v in keyed.values()])

    store = _store(spark, rows)
    report = reindex_store(store)
    assert _seen(store.rows().collect()) == want
    assert Counter(store.set_aside().collect()) == Counter(aside)
    assert (report.kept, report.quarantined, report.replaced) == (want.total(), len(aside), len(stored) - len(aside) - want.total())
    again = reindex_store(store)
    assert _seen(store.rows().collect()) == want
    assert (again.kept, again.quarantined, again.replaced) == (want.total(), 0, 0)


def test_thinned_store_keeps_whole_traces_and_stays(spark):
    def doc(trace, duration):
        return json.dumps({"traceId": trace, "duration": duration})

    rows = [(f"2026.03.{10 + i % 3}", str(i), None, None, doc(f"t{i % 2000}", i % 7)) for i in range(6000)]
    rows += [("2026.03.10", "f", "a/b", 500, doc("t1", 1)), ("2026.03.11", "s", None, None, doc("t2", "50000")), ("2026.03.11", "q", None, None, doc("t3", 49_999)), ("2026.03.11", "n", None, None, doc(None, 1)), ("2026.03.11", "b", None, None, "{")]
    store = _store(spark, spark.createDataFrame(rows, "day string, id string, serverCenter string, status int, doc string"))
    traces = {r.traceId: r for r in thin_store(store).collect()}
    assert len(traces) == 2000
    assert [r.traceId for r in traces.values() if r.failed] == ["t1"] and [r.traceId for r in traces.values() if r.slow] == ["t2"]
    assert traces["t1"].kept and traces["t2"].kept and traces["t1"].spans == 4
    others = [r.kept for r in traces.values() if not r.failed and not r.slow]
    assert abs(sum(others) / len(others) - 0.1) <= 1.2 / len(others) ** 0.5
    left = store.rows().collect()
    assert {r.id for r in left} == {r[1] for r in rows if r[1] in "nb" or traces[json.loads(r[4])["traceId"]].kept}
    assert all(r.kept for r in thin_store(store).collect())
    assert Counter(store.rows().collect()) == Counter(left)


def test_a_replacement_that_breaks_off_changes_nothing(spark, monkeypatch):
    store = _store(spark, _odd_rows(spark))
    before = Counter(store.rows().collect())
    write = DetailStore._write

    def fail(self, rows, kind, label):
        if kind == "snapshot":
            raise RuntimeError("stopped before the new rows were written")
        write(self, rows, kind, label)

    monkeypatch.setattr(DetailStore, "_write", fail)
    with pytest.raises(RuntimeError):
        reindex_store(store)
    monkeypatch.undo()
    assert Counter(store.rows().collect()) == before and store.set_aside().isEmpty()
    report = reindex_store(store)
    assert store.set_aside().count() == report.quarantined > 0
