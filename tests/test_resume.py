"""A consumer group resumes from its commits without losing or repeating a record, wherever it broke off."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute
from tests.conftest import table_dir
from tracefold.plans import stores
from tracefold.session import scratch_dir
from tracefold.sources import tables
from tracefold.sources.schemas import DETAIL_COLUMNS
from tracefold.sources.sinks import DetailStore
from tracefold.streaming import jobs
from tracefold.streaming.resume import OffsetLedger, resume_details_job
from tracefold.streaming.source import RecordSource, StreamSettings


def _rows(store):
    return Counter(map(str, store.rows().select(*DETAIL_COLUMNS).collect()))


def _settings(run, name, group="span-detail"):
    return StreamSettings(group_id=group, checkpoint_location=f"{run}/{name}", available_now=True, max_per_trigger=1, app_name=name)


def test_a_job_that_breaks_off_before_its_commit_goes_on_without_loss(spark, monkeypatch):
    run = scratch_dir(spark, "resume")
    tables.read_table(spark, table_dir("odd"), "span_messages").repartition(3).write.parquet(f"{run}/records")
    source = RecordSource(path=f"{run}/records")
    results = {}
    for name in ("whole", "broken"):
        store, ledger = DetailStore(spark, f"{run}/{name}-store"), OffsetLedger(spark, f"{run}/{name}-commits")
        store.seed(tables.detail_store(spark, table_dir("odd")))
        ledger.seed(tables.commits(spark, table_dir("odd")))
        if name == "broken":
            commit = OffsetLedger.commit

            def fail(self, group, stored, batch):
                if batch == 1:
                    raise RuntimeError("stopped after the details were stored")
                commit(self, group, stored, batch)

            monkeypatch.setattr(OffsetLedger, "commit", fail)
            with pytest.raises(StreamingQueryException):
                resume_details_job(spark, source, store, ledger, _settings(run, name))
            monkeypatch.undo()
        done = resume_details_job(spark, source, store, ledger, _settings(run, name))
        results[name] = sorted(map(tuple, done.collect())), _rows(store)
        # A new start finds nothing left to read.
        assert resume_details_job(spark, source, store, ledger, _settings(run, f"{name}-later")).isEmpty()
        assert _rows(store) == results[name][1]
    assert results["whole"] == results["broken"]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_resumed_partitions_match_plain_counts(spark, folder):
    last = {}
    for c in tables.commits(spark, table_dir(folder)).where("group_id = 'span-detail'").collect():
        last[c.kafka_partition] = max(last.get(c.kafka_partition, (c.committed_at, 0)), (c.committed_at, c.next_offset))
    records = brute.distinct_records(r.asDict() for r in tables.messages(spark, table_dir(folder)).collect())
    first = {}
    for r in records:
        first[r["kafka_partition"]] = min(first.get(r["kafka_partition"], r["kafka_offset"]), r["kafka_offset"])
    want = {p: [last[p][1] if p in last else first[p]] * 2 + [0, 0, 0] for p in first}
    for r in records:
        w = want[r["kafka_partition"]]
        if r["kafka_offset"] < w[0]:
            continue
        w[1], w[2] = max(w[1], r["kafka_offset"] + 1), w[2] + 1
        for i, e in enumerate(brute.unwrap(r["value"])[1] or []):
            f = brute.span_facts(e, i)
            if f["bad_detail"]:
                break
            w[3] += 1
            w[4] += bool(f["host"]) and f["status"] >= 300
    assert {r[0]: list(r[1:]) for r in stores.resume_detail_job(spark, table_dir(folder)).collect()} == want


def test_a_detail_store_starts_empty_and_keeps_all_when_a_write_breaks_off(spark):
    run = scratch_dir(spark, "details")
    tables.read_table(spark, table_dir("odd"), "span_messages").repartition(3).write.parquet(f"{run}/records")
    jobs.span_detail_job(spark, RecordSource(path=f"{run}/records"), f"{run}/store", _settings(run, "details"), compact_every=2)
    store, whole = DetailStore(spark, f"{run}/store"), DetailStore(spark, f"{run}/whole")
    rows = jobs.detail_rows(tables.messages(spark, table_dir("odd")))
    whole.apply(rows, 0)
    assert _rows(store) == _rows(whole) and store._complete("snapshot") == [2]
    # Files without the mark of a finished write are what a broken write leaves behind.
    rows.limit(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{run}/store/batches/batch=9")
    assert _rows(store) == _rows(whole)
