"""What counts as one JSON document or integer, and what a restarted store keeps."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tracefold.functions import json as J
from tracefold.operators.records import json_object_records, unwrap_messages
from tracefold.operators.spans import span_tags
from tracefold.operators.store import detail_audit
from tracefold.sources.sinks import DetailStore

RECORD = "msg_id string, topic string, kafka_partition int, kafka_offset long, key string, value string, arrival_ts timestamp"


def _records(spark, values):
    at = dt.datetime(2026, 3, 14, 21)
    return spark.createDataFrame([(str(i), "t", 0, i, None, v, at) for i, v in enumerate(values)], RECORD)


def test_only_one_whole_document_is_accepted(spark):
    values = ["[]", '[{"id":"a"}] \n', '[{"id":"a"}]\n[{"id":"b"}]', "[1]] x]", '{"message":[]} {"x":1}', '{"message":[]}', '[1],[2]', None, ""]
    got = {r["msg_id"] for r in unwrap_messages(_records(spark, values)).collect()}
    assert got == {"0", "1", "5"}
    got = {r["msg_id"] for r in json_object_records(_records(spark, values)).collect()}
    assert got == {"5"}


@pytest.mark.parametrize("text, want", [("10", 10), ("10.0", None), ("1e3", None), ('"12"', 12), ('"12.0"', None), ("null", None), ("99999999999999999999", None)])
def test_integers(spark, text, want):
    row = spark.createDataFrame([(text,)], "t string").select(J.vlong(F.parse_json("t")).alias("n")).first()
    assert row["n"] == want


def _details(spark, rows):
    return spark.createDataFrame(rows, "day string, id string, serverCenter string, status int, doc string")


def _ordered(df, offset):
    return df.withColumns({"arrival_ts": F.lit(dt.datetime(2026, 3, 14)), "kafka_partition": F.lit(0), "kafka_offset": F.lit(offset), "pos": F.lit(0)})


def test_restarted_store_keeps_streamed_rows_and_repeated_stored_rows(spark):
    seed = _details(spark, [("d", "a", None, None, "1"), ("d", "a", None, None, "2"), ("d", "b", None, None, "3"), ("d", "b", None, None, "4"), ("d", None, None, None, "5")])
    store = DetailStore(spark, tempfile.mkdtemp() + "/store")
    store.seed(seed)
    store.apply(_ordered(_details(spark, [("d", "a", None, None, "new"), ("d", None, None, None, "6")]), 1), 0)
    store.seed(seed)
    store.apply(_ordered(_details(spark, [("d", "c", None, None, "7")]), 2), 1)
    assert sorted(r["doc"] for r in store.rows().collect()) == ["3", "4", "5", "6", "7", "new"]


def test_audit_has_one_row_per_new_row(spark):
    stored = _details(spark, [("d", "a", None, None, "1"), ("d", "a", None, None, "2"), ("d", "b", None, None, '{"x": 1}')])
    new = _details(spark, [("d", "a", None, None, "1"), ("d", "b", None, None, '{"x":1}'), ("d", None, None, None, "3")])
    got = {(r["id"], r["action"], r["changed"]) for r in detail_audit(stored, new).collect()}
    assert got == {("a", "replace", True), ("b", "replace", False), (None, "insert", None)}


def test_tags_keep_the_text_of_numbers(spark):
    # Made up for the test: numbers in every form, also inside strings, beside escapes and in an envelope.
    values = {"1.50": "1.50", "1e3": "1e3", "-0.0": "-0.0", '"7.0, \\"8.0\\": 9.0"': '7.0, "8.0": 9.0', '"C:\\\\"': "C:\\", "true": "true", "null": None, "12345678901234567890.10": "12345678901234567890.10"}
    tags = ",".join(f'{{"key": {i}.0, "value": {v}, "endpoint": {{"serviceName": "s-1.0", "port": 80}}}}' for i, v in enumerate(values))
    array = f'[{{"id": "1", "duration": 2.50, "binaryAnnotations": [{tags}]}}]'
    rows = span_tags(_records(spark, [array, f'{{"offset": 1.0, "message": {array}}}'])).collect()
    got = {(r["msg_id"], r["tag_pos"]): (r["key"], r["value"], r["service"]) for r in rows}
    assert got == {(m, i): (f"{i}.0", v, "s-1.0") for m in "01" for i, v in enumerate(values.values())}


def test_long_texts_with_many_escapes_keep_their_tags(spark):
    statement = '\\"x\\" = 1.0 and ' * 20_000
    array = f'[{{"id": "1", "binaryAnnotations": [{{"key": "db.statement", "value": "{statement}"}}, {{"key": "n", "value": 1.0}}]}}]'
    rows = span_tags(_records(spark, [array])).orderBy("tag_pos").collect()
    assert [r["value"] for r in rows] == [statement.replace("\\", ""), "1.0"]
