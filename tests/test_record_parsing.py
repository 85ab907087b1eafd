"""Each record is parsed for what its result needs, and nothing is taken along in vain."""

from __future__ import annotations

import re

from tracefold.operators import fragments as FR
from tracefold.operators import records as R
from tracefold.operators import reports as RP
from tracefold.operators import spans as SP
from tracefold.sources.schemas import MESSAGE_SCHEMA


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def _records(spark):
    return spark.createDataFrame([], MESSAGE_SCHEMA)


def test_unwrapping_reads_no_tags(spark):
    assert "binaryAnnotations" not in _plan(R.unwrap_messages(_records(spark)))


def test_fragments_build_no_variant_per_tag_or_element(spark):
    plan = _plan(FR.fragment_rows(_records(spark)))
    assert "binaryAnnotations" in plan and "ArrayType(VariantType" not in plan


def test_a_span_travels_without_the_elements_of_its_record(spark):
    plan = _plan(SP.kept_detail_spans(_records(spark)).select("msg_id", "element"))
    assert "element" in plan and not re.search(r"elements#\d+\[|get\(elements#|posexplode", plan)


def test_tags_and_urls_are_read_without_typing_spans(spark):
    for df in (SP.span_tags(_records(spark)), RP.distinct_urls(_records(spark))):
        assert "binaryAnnotations" in _plan(df) and "bad_summary" not in _plan(df)


def test_typed_spans_leave_their_tags_behind(spark):
    assert "tags" not in SP.span_rows(_records(spark)).columns
