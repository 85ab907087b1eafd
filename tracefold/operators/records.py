"""Record-level operators over topic records ``(msg_id, topic, kafka_partition,
kafka_offset, key, value, arrival_ts)``.

Every function takes the records as read (copies included) and returns a
DataFrame. Copies of a record share ``msg_id`` and are equal in every column,
so the outputs here are computed per row first and made distinct last, on the
narrow result: the shuffle that removes copies then carries a few columns,
not the record text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.functions import json as J
from tracefold.functions.spans import SPAN_TYPE, typed_spans

RECORD_COLUMNS = ["msg_id", "topic", "kafka_partition", "kafka_offset", "key", "value", "arrival_ts"]

REJECT_REASONS = ["no_value", "not_json", "no_array", "empty", "bad_span", "no_trace"]


def one_per_record(df: DataFrame) -> DataFrame:
    """Collapse copies of a record. Copies are equal in every column, so any
    output derived from them row by row is equal too and ``distinct`` (a
    hash aggregate with map-side combine) removes them."""
    return df.distinct()


def materialize(df: DataFrame, keep: list[str], **exprs) -> DataFrame:
    """Compute ``exprs`` once, as the output of a ``Generate`` over a
    one-element array. Catalyst does not push predicates or projections
    through a generator's output, so an expensive expression (a JSON parse,
    the typed span array) is not copied into later filters and evaluated again.
    """
    packed = F.struct(*[e.alias(n) for n, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(packed)))


def opened_records(messages: DataFrame) -> DataFrame:
    """Parse each record once.

    Adds ``wrapped`` (envelope form) and ``sealed`` (the parsed text with its seal; null unless
    the text is one JSON document of the form its first character announces).
    """
    value = F.col("value")
    closing = F.when(value.startswith("{"), "}").when(value.startswith("["), "]")
    # Trimming reads the whole text, which most texts don't need.
    shaped = value.endswith(closing) | F.expr(f"trim(TRAILING '{_sql_ws()}' FROM value)").endswith(closing)
    df = materialize(messages, RECORD_COLUMNS, wrapped=value.startswith("{"), sealed=F.when(shaped, J.parse_with_seal(value)))
    return materialize(df, [*RECORD_COLUMNS, "wrapped"], sealed=F.when(J.is_whole(F.col("sealed"), value), F.col("sealed")))


def span_array(element_type: str) -> Column:
    """The span array of an opened record, its elements cast to a type; null unless the record is accepted."""
    kind = f"array<{element_type}>"
    return F.when(F.col("wrapped"), J.vget(F.col("sealed"), "$[0].message", kind)).otherwise(J.vget(F.col("sealed"), "$[0]", kind))


def parsed_records(messages: DataFrame) -> DataFrame:
    """Parse each record once and type its spans.

    Adds ``wrapped`` (envelope form), ``doc_ok`` (the text is one JSON document
    of the form its first character announces), ``hostname`` (the envelope's
    ``beat.hostname``), ``spans`` (typed span structs, null unless accepted),
    ``n_spans`` and ``elements`` (the same spans as ``array<variant>``, built only if used).
    """
    df = materialize(opened_records(messages), [*RECORD_COLUMNS, "wrapped", "sealed"], spans=typed_spans(span_array(SPAN_TYPE)))
    return df.select(
        *RECORD_COLUMNS, "wrapped", "spans",
        F.col("sealed").isNotNull().alias("doc_ok"),
        F.when(F.col("wrapped"), J.vget(F.col("sealed"), "$[0].beat.hostname", "string")).alias("hostname"),
        F.size("spans").alias("n_spans"),
        span_array("variant").alias("elements"),
    )


def span_elements(text: Column) -> Column:
    """The span array of an accepted value, bare or in an envelope, as ``array<variant>``."""
    doc = F.try_parse_json(text)
    return F.coalesce(J.as_array(doc), J.as_array(J.vget(doc, "$.message")))


def _sql_ws() -> str:
    return J.JSON_WS.replace("\t", "\\t").replace("\r", "\\r").replace("\n", "\\n")


def reject_reason():
    """Why a parsed record yields no trace fragment, or null when it yields one.
    The first applicable reason wins."""
    value = F.col("value")
    spans = F.col("spans")
    return (
        F.when(value.isNull() | (value == ""), F.lit("no_value"))
        .when(spans.isNull() & F.col("wrapped") & F.col("doc_ok"), F.lit("no_array"))
        .when(spans.isNull(), F.lit("not_json"))
        .when(F.col("n_spans") == 0, F.lit("empty"))
        .when(F.exists(spans, lambda s: s["bad_summary"]), F.lit("bad_span"))
        .when(F.get(spans, 0)["traceId"] == "", F.lit("no_trace"))
    )


def screened_records(messages: DataFrame) -> DataFrame:
    """Parsed records with their summary-path ``reject_reason``."""
    return parsed_records(messages).withColumn("reject_reason", reject_reason())


def unwrap_messages(messages: DataFrame) -> DataFrame:
    """Accepted records and their raw span elements as JSON texts, in order.

    A value is accepted when it starts with ``[`` and is one JSON array, or
    starts with ``{`` and is one JSON object whose ``message`` is an array.
    Leading white space, a byte-order mark or a ``message`` held as a string
    rejects it. A null element is the text ``null``.
    """
    df = materialize(opened_records(messages), ["msg_id", "wrapped"], elements=span_array("variant")).where(F.col("elements").isNotNull())
    out = df.select(
        "msg_id",
        "wrapped",
        F.size("elements").alias("n_spans"),
        F.transform("elements", lambda e: F.coalesce(F.to_json(e), F.lit("null"))).alias("raw_spans"),
    )
    return one_per_record(out)


def screen_messages(messages: DataFrame) -> DataFrame:
    """Every record classified on the summary path: ``reject_reason`` is null
    when it yields a fragment, else one of ``REJECT_REASONS``."""
    return one_per_record(screened_records(messages).select("msg_id", "reject_reason"))


def json_object_records(messages: DataFrame) -> DataFrame:
    """Records whose value, surrounding white space ignored, is a JSON object,
    whatever it holds. A byte-order mark is not white space."""
    trimmed = F.expr(f"trim(BOTH '{_sql_ws()}' FROM value)")
    is_object = (
        (F.substring(trimmed, 1, 1) == "{")
        & (F.substring(trimmed, -1, 1) == "}")
        & J.whole_document(J.parse_with_seal(trimmed), trimmed).isNotNull()
    )
    return one_per_record(messages.where(is_object).select("msg_id", "key"))


def record_lines(messages: DataFrame) -> DataFrame:
    """Each record as the line ``key value``; a null prints as ``null``."""
    line = F.concat(F.coalesce("key", F.lit("null")), F.lit(" "), F.coalesce("value", F.lit("null")))
    return one_per_record(messages.select("msg_id", line.alias("line")))


# DuckDB statement of record_lines over the same table, used as a test oracle.
RECORD_LINES_SQL = """
SELECT DISTINCT msg_id, coalesce(key, 'null') || ' ' || coalesce(value, 'null') AS line
FROM span_messages
"""
