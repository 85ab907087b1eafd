"""Upkeep of the daily span store: rebuilding it for another time zone, and thinning it.

Both derive everything from the stored documents, so neither needs the records they came
from, and repeating either changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.functions import json as J
from tracefold.functions import time as TM
from tracefold.functions.spans import SPAN_TYPE, typed_spans
from tracefold.operators.records import materialize
from tracefold.operators.spans import marks, span_document
from tracefold.sources.schemas import DETAIL_COLUMNS
from tracefold.sources.sinks import DetailStore

MARK_FIELDS = ("serverCenter", "status")
HASH_STEPS = 1_000_000


@dataclass
class Rebuilt:
    """Row counts of a rebuild: in the new store, given up for a later span of the same day and id, and set aside."""

    kept: int
    replaced: int
    quarantined: int


def _documents(rows: DataFrame, **exprs) -> DataFrame:
    """The rows with their document's fields (null unless the text is one JSON object) and ``exprs`` over them."""
    sealed = materialize(rows, rows.columns, sealed=J.parse_with_seal(F.col("doc")))
    whole = J.whole_document(F.col("sealed"), F.col("doc"))
    return materialize(materialize(sealed, rows.columns, parsed=whole), [*rows.columns, "parsed"], **exprs)


def reread_spans(rows: DataFrame) -> DataFrame:
    """Stored rows with the span that their document holds without its failure marks, as
    ``element`` (its JSON) and ``span`` (typed). ``span.bad_detail`` is true if it can't be stored."""
    fields = F.map_filter(F.try_variant_get("parsed", "$", "map<string,variant>"), lambda k, v: ~k.isin(*MARK_FIELDS))
    parsed = _documents(rows, element=F.to_variant_object(fields))
    return materialize(parsed, [*rows.columns, "element"], span=F.get(typed_spans(F.array(J.vget(F.col("element"), "$", SPAN_TYPE))), F.lit(0)))


def reindexed(spans: DataFrame, tz: str) -> DataFrame:
    """Storable spans of ``reread_spans`` under their day in ``tz``, with fresh failure marks.

    Rows with the same new day and id become one, that of the latest span (then of the larger
    stored text); rows without an id all stay.
    """
    center, status = marks("span.host", "span.path", "span.status")
    marked = spans.where(~F.col("span.bad_detail")).select(
        "id", "src_order", "element", F.col("span.timestamp").alias("at"), F.col("doc").alias("stored"), center, status)
    placed = marked.select(
        TM.day_of_micros(F.col("at"), tz).alias("day"), "id", "serverCenter", "status",
        span_document(F.col("element"), F.col("serverCenter"), F.col("status")).alias("doc"), "src_order", "at", "stored")
    latest = placed.where(F.col("id").isNotNull()).groupBy("day", "id").agg(
        F.max(F.struct("at", "stored", "serverCenter", "status", "doc", "src_order")).alias("w"))
    columns = [*DETAIL_COLUMNS, "src_order"]
    return latest.select("day", "id", "w.*").select(columns).unionByName(placed.where(F.col("id").isNull()).select(columns))


def reindex_store(store: DetailStore, tz: str = "+08:00") -> Rebuilt:
    """Rebuild the store so that its days are those of time zone ``tz``.

    Rows whose document is no storable span move, unchanged, to the store's quarantine.
    """
    before = store.read()
    total = before.count()
    spans = reread_spans(before)
    earlier = store.set_aside().count()
    store.replace(reindexed(spans, tz), set_aside=spans.where("span.bad_detail"))
    kept, quarantined = store.rows().count(), store.set_aside().count() - earlier
    return Rebuilt(kept, total - quarantined - kept, quarantined)


def judged_traces(rows: DataFrame, slow_us: int, share: float) -> DataFrame:
    """Per trace of ``_traced`` rows, whether it failed, was slow, and is kept.

    Of the traces that neither failed nor were slow, about ``share`` are kept, chosen by a hash of the
    trace id, so that every run chooses the same ones.
    """
    traces = rows.where(F.col("traceId").isNotNull()).groupBy("traceId").agg(
        F.count("*").alias("spans"),
        F.max(F.col("status").isNotNull()).alias("failed"),
        F.max(F.coalesce(F.col("duration") >= slow_us, F.lit(False))).alias("slow"),
    )
    chosen = F.pmod(F.xxhash64("traceId"), F.lit(HASH_STEPS)) < round(share * HASH_STEPS)
    return traces.withColumn("kept", F.col("failed") | F.col("slow") | chosen)


def _traced(rows: DataFrame) -> DataFrame:
    return _documents(rows, traceId=J.vtext(J.vget(F.col("parsed"), "$.traceId")), duration=J.vlong(J.vget(F.col("parsed"), "$.duration"))).drop("parsed")


def thin_store(store: DetailStore, slow_us: int = 50_000, share: float = 0.1) -> DataFrame:
    """Remove most of the traces that neither failed nor took ``slow_us`` in any span.

    A trace stays or goes whole, over all days; rows without a trace id stay. Returns the
    verdict on each trace of the store as it was.
    """
    rows = _traced(store.read())
    traces = judged_traces(rows, slow_us, share).checkpoint()
    gone = traces.where(~F.col("kept")).select("traceId")
    store.replace(rows.join(gone, "traceId", "left_anti"))
    return traces
