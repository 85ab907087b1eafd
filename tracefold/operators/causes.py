"""Where latency arises and where failures begin, from the calls inside each span."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracefold.functions import json as J
from tracefold.functions.spans import MIN_DETAIL_TIMESTAMP
from tracefold.operators import fragments as FR
from tracefold.operators import merge as MG
from tracefold.operators import spans as SP
from tracefold.operators.records import one_per_record, parsed_records

SERVER, CLIENT = "server", "client"
LATEST = (1 << 63) - 1


def timed_spans(messages: DataFrame) -> DataFrame:
    """``traceId, id, parentId, service, start, end, half`` of every span with both ids and a usable time.

    ``half`` tells a call's server half (annotated ``sr``) from its client half (``cs``).
    """
    records = parsed_records(messages).where(F.col("spans").isNotNull())
    rows = records.select("msg_id", F.posexplode("spans").alias("at", "span"), "elements")
    notes = J.as_array(J.vget(F.get("elements", F.col("at")), "$.annotations"))
    signs = F.transform(notes, lambda a: J.vtext(J.vget(a, "$.value")))
    half = F.when(F.array_contains(signs, "sr"), SERVER).when(F.array_contains(signs, "cs"), CLIENT)
    rows = rows.where(
        F.col("span.is_object") & F.col("span.traceId").isNotNull() & F.col("span.id").isNotNull() & (F.col("span.timestamp") >= MIN_DETAIL_TIMESTAMP) & (F.col("span.duration") >= 0)
    )
    end = F.coalesce(F.try_add("span.timestamp", "span.duration"), F.lit(LATEST))
    return one_per_record(rows.select("msg_id", "at", "span.traceId", "span.id", "span.parentId", "span.service", F.col("span.timestamp").alias("start"), end.alias("end"), half.alias("half")))


def joined_intervals(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Merge the overlapping intervals ``start, end`` of each key into disjoint ones."""
    order = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = rows.distinct().withColumn("opens", F.when(F.col("start") <= reached, 0).otherwise(1))
    numbered = marked.withColumn("island", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "island").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("island")


def service_self_time(messages: DataFrame) -> DataFrame:
    """Per service: its spans, their total time, and the part in which no call inside them ran.

    The calls inside a span are those that name it as parent and, for the client half of a call, its server
    half. Where they overlap, time counts once; time outside the span is ignored. Spans
    that were sent again count again. Equal spans are compared with their calls once.
    """
    spans = timed_spans(messages).groupBy("traceId", "id", "parentId", "service", "start", "end", "half").agg(F.count("*").alias("times")).persist()
    calls = spans.where(F.col("parentId") != F.col("id")).select("traceId", F.col("parentId").alias("id"), F.explode(F.array(F.lit(False), F.lit(True))).alias("of_client"), "start", "end")
    answers = spans.where(F.col("half") == SERVER).select("traceId", "id", F.lit(True).alias("of_client"), "start", "end")
    inside = joined_intervals(calls.union(answers), ["traceId", "id", "of_client"]).withColumnsRenamed({"start": "from", "end": "to"})

    outer = spans.where(F.col("service").isNotNull()).groupBy("traceId", "id", "service", "start", "end", F.coalesce(F.col("half") == CLIENT, F.lit(False)).alias("of_client")).agg(F.sum("times").alias("times"))
    overlap = F.when(F.col("from").isNotNull(), F.greatest(F.least("end", "to") - F.greatest("start", "from"), F.lit(0)))
    covered = outer.join(inside, ["traceId", "id", "of_client"], "left").groupBy(*outer.columns).agg(F.coalesce(F.sum(overlap), F.lit(0)).alias("covered"))
    length = F.col("end") - F.col("start")
    total = covered.groupBy("service").agg(
        F.sum("times").alias("spans"), F.sum(length * F.col("times")).alias("total_us"), F.sum((length - F.col("covered")) * F.col("times")).alias("self_us")
    )
    return total.withColumn("self_share", F.when(F.col("total_us") > 0, F.col("self_us") / F.col("total_us")))


def failure_origins(messages: DataFrame) -> DataFrame:
    """``serverCenter, traceId, id`` of the failed calls that no failed call inside them explains."""
    center, _ = SP.marks()
    failed = SP.kept_detail_spans(messages).select("traceId", "id", "parentId", center).where("serverCenter is not null and traceId is not null and id is not null").distinct().persist()
    explained = failed.where("parentId != id").select("traceId", F.col("parentId").alias("id")).distinct()
    return failed.join(explained, ["traceId", "id"], "left_anti").select("serverCenter", "traceId", "id").distinct()


def failure_impact(messages: DataFrame) -> DataFrame:
    """Per endpoint where failures begin: these failures, and the traces, users and orders they hit.

    Users and orders are those of the merged traces. They are matched as single ids, so a trace that holds a
    large part of all records isn't gathered anywhere.
    """
    origins = failure_origins(messages)
    per_trace = origins.groupBy("serverCenter", "traceId").agg(F.count("*").alias("origins")).persist()
    ids = MG.fragment_parts(FR.fragment_rows(messages)).where(F.col("kind").isin(MG.USER, MG.ORDER)).select("traceId", "kind", "key").distinct()
    hit = per_trace.select("serverCenter", "traceId").join(ids, "traceId").select("serverCenter", "kind", "key").distinct()
    people = hit.groupBy("serverCenter").agg(F.count_if(F.col("kind") == MG.USER).alias("users"), F.count_if(F.col("kind") == MG.ORDER).alias("orders"))
    totals = per_trace.groupBy("serverCenter").agg(F.sum("origins").alias("origins"), F.count("*").alias("traces"))
    none = F.lit(0).cast("long")
    return totals.join(people, "serverCenter", "left").select("serverCenter", "origins", "traces", F.coalesce("users", none).alias("users"), F.coalesce("orders", none).alias("orders"))
