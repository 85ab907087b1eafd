"""Gap-based sessions of a trace's fragments by arrival time.

A fragment arriving ``gap`` or more after the previous one of its trace
starts a new session. Fragments are first merged per trace and arrival
bucket of width ``gap``: two fragments in one bucket are less than ``gap``
apart, so they always share a session. Only the per-bucket rows (first and
last arrival) go through the ordered window that finds session starts, so
even a trace with a third of all records gives one row per bucket there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracefold.functions import time as TM
from tracefold.operators import fragments as FR
from tracefold.operators import merge as MG
from tracefold.sources.schemas import SUMMARY_COLUMNS

GAP = dt.timedelta(minutes=20)


SESSION_COLUMNS = ["traceId", "session_start", "session_end", *[c for c in SUMMARY_COLUMNS if c != "traceId"]]


def trace_sessions(messages: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    return fragment_sessions(FR.fragments(messages, "arrival_ts"), gap)


def joined_sessions(sessions: DataFrame, *flags: str) -> DataFrame:
    """Merge sessions of a trace where one starts before another has closed. Of each flag, the largest value stays."""
    order = Window.partitionBy("traceId").orderBy("session_start", "session_end")
    closed = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.when(closed.isNull() | (F.col("session_start") >= closed), F.col("session_start"))
    start = F.last(first, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    rows = sessions.withColumn("first", first).withColumn("start", start).drop("session_start", "first").withColumnRenamed("start", "session_start")
    merged = MG.fold_parts(MG.combine_parts(MG.summary_parts(rows, ["session_start"]), ["session_start"]), ["session_start"])
    spans = rows.groupBy("traceId", "session_start").agg(F.max("session_end").alias("session_end"), *(F.max(f).alias(f) for f in flags))
    return merged.join(spans, ["traceId", "session_start"]).select(*SESSION_COLUMNS, *flags)


def fragment_sessions(frags: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """The sessions of distinct fragments."""
    gap_us = int(gap.total_seconds() * 1_000_000)
    frags = frags.withColumn(
        "bucket", TM.floor_div(F.unix_micros("arrival_ts"), gap_us)
    )
    buckets = frags.groupBy("traceId", "bucket").agg(
        F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival")
    )
    w = Window.partitionBy("traceId").orderBy("bucket")
    prev_last = F.lag("last_arrival").over(w)
    starts = F.when(
        prev_last.isNull() | ((F.unix_micros("first_arrival") - F.unix_micros(prev_last)) >= gap_us), F.lit(1)
    ).otherwise(F.lit(0))
    marked = buckets.withColumn("new", starts).withColumn(
        "session", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    sessions = marked.groupBy("traceId", "session").agg(
        F.min("first_arrival").alias("session_start"),
        (F.max("last_arrival") + F.expr(f"INTERVAL {gap_us} MICROSECONDS")).alias("session_end"),
    )
    of_bucket = marked.select("traceId", "bucket", "session").join(sessions, ["traceId", "session"])
    parts = MG.combine_parts(MG.fragment_parts(frags, ["bucket"]), ["bucket"])
    keyed = parts.join(of_bucket.select("traceId", "bucket", "session_start"), ["traceId", "bucket"]).drop("bucket")
    merged = MG.fold_parts(MG.combine_parts(keyed, ["session_start"]), ["session_start"])
    ends = sessions.select("traceId", "session_start", "session_end")
    return merged.join(ends, ["traceId", "session_start"]).select(*SESSION_COLUMNS)
