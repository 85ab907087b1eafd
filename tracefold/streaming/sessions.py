"""Sessions of a trace's fragments as a stream whose state holds open sessions only.

A session closes once the stream has reached its end, the last arrival plus the gap. It then leaves
the state for the table of closed sessions. A late record may still belong to one, or join two:
then these come back from the table for that batch, and the table notes what became of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.operators import fragments as FR
from tracefold.operators.sessions import GAP, SESSION_COLUMNS, fragment_sessions, joined_sessions
from tracefold.streaming.completed import WindowTable
from tracefold.streaming.jobs import distinct_records, start_query
from tracefold.streaming.source import RecordSource, StreamSettings, read_records

OPEN, CLOSED = "open", "closed"


class SessionTable(WindowTable):
    """Closed sessions by the batch that closed or changed them, and the open ones after each batch."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, [])

    def open(self, batch: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{OPEN}/batch={batch}")

    def closed(self, below: int, after: dt.datetime | None = None) -> DataFrame:
        """Closed sessions as of a batch; with ``after``, only those that ended later, which prunes the scan."""
        rows = self.emitted(CLOSED).where(F.col("batch") < below)
        if after is not None:
            rows = rows.where(F.col("session_end") > F.lit(after))
        last = rows.groupBy("traceId", "session_start").agg(F.max_by(F.struct(*SESSION_COLUMNS, "gone"), "batch").alias("s"))
        return last.where("not s.gone").select(*(f"s.{c}" for c in SESSION_COLUMNS))

    def latest(self) -> DataFrame:
        """All sessions, closed or still open."""
        batch, _ = self.reached()
        return self.closed(batch + 1).unionByName(self.open(batch))


def trace_sessions_job(spark: SparkSession, source: RecordSource, path: str, settings: StreamSettings, gap: dt.timedelta = GAP) -> SessionTable:
    """Merge each trace's fragments into sessions; one that arrives ``gap`` or more after the previous one starts a new session."""
    table = SessionTable(spark, path)

    def take(records: DataFrame, batch: int) -> None:
        records = records.persist()
        before = table.reached(below=batch)
        arrived = records.agg(F.max(F.unix_micros("arrival_ts"))).first()[0]
        now = max([x for x in (arrived, before and before[1]) if x is not None], default=0)
        new = fragment_sessions(FR.fragment_rows(records, "arrival_ts"), gap).withColumn("changed", F.lit(True)).persist()
        rows, recalled = new, None
        if before:
            rows = rows.unionByName(table.open(before[0]).withColumn("changed", F.lit(True)))
            late = new.where(F.unix_micros("session_start") < before[1])
            earliest = late.agg(F.min("session_start")).first()[0]
            if earliest is not None:
                recalled = table.closed(batch, earliest).join(late.select("traceId").distinct(), "traceId", "left_semi").persist()
                rows = rows.unionByName(recalled.withColumn("changed", F.lit(False)))
        merged = joined_sessions(rows, "changed").persist()
        is_open = F.unix_micros("session_end") > now
        table.emit(merged.where(is_open).select(*SESSION_COLUMNS), OPEN, batch)
        closed = merged.where(~is_open)
        written = closed.where("changed").select(*SESSION_COLUMNS, F.lit(False).alias("gone"))
        if recalled is not None:
            absorbed = recalled.join(closed.select("traceId", "session_start"), ["traceId", "session_start"], "left_anti")
            written = written.unionByName(absorbed.select(*SESSION_COLUMNS, F.lit(True).alias("gone")))
        table.emit(written, CLOSED, batch)
        for df in (merged, new, records, *([recalled] if recalled is not None else [])):
            df.unpersist()
        table.finish(batch, now)

    start_query(distinct_records(read_records(spark, source, settings)), settings, take)
    return table
