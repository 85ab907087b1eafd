"""Consumer-group offsets: where each group resumes, how far it lags, and
commits that moved it backwards.

The resume offset of a group in a partition is the ``next_offset`` of its
latest commit by ``committed_at``, ties going to the larger offset. A late
asynchronous commit can move it backwards, and it still rules, as it does for
a restarted consumer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def resume_offsets(commits: DataFrame) -> DataFrame:
    """``(group_id, kafka_partition, committed_offset)``: one row per group and
    partition with a commit. ``max`` over a struct ordered by time, then
    offset, keeps map-side partial aggregation."""
    latest = commits.groupBy("group_id", "kafka_partition").agg(
        F.max(F.struct("committed_at", "next_offset")).alias("last")
    )
    return latest.select("group_id", "kafka_partition", F.col("last.next_offset").alias("committed_offset"))


def partition_ends(messages: DataFrame) -> DataFrame:
    """Smallest offset and end (last offset + 1) of each topic partition."""
    return messages.groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("first_offset"),
        (F.max("kafka_offset") + 1).alias("end_offset"),
    )


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    lag = resume_offsets(commits).join(partition_ends(messages), "kafka_partition", "left")
    return lag.select(
        "group_id", "kafka_partition", "committed_offset", "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


def resume_after_commit(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """For each group, the distinct records at or after its resume offset. A
    partition the group never committed resumes at its smallest offset.

    Every group reads every partition. The start table has one row per group
    and partition; whether it is broadcast to the record scan is left to Spark,
    which knows its size when it runs.
    """
    recs = messages.select("msg_id", "kafka_partition", "kafka_offset").distinct()
    groups = commits.select("group_id").distinct()
    starts = partition_ends(messages).crossJoin(groups).join(resume_offsets(commits), ["group_id", "kafka_partition"], "left").select(
        "group_id", "kafka_partition", F.coalesce("committed_offset", "first_offset").alias("start")
    )
    joined = recs.join(starts, "kafka_partition").where(F.col("kafka_offset") >= F.col("start"))
    return joined.select("group_id", "msg_id", "kafka_partition", "kafka_offset")


def commit_regressions(commits: DataFrame) -> DataFrame:
    """Commits whose offset is below the largest offset committed strictly
    earlier by the same group in the same partition."""
    rows = commits.distinct()
    keys = ["group_id", "topic", "kafka_partition"]
    at_time = rows.groupBy(*keys, "committed_at").agg(F.max("next_offset").alias("at_max"))
    w = Window.partitionBy(*keys).orderBy("committed_at").rowsBetween(Window.unboundedPreceding, -1)
    prior = at_time.select(*keys, "committed_at", F.max("at_max").over(w).alias("previous_max"))
    out = rows.join(prior, [*keys, "committed_at"]).where(F.col("next_offset") < F.col("previous_max"))
    return out.select(*keys, "committed_at", "next_offset", "previous_max")


# DuckDB statements of the offset reports over the same tables, used as test
# oracles.
_LATEST_COMMIT = """
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY group_id, kafka_partition ORDER BY committed_at DESC, next_offset DESC) AS rn
  FROM consumer_commits
)"""

CONSUMER_LAG_SQL = f"""
WITH {_LATEST_COMMIT},
e AS (SELECT kafka_partition, max(kafka_offset) + 1 AS end_offset FROM span_messages GROUP BY kafka_partition)
SELECT r.group_id, r.kafka_partition, r.next_offset AS committed_offset, e.end_offset,
       e.end_offset - r.next_offset AS lag
FROM ranked r LEFT JOIN e USING (kafka_partition)
WHERE r.rn = 1
"""

RESUME_AFTER_COMMIT_SQL = f"""
WITH {_LATEST_COMMIT},
g AS (SELECT DISTINCT group_id FROM consumer_commits),
p AS (SELECT kafka_partition, min(kafka_offset) AS first_offset FROM span_messages GROUP BY kafka_partition),
s AS (
  SELECT g.group_id, p.kafka_partition, coalesce(r.next_offset, p.first_offset) AS start
  FROM g CROSS JOIN p
  LEFT JOIN ranked r ON r.group_id = g.group_id AND r.kafka_partition = p.kafka_partition AND r.rn = 1
)
SELECT DISTINCT s.group_id, m.msg_id, m.kafka_partition, m.kafka_offset
FROM span_messages m JOIN s ON m.kafka_partition = s.kafka_partition
WHERE m.kafka_offset >= s.start
"""

COMMIT_REGRESSIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM consumer_commits)
SELECT a.group_id, a.topic, a.kafka_partition, a.committed_at, a.next_offset, max(b.next_offset) AS previous_max
FROM r a JOIN r b
  ON a.group_id = b.group_id AND a.topic = b.topic AND a.kafka_partition = b.kafka_partition
 AND b.committed_at < a.committed_at
GROUP BY a.group_id, a.topic, a.kafka_partition, a.committed_at, a.next_offset
HAVING a.next_offset < max(b.next_offset)
"""
