"""Where consumer groups resume, on made-up offsets."""

from __future__ import annotations

from tracefold.operators.commits import resume_after_commit


def test_groups_resume_in_every_partition(spark):
    messages = spark.createDataFrame(
        [("a", "spans", 0, 5), ("b", "spans", 0, 6), ("b", "spans", 0, 6), ("c", "other", 1, 3), ("d", "other", 1, 4)],
        "msg_id string, topic string, kafka_partition int, kafka_offset long",
    )
    commits = spark.createDataFrame(
        # The later commit of g moves it backwards and still rules; h has committed in partition 1 only.
        [("g", "spans", 0, 7, 1), ("g", "spans", 0, 6, 2), ("h", "other", 1, 4, 1)],
        "group_id string, topic string, kafka_partition int, next_offset long, committed_at long",
    )
    rows = resume_after_commit(messages, commits).select("group_id", "msg_id").collect()
    assert sorted(map(tuple, rows)) == [("g", "b"), ("g", "c"), ("g", "d"), ("h", "a"), ("h", "b"), ("h", "d")]
