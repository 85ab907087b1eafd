"""Resume a consumer group from its committed offsets, and commit only what has been stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.operators.commits import resume_offsets
from tracefold.session import path_exists
from tracefold.sources.schemas import COMMIT_SCHEMA
from tracefold.sources.sinks import DetailStore
from tracefold.streaming.jobs import detail_rows, distinct_records, first_batch, start_query
from tracefold.streaming.source import RecordSource, StreamSettings, read_records

COUNTS = "records long, spans long, failed_spans long"


class OffsetLedger:
    """Offset commits of consumer groups, with what each commit had stored.

    Every commit is a folder of its own, numbered like the store's batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def seed(self, commits: DataFrame) -> None:
        """Take over earlier commits, once."""
        if not path_exists(self.spark, f"{self.path}/batch=-1/_SUCCESS"):
            commits.write.mode("overwrite").parquet(f"{self.path}/batch=-1")

    def commits(self) -> DataFrame:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in COMMIT_SCHEMA)
        return self.spark.read.schema(f"{columns}, {COUNTS}, batch int").parquet(self.path)

    def commit(self, group: str, stored: DataFrame, batch: int) -> None:
        """Record the next offsets of partitions: ``topic, kafka_partition, next_offset`` and the counts."""
        rows = stored.withColumns({"group_id": F.lit(group), "committed_at": F.current_timestamp()})
        rows.write.mode("overwrite").parquet(f"{self.path}/batch={batch}")


def starting_offsets(spark: SparkSession, ledger: OffsetLedger, settings: StreamSettings) -> DataFrame:
    """``kafka_partition, from_offset`` where the group resumes. They hold for as long as the checkpoint does, so
    a restart in the middle goes on with the same records."""
    path = f"{settings.checkpoint_location.rstrip('/')}/starts"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        found = resume_offsets(ledger.commits()).where(F.col("group_id") == settings.group_id)
        found.select("kafka_partition", F.col("committed_offset").alias("from_offset")).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema("kafka_partition int, from_offset long").parquet(path)


def resume_details_job(spark: SparkSession, source: RecordSource, store: DetailStore, ledger: OffsetLedger, settings: StreamSettings) -> DataFrame:
    """Store the span details of the group's unread records, batch by batch, each before its offsets are committed.

    If the job stops between the two, the batch is repeated: the store takes the same rows again, and the commit
    follows. A partition without a commit is read from its start. Returns, per partition read, the
    position committed last and the counts over this checkpoint's batches.
    """
    first = first_batch(spark, settings, store)
    starts = starting_offsets(spark, ledger, settings)  # one row per partition
    records = read_records(spark, source, settings).join(F.broadcast(starts), "kafka_partition", "left")
    unread = records.where(F.col("from_offset").isNull() | (F.col("kafka_offset") >= F.col("from_offset"))).drop("from_offset")

    def committed(below: int) -> DataFrame:
        return ledger.commits().where((F.col("batch") >= first) & (F.col("batch") < below) & (F.col("group_id") == settings.group_id))

    def take(df: DataFrame, batch: int) -> None:
        df = df.persist()
        details = detail_rows(df).persist()
        store.apply(details, first + batch)
        spans = details.groupBy("kafka_partition").agg(F.count("*").alias("spans"), F.count("serverCenter").alias("failed_spans"))
        read = df.groupBy("topic", "kafka_partition").agg((F.max("kafka_offset") + 1).alias("next_offset"), F.count("*").alias("records"))
        # Files may come out of order; a commit never falls behind what this checkpoint has read.
        before = committed(first + batch).groupBy("kafka_partition").agg(F.max("next_offset").alias("reached"))
        read = read.join(before, "kafka_partition", "left").withColumn("next_offset", F.greatest("next_offset", "reached")).drop("reached")
        ledger.commit(settings.group_id, read.join(spans, "kafka_partition", "left").fillna(0, ["spans", "failed_spans"]), first + batch)
        details.unpersist()
        df.unpersist()

    start_query(distinct_records(unread), settings, take)
    return committed(1 << 31).groupBy("kafka_partition").agg(F.max("next_offset").alias("next_offset"), *(F.sum(c).alias(c) for c in ("records", "spans", "failed_spans")))
