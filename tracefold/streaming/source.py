"""Streaming sources of topic records, with a declared schema.

Kafka is the production source. A folder of Parquet files with the record
columns serves for replays and tests; ``maxFilesPerTrigger`` plays the part
of the per-partition rate cap.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.session import configure
from tracefold.sources.schemas import MESSAGE_SCHEMA


@dataclass
class StreamSettings:
    """The settings every job takes by name."""

    group_id: str = "trace-jobs"
    batch_seconds: int = 10
    starting_offsets: str = "earliest"
    app_name: str = "trace-job"
    checkpoint_location: str = ""
    available_now: bool = False
    max_per_trigger: int | None = None

    def trigger(self) -> dict:
        if self.available_now:
            return {"availableNow": True}
        return {"processingTime": f"{self.batch_seconds} seconds"}


@dataclass
class RecordSource:
    """Where records come from: Kafka (``kafka`` options) or Parquet files
    under ``path`` matching ``glob``."""

    path: str | None = None
    glob: str | None = None
    kafka: dict = field(default_factory=dict)
    topics: str = "trace-spans"


def read_records(spark: SparkSession, source: RecordSource, settings: StreamSettings) -> DataFrame:
    configure(spark)
    if source.kafka:
        reader = (
            spark.readStream.format("kafka")
            .options(**source.kafka)
            .option("subscribe", source.topics)
            .option("startingOffsets", settings.starting_offsets)
            .option("kafka.group.id", settings.group_id)
        )
        if settings.max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", settings.max_per_trigger)
        raw = reader.load()
        return raw.select(
            F.concat_ws("-", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("msg_id"),
            "topic",
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            F.col("timestamp").alias("arrival_ts"),
        )
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    if settings.max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", settings.max_per_trigger)
    return reader.parquet(source.path)


def table_source(base_dir: str, table: str = "span_messages") -> RecordSource:
    """The record table of a folder of tables, one file or a folder of files, read as a stream."""
    return RecordSource(path=f"{base_dir.rstrip('/')}/{table}.{{parquet}}")
