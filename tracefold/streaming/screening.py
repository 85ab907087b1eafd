"""Screen a stream of records in one pass: fragments, a quarantine with the original texts, and counts.

``recover`` then wins back the quarantined records that were rejected for their wrapping alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tracefold.functions import json as J
from tracefold.operators import fragments as FR
from tracefold.operators import merge as MG
from tracefold.operators.records import REJECT_REASONS
from tracefold.sources.sinks import TraceTable
from tracefold.streaming.jobs import distinct_records, start_query
from tracefold.streaming.source import RecordSource, StreamSettings, read_records

QUARANTINE_COLUMNS = ["msg_id", "kafka_partition", "kafka_offset", "value", "arrival_ts", "reject_reason"]
LEADING = "^[ \\t\\r\\n\\x{FEFF}]+"


class ScreenedRecords:
    """What a screening job has written: each record once, either in quarantine or as a fragment."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _records(self, rejected: bool) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/records").where(F.col("rejected") == rejected)

    def quarantine(self) -> DataFrame:
        return self._records(True).select(*QUARANTINE_COLUMNS)

    def fragments(self) -> DataFrame:
        return self._records(False).select("msg_id", "arrival_ts", "fragment.*")

    def counts(self) -> DataFrame:
        """Records per batch and reason; ``accepted`` counts the fragments."""
        return self.spark.read.parquet(f"{self.path}/counts").select("batch", "reason", "records")


def screening_job(spark: SparkSession, source: RecordSource, path: str, settings: StreamSettings) -> ScreenedRecords:
    """Write every record of the stream once: to quarantine with its reason and text, or as a trace fragment.

    The counts are taken while the rows are written. Each batch has folders of its own, so a batch that
    runs again replaces both. Copies are removed after the screening, when accepted records have
    shed their text.
    """
    path = path.rstrip("/")

    def write(rows: DataFrame, batch: int) -> None:
        seen = Observation(f"screened-{batch}")
        reason = F.coalesce("reject_reason", F.lit("accepted"))
        counted = rows.observe(seen, *(F.count_if(reason == r).alias(r) for r in ["accepted", *REJECT_REASONS]))
        counted.withColumn("rejected", F.col("reject_reason").isNotNull()).write.mode("overwrite").partitionBy("rejected").parquet(f"{path}/records/batch={batch}")
        counts = spark.createDataFrame(list(seen.get.items()), "reason string, records long")
        counts.coalesce(1).write.mode("overwrite").parquet(f"{path}/counts/batch={batch}")

    start_query(distinct_records(FR.screened_fragments(read_records(spark, source, settings))), settings, write)
    return ScreenedRecords(spark, path)


def mended(quarantine: DataFrame) -> DataFrame:
    """Quarantined records whose value changes if its wrapping is put right, with the new ``value`` and the kind of ``repair``.

    White space and byte-order marks before the value are dropped. A ``message`` that holds its JSON as a
    string, perhaps after such characters too, is replaced by what the string says.
    """
    trimmed = F.regexp_replace("value", LEADING, "")
    rows = quarantine.where(F.col("value").isNotNull()).withColumn("trimmed", trimmed)
    document = J.whole_document(J.parse_with_seal(F.col("trimmed")), F.col("trimmed"))
    message = J.vget(F.when(F.col("trimmed").startswith("{"), document), "$.message")
    quoted = F.when(F.schema_of_variant(message) == "STRING", F.regexp_replace(J.vtext(message), LEADING, ""))
    rows = rows.withColumn("quoted", quoted)
    is_json = J.whole_document(J.parse_with_seal(F.col("quoted")), F.col("quoted")).isNotNull()
    value = F.when(is_json, F.concat(F.lit('{"message":'), "quoted", F.lit("}"))).otherwise(F.col("trimmed"))
    rows = rows.select(*[c for c in quarantine.columns if c != "value"], F.col("value").alias("original"), value.alias("value"), F.when(is_json, "unquoted").otherwise("trimmed").alias("repair"))
    return rows.where("value != original").drop("original")


def recover(screened: ScreenedRecords, table: TraceTable, path: str) -> DataFrame:
    """Merge the records that mending saves into the trace table, as its next batch after the seed.

    Returns the saved fragments with their ``repair``. They are written under ``path``, and so are the records
    that stay in quarantine. Running it again reads the same state of the trace table and writes the same rows.
    """
    quarantine, path = screened.quarantine(), path.rstrip("/")
    fixed = mended(quarantine.drop("reject_reason")).withColumns({"topic": F.lit(None).cast("string"), "key": F.col("repair")})
    saved = FR.fragment_rows(fixed, F.col("key").alias("repair"))
    saved.write.mode("overwrite").parquet(f"{path}/recovered")
    saved = quarantine.sparkSession.read.parquet(f"{path}/recovered")
    quarantine.join(saved, "msg_id", "left_anti").write.mode("overwrite").parquet(f"{path}/quarantine")
    prior = table.current(below=1, touched=saved.select("traceId"))
    parts = MG.fragment_parts(saved).unionByName(MG.summary_parts(prior))
    table.upsert(MG.fold_parts(MG.combine_parts(parts)), 0)
    return saved.withColumn("serverSpan", FR.entries_to_map(F.col("services"))).drop("services")
