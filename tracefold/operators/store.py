"""Rules of the daily span-detail store upsert, as DataFrame functions.

A new row replaces the stored row with the same day and non-null span id;
among new rows with the same day and id the last wins, ordered by arrival
time, topic partition, offset and array position; rows without an id never
replace anything. ``sources.sinks.DetailStore`` applies these rules batch by
batch; the functions here audit an upsert and count a store's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.sources.schemas import DETAIL_COLUMNS

ORDER_COLUMNS = ["arrival_ts", "kafka_partition", "kafka_offset", "pos"]


def surviving_details(new_rows: DataFrame) -> DataFrame:
    """The new detail rows that survive among themselves: the last row per
    (day, id), and every row with a null id.

    ``max`` over a struct led by the ordering columns picks the last row per
    key with map-side partial aggregation; keys are span ids, which appear at
    most a few times each.
    """
    keyed = new_rows.where(F.col("id").isNotNull())
    last = keyed.groupBy("day", "id").agg(
        F.max(F.struct(*ORDER_COLUMNS, "serverCenter", "status", "doc")).alias("w")
    ).select("day", "id", "w.serverCenter", "w.status", "w.doc")
    unkeyed = new_rows.where(F.col("id").isNull()).select(*DETAIL_COLUMNS)
    return last.select(*DETAIL_COLUMNS).unionByName(unkeyed)


def canonical_json(doc):
    """A JSON text in a canonical form (sorted keys, normalised numbers), so
    documents can be compared as parsed JSON."""
    return F.to_json(F.try_parse_json(doc))


def detail_audit(store: DataFrame, survivors: DataFrame) -> DataFrame:
    """For each surviving new row: insert or replace, and whether a replaced
    stored document changed (null for inserts)."""
    # A key may have several stored rows; the new row changes it unless all of them equal it.
    form = F.coalesce(canonical_json(F.col("doc")), F.col("doc"))
    stored = store.where(F.col("id").isNotNull()).groupBy("day", "id").agg(F.min(form).alias("low"), F.max(form).alias("high"), F.lit(True).alias("held"))
    joined = survivors.join(stored, ["day", "id"], "left")
    replaced = F.col("id").isNotNull() & F.col("held").isNotNull()
    changed = F.when(replaced, ~((form == F.col("low")) & (form == F.col("high"))))
    return joined.select(
        "day", "id",
        F.when(replaced, F.lit("replace")).otherwise(F.lit("insert")).alias("action"),
        changed.alias("changed"),
    )


def daily_counts(store: DataFrame) -> DataFrame:
    """Per day of a detail store: rows, rows with an id, marked rows."""
    return store.groupBy("day").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("id").alias("with_id"),
        F.count("status").alias("marked"),
    )
