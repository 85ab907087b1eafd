"""Parquet stores that the batch and streaming jobs upsert into.

Both stores are replay-safe: writing batch ``n`` twice leaves the same
contents, so a restarted stream (which re-runs its last unfinished batch) or a
rerun backfill neither loses nor repeats rows.

* ``TraceTable`` keeps a change log of trace summaries, one folder per
  version. A version holds the traces changed by one batch, written by
  overwriting only that version's folder. Readers take each trace's row from
  its highest version, so they see a trace either before or after a batch.
  Rows are partitioned by a hash bucket of the trace id, so a batch that
  reads the current rows of the traces it touches reads only their buckets.
  Every so many versions a snapshot of the current rows is written beside
  the log; readers start from the latest snapshot and read only the versions
  after it, so reads do not grow with the length of the log. Old versions
  are left in place for the store's retention policy.
* ``DetailStore`` keeps span details by day. A batch adds a folder of its own rows and never
  touches what is there; readers take each span's latest row. So a write
  that breaks off loses nothing, and repeating it replaces only its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracefold.session import list_dir, path_exists
from tracefold.sources.schemas import DETAIL_COLUMNS, DETAIL_SCHEMA, SUMMARY_COLUMNS, SUMMARY_SCHEMA

SEED_VERSION = 0


def default_buckets(spark: SparkSession) -> int:
    """Hash buckets per store partition when none are given: a quarter of the
    session's shuffle partitions, which a cluster sizes to its data volume."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")) // 4)


def key_bucket(col: str, buckets: int):
    """Stable hash bucket of a key column (null keys share one bucket)."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


class TraceTable:
    """Trace summaries keyed by ``traceId``, kept as a versioned change log."""

    def __init__(self, spark: SparkSession, path: str, extra: list[T.StructField] | None = None,
                 keys: list[str] | None = None, buckets: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys or ["traceId"])
        self.extra = list(extra or [])
        self.buckets = buckets or default_buckets(spark)
        self.columns = [*SUMMARY_COLUMNS, *[f.name for f in self.extra]]

    def _schema(self) -> T.StructType:
        return T.StructType([
            *SUMMARY_SCHEMA.fields, *self.extra,
            T.StructField("key_bucket", T.IntegerType()), T.StructField("version", T.LongType()),
        ])

    def write_version(self, rows: DataFrame, version: int) -> None:
        """Replace the folder of one version with ``rows``."""
        out = rows.select(*self.columns).withColumn("key_bucket", key_bucket("traceId", self.buckets))
        out.write.mode("overwrite").partitionBy("key_bucket").parquet(f"{self.path}/version={version}")

    def seed(self, stored: DataFrame) -> None:
        self.write_version(stored, SEED_VERSION)

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        """Record the changed traces of batch ``batch_id`` (0-based)."""
        self.write_version(changed, batch_id + 1)

    def versions(self, below: int | None = None) -> DataFrame:
        df = self.spark.read.schema(self._schema()).parquet(self.path)
        return df if below is None else df.where(F.col("version") < below)

    def _snapshot_root(self) -> str:
        return self.path + "_snapshots"

    def snapshots(self) -> list[int]:
        """Complete snapshots, by the version they start after."""
        out = []
        root = self._snapshot_root()
        if not path_exists(self.spark, root):
            return out
        for name in list_dir(self.spark, root):
            if name.startswith("snapshot=") and path_exists(self.spark, f"{root}/{name}/_SUCCESS"):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def compact(self, upto: int) -> None:
        """Write snapshot ``upto``: the current rows of all versions below it.
        Rewriting the same snapshot gives the same rows."""
        rows = self.current(below=upto).withColumn("key_bucket", key_bucket("traceId", self.buckets))
        rows.write.mode("overwrite").partitionBy("key_bucket").parquet(f"{self._snapshot_root()}/snapshot={upto}")

    def _readable(self, below: int | None) -> DataFrame:
        """Rows that can be current below ``below``: the latest usable
        snapshot (ranked just under the versions after it) and those versions."""
        limit = below if below is not None else float("inf")
        usable = [s for s in self.snapshots() if s <= limit]
        df = self.versions(below)
        if not usable:
            return df
        snap = usable[-1]
        base = self.spark.read.schema(T.StructType([f for f in self._schema().fields if f.name != "version"])).parquet(
            f"{self._snapshot_root()}/snapshot={snap}").withColumn("version", F.lit(snap - 1).cast("bigint"))
        return base.unionByName(df.where(F.col("version") >= snap))

    def current(self, below: int | None = None, touched: DataFrame | None = None) -> DataFrame:
        """Each key's row from its highest version (below ``below`` if given),
        for all keys or only those in ``touched`` (a DataFrame holding
        ``traceId`` and possibly the other key columns). With ``touched``,
        only the hash buckets of those traces are read."""
        df = self._readable(below)
        if touched is not None:
            on = [k for k in self.keys if k in touched.columns]
            buckets = touched.select(key_bucket("traceId", self.buckets).alias("key_bucket")).distinct()
            df = df.join(buckets, "key_bucket", "left_semi").join(touched.select(*on).distinct(), on, "left_semi")
        w = Window.partitionBy(*self.keys).orderBy(F.col("version").desc())
        latest = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
        return latest.select(*self.columns)

    def changed_since_seed(self) -> DataFrame:
        """Current rows of the traces that some batch changed."""
        touched = self.versions().where(F.col("version") > SEED_VERSION).select("traceId").distinct()
        return self.current().join(touched, "traceId", "left_semi")

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)


ORDER_TYPE = T.StructType([
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("pos", T.IntegerType()),
])


class DetailStore:
    """Span details partitioned by day, upserted by (day, span id).

    Each row keeps the place of the record it came from (arrival time, partition, offset,
    position; null for rows loaded as they were). The latest one wins, whatever batch brought it, and
    a record that is applied twice counts once. A snapshot of the current rows replaces the
    batches before it for readers; old folders are left to the store's retention policy.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _labels(self, kind: str, complete: bool = True) -> list[tuple[int, ...]]:
        """Labels of the folders of a kind, in order, by default of those whose write has ended.

        A label is a batch number; a snapshot that replaced the store's contents has its revision behind it.
        """
        root = f"{self.path}/{kind}s"
        names = list_dir(self.spark, root) if path_exists(self.spark, root) else []
        return sorted(
            tuple(map(int, n.split("=")[1].split("."))) for n in names
            if n.startswith(f"{kind}=") and (not complete or path_exists(self.spark, f"{root}/{n}/_SUCCESS"))
        )

    def _complete(self, kind: str) -> list[int]:
        """Batch numbers of the folders of a kind whose write has ended, in order."""
        return [n[0] for n in self._labels(kind)]

    def _folder(self, kind: str, label: tuple[int, ...]) -> str:
        return f"{self.path}/{kind}s/{kind}={'.'.join(map(str, label))}"

    def _write(self, rows: DataFrame, kind: str, label: tuple[int, ...]) -> None:
        rows.select(*DETAIL_COLUMNS, "src_order").write.mode("overwrite").partitionBy("day").parquet(self._folder(kind, label))

    def _read(self, kind: str, labels: list[tuple[int, ...]]) -> DataFrame:
        fields = [*DETAIL_SCHEMA.fields, T.StructField("src_order", ORDER_TYPE)]
        if not labels:
            return self.spark.createDataFrame([], T.StructType(fields))
        reader = self.spark.read.schema(T.StructType(fields)).option("basePath", f"{self.path}/{kind}s")
        return reader.parquet(*(self._folder(kind, n) for n in labels)).select(*DETAIL_COLUMNS, "src_order")

    def seed(self, stored: DataFrame) -> None:
        """Load an earlier store, once: a restarted job keeps what it has written."""
        if not self._labels("snapshot"):
            self._write(stored.withColumn("src_order", F.lit(None).cast(ORDER_TYPE)), "snapshot", (0,))

    def next_batch(self) -> int:
        """The first number above those of all batches and snapshots."""
        return max([0, *self._complete("snapshot"), *(n + 1 for n in self._complete("batch"))])

    def apply(self, new_rows: DataFrame, batch_id: int) -> None:
        """Upsert the detail rows of one batch. ``new_rows`` carry the order
        columns (arrival_ts, kafka_partition, kafka_offset, pos)."""
        order = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ORDER_TYPE.fields])
        self._write(new_rows.select(*DETAIL_COLUMNS, order.alias("src_order")), "batch", (batch_id,))

    def read(self) -> DataFrame:
        """The current rows with their ``src_order``."""
        base = self._labels("snapshot")[-1:]
        both = self._read("snapshot", base).unionByName(self._read("batch", [n for n in self._labels("batch") if not base or n[0] >= base[0][0]]))
        streamed = both.where(F.col("src_order").isNotNull())
        latest = F.max(F.struct("src_order", "serverCenter", "status", "doc")).alias("w")
        # Rows without an id replace nothing, so each record's place is a key of its own.
        place = F.when(F.col("id").isNull(), F.col("src_order"))
        winners = streamed.groupBy("day", "id", place.alias("place")).agg(latest).select("day", "id", "w.serverCenter", "w.status", "w.doc", "w.src_order")
        # Loaded rows with the same day and id may be several; they all stay until a streamed row takes their place.
        loaded = both.where(F.col("src_order").isNull())
        kept = loaded.join(streamed.where(F.col("id").isNotNull()).select("day", "id").distinct(), ["day", "id"], "left_anti")
        return winners.unionByName(kept)

    def rows(self) -> DataFrame:
        return self.read().select(*DETAIL_COLUMNS)

    def compact(self, upto: int) -> None:
        """Write the current rows, those of all batches below ``upto``, as a snapshot, unless a replayed batch finds it there."""
        if (upto,) not in self._labels("snapshot"):
            self._write(self.read(), "snapshot", (upto,))

    def replace(self, rows: DataFrame, set_aside: DataFrame | None = None) -> None:
        """Put ``rows`` in place of all current rows, and keep those ``set_aside`` in a table of their own.

        Both may be derived from ``read``. Readers see the old rows until the last of the new ones is
        written. After a stop, the call is simply repeated. No job may write to the store meanwhile.
        """
        number = self.next_batch()
        revision = 1 + max([0, *(n[1] for k in ("snapshot", "quarantine") for n in self._labels(k, complete=False) if len(n) > 1 and n[0] == number)])
        if set_aside is not None:
            self._write(set_aside, "quarantine", (number, revision))
        self._write(rows, "snapshot", (number, revision))

    def set_aside(self) -> DataFrame:
        """The rows that replacements have set aside, as they were stored."""
        done = set(self._labels("snapshot"))
        return self._read("quarantine", [n for n in self._labels("quarantine") if n in done]).select(*DETAIL_COLUMNS)
