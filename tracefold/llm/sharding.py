"""Divide documents into shards of nearly equal size by sampled splitters.

Documents are ordered by a hash of their text, so equal texts stand together.
A size-weighted sample of the hashes gives the boundaries of many small ranges; a
hash that takes several ranges by itself gets a range of its own, which is subdivided
row by row if it outweighs a shard. The exact sizes of the ranges then decide which shard takes each. The whole
rows move once, partitioned by range, so that each partition holds neighbouring shards' rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracefold.session import scratch_dir

COARSE = 32  # boundaries are searched in two steps of about this many comparisons


def shard_documents(docs: DataFrame, shards: int = 8, ranges: int = COARSE * COARSE, samples: int = 1 << 14, text_col: str = "text") -> DataFrame:
    """Give every row a shard, so that the shards' total sizes are nearly equal.

    A row's size is the UTF-8 bytes of its text plus 1; a null text has no bytes.
    Returns the input rows with all their columns, and ``shard`` and ``slot``; slots count
    from 0 in each shard without gaps. Equal texts share a shard unless they alone outweigh
    one. Null and very long texts are rows like others. About ``samples`` hashes are drawn at most.
    An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # A copy of the rows fixes their numbers, however often and in what order they are read.
    copy = scratch_dir(docs.sparkSession, "shards")
    docs.select(
        F.struct("*").alias("record"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.shiftrightunsigned(F.xxhash64(text), 12).alias("key"),  # 52 bits, exact as a double
        F.monotonically_increasing_id().alias("row"),
    ).write.parquet(f"{copy}/rows")
    rows = docs.sparkSession.read.parquet(f"{copy}/rows")
    total = rows.agg(F.sum("size")).first()[0] or 0

    # Size-weighted sample: a row is drawn with a chance in proportion to its size.
    expected = F.col("size") * samples / F.lit(float(max(total, 1)))
    chance = F.pmod(F.xxhash64("row", "key"), F.lit(1 << 30)) / float(1 << 30)
    quantiles = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    drawn = rows.where(chance < expected).select("key", F.ceil(F.greatest(expected, F.lit(1.0))).alias("weight"))
    found = drawn.agg(F.percentile("key", quantiles, F.col("weight")).alias("p")).first()["p"] or []
    bounds = sorted(int(b) for b in found)
    heavy = sorted({a for a, b in zip(bounds, bounds[1:]) if a == b})
    bounds = sorted(set(bounds))

    parts = [bounds[i : i + COARSE] for i in range(0, len(bounds), COARSE)] or [[]]
    longs = lambda values: F.array(*map(F.lit, values)).cast("array<bigint>")
    coarse = F.size(F.filter(longs([p[-1] for p in parts[:-1]]), lambda b: b < F.col("key")))
    fine = F.size(F.filter(F.get(F.array(*map(longs, parts)), F.col("coarse")), lambda b: b < F.col("key")))
    is_heavy = F.array_contains(longs(heavy), F.col("key"))
    ranged = rows.withColumn("coarse", coarse).withColumn("heavy", is_heavy).withColumn("range", 2 * (F.col("coarse") * COARSE + fine) + F.col("heavy").cast("int"))

    # Only a hash that outweighs a shard is subdivided, row by row.
    sizes = ranged.where("heavy").groupBy("range").agg(F.sum("size").alias("range_size"))
    split = F.when(F.col("range_size") * shards > F.lit(total), F.ceil(F.col("range_size") * ranges / F.lit(max(total, 1)))).otherwise(1)
    ranged = (
        ranged.join(F.broadcast(sizes), "range", "left")  # at most one row per boundary
        .withColumn("part", F.when(F.col("heavy"), F.pmod(F.xxhash64("row"), split)).otherwise(0))
        .select("record", "size", "row", "range", "part")
    )
    weights = ranged.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).orderBy("range", "part").collect()  # at most three per boundary
    plan = docs.sparkSession.createDataFrame(shard_plan(weights, shards), "range int, part long, shard int, first long")
    whole = ranged.repartitionByRange("range", "part").join(F.broadcast(plan), ["range", "part"])
    place = F.row_number().over(Window.partitionBy("range", "part").orderBy("row"))
    return whole.select("record.*", "shard", (F.col("first") + place - 1).alias("slot"))


def shard_plan(weights: list, shards: int) -> list[tuple]:
    """``range, part, shard`` and the first slot of each part of a range, given its bytes and rows in order.

    What weighs more than a hundredth of a shard goes first, the largest to the emptiest shard. The small ranges then
    fill the shards in order, so neighbours stay together.
    """
    total = sum(w["bytes"] for w in weights)
    filled, rows, plan, at = [0] * shards, [0] * shards, [], 0
    large = sorted((w for w in weights if w["bytes"] * shards * 100 > total), key=lambda w: -w["bytes"])
    small = [w for w in weights if w["bytes"] * shards * 100 <= total]
    for w in large + small:
        if w["bytes"] * shards * 100 > total:
            shard = filled.index(min(filled))
        else:
            while at < shards - 1 and (filled[at] + w["bytes"] / 2) * shards > total:
                at += 1
            shard = at if (filled[at] + w["bytes"] / 2) * shards <= total else filled.index(min(filled))
        plan.append((w["range"], w["part"], shard, rows[shard]))
        filled[shard] += w["bytes"]
        rows[shard] += w["rows"]
    return plan
