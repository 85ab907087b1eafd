"""Mix sources to target weights by temperature.

Each source's share of the tokens is raised to an exponent between 0 (all sources
equal) and 1 (as they are). The exponent is narrowed down until the mix meets its limit.
Every source is then repeated to its weight: whole passes over its documents, and
one part of a pass, taken as blocks in a random order that is new for each pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracefold.session import checkpoint_root

BLOCKS = 1024  # per source
STEPS = 32
BROADCAST_SOURCES = 100_000


def exponent_for(sources: DataFrame, max_repeats: float, min_entropy: float | None) -> float:
    """The smallest exponent that keeps every source's repeats within ``max_repeats``, or,
    if ``min_entropy`` is given, the largest one whose mix has at least that entropy (nats).

    ``sources`` has the column ``share``. Each step tests STEPS exponents in one aggregation.
    """
    low, high = 0.0, 1.0
    for _ in range(4):
        tried = [low + (high - low) * i / STEPS for i in range(STEPS + 1)]
        power = F.pow("share", F.col("a"))
        rows = (
            sources.where("share > 0")
            .select("share", F.explode(F.array(*map(F.lit, tried))).alias("a"))
            .groupBy("a")
            .agg(F.sum(power).alias("z"), F.sum(power * F.log("share") * F.col("a")).alias("logs"), F.max("share").alias("most"), F.min("share").alias("least"))
            .collect()
        )
        if not rows:
            return 1.0
        if min_entropy is None:
            fits = sorted(r["a"] for r in rows if (r["least"] / r["most"]) ** (r["a"] - 1) <= max_repeats * (1 + 1e-12))
            low, high = max(fits[0] - (high - low) / STEPS, 0.0), fits[0]
        else:
            fits = sorted(r["a"] for r in rows if math.log(r["z"]) - r["logs"] / r["z"] >= min_entropy - 1e-12) or [0.0]
            low, high = fits[-1], min(fits[-1] + (high - low) / STEPS, 1.0)
    return high if min_entropy is None else low


def mix_sources(
    docs: DataFrame,
    max_repeats: float = 2.0,
    min_entropy: float | None = None,
    budget: float | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    tokens: Column | None = None,
) -> DataFrame:
    """Repeat documents so that the sources' tokens have their target weights.

    ``tokens`` gives a row's length (default: white space in the text plus 1; a null text
    has 0 and is passed on once per pass). Without a ``budget`` of tokens, the mix is as small as
    it can be with every document in it at least once. Returns the input columns with
    ``mix_pass`` (from 0) and ``mix_turn`` (0 to 1, the place of the row's block in that pass);
    input columns of these names are replaced. Ordering by both gives the mixed stream.
    A null source is a source of its own. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col(text_col)
    if tokens is None:
        tokens = F.coalesce(F.length(text) - F.length(F.translate(text, " \n\t", "")) + 1, F.lit(0))
    source = F.xxhash64(F.coalesce(F.col(source_col).cast("string"), F.lit("\x00")))
    place = F.xxhash64(F.lit(seed), F.col(id_col), text)
    turn = lambda number: F.pmod(F.xxhash64(F.lit(seed), number, F.col("mix_source"), F.pmod("mix_place", F.lit(BLOCKS))), F.lit(1 << 40)) / float(1 << 40)
    narrow = docs.select(source.alias("mix_source"), place.alias("mix_place"), tokens.cast("double").alias("tokens")).checkpoint()

    sums = narrow.groupBy("mix_source").agg(F.sum("tokens").alias("tokens")).checkpoint()
    total, n_sources = sums.agg(F.sum("tokens"), F.count("*")).first()
    shares = sums.withColumn("share", F.col("tokens") / F.lit(total or 1.0))
    a = exponent_for(shares, max_repeats, min_entropy)
    z, most = shares.where("share > 0").agg(F.sum(F.pow("share", F.lit(a))), F.max("share")).first()
    if budget is None:
        budget = (total or 0) * (z or 1) * (most or 1) ** (1 - a)
    weight = F.pow("share", F.lit(a)) / F.lit(z or 1.0)
    repeats = F.when(F.col("share") > 0, F.round(weight * F.lit(float(budget)) / F.col("tokens"), 9)).otherwise(1.0)
    planned = shares.select("mix_source", F.floor(repeats).cast("int").alias("passes"), ((repeats - F.floor(repeats)) * F.col("tokens")).alias("rest"))
    planned = F.broadcast(planned) if n_sources <= BROADCAST_SOURCES else planned

    # Where the last pass of each source ends: a block, and a place inside that block.
    last = narrow.join(planned.where("rest > 0"), "mix_source").withColumn("turn", turn(F.col("passes")))
    sized = last.groupBy("mix_source", "turn", "rest").agg(F.sum("tokens").alias("tokens"))
    upto = F.sum("tokens").over(Window.partitionBy("mix_source").orderBy("turn"))
    cut = sized.withColumn("before", upto - F.col("tokens")).where("before < rest").groupBy("mix_source").agg(F.max("turn").alias("last_turn"), F.max("before").alias("before"))
    cut = F.broadcast(cut) if n_sources <= BROADCAST_SOURCES else cut
    inside = last.join(cut, "mix_source").where("turn = last_turn").groupBy("mix_source", "mix_place", "last_turn", "before", "rest").agg(F.sum("tokens").alias("tokens"))
    filled = F.sum("tokens").over(Window.partitionBy("mix_source").orderBy("mix_place")) - F.col("tokens")
    ends = inside.withColumn("filled", F.col("before") + filled).where("filled < rest").groupBy("mix_source").agg(F.max("last_turn").alias("last_turn"), F.max("mix_place").alias("last_place"))
    plan = planned.drop("rest").join(ends, "mix_source", "left").checkpoint()
    plan = F.broadcast(plan) if n_sources <= BROADCAST_SOURCES else plan

    columns = [c for c in docs.columns if c not in ("mix_pass", "mix_turn")]
    joined = docs.select(F.struct(*columns).alias("record"), source.alias("mix_source"), place.alias("mix_place")).join(plan, "mix_source")
    in_last = F.coalesce((turn(F.col("passes")) < F.col("last_turn")) | ((turn(F.col("passes")) == F.col("last_turn")) & (F.col("mix_place") <= F.col("last_place"))), F.lit(False))
    count = F.col("passes") + in_last.cast("int")
    return (
        joined.where(count > 0)
        .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), count - 1)))
        .withColumn("mix_turn", turn(F.col("mix_pass")))
        .select("record.*", "mix_pass", "mix_turn")
    )
