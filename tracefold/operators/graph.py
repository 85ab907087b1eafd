"""Trace trees: depths, orphans, the service call graph and critical paths.

Nodes are the distinct ``(traceId, id)`` pairs of object spans in accepted
records; the client and server halves of one call share an id and form one
node. A node's parent is its smallest non-null ``parentId``.

Depth uses pointer doubling: every node keeps a jump (an ancestor and the
distance to it), and each round replaces the jump by the jump's own jump, so
a chain of length ``d`` resolves in ``log2(d)`` rounds of one self-join
instead of ``d``. A chain that reaches a missing node, or loops, never
resolves and gets a null depth. Rounds are checkpointed into the shared
checkpoint folder, which bounds the lineage a lost executor would replay.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.operators.records import one_per_record
from tracefold.operators.spans import span_rows
from tracefold.session import checkpoint_root

ROOT, WALK, MISSING = "root", "walk", "missing"


def span_nodes(messages: DataFrame) -> DataFrame:
    """``(traceId, id, parent, service, start, end)`` per node."""
    rows = span_rows(messages).where(F.col("is_object") & F.col("traceId").isNotNull() & F.col("id").isNotNull())
    rows = one_per_record(rows.select("msg_id", "pos", "traceId", "id", "parentId", "service", "timestamp", "duration"))
    end = F.col("timestamp") + F.col("duration")
    return rows.groupBy("traceId", "id").agg(
        F.min("parentId").alias("parent"),
        F.min("service").alias("service"),
        F.min("timestamp").alias("start"),
        F.max(end).alias("end"),
    )


def orphan_spans(nodes: DataFrame) -> DataFrame:
    """Nodes whose parent is set but is not a node of the trace."""
    with_parent = nodes.where(F.col("parent").isNotNull())
    known = nodes.select("traceId", F.col("id").alias("parent"))
    return with_parent.join(known, ["traceId", "parent"], "left_anti").select(
        "traceId", "id", F.col("parent").alias("parentId")
    )


def span_depths(nodes: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``(traceId, id, depth, root_id)`` of every node."""
    checkpoint_root(nodes.sparkSession)
    known = nodes.select("traceId", F.col("id").alias("parent"), F.lit(True).alias("parent_known"))
    start = nodes.join(known, ["traceId", "parent"], "left").select(
        "traceId", "id",
        F.when(F.col("parent").isNull(), F.col("id")).otherwise(F.col("parent")).alias("to"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.when(F.col("parent").isNull(), F.lit(ROOT))
        .when(F.col("parent_known").isNull(), F.lit(MISSING))
        .otherwise(F.lit(WALK)).alias("status"),
    ).checkpoint()
    if max_rounds is None:
        largest = start.groupBy("traceId").count().agg(F.max("count")).first()[0] or 1
        max_rounds = math.ceil(math.log2(largest + 1)) + 2
    state = start
    for _ in range(max_rounds):
        if state.where(F.col("status") == WALK).limit(1).count() == 0:
            break
        hop = state.select(
            "traceId", F.col("id").alias("to"), F.col("to").alias("to2"),
            F.col("dist").alias("dist2"), F.col("status").alias("status2"),
        )
        walking = state.where(F.col("status") == WALK).join(hop, ["traceId", "to"], "left")
        stepped = walking.select(
            "traceId", "id",
            F.col("to2").alias("to"),
            (F.col("dist") + F.col("dist2")).alias("dist"),
            F.when(F.col("status2") == ROOT, F.lit(ROOT))
            .when(F.col("status2") == MISSING, F.lit(MISSING))
            .otherwise(F.lit(WALK)).alias("status"),
        )
        state = state.where(F.col("status") != WALK).unionByName(stepped).checkpoint()
    resolved = F.col("status") == ROOT
    return state.select(
        "traceId", "id",
        F.when(resolved, F.col("dist")).cast("int").alias("depth"),
        F.when(resolved, F.col("to")).alias("root_id"),
    )


def service_dependencies(messages: DataFrame) -> DataFrame:
    """Per (parent service, child service): distinct child calls and traces,
    over span rows whose parent span has a different service."""
    rows = span_rows(messages).where(
        F.col("is_object") & F.col("traceId").isNotNull() & F.col("id").isNotNull() & F.col("service").isNotNull()
    )
    rows = one_per_record(rows.select("msg_id", "pos", "traceId", "id", "parentId", "service"))
    children = rows.select("traceId", F.col("id").alias("child_id"), F.col("parentId").alias("pid"),
                           F.col("service").alias("child_service")).where(F.col("pid").isNotNull()).distinct()
    parents = rows.select("traceId", F.col("id").alias("pid"), F.col("service").alias("parent_service")).distinct()
    pairs = children.join(parents, ["traceId", "pid"]).where(F.col("parent_service") != F.col("child_service"))
    per_call = pairs.select("parent_service", "child_service", "traceId", "child_id").distinct()
    per_trace = per_call.groupBy("parent_service", "child_service", "traceId").agg(F.count(F.lit(1)).alias("n"))
    return per_trace.groupBy("parent_service", "child_service").agg(
        F.sum("n").cast("bigint").alias("calls"), F.count(F.lit(1)).cast("bigint").alias("traces")
    )


def critical_paths(nodes: DataFrame) -> DataFrame:
    """Per root span: the chain of spans that decides when it ends.

    From each root, step to the child that ends last (ties to the smallest
    id), until a leaf. One row per (traceId, root_id) with the span ids and
    services along the path, the number of hops, and the root's own
    end-to-end duration. Each step joins only the current path ends (one per
    root) to the table of last-ending children; a path never revisits a
    span, so the walk ends after at most as many steps as the deepest tree.
    The last-ending children, and each step's frontier and finished paths, are
    checkpointed once, so no step reads the records again.
    """
    checkpoint_root(nodes.sparkSession)
    timed = nodes.where(F.col("end").isNotNull())
    last_child = timed.where(F.col("parent").isNotNull()).groupBy("traceId", "parent").agg(
        F.min(F.struct((-F.col("end")).alias("neg_end"), F.col("id"), F.col("service"))).alias("c")
    ).select("traceId", F.col("parent").alias("cur"), F.col("c.id").alias("next_id"), F.col("c.service").alias("next_service")).checkpoint()
    roots = nodes.where(F.col("parent").isNull())
    frontier = roots.select(
        "traceId", F.col("id").alias("root_id"), F.col("id").alias("cur"),
        F.array("id").alias("path"), F.array(F.coalesce("service", F.lit(""))).alias("services"),
        (F.col("end") - F.col("start")).alias("end_to_end_us"),
    ).checkpoint()
    finished_steps = []
    while True:
        joined = frontier.join(last_child, ["traceId", "cur"], "left")
        leaf = joined.where(F.col("next_id").isNull() | F.array_contains("path", F.col("next_id")))
        finished_steps.append(leaf.select("traceId", "root_id", "path", "services", "end_to_end_us").checkpoint())
        frontier = joined.where(F.col("next_id").isNotNull() & ~F.array_contains("path", F.col("next_id"))).select(
            "traceId", "root_id", F.col("next_id").alias("cur"),
            F.concat("path", F.array("next_id")).alias("path"),
            F.concat("services", F.array(F.coalesce("next_service", F.lit("")))).alias("services"),
            "end_to_end_us",
        ).checkpoint()
        if frontier.limit(1).count() == 0:
            break
    done = finished_steps[0]
    for step in finished_steps[1:]:
        done = done.unionByName(step)
    return done.select(
        "traceId", "root_id", "path", "services",
        (F.size("path") - 1).cast("int").alias("hops"), "end_to_end_us",
    )


def service_fan_out(nodes: DataFrame) -> DataFrame:
    """Per service: how many child spans each of its spans calls.

    Children are counted per parent node (two-step aggregation: per
    (trace, parent) first, then per service), including parents with no
    children, so a hot trace never gathers in one task. Columns: service,
    spans (its nodes), calls (their children in all), mean_children and
    max_children."""
    kids = nodes.where(F.col("parent").isNotNull()).groupBy("traceId", "parent").agg(
        F.count(F.lit(1)).alias("children"))
    per_node = nodes.where(F.col("service").isNotNull()).join(
        kids.withColumnRenamed("parent", "id"), ["traceId", "id"], "left"
    ).select("service", F.coalesce("children", F.lit(0)).cast("bigint").alias("children"))
    return per_node.groupBy("service").agg(
        F.count(F.lit(1)).alias("spans"),
        F.sum("children").cast("bigint").alias("calls"),
        (F.sum("children") / F.count(F.lit(1))).cast("double").alias("mean_children"),
        F.max("children").cast("bigint").alias("max_children"),
    )
