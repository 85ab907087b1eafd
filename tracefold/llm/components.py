"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.session import checkpoint_root


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, root`` for every node of a link; nodes that are connected share the root,
    which is one of them.

    Every node points to its smallest neighbour, and links are carried over to the nodes
    pointed to, until none is left. Node numbers should be random (hashes), so that a constant share
    of the nodes vanishes each time. Loops and repeated links do no harm.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b"))
    roots = None
    while True:
        both = links.union(links.select("b", "a"))
        point = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).withColumnRenamed("a", "node").checkpoint()
        if roots is None:
            roots = point.withColumnRenamed("to", "root")
        else:
            roots = roots.join(point, roots["root"] == point["node"], "left").select(roots["node"], F.coalesce("to", "root").alias("root")).checkpoint()
        left, right = point.toDF("a", "x"), point.toDF("b", "y")
        links = links.join(left, "a").join(right, "b").where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct().checkpoint()
        if links.isEmpty():
            return roots
