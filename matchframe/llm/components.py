"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.session import checkpoint_table


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on the smallest node of its neighbourhood."""
    if large:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("least"))
    joined = near.join(least, "a")
    moved = joined.filter("b > a") if large else joined
    out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        out = out.unionByName(least.select("a", F.col("least").alias("b")))
    return out.filter("a <> b")


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links`` (a, b).

    The number of rounds grows with the logarithm of the longest chain. Each round is written to the
    work folder, so lineage stays short and a lost executor costs one round at most. The links are
    done once every node hangs on a single root.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b")
    links = checkpoint_table(spark, links.distinct(), "links")
    while True:
        ends = links.select("b", F.explode(F.array("a", "b")).alias("node"))
        roots = ends.groupBy("node").agg(F.min("b").alias("component"), F.max("b").alias("last"))
        if roots.filter("component <> last").isEmpty():
            return roots.select("node", "component")
        links = checkpoint_table(spark, _star(_star(links, True), False).distinct(), "links")
