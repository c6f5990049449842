"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.llm.storage import stored


def _star(edges: DataFrame) -> DataFrame:
    """Link each node's neighbours, and the node, to the smallest among them.

    ``edges`` run from ``u`` to ``v``. A node with a great many neighbours is a skewed
    join key, which adaptive execution splits.
    """
    least = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for all nodes of the edges (a, b); a component is named by its smallest node.

    Alternates between linking larger neighbours and smaller neighbours to the
    smallest one, until every node points straight at its component's smallest. Loops
    and repeated edges do no harm; no edges give no rows.
    """
    pairs = stored(edges.where("a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both).where("v > u AND v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = large.distinct()
        small = _star(down)
        pairs = stored(small.select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
            F.struct("u", F.col("m").alias("v")))).alias("e")).select("e.*").where("u != v").distinct(), "edges")
        # Equal counts and checksums: nothing has moved.
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
