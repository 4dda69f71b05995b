"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.llm.text import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node with an edge: ``node``, ``component``.

    ``edges`` has two columns of nodes, in either order, repeats and loops allowed; rows with
    a null end are ignored.  Each pass hangs a node's larger neighbours, then its smaller
    ones, on the smallest of them, until every component is a star.  A pass moves each edge
    a constant number of times, also at a node that a third of all edges meet in.
    """
    a, b = (F.col(c) for c in edges.columns)
    stars = materialize(edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct())
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            return stars.select("node", F.col("low").alias("component"))
        seen = state
        both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        root = both.groupBy("node").agg(F.least("node", F.min("low")).alias("root"))
        larger = (both.where("low > node").join(root, "node")
                  .select(F.col("low").alias("node"), F.col("root").alias("low")).distinct())
        root = larger.groupBy("node").agg(F.min("low").alias("root"))
        stars = materialize(larger.join(root, "node").select(
            F.when(F.col("low") == F.col("root"), F.col("node")).otherwise(F.col("low")).alias("node"),
            F.col("root").alias("low")).distinct())
