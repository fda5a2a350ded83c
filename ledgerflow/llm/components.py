"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (two columns of long ids); the
    component is the smallest id that the node can reach.

    Alternates two steps until nothing changes: link every larger neighbour of a node to the
    node's smallest neighbour, then link the smaller neighbours to the smallest one.  Each
    step keeps at most one row per edge, and no node's neighbours meet in one row.  The
    number of rounds grows with the logarithm of the longest path.
    """
    a, b = edges.columns
    links = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .filter("u != v").distinct(), "components")
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.selectExpr("inline(array(struct(u, v), struct(v AS u, u AS v)))")
        lowest = both.groupBy("u").agg(F.min("v").alias("low"))
        large = both.join(lowest, "u").filter("v > u").select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u")
        links = stored(small.selectExpr("inline(array(struct(u, low AS v), struct(v AS u, low AS v)))")
                       .filter("u != v").distinct(), "components")
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
