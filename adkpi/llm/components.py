"""Connected components of a graph given as edges, by label propagation with pointer jumping.

Labels and edges stay distributed.  Every join has one row per node on one
side, so a node or component with very many edges splits like any skewed join,
and minima are combined before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adkpi.llm.storage import checkpoint


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: columns ``node`` and ``component``.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type; rows with
    a null end are ignored, and so are repeated edges.  Nodes without edges to
    others are not listed.  No edges give an empty result.
    """
    edges = edges.where("a <> b").select("a", "b")
    both = checkpoint(edges.union(edges.select("b", "a")).distinct())
    labels = checkpoint(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                        .select("node", F.least("node", "least").alias("component")))
    while True:
        # All joins with labels go by node, so one shuffle of them serves a whole round.
        heard = both.join(labels, both.b == labels.node).groupBy(both.a.alias("node")).agg(F.min("component").alias("heard"))
        least = labels.join(heard, "node").select(
            F.col("node").alias("of"), F.col("component").alias("before"), F.least("component", "heard").alias("least"))
        new = checkpoint(least.join(labels, least.least == labels.node).select(F.col("of").alias("node"), "component", "before"))
        if new.where("component <> before").isEmpty():
            return new.select("node", "component")
        labels = new.select("node", "component")
