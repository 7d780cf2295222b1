"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedviews.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """``links (a, b)`` to (node, component): the smallest node that each node is linked with, directly or not.

    Each round takes the smallest label around a node, then the label of that label, so
    long chains shorten quickly.  Nodes without a link do not appear.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    while True:
        around = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("_near"))
        near = labels.join(around, labels["node"] == around["a"]).select("node", F.col("component").alias("_old"), F.least("component", "_near").alias("_new"))
        above = labels.select(F.col("node").alias("_new"), F.col("component").alias("_above"))
        moved = stored(near.join(above, "_new").select("node", "_old", F.least("_new", "_above").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.filter("_old != component").isEmpty():
            return labels
