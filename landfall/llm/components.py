"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each round gives a node the smallest label among its neighbours and then the label of
    that label, so rounds grow with the logarithm of a component's width. Labels are
    stored after each round.
    """
    both = links.select("a", "b").union(links.select("b", "a")).toDF("node", "other").distinct()
    both = stored(both, "links")
    labels = stored(both.groupBy("node").agg(F.least(F.min("other"), "node").alias("component")), "labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("other"), F.col("component").alias("near")), "other")
        best = near.groupBy("node").agg(F.min("near").alias("near"))
        low = labels.join(best, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("component").alias("far"))
        after = stored(low.join(jump, "low", "left").select("node", "old", F.least("low", "far").alias("component")), "labels")
        labels = after.select("node", "component")
        if after.filter("old != component").isEmpty():
            return labels
