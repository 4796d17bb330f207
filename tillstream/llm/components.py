"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Each round takes the smallest label among neighbours, then the label of that
    label, so long chains halve.  Rounds are written tables; the driver only
    learns whether a round changed anything.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both = saved(both, "links")
    labels = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component"))
    labels = saved(labels, "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        step = labels.join(near, labels.node == near.a).select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        onward = labels.select(F.col("node").alias("via"), F.col("component").alias("next"))
        jumped = step.join(onward, "via", "left").select("node", "old", F.least("via", "next").alias("component"))
        jumped = saved(jumped, "labels")
        labels = jumped.select("node", "component")
        if jumped.where("old <> component").isEmpty():
            return labels
