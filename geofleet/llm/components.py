"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geofleet.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); a component is named by its smallest node.

    Each round a node takes the smallest label among itself and its neighbours,
    then the label of the node it now points to, so labels cross a component in
    few rounds. Ends when no label changes. Links may repeat, in any direction.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
        "node", F.least("node", "least").alias("label")
    ))
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("least"))
        lower = labels.join(near, labels.node == near.a).select(
            "node", F.col("label").alias("old"), F.least("label", "least").alias("label")
        )
        target = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        following = stored(
            lower.join(target, "label", "left").select("node", "old", F.least("label", "further").alias("label"))
        )
        labels = following.select("node", "label")
        if following.where("label <> old").isEmpty():
            return labels.withColumnRenamed("label", "component")
