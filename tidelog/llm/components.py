"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each pass gives a node the smallest label around it, then that label's own label,
    so labels travel twice as far in every pass. Minima are taken before the shuffle,
    so a node with very many links costs one row per task.
    """
    both = written(
        links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                     .select("node", F.least("node", "m").alias("component")), "labels")
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        stepped = written(labels.join(near, "node").select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("to")), "labels")
        jump = stepped.select(F.col("node").alias("to"), F.col("to").alias("further"))
        following = written(stepped.join(jump, "to").select(
            "node", F.least("to", "further").alias("component"), (F.col("to") != F.col("was")).alias("moved")), "labels")
        labels = following.select("node", "component")
        if following.where("moved").isEmpty():
            return labels
