"""Connected components of a graph that is given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolens.llm.storage import Scratch


def component_labels(links: DataFrame, labels: DataFrame, scratch: Scratch) -> DataFrame:
    """The least node of each node's component.

    links: columns a and b. labels: columns node and label, one row per node, where a
    label is a node of the same component. Each step hooks a component to the least
    label next to it and then halves the paths between labels, so the number of steps
    grows with the logarithm of a component's size. The result is a table in `scratch`.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    while True:
        own = labels.select(F.col("node").alias("a"), F.col("label").alias("label_a"))
        other = labels.select(F.col("node").alias("b"), F.col("label").alias("label_b"))
        crossing = both.join(own, "a").join(other, "b").where("label_b < label_a")
        hooks = scratch.written(crossing.groupBy(F.col("label_a").alias("label")).agg(F.min("label_b").alias("lower")), "hooks")
        if hooks.isEmpty():
            return labels
        # A hook may lead to a label that is itself hooked: follow it one step further.
        next_hook = hooks.select(F.col("label").alias("lower"), F.col("lower").alias("lowest"))
        short = hooks.join(next_hook, "lower", "left").select("label", F.coalesce("lowest", "lower").alias("lower"))
        labels = scratch.written(labels.join(short, "label", "left").select("node", F.coalesce("lower", "label").alias("label")), "labels")
