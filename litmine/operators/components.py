"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.session import materialize


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node of an edge; the component is its smallest node.

    Each round, a node takes the smallest label among its neighbours and then the label of
    that label, so a path's labels meet after a number of rounds that grows with the logarithm
    of its length. Nothing is gathered by component, so large ones need no large task.
    """
    both = materialize(edges.select(F.col(left).alias("node"), F.col(right).alias("other"))
                       .unionByName(edges.select(F.col(right).alias("node"), F.col(left).alias("other"))))
    labels = materialize(both.groupBy("node").agg(F.min("other").alias("least"))
                         .select("node", F.least("node", "least").alias("component")))
    while True:
        near = (both.join(labels.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        nearer = labels.join(near, "node").select("node", F.col("component").alias("before"),
                                                  F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        moved = materialize(nearer.join(jump, "component", "left").select(
            "node", "before", F.least("component", "further").alias("component")))
        labels = moved.select("node", "component")
        if moved.where("component <> before").isEmpty():
            return labels
