"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component` (its component's smallest node) for edges of columns `a`, `b`.

    In each round every node takes the smallest label among its neighbours and then the
    label of that label's node, so a path shortens by half or better.  Labels are written
    to the shared checkpoint folder each round; only the count of changes reaches the driver.
    """
    work_dir(edges.sparkSession)
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    labels = labels.checkpoint()
    while True:
        heard = (
            both.join(labels.withColumnRenamed("node", "a"), "a")
            .groupBy(F.col("b").alias("node"))
            .agg(F.min("component").alias("heard"))
        )
        nearer = labels.join(heard, "node").select("node", F.col("component").alias("old"), F.least("component", "heard").alias("next"))
        target = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        labels = (
            nearer.join(target, "next")
            .select("node", F.least("next", "further").alias("component"), (F.least("next", "further") != F.col("old")).alias("moved"))
            .checkpoint()
        )
        if labels.where("moved").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
