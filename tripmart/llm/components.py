"""Connected components of a table of links, as joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.tables import saved


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Every node points to its smallest neighbour, pointers are followed to their roots by
    doubling, and links between roots form the next, smaller table until none is left.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    labels = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        roots = saved(spark, both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "components-pointers")
        while True:
            onward = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = saved(spark, roots.join(onward, "root").select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), "components-roots")
            if roots.where("moved").isEmpty():
                break
            roots = roots.drop("moved")
        roots = roots.drop("moved")
        if labels is None:
            labels = roots.withColumnRenamed("root", "component")
        else:
            onward = roots.select(F.col("node").alias("component"), F.col("root").alias("next"))
            labels = labels.join(onward, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
        labels = saved(spark, labels, "components-labels")
        links = (
            links.join(roots.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
            .join(roots.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
            .where("ra <> rb").select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct()
        )
        links = saved(spark, links, "components-links")
        if links.isEmpty():
            return labels
