"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.session import fresh_path


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node that it is linked to (``component``).

    ``edges`` has two long columns, ``a`` and ``b``. In each round a node takes the smallest
    label among its neighbours and then that label's own label, so that long chains need few
    rounds. Every round is written to the shared checkpoint folder, which cuts the lineage; a
    node with many neighbours is only ever grouped with partial minima.
    """
    spark = edges.sparkSession
    path = fresh_path(spark, "edges")
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct()
    both.write.parquet(path)
    both = spark.read.parquet(path)
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("label"))
    while True:
        path = fresh_path(spark, "components")
        labels.write.parquet(path)
        labels = spark.read.parquet(path)
        near = both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").select("node", F.least("label", "near").alias("lower"))
        if lower.join(labels, "node").where("lower < label").isEmpty():
            return labels.withColumnRenamed("label", "component")
        jump = labels.select(F.col("node").alias("lower"), F.col("label").alias("further"))
        labels = lower.join(jump, "lower").select("node", F.least("lower", "further").alias("label"))


def star_edges(edges: DataFrame) -> DataFrame:
    """Fewer edges (``a``, ``b``) with the same components.

    Each node is linked to the smallest of its partners in ``b``, and its other partners to that
    one. Nodes of a large group mostly have the same partners, so those links fall together.
    """
    edges = edges.select("a", "b").where("a != b")
    linked = edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")
    return linked.select("a", "least").union(linked.select("b", "least")).toDF("a", "b").where("a != b").distinct()
