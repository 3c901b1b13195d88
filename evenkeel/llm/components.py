"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.runtime import Lookup, materialize_as_table


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``parent``.

    The smallest node of each component has no output row. In each iteration, every node points to its smallest
    neighbour's smallest neighbour, and its other edges are rewired to their endpoints' smallest neighbours
    (Liu and Tarjan, "Simple concurrent labeling algorithms for connected components", 2019). Each iteration
    halves the length of a chain.
    """
    while True:
        edges = materialize_as_table(edges.distinct())
        min_parents = Lookup(
            edges.groupBy(F.col("node").alias("end")).agg(
                F.min("parent").alias("found")
            ),
            ["end"],
        )
        joined = edges
        for key_col, other_col, output_col in ("node", "parent", "lowest"), (
            "parent",
            "node",
            "grandparent",
        ):
            joined = min_parents.join(
                joined.withColumn("end", F.col(key_col)), [other_col], "left"
            ).withColumnRenamed("found", output_col)
        if joined.where("parent != lowest OR grandparent IS NOT NULL").count() == 0:
            return edges
        source = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
            F.col("lowest")
        )
        endpoints = [source, F.coalesce("grandparent", "parent")]
        edges = joined.select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
        ).where("node != parent")
