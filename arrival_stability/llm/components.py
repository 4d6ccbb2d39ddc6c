"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrival_stability.llm.corpus import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component, given an edge list of two long columns.

    Root nodes are omitted from the output. Every step is a partial aggregation and a join, so no task collects all
    neighbours of a high-degree node, and chains converge in a logarithmic number of steps. Each step is materialized
    to shared storage. Edges compress so well that file size is a poor proxy for row count, so they are never broadcast.
    """
    endpoint_cols = links.columns
    edges = (
        links.select(
            F.greatest(*endpoint_cols).alias("high"),
            F.least(*endpoint_cols).alias("low"),
        )
        .filter("high <> low")
        .distinct()
    )
    edges = stored(edges, "links")
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)), "links")
    return edges.toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("has_smaller")
    )
    return degrees.filter("has_smaller = 1 AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )
    joined = edges.join(
        min_neighbours.hint("merge"), F.col("low") == F.col("node"), "left"
    )
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(min_neighbours.hint("merge"), "high")
    return joined.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()
