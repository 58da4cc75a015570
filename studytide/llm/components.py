"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.llm.frames import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Edges must satisfy ``low < high``. The edge count never grows, and the number of iterations is
    logarithmic in component size. Neighbours are only aggregated to their minimum, never collected into lists.
    """
    edges = materialize(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return materialize(
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", join_key)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(_find_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(_find_min_neighbours(edges, "high"), "high")
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").isEmpty()
