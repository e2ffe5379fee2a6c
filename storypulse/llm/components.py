"""Distributed connected components for graphs that do not fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from storypulse.sources.scratch import Store


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least``, the minimum of the smaller neighbours of the node in ``endpoint_col``, or null if it has none."""
    # Spark only splits a skewed join key if both sides come directly from a shuffle; joining on an expression ensures this.
    min_neighbours = edges.groupBy("larger").agg(F.min("smaller")).toDF("node", "least")
    return edges.join(
        min_neighbours, bitwise_not(endpoint_col) == bitwise_not("node"), "left"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "smaller").select(
        "larger", coalesce("least", "smaller").alias("smaller")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_larger = when(col("smaller") == col("least"), col("larger")).otherwise(
        col("smaller")
    )
    return _with_min_neighbour(edges, "larger").select(
        new_larger.alias("larger"), col("least").alias("smaller")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star: any node with a smaller neighbour has no other neighbours."""
    endpoints = edges.select(
        posexplode(array("smaller", "larger")).alias("is_larger", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_larger").alias("has_smaller"), count("*").alias("degree")
    )
    return degrees.filter("has_smaller = 1 and degree > 1").count() == 0


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node id in its component.

    ``edges`` has two columns of node ids. Alternates large-star and small-star steps (Kiveris et al. 2014), which
    converges in a logarithmic number of iterations. Minima are partially aggregated before the shuffle, so
    adjacency lists are never collected. Each iteration is materialized through ``store``.
    """
    oriented = edges.select(
        greatest(*edges.columns).alias("larger"), least(*edges.columns).alias("smaller")
    )
    edges = store(oriented.filter("larger > smaller").distinct(), "edges")
    while not _has_converged(edges):
        edges = store(_small_star(_large_star(edges)).distinct(), "edges")
    return edges.toDF("node", "root")
