"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
It halves long paths in each step, never increases the edge count, and uses only min aggregations
and joins, so a giant component is never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
)

from tallymill.operators.skew import prepare_skew_join_lookup
from tallymill.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (`node`, `root`) pairs for a two-column edge list.

    The root is the smallest node in the component. Roots themselves have no row.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = materialize(edges.where("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(prepare_skew_join_lookup(min_neighbours), "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    return (
        edges.join(prepare_skew_join_lookup(_find_min_neighbours(edges)), "node")
        .select(
            explode(array("node", "root")).alias("node"), col("least").alias("root")
        )
        .where("node != root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node has a single edge, to a root with no outgoing edges."""
    endpoints = edges.select("node", lit(1).alias("outgoing")).union(
        edges.select("root", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("outgoing").alias("outgoing"), count("*").alias("n")
    )
    return degrees.where("outgoing = 1 AND n > 1").isEmpty()
