"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import join_summary
from orderloom.sources.scratch import discard, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (`node`, `neighbour`) edges, map each `node` to its component's smallest node, `root`.

    The root itself has no row. Uses the alternating star algorithm (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). The edge count never grows, even long chains
    converge in few iterations, and a hub's neighbours are aggregated rather than collected.
    """
    edges = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges, previous_edges = materialize(_small_star(_large_star(edges))), edges
        discard(previous_edges)
    return edges.select("node", F.col("neighbour").alias("root"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from the larger to the smaller node, and deduplicate."""
    endpoints = ("node", "neighbour")
    return (
        edges.filter(F.col("node") != F.col("neighbour"))
        .select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("neighbour")
        )
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "neighbour")
    joined = join_summary(edges, min_neighbours, ["neighbour"], "left")
    return joined.select(
        "node", F.coalesce("least", "neighbour").alias("neighbour")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("neighbour") == F.col("least"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    joined = join_summary(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), F.col("least").alias("neighbour")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "neighbour")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("links"), F.min("side").alias("side")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()
