"""Chain resolution and connected components, using a logarithmic number of join iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from tickerlake.operators.joins import join_lookup
from tickerlake.workspace import materialize


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each `source` to the terminal `target` of its chain and the number of `hops` to it.

    `edges` must have one `target` per `source`. Both results are null if the path reaches a
    cycle. Each iteration uses pointer jumping to double the length of every unresolved path.
    A chain of length n contains one of every shorter length, so once an iteration resolves no
    new paths, all remaining paths lead to cycles.
    """
    edges = materialize(edges.select("source", "target"))
    non_terminal_nodes = edges.select(
        col("source").alias("target"), lit(False).alias("ended")
    )
    paths = materialize(
        join_lookup(edges, non_terminal_nodes, "target", "left")
        .fillna({"ended": True})
        .withColumn("hops", lit(1).cast("bigint"))
    )
    prev_n_unresolved = None
    n_unresolved = paths.filter(~col("ended")).count()
    while n_unresolved and n_unresolved != prev_n_unresolved:
        paths = materialize(_pointer_jump(paths))
        prev_n_unresolved = n_unresolved
        n_unresolved = paths.filter(~col("ended")).count()
    resolved_cols = (
        when(col("ended"), col(name)).alias(name) for name in ("target", "hops")
    )
    return paths.select("source", *resolved_cols)


def _pointer_jump(paths: DataFrame) -> DataFrame:
    unresolved = paths.filter(~col("ended")).select(
        col("source").alias("start"),
        col("target").alias("source"),
        col("hops").alias("done"),
    )
    extended = join_lookup(unresolved, paths, "source").select(
        col("start").alias("source"),
        "target",
        "ended",
        (col("done") + col("hops")).alias("hops"),
    )
    return paths.filter("ended").unionByName(extended)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`node`, `other`) with its component's `root`.

    The root is the component's smallest node and has no row of its own. Uses the alternating
    large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). It never increases the edge count or collects a node's full adjacency list.
    """
    edges = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("other", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = [
        greatest("node", "other").alias("node"),
        least("node", "other").alias("other"),
    ]
    return edges.filter(col("node") != col("other")).select(endpoints).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edges = edges.select(
        col("other").alias("node"), col("node").alias("other")
    )
    return edges.unionByName(reversed_edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("other").alias("lowest")
    )
    joined = join_lookup(
        edges.withColumnRenamed("other", "via"), min_neighbours, "via", "left"
    )
    return joined.select("node", coalesce("lowest", "via").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    new_source = when(col("other") == col("lowest"), col("node")).otherwise(
        col("other")
    )
    joined = join_lookup(edges, min_neighbours, "node")
    return joined.select(
        new_source.alias("node"), col("lowest").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    node_stats = edges_by_node.agg(
        F.min("other").alias("lowest"), count("*").alias("degree")
    )
    return node_stats.filter(
        (col("lowest") < col("node")) & (col("degree") > 1)
    ).isEmpty()
