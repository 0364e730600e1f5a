"""Connected components using alternating large-star and small-star operations (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import join_lookup
from tillwise.sources.folders import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Compute the connected components of a two-column edge list as a materialized table of ``node`` and ``root``.

    The root is the smallest ID in its component and has no row of its own. Duplicate edges, reversed edges and
    self-loops are allowed. Iterations grow logarithmically with the longest path, and high-degree nodes are split
    across tasks.
    """
    id_cols = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    )
    edges_df = materialize(edges_df.where(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = _small_star(_large_star(edges_df))
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    degrees_df = (
        _symmetrise_edges(edges_df)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("root").alias("least"))
    )
    return degrees_df.where(
        (F.col("degree") > 1) & (F.col("least") < F.col("node"))
    ).isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = _with_smallest_neighbour(edges_df, of="root")
    return materialize(
        joined_df.select("node", F.coalesce("least", "root").alias("root"))
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = _with_smallest_neighbour(edges_df, of="node")
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return materialize(
        joined_df.select(
            new_node.alias("node"), F.col("least").alias("root")
        ).distinct()
    )


def _with_smallest_neighbour(edges_df: DataFrame, of: str) -> DataFrame:
    """Add ``least``, the smallest neighbour of the endpoint in column ``of``, or null if it has no smaller one."""
    min_neighbours_df = edges_df.groupBy(F.col("node").alias(of)).agg(
        F.min("root").alias("least")
    )
    return join_lookup(
        edges_df, min_neighbours_df, of, "left", at_most=edges_df.count()
    )


def _symmetrise_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.union(edges_df.select("root", "node"))
