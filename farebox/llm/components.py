"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.tables import materialize


def connected_components(edges: DataFrame, staging_dir: str) -> DataFrame:
    """Compute the connected components of a two-column edge list as (node, leader) rows.

    The leader is the smallest node in a component and has no row of its own. The number of
    iterations grows logarithmically with component size, and the edge count never increases.
    Each step is materialized in `staging_dir`.
    """
    src_col, dst_col = edges.columns
    edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("leader"),
    )
    edges = materialize(edges.filter("node != leader").distinct(), staging_dir)
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges, staging_dir), staging_dir)
    return edges


def _large_star(edges: DataFrame, staging_dir: str) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours_df = _store_min_neighbours(edges, staging_dir).withColumnRenamed(
        "node", "leader"
    )
    joined_df = edges.join(min_neighbours_df, "leader", "left")
    return materialize(
        joined_df.select("node", F.coalesce("smallest", "leader").alias("leader")),
        staging_dir,
    )


def _small_star(edges: DataFrame, staging_dir: str) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours_df = _store_min_neighbours(edges, staging_dir)
    new_edges_df = (
        edges.join(min_neighbours_df, "node")
        .filter("leader != smallest")
        .select("leader", "smallest")
    )
    return materialize(
        min_neighbours_df.union(new_edges_df).toDF("node", "leader").distinct(),
        staging_dir,
    )


def _store_min_neighbours(edges: DataFrame, staging_dir: str) -> DataFrame:
    """Compute and materialize each node's smallest neighbour.

    Spark only splits skewed join keys when both sides of the join are plain tables.
    """
    return materialize(
        edges.groupBy("node").agg(F.min("leader").alias("smallest")), staging_dir
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a leader has degree 1."""
    endpoints_df = edges.selectExpr("node", "true AS led").union(
        edges.selectExpr("leader", "false")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.bool_or("led").alias("led"), F.count("*").alias("degree")
    )
    return degrees_df.filter("led AND degree > 1").count() == 0
