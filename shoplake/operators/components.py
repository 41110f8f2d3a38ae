"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and the number of iterations is polylogarithmic in the size of the largest component.
Every edge points from a `child` to a smaller `parent`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from shoplake.operators.joins import find_hot_keys, salted_join
from shoplake.sources.scratch import materialize


def find_component_roots(links_df: DataFrame) -> DataFrame:
    """Return (node, root) for a two-column edge list, where root is the component's smallest node.

    Roots themselves have no row. Each iteration is materialized, so losing an executor recomputes
    at most one iteration.
    """
    src_col, dst_col = links_df.columns
    edges_df = links_df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("child"),
        least(src_col, dst_col).alias("parent"),
    )
    edges_df = materialize(edges_df.distinct(), "edges")
    converged = edges_df.isEmpty()
    while not converged:
        hot_keys = find_hot_keys(edges_df, "child", "parent")
        next_edges_df = _small_star(
            _large_star(edges_df, hot_keys["parent"]), hot_keys["child"]
        )
        edges_df = materialize(next_edges_df, "edges")
        converged = edges_df.filter("moved").isEmpty()
    return edges_df.select(col("child").alias("node"), col("parent").alias("root"))


def _min_parent_per_child(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("child").agg(F.min("parent").alias("lowest"))


def _large_star(edges_df: DataFrame, hot_parents: list) -> DataFrame:
    """Reconnect each child to its parent's smallest parent, if there is one."""
    grandparents_df = _min_parent_per_child(edges_df).withColumnRenamed(
        "child", "parent"
    )
    return salted_join(
        edges_df, grandparents_df, "parent", hot_parents, spread_by="child"
    ).select(
        "child",
        coalesce("lowest", "parent").alias("parent"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges_df: DataFrame, hot_children: list) -> DataFrame:
    """Keep each child's smallest parent and reconnect its other parents to that node."""
    is_other_parent = col("parent") != col("lowest")
    return (
        salted_join(
            edges_df,
            _min_parent_per_child(edges_df),
            "child",
            hot_children,
            spread_by="parent",
        )
        .groupBy(
            when(is_other_parent, col("parent")).otherwise(col("child")).alias("child"),
            col("lowest").alias("parent"),
        )
        .agg(bool_or(col("moved") | is_other_parent).alias("moved"))
    )
