"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never
increases the edge count, and the number of iterations is roughly logarithmic in the longest path. No
adjacency lists are collected: each step computes a minimum per node and looks it up with a skew-aware
join that avoids shuffling high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from daybook.operators.skew import HotKeys, detect_hot_keys_with_count, lookup_join
from daybook.scratch import StagedResult, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its connected component.

    `edges` holds undirected edges as two columns. Root nodes have no row of their own in the result.
    """
    src, dst = map(col, edges.columns)
    directed_edges = edges.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    staged_edges = stage(directed_edges.distinct())
    while not _is_star_forest(staged_edges.rows):
        large_star_edges = _large_star(staged_edges.rows, _hubs(staged_edges, "root"))
        previous_edges = staged_edges
        staged_edges = stage(_small_star(large_star_edges, _hubs(staged_edges, "node")))
        previous_edges.folder.remove()
    return staged_edges.rows


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined = lookup_join(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
        hot_keys,
    )
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node, and its other smaller neighbours, to its smallest neighbour."""
    child = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined = lookup_join(edges, _min_neighbours(edges), ["node"], hot=hot_keys)
    return joined.select(child.alias("node"), col("smallest").alias("root")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _hubs(edges: StagedResult, endpoint_col: str) -> HotKeys:
    return detect_hot_keys_with_count(edges.rows, edges.count, [endpoint_col])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_follower", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_follower").alias("is_follower"), count("*").alias("links")
    )
    return degrees.filter((col("is_follower") == 1) & (col("links") > 1)).isEmpty()
