"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each pass, every
node merges into the node of its neighbourhood, itself included, that comes first in a pseudo-random order.
The graph shrinks by a constant factor on average, so a chain of any length takes a logarithmic number of
passes, each cheaper than the last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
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
    min_by,
    pmod,
    when,
    xxhash64,
)

from storymill.operators.skew import HotKeys
from storymill.session import get_shuffle_partitions
from storymill.sources.scratch import delete_materialized, materialize_to_parquet


def build_spanning_edges(
    members: DataFrame, group_cols: Sequence[str], node: str
) -> DataFrame:
    """Build spanning tree edges ``(a, b)`` for each group: n - 1 edges for n nodes, rather than all pairs.

    Groups are split into hash buckets so that no single task processes a whole group. Each node is linked to
    its bucket's minimum node, and each bucket minimum to the group minimum.
    """
    num_buckets = get_shuffle_partitions(members.sparkSession)
    distinct_members = members.select(*group_cols, col(node).alias("b")).distinct()
    bucket_edges = distinct_members.withColumn(
        "a",
        F.min("b").over(
            Window.partitionBy(*group_cols, pmod(xxhash64("b"), num_buckets))
        ),
    )
    root_edges = bucket_edges.where(col("a") == col("b")).withColumn(
        "a", F.min("b").over(Window.partitionBy(*group_cols))
    )
    return (
        bucket_edges.unionByName(root_edges)
        .where(col("a") != col("b"))
        .select("a", "b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` linked by undirected edges ``(a, b)``, with its component's ``lowest`` node and ``size``.

    Joins on high-degree nodes and large components are salted to avoid skew. All scratch tables are
    deleted except the two that back the result.
    """
    edges = materialize_to_parquet(_deduplicate_edges(edges))
    edge_count = edges.count()
    passes: list[tuple[DataFrame, HotKeys]] = []
    while edge_count or not passes:
        merges = materialize_to_parquet(_merge_targets(edges, len(passes)))
        hot_nodes = HotKeys.from_counts(merges.select("node", "degree"), 2 * edge_count)
        passes.append((merges, hot_nodes))
        contracted = materialize_to_parquet(
            _deduplicate_edges(_relabel_nodes(edges, ["a", "b"], merges, hot_nodes))
        )
        delete_materialized(edges)
        edges, edge_count = contracted, contracted.count()
    delete_materialized(edges)

    # Resolve the merges from the last pass, which has the fewest nodes, back to the first. Nodes merge only
    # into neighbours, so a pass's skewed targets are already among its hot nodes.
    members, _ = passes.pop()
    for merges, hot_nodes in reversed(passes):
        resolved = materialize_to_parquet(
            _relabel_nodes(merges, ["target"], members, hot_nodes)
        )
        delete_materialized(merges, members)
        members = resolved
    components = materialize_to_parquet(
        members.groupBy("target").agg(
            F.min("node").alias("lowest"), count("*").alias("size")
        )
    )
    hot_components = HotKeys.from_counts(
        components.select("target", "size"), members.count()
    )
    return hot_components.join(members.drop("degree"), components, "target").drop(
        "target"
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its merge ``target`` and its ``degree``."""

    def sort_key(node: str) -> Column:
        # The first pass uses the natural order, which contracts any star centred on its lowest node in one step.
        return xxhash64(lit(str(seed)), node) if seed else col(node)

    min_endpoint = when(sort_key("a") < sort_key("b"), col("a")).otherwise(col("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("target")
    )
    return endpoints.groupBy("node").agg(
        min_by("target", sort_key("target")).alias("target"), count("*").alias("degree")
    )


def _relabel_nodes(
    rows: DataFrame, columns: Sequence[str], merges: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    """Replace each node in ``columns`` with its merge target, if it has one.

    All joins run before any replacement, because rows that became identical would get the same salt.
    """
    joined = rows
    for column in columns:
        targets = merges.select(
            col("node").alias(column), col("target").alias(f"new_{column}")
        )
        joined = hot_nodes.join(joined, targets, column, how="left")
    return joined.withColumns(
        {column: coalesce(f"new_{column}", column) for column in columns}
    ).select(rows.columns)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, put the lower endpoint first and deduplicate the edges."""
    non_loop_edges = edges.where(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
