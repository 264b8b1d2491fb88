"""Detect links and titles that are submitted more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, count_distinct, struct, trim

from storymill.functions.links import canonical_link
from storymill.operators.components import connected_components, build_spanning_edges
from storymill.operators.keyed import first_per_key
from storymill.operators.merging import SNAPSHOT_ORDER


def reposted_links(raw_items: DataFrame) -> DataFrame:
    """Return links submitted more than once, each with its earliest and highest-scoring submission."""
    items_with_id = raw_items.where(col("id").isNotNull()).select(
        *SNAPSHOT_ORDER, "id", "url", "by", "time", "score"
    )
    submissions = (
        first_per_key(items_with_id, ["id"], SNAPSHOT_ORDER)
        .withColumn("link", canonical_link(col("url")))
        .where(col("link").isNotNull())
    )
    # Both keys sort ascending with nulls last. Bitwise NOT reverses the score order without overflow.
    time_sort_key = struct(col("time").isNull(), "time", "id")
    score_sort_key = struct(col("score").isNull(), bitwise_not("score"), "id", "score")
    return (
        submissions.groupBy("link")
        .agg(
            count("*").alias("submissions"),
            count_distinct("by").alias("authors"),
            F.min(time_sort_key)["id"].alias("first_id"),
            F.min(score_sort_key)["id"].alias("best_id"),
            F.min(score_sort_key)["score"].alias("best_score"),
        )
        .where(col("submissions") > 1)
    )


def repost_clusters(raw_items: DataFrame) -> DataFrame:
    """Cluster ids connected directly or transitively by a shared URL or title, omitting unconnected ids."""
    match_keys = (
        raw_items.where(col("id").isNotNull())
        .unpivot("id", ["url", "title"], "field", "text")
        .where(trim("text") != "")
    )
    return connected_components(
        build_spanning_edges(match_keys, ["field", "text"], "id")
    ).select(
        col("node").alias("id"),
        col("lowest").alias("cluster_id"),
        col("size").alias("cluster_size"),
    )
