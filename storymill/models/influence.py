"""Influence scores from weighted PageRank on the bipartite author-domain graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, split

from storymill.functions.links import has_domain
from storymill.operators.skew import SaltedRows
from storymill.sources.scratch import delete_materialized, materialize_to_parquet

# Iterations between checkpoints. Truncating lineage bounds both plan size and recomputation after executor loss.
_CHECKPOINT_INTERVAL = 5


def compute_influence_scores(
    stories: DataFrame, iterations: int = 15, damping: float = 0.85
) -> DataFrame:
    """Compute the influence of every author and domain. Scores start at 1, and their sum stays constant.

    In each iteration, a node distributes its score to its neighbours in proportion to edge weight (story
    count). Its new score is ``1 - damping`` plus ``damping`` times the sum of its incoming contributions.
    """
    pair_counts = materialize_to_parquet(
        stories.where(col("by").isNotNull() & has_domain())
        .groupBy("by", "domain")
        .agg(count("*").alias("weight"))
    )
    author_node = concat(lit("author:"), "by")
    domain_node = concat(lit("domain:"), "domain")
    forward_edges = pair_counts.select(
        author_node.alias("node"), domain_node.alias("neighbour"), "weight"
    )
    edges = forward_edges.union(forward_edges.select("neighbour", "node", "weight"))

    nodes = edges.groupBy("node").agg(
        F.sum("weight").alias("story_count"), lit(1.0).alias("influence")
    )
    contribution_sum = F.sum(col("influence") * col("weight") / col("story_count"))
    checkpoints: list[DataFrame] = []
    with SaltedRows(edges, "node") as salted_edges:
        for iteration in range(1, iterations + 1):
            nodes = (
                salted_edges.join(nodes)
                .groupBy(col("neighbour").alias("node"))
                .agg(
                    F.sum("weight").alias("story_count"),
                    (1 - damping + damping * contribution_sum).alias("influence"),
                )
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                nodes = materialize_to_parquet(nodes)
                delete_materialized(*checkpoints)
                checkpoints = [nodes]

    kind_and_name = split("node", ":", 2)
    return nodes.select(
        kind_and_name[0].alias("kind"),
        kind_and_name[1].alias("name"),
        "story_count",
        "influence",
    )
