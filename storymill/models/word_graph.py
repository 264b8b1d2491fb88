"""Detect communities of words that co-occur in titles more often than expected by chance.

Every word is a node, and all counts stay distributed. Each word starts in a singleton community. In each
iteration, every word moves to the community with the strongest co-occurrence evidence. Evidence is aggregated over
a community's words, so a few frequent pairs attract the rarer words of the same topic. Iteration stops when the
total evidence stops increasing; the number of communities is not set in advance.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from storymill.operators.skew import HotKeys
from storymill.sources.scratch import delete_materialized, materialize_to_parquet

# Each word is paired with at most this many following words, so the cost is linear in title length.
COOCCURRENCE_WINDOW = 12
# Words are related if their ratio of observed to expected co-occurrences exceeds this. A lift slightly above 1 is
# common among unrelated words, because long titles inflate the co-occurrence counts of all their words.
MIN_LIFT = 4 / 3
_TOLERANCE = 1e-3


def detect_word_communities(titles: DataFrame) -> DataFrame:
    """Return every ``word`` in a non-singleton community, given a ``tokens`` column of each title's distinct words.

    Each row also has its ``community``, the ``share`` of titles containing it, and ``fixedness``: its strongest
    chance-corrected collocation with any one other word, from 0 to 1. Duplicate titles count once.
    """
    distinct_titles = materialize_to_parquet(
        titles.select("tokens").where(size("tokens") > 0).distinct()
    )
    occurrences = distinct_titles.select(explode("tokens").alias("word"))
    word_counts = materialize_to_parquet(
        occurrences.groupBy("word").agg(F.count("*").alias("titles"))
    )
    pairs = materialize_to_parquet(_count_cooccurrences(distinct_titles))
    num_titles = distinct_titles.count()
    threshold = math.log(max(word_counts.count(), 2))
    hot_nodes = HotKeys.of(pairs, "node")

    nodes = word_counts.select(xxhash64("word").alias("node"), "word", "titles")
    members = materialize_to_parquet(
        nodes.select(
            "node",
            "titles",
            col("node").alias("community"),
            col("titles").alias("size"),
        )
    )
    evidence = 0.0
    for iteration in count():
        reassigned = materialize_to_parquet(
            _select_best_communities(
                members, pairs, hot_nodes, num_titles, threshold, iteration
            )
        )
        delete_materialized(members)
        members = _with_community_sizes(reassigned)
        previous_evidence = evidence
        evidence = reassigned.agg(F.sum("evidence")).first()[0] or 0.0
        delete_materialized(reassigned)
        if evidence <= previous_evidence * (1 + _TOLERANCE):
            break

    non_singletons = members.where(col("size") > col("titles")).select(
        "node", "community"
    )
    word_stats = nodes.join(non_singletons, "node").join(
        _compute_collocation_strength(members, pairs, hot_nodes, num_titles), "node"
    )
    result = materialize_to_parquet(
        word_stats.select(
            "word",
            "community",
            (col("titles") / num_titles).alias("share"),
            "fixedness",
        )
    )
    delete_materialized(distinct_titles, word_counts, pairs, members)
    return result


def _count_cooccurrences(titles: DataFrame) -> DataFrame:
    """Count the titles (``met``) in which each ``node`` and ``other`` co-occur, emitting both directions."""
    hashed = titles.select(
        transform("tokens", lambda word: xxhash64(word)).alias("nodes")
    )
    hashed = hashed.select("nodes", posexplode("nodes").alias("place", "a"))
    pairs = hashed.select(
        "a", explode(F.slice("nodes", col("place") + 2, COOCCURRENCE_WINDOW)).alias("b")
    )
    counts = pairs.groupBy(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).agg(F.count("*").alias("met"))
    directions = (
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    )
    return counts.select(inline(array(*directions)), "met")


def _select_best_communities(
    members: DataFrame,
    pairs: DataFrame,
    hot_nodes: HotKeys,
    num_titles: int,
    threshold: float,
    iteration: int,
) -> DataFrame:
    """Return each word's next ``community`` and its ``evidence``, using a singleton if none exceeds the threshold."""
    neighbours = members.select(
        col("node").alias("other"), struct("size", "community").alias("offer")
    )
    cooccurrences = (
        hot_nodes.join(pairs, neighbours, "other")
        .groupBy("node", "offer")
        .agg(F.sum("met").alias("met"))
    )
    current_community = struct("size", "community")
    size_excluding_self = col("offer.size") - when(
        col("offer") == current_community, col("titles")
    ).otherwise(0)
    evidence = _poisson_surprisal(
        col("met") - 1, MIN_LIFT * col("titles") * size_excluding_self / num_titles
    )
    candidates = (
        hot_nodes.join(cooccurrences, members, "node")
        .withColumn("evidence", evidence)
        .where(col("evidence") > threshold)
    )

    # Only allow moves to larger communities (ties broken by id), or two could swap words indefinitely.
    eligible = candidates.where(col("offer") >= current_community).select(
        "node", "titles", "evidence", "offer.community"
    )
    singleton_id = when(col("size") == col("titles"), col("community")).otherwise(
        xxhash64("node", lit(iteration))
    )
    with_fallback = eligible.union(
        members.select("node", "titles", lit(0.0), singleton_id)
    )
    best = with_fallback.groupBy("node", "titles").agg(
        F.max(struct("evidence", "community")).alias("best")
    )
    return best.select("node", "titles", "best.*")


def _poisson_surprisal(observed: Column, expected: Column) -> Column:
    """Return the negative log of the Chernoff bound on the Poisson upper tail; null unless observed > expected."""
    return when(
        observed > expected,
        observed * log(try_divide(observed, expected)) - observed + expected,
    )


def _with_community_sizes(members: DataFrame) -> DataFrame:
    """Add the ``size`` of each word's community: the sum of its words' title counts."""
    sizes = members.groupBy("community").agg(
        F.count("*").alias("words"), F.sum("titles").alias("size")
    )
    hot_communities = HotKeys.from_counts(sizes.drop("size"), members.count())
    return materialize_to_parquet(
        hot_communities.join(members.drop("evidence"), sizes.drop("words"), "community")
    )


def _compute_collocation_strength(
    members: DataFrame, pairs: DataFrame, hot_nodes: HotKeys, num_titles: int
) -> DataFrame:
    base_rates = members.select(
        col("node").alias("other"), (col("titles") / num_titles).alias("chance")
    )
    pair_stats = hot_nodes.join(
        hot_nodes.join(pairs, base_rates, "other"),
        members.select("node", "titles"),
        "node",
    )
    # Floor the denominator at 0.5 so that a word found in nearly every title does not count as a strong collocate.
    strength = (col("met") / col("titles") - col("chance")) / greatest(
        1 - col("chance"), lit(0.5)
    )
    return pair_stats.groupBy("node").agg(
        greatest(F.max(strength), lit(0.0)).alias("fixedness")
    )
