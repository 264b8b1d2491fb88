"""Approximate aggregations using sketches whose size is independent of the number of stories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from storymill.functions.links import has_domain, extract_domain
from storymill.operators.calendar import trailing_days_window
from storymill.operators.rollup import with_stat_date

# 2**15 HyperLogLog registers: at most 32 KB per day, for a standard error of about 0.6%.
_REGISTER_BITS = 15
# The quantile rank error is at most 1/2000 of a group's row count.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Tracking this many domains keeps the frequent-items sketch's count error below 0.05% of all rows.
_TRACKED_DOMAINS = 6000
# Partial sketches are first merged in this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def author_sketches(stories: DataFrame) -> DataFrame:
    """Compute the story count and a HyperLogLog sketch of authors for each posting date."""
    # Hash first, because the sketch would ignore an empty-string author.
    author_hash = when(col("by").isNotNull(), xxhash64("by"))
    return (
        with_stat_date(stories)
        .groupBy("stat_date")
        .agg(
            count("*").alias("story_count"),
            hll_sketch_agg(author_hash, _REGISTER_BITS).alias("authors"),
        )
    )


def estimate_distinct_authors(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct authors using only the daily sketches."""
    merged_sketch = hll_union_agg("authors")
    return sketches.select(
        "stat_date",
        "story_count",
        hll_sketch_estimate("authors").alias("authors_day"),
        hll_sketch_estimate(
            merged_sketch.over(trailing_days_window("stat_date", 7))
        ).alias("authors_7d"),
        hll_sketch_estimate(
            merged_sketch.over(trailing_days_window("stat_date"))
        ).alias("authors_to_date"),
    )


def score_quantiles(stories: DataFrame) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentile score per story type and posting hour."""
    quantiles = percentile_approx(
        "score", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        stories.where(col("score").isNotNull())
        .groupBy("story_type", "hour_posted")
        .agg(
            count("*").alias("story_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES))
        )
    )


def find_frequent_domains(
    raw_items: DataFrame, min_share: float = 0.005, tolerance: float = 0.0005
) -> DataFrame:
    """Return domains with roughly ``min_share`` or more of all linked items, with counts estimated in one pass.

    The threshold is lowered by ``tolerance`` so that an underestimate cannot exclude a frequent domain.
    """
    threshold = min_share - tolerance
    partial_sketches = (
        raw_items.select(extract_domain(col("url")).alias("domain"))
        .where(has_domain())
        .groupBy(pmod(spark_partition_id(), _MERGE_GROUPS))
        .agg(
            call_function(
                "approx_top_k_accumulate", col("domain"), lit(_TRACKED_DOMAINS)
            ).alias("sketch"),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input yields no rows: Spark cannot combine zero sketches.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        call_function(
            "approx_top_k_combine", col("sketch"), lit(_TRACKED_DOMAINS)
        ).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    # At most 1/threshold domains can reach the threshold; request twice as many to allow for overestimates.
    top_domains = call_function(
        "approx_top_k_estimate", col("sketch"), lit(int(2 / threshold))
    )
    return merged_sketch.select(
        inline(top_domains).alias("domain", "estimated_rows"), "total_rows"
    ).where(col("estimated_rows") >= threshold * col("total_rows"))
