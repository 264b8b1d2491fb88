"""Exact per-author and per-domain statistics that avoid sending all of a skewed key's stories to one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, row_number, unix_date, when

from storymill.functions.links import has_domain
from storymill.functions.measures import most_frequent, total
from storymill.functions.timestamps import posting_date


def author_profiles(stories: DataFrame) -> DataFrame:
    """Return each author's story count, total score, active days, longest daily streak and top domain share."""
    authored_stories = stories.where(col("by").isNotNull()).withColumnRenamed(
        "by", "author"
    )
    daily_stats = authored_stories.groupBy("author", posting_date().alias("day")).agg(
        count("*").alias("stories"), F.sum("score").alias("points")
    )
    # Gaps and islands: date minus row number is constant across an author's consecutive days.
    streak_id = unix_date("day") - row_number().over(
        Window.partitionBy("author").orderBy("day")
    )
    activity = (
        daily_stats.withColumn("streak", streak_id)
        .groupBy("author", "streak")
        .agg(
            F.sum("stories").alias("stories"),
            F.sum("points").alias("points"),
            count("day").alias("days"),
        )
        .groupBy("author")
        .agg(
            F.sum("stories").alias("story_count"),
            total("points").alias("total_score"),
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
        )
    )
    top_domains = (
        authored_stories.where(has_domain())
        .groupBy("author", "domain")
        .count()
        .groupBy("author")
        .agg(
            most_frequent(col("domain"), col("count")).alias("top_domain"),
            F.max("count").alias("on_domain"),
        )
    )
    return (
        activity.join(top_domains, "author", "left")
        .withColumn("top_domain_share", col("on_domain") / col("story_count"))
        .drop("on_domain")
    )


def domain_percentiles(stories: DataFrame, min_stories: int = 5) -> DataFrame:
    """Compute each domain's mean, exact median and exact 90th percentile score.

    These are derived from a histogram, so each window partition has one row per distinct score, not per story.
    """
    histogram = (
        stories.where(has_domain() & col("score").isNotNull())
        .groupBy("domain", "score")
        .count()
    )
    cumulative_window = Window.partitionBy("domain").orderBy("score")
    domain_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("count").over(cumulative_window),
            "story_count": F.sum("count").over(domain_window),
        }
    )
    return (
        cumulative.where(col("story_count") >= min_stories)
        .groupBy("domain", "story_count")
        .agg(
            (F.sum(col("score") * col("count")) / col("story_count")).alias(
                "avg_score"
            ),
            _percentile(0.5).alias("median_score"),
            _percentile(0.9).alias("p90_score"),
        )
    )


def _percentile(quantile: float) -> Column:
    """Return the score at ``quantile`` of a cumulative histogram, using linear interpolation."""
    position = quantile * (col("story_count") - 1)
    lower, upper = (
        F.min(when(col("up_to") > index, col("score"))).cast("double")
        for index in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * (position - floor(position))
