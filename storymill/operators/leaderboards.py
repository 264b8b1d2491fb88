"""Leaderboards for stories, types, hours and domains. All rankings break ties deterministically.

Counts include stories with a null score, while means exclude them. When stories or hours are ranked by
score, nulls sort first, matching a descending sort in a relational database.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count_distinct,
    desc,
    desc_nulls_first,
    grouping_id,
    struct,
    try_divide,
)

from storymill.functions.links import has_domain
from storymill.functions.measures import total
from storymill.functions.timestamps import is_weekend, posting_date, timestamp
from storymill.operators.keyed import add_row_number, top_n_per_group, top_n_rows
from storymill.operators.rollup import with_stat_date
from storymill.sources.scratch import checkpoint_frame


def type_distribution(stories: DataFrame) -> DataFrame:
    """Return the story count and mean score per story type, ordered by descending count."""
    return _rank_types_by_count(_count_and_mean(stories, "story_type"))


def hour_distribution(stories: DataFrame) -> DataFrame:
    """Return the story count and mean score per posting hour, ordered by hour."""
    return _order_by_hour(_count_and_mean(stories, "hour_posted"))


def distributions_and_totals(
    stories: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Derive ``type_distribution``, ``hour_distribution`` and ``totals`` from one small, eagerly computed aggregate."""
    base_stats = checkpoint_frame(
        stories.groupBy("story_type", "hour_posted").agg(
            F.count("*").alias("stories"),
            F.count("score").alias("scored"),
            F.sum("score").alias("points"),
            F.max("score").alias("max_score"),
        )
    )
    count = total("stories")
    mean = try_divide(F.sum("points"), F.sum("scored")).alias("avg_score")
    type_stats, hour_stats = (
        base_stats.groupBy(key).agg(count.alias("story_count"), mean)
        for key in ("story_type", "hour_posted")
    )
    overall = base_stats.agg(
        count.alias("total_stories"), mean, F.max("max_score").alias("max_score")
    )
    author_count = stories.agg(count_distinct("by")).scalar()
    return (
        _rank_types_by_count(type_stats),
        _order_by_hour(hour_stats),
        overall.withColumn("unique_authors", author_count),
    )


def hours_by_score(stories: DataFrame) -> DataFrame:
    """Return the post count and mean score per posting hour, ordered by descending mean score."""
    hour_stats = _count_and_mean(stories, "hour_posted").withColumnRenamed(
        "story_count", "posts"
    )
    return add_row_number(
        hour_stats,
        [desc_nulls_first("avg_score"), asc_nulls_last("hour_posted")],
        "position",
    )


def best_hour(stories: DataFrame) -> DataFrame:
    """Return the hour with the highest mean score, breaking ties by earliest hour."""
    hour_stats = _count_and_mean(
        stories.dropna(subset=["hour_posted", "score"]), "hour_posted"
    )
    return (
        hour_stats.drop("story_count")
        .orderBy(desc("avg_score"), "hour_posted")
        .limit(1)
    )


def top_domains(
    stories: DataFrame, limit: int = 15, *, keep_hostless: bool = False
) -> DataFrame:
    """Return the top domains by story count. With ``keep_hostless``, URLs without a host are grouped under ''."""
    linked_stories = stories.where(
        col("domain").isNotNull() if keep_hostless else has_domain()
    )
    return top_n_rows(
        _count_and_mean(linked_stories, "domain"),
        [desc("story_count"), "domain"],
        limit,
        "position",
    )


def top_stories(stories: DataFrame, limit: int = 20) -> DataFrame:
    """Return the highest-scoring stories, ranked from 1, breaking ties by lowest id."""
    ranked = top_n_rows(stories, [desc_nulls_first("score"), "id"], limit)
    return ranked.select(
        "rank", "id", "title", "score", col("by").alias("author"), "domain", "posted_at"
    )


def filter_posted_since(stories: DataFrame, today: dt.date, days: int = 7) -> DataFrame:
    """Keep stories posted at or after midnight ``days`` days before ``today``, with no upper bound."""
    return stories.where(col("posted_at") >= timestamp(today - dt.timedelta(days=days)))


def top_stories_of_week(
    stories: DataFrame, today: dt.date, limit: int = 10
) -> DataFrame:
    """Return the highest-scoring stories of the past week."""
    return top_stories(filter_posted_since(stories, today), limit).drop("posted_at")


def top_stories_by_day(stories: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top stories per posting date and story type, with the group size. Null scores are excluded."""
    group_cols = ["stat_date", "story_type"]
    scored = (
        with_stat_date(stories)
        .where(col("score").isNotNull())
        .select(*group_cols, "id", "title", "score")
    )
    ranked = top_n_per_group(scored, group_cols, [desc("score"), "id"], limit)
    # A struct join key is null-safe, so rows with a null story type still match.
    join_key = struct(*group_cols).alias("group")
    sizes = (
        scored.groupBy(*group_cols)
        .count()
        .select(join_key, col("count").alias("group_size"))
    )
    return (
        ranked.select("*", join_key)
        .join(sizes, "group")
        .select(*group_cols, "rank", "id", "title", "score", "group_size")
    )


def totals(stories: DataFrame) -> DataFrame:
    """Return a single row with the story count, mean and maximum score, and exact distinct author count."""
    return stories.agg(
        F.count("*").alias("total_stories"),
        avg("score").alias("avg_score"),
        F.max("score").alias("max_score"),
        count_distinct("by").alias("unique_authors"),
    )


def compute_overall_stats(stories: DataFrame, stored_stats: DataFrame) -> DataFrame:
    """Return the latest rollup date followed by the ``totals`` columns."""
    latest_stat_date = stored_stats.agg(F.max("stat_date")).scalar()
    return totals(stories).select(latest_stat_date.alias("latest_stat_date"), "*")


def recent_days(stored_stats: DataFrame, limit: int = 30) -> DataFrame:
    """Return the most recent stored daily statistics, with ``position`` numbered from the newest."""
    return top_n_rows(stored_stats, [desc("stat_date")], limit, "position")


def latest_posting_dates(stories: DataFrame, limit: int = 7) -> DataFrame:
    """Return story counts for the latest posting dates that have stories. A null date sorts first."""
    daily_counts = stories.groupBy(posting_date().alias("posted_date")).agg(
        F.count("*").alias("story_count")
    )
    return daily_counts.orderBy(desc_nulls_first("posted_date")).limit(limit)


def posting_time_cube(stories: DataFrame) -> DataFrame:
    """Compute story count, mean score and distinct authors over a cube of story type, weekend flag and hour.

    ``level`` is the grouping id, adding 4, 2 and 1 respectively for each rolled-up dimension. Spark counts
    distinct authors by grouping on them first, so even the grand total is distributed across all tasks.
    """
    dimensions = ["story_type", "is_weekend", "hour_posted"]
    cube = (
        stories.withColumn("is_weekend", is_weekend(col("posted_at")))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            F.count("*").alias("story_count"),
            avg("score").alias("avg_score"),
            count_distinct("by").alias("unique_authors"),
        )
    )
    return cube.select(
        "level", *dimensions, "story_count", "avg_score", "unique_authors"
    )


def _count_and_mean(stories: DataFrame, key: str) -> DataFrame:
    return stories.groupBy(key).agg(
        F.count("*").alias("story_count"), avg("score").alias("avg_score")
    )


def _rank_types_by_count(type_stats: DataFrame) -> DataFrame:
    return add_row_number(
        type_stats, [desc("story_count"), asc_nulls_last("story_type")], "position"
    )


def _order_by_hour(hour_stats: DataFrame) -> DataFrame:
    return add_row_number(hour_stats, [asc_nulls_last("hour_posted")], "position")
