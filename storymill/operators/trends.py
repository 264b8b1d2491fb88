"""Daily and weekly trends in story volume, domains and title words."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    desc,
    explode,
    greatest,
    lag,
    least,
    struct,
    try_divide,
    unix_date,
    when,
)

from storymill.functions.links import has_domain
from storymill.functions.measures import coalesce_zero
from storymill.functions.text import distinct_words
from storymill.functions.timestamps import posting_week
from storymill.operators.calendar import fill_missing_dates, trailing_days_window
from storymill.operators.keyed import top_n_per_group
from storymill.operators.rollup import with_stat_date
from storymill.sources.scratch import materialize_to_parquet

WEEK = 7


def rolling_trend(stories: DataFrame) -> DataFrame:
    """Return gap-filled daily volume with rolling seven-day, cumulative and week-over-week metrics."""
    week_window = trailing_days_window("stat_date", WEEK)
    count = col("total_stories")
    return _daily_volume(stories).select(
        "stat_date",
        count,
        F.sum(count).over(week_window).alias("stories_7d"),
        try_divide(
            F.sum("points").over(week_window), F.sum("scored").over(week_window)
        ).alias("avg_score_7d"),
        F.sum(count).over(trailing_days_window("stat_date")).alias("running_stories"),
        (count - lag(count, WEEK).over(Window.orderBy("stat_date"))).alias(
            "week_change"
        ),
    )


def volume_alerts(stories: DataFrame, factor: float = 2) -> DataFrame:
    """Flag days with no stories, or with volume above ``baseline * factor`` or below ``baseline / factor``.

    The baseline is the median count for the same weekday over the previous four weeks.
    """
    count = col("total_stories")
    baseline = col("baseline")
    lagged_counts = [
        lag(count, weeks * WEEK).over(Window.orderBy("stat_date"))
        for weeks in (1, 2, 3, 4)
    ]
    median = (sum(lagged_counts) - least(*lagged_counts) - greatest(*lagged_counts)) / 2
    alert = (
        when(count == 0, "gap")
        .when(baseline.isNull(), "no_baseline")
        .when(count > baseline * factor, "surge")
        .when(count < baseline / factor, "drop")
        .otherwise("ok")
    )
    return (
        _daily_volume(stories)
        .select("stat_date", count, median.alias("baseline"))
        .withColumn("alert", alert)
    )


def weekly_domain_ranks(stories: DataFrame, limit: int = 15) -> DataFrame:
    """Return each week's top domains, with their share and their previous week's rank among all domains.

    Ranking all of a week's domains would sort them in a single task. Instead, a top domain's previous rank is
    computed by counting the domains ahead of it, which parallelizes across tasks. Each broadcast DataFrame
    has at most ``limit`` rows per week.
    """
    counts = materialize_to_parquet(
        stories.where(col("posted_at").isNotNull() & has_domain())
        .groupBy(posting_week().alias("week_start"), "domain")
        .agg(F.count("*").alias("story_count"))
    )
    top_domains = top_n_per_group(
        counts, ["week_start"], [desc("story_count"), "domain"], limit
    )
    weekly_totals = counts.groupBy("week_start").agg(
        F.sum("story_count").alias("week_size")
    )

    # "standing" is an ascending sort key: a lower value means a better rank.
    previous_week = counts.select(
        date_add("week_start", WEEK).alias("week_start"),
        "domain",
        struct((-col("story_count")).alias("deficit"), "domain").alias("standing"),
    )
    join_keys = ["week_start", "domain"]
    top_domain_history = previous_week.join(
        broadcast(top_domains.select(join_keys)), join_keys, "left_semi"
    )
    previous_ranks = (
        previous_week.select("week_start", col("standing").alias("rival"))
        .join(broadcast(top_domain_history), "week_start")
        .where(col("rival") <= col("standing"))
        .groupBy(join_keys)
        .agg(F.count("*").alias("previous_rank"))
    )
    return (
        top_domains.join(weekly_totals, "week_start")
        .join(previous_ranks, join_keys, "left")
        .select(
            "week_start",
            "rank",
            "domain",
            "story_count",
            (col("story_count") / col("week_size")).alias("share"),
            "previous_rank",
        )
    )


def trending_words(
    stories: DataFrame, limit: int = 10, min_stories: int = 3
) -> DataFrame:
    """Return each week's title words with the highest week-over-week growth in story count."""
    titles = stories.where(
        col("title").isNotNull() & col("posted_at").isNotNull()
    ).select(posting_week().alias("week_start"), "title")
    counts = (
        titles.select("week_start", explode(distinct_words(col("title"))).alias("word"))
        .groupBy("week_start", "word")
        .agg(F.count("*").alias("story_count"))
    )
    previous_week_window = (
        Window.partitionBy("word")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-WEEK, -WEEK)
    )
    # One row per week, so it is safe to broadcast.
    comparable_weeks = titles.select(
        date_add("week_start", WEEK).alias("week_start")
    ).distinct()
    word_growth = (
        counts.withColumn(
            "previous_count",
            coalesce_zero(F.sum("story_count").over(previous_week_window)),
        )
        .where(col("story_count") >= min_stories)
        .join(broadcast(comparable_weeks), "week_start", "left_semi")
        .withColumn("growth", (col("story_count") + 1) / (col("previous_count") + 1))
    )
    return top_n_per_group(
        word_growth, ["week_start"], [desc("growth"), "word"], limit
    ).select("week_start", "rank", "word", "story_count", "previous_count", "growth")


def _daily_volume(stories: DataFrame) -> DataFrame:
    """Return one row per day from the first posting to the last, small enough for an unpartitioned window."""
    daily_totals = (
        with_stat_date(stories)
        .groupBy("stat_date")
        .agg(
            F.count("*").alias("total_stories"),
            F.count("score").alias("scored"),
            F.sum("score").alias("points"),
        )
    )
    return fill_missing_dates(daily_totals, "stat_date").fillna(0, ["total_stories"])
