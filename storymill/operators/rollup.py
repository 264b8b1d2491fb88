"""Aggregate stories into one row of statistics per posting date."""

import datetime as dt
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, try_divide, when

from storymill.functions.links import has_domain
from storymill.functions.measures import (
    most_frequent,
    coalesce_not_available,
    coalesce_zero,
    rounded_mean,
)
from storymill.functions.timestamps import date_in, posting_date
from storymill.operators.calendar import get_covering_date_ranges

# Stored and recomputed means match if they differ by less than half a unit in the last stored decimal place.
_MEAN_TOLERANCE = 0.005


def filter_posted_on(stories: DataFrame, dates: Iterable[dt.date]) -> DataFrame:
    """Return the stories posted on any of the given dates.

    Only range predicates are pushed down to the scan, so the dates are also expressed as a few ranges. Using
    several keeps an outlier, such as 1970-01-01 from a timestamp of 0, from causing a full history scan.
    """
    dates = list(dates)
    range_filters = (
        posting_date().between(start, end)
        for start, end in get_covering_date_ranges(dates)
    )
    return stories.where(
        reduce(operator.or_, range_filters, lit(False)) & date_in("posted_at", dates)
    )


def with_stat_date(stories: DataFrame) -> DataFrame:
    """Add the posting date as ``stat_date``, dropping stories that have no posting time."""
    return stories.where(col("posted_at").isNotNull()).withColumn(
        "stat_date", posting_date()
    )


def daily_stats(stories: DataFrame) -> DataFrame:
    """Compute the story count, mean score, top domain and most active author for each day with stories."""
    return stats_from_aggregates(compute_daily_aggregates(stories))


def compute_daily_aggregates(stories: DataFrame) -> DataFrame:
    """Compute counts and score sums per ``day``, and per ``domain`` and ``author`` within each day.

    All three facets come from a single scan, and a very large day is distributed across its domains and authors.
    Streaming input is also supported.
    """
    facets = with_stat_date(stories).select(
        "stat_date",
        "score",
        lit(None).cast("string").alias("day"),
        when(has_domain(), col("domain")).alias("domain"),
        col("by").alias("author"),
    )
    return (
        facets.unpivot(
            ["stat_date", "score"], ["day", "domain", "author"], "facet", "value"
        )
        .groupBy("stat_date", "facet", "value")
        .agg(
            count("*").alias("stories"),
            count("score").alias("scored"),
            F.sum("score").alias("points"),
        )
    )


def stats_from_aggregates(aggregates: DataFrame) -> DataFrame:
    """Roll facet aggregates up to one row per day. Counts only increase, so stale aggregates have no effect."""
    facet = col("facet")
    value = col("value")
    story_count = col("stories")
    day_totals = F.max(when(facet == "day", struct("stories", "scored", "points")))
    return aggregates.groupBy("stat_date").agg(
        day_totals["stories"].cast("int").alias("total_stories"),
        rounded_mean(day_totals["points"], day_totals["scored"]).alias("avg_score"),
        coalesce_not_available(
            most_frequent(when(facet == "domain", value), story_count)
        ).alias("top_domain"),
        coalesce_not_available(
            most_frequent(when(facet == "author", value), story_count)
        ).alias("most_active_author"),
    )


def daily_metrics(stories: DataFrame) -> DataFrame:
    """Compute each day's story count and mean score, rounded to two decimal places."""
    return (
        with_stat_date(stories)
        .groupBy("stat_date")
        .agg(
            count("*").alias("total_stories"),
            rounded_mean(F.sum("score"), count("score")).alias("avg_score"),
        )
    )


def compute_daily_mode(stories: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Return each day's most frequent non-null ``value`` as ``output_col``, with its story count."""
    counts = (
        with_stat_date(stories)
        .where(value.isNotNull())
        .groupBy("stat_date", value.alias(output_col))
        .count()
    )
    return counts.groupBy("stat_date").agg(
        most_frequent(col(output_col), col("count")).alias(output_col),
        F.max("count").alias("story_count"),
    )


def filter_stats_by_date(
    stored_stats: DataFrame, dates: Iterable[dt.date]
) -> DataFrame:
    """Return the stored statistics for the given dates."""
    return stored_stats.where(date_in("stat_date", dates))


def audit_daily_stats(stored_stats: DataFrame, stories: DataFrame) -> DataFrame:
    """Reconcile stored stats with the stories, marking each day ``missing``, ``orphan``, ``current`` or ``stale``."""
    stored = stored_stats.select(
        "stat_date",
        lit(True).alias("is_stored"),
        col("total_stories").alias("stored_stories"),
        col("avg_score").alias("stored_avg"),
    )
    actual = daily_metrics(stories).toDF("stat_date", "actual_stories", "actual_avg")
    stored_avg = col("stored_avg")
    actual_avg = col("actual_avg")
    means_match = stored_avg.eqNullSafe(actual_avg) | (
        F.abs(stored_avg - actual_avg) < _MEAN_TOLERANCE
    )
    status = (
        when(col("is_stored").isNull(), "missing")
        .when(col("actual_stories").isNull(), "orphan")
        .when((col("stored_stories") == col("actual_stories")) & means_match, "current")
        .otherwise("stale")
    )
    return stored.join(actual, "stat_date", "full").select(
        "stat_date",
        "stored_stories",
        coalesce_zero("actual_stories").alias("actual_stories"),
        "stored_avg",
        "actual_avg",
        status.alias("status"),
        try_divide("stored_stories", "actual_stories").alias("coverage"),
    )
