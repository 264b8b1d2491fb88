"""Forecast hourly story counts from historical weekly and daily seasonality."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, hour, lit, median, weekday

from storymill.functions.measures import coalesce_zero
from storymill.functions.timestamps import at_hour
from storymill.operators.keyed import top_n_per_group
from storymill.operators.rollup import with_stat_date
from storymill.sources.scratch import checkpoint_frame


def forecast_volume(
    stories: DataFrame, start: dt.date, days: int = 7, lookback_weeks: int = 5
) -> DataFrame:
    """Return actual and forecast hourly counts for ``days`` days from ``start``, forecasting from earlier stories.

    The daily total is the median for the same weekday in recent weeks, which is robust to spikes.
    Days with no stories are treated as ingestion gaps and skipped. The total is distributed across
    hours by each hour's share of all earlier stories.
    """
    hourly = checkpoint_frame(
        with_stat_date(stories)
        .groupBy("stat_date", hour("posted_at").alias("hour"))
        .count()
    )
    history = hourly.where(col("stat_date") < start)

    daily = history.groupBy("stat_date", weekday("stat_date").alias("weekday")).agg(
        F.sum("count").alias("count")
    )
    recent_days = top_n_per_group(
        daily, ["weekday"], [desc("stat_date")], lookback_weeks
    )
    weekday_totals = recent_days.groupBy("weekday").agg(
        median("count").alias("day_total")
    )
    hour_shares = (
        history.groupBy("hour")
        .agg(F.sum("count").alias("count"))
        .select(
            "hour",
            (col("count") / F.sum("count").over(Window.partitionBy())).alias("share"),
        )
    )

    hour_start = at_hour(lit(start), col("id"))
    horizon = stories.sparkSession.range(24 * days, numPartitions=1).select(
        hour_start.alias("hour_start"),
        hour_start.cast("date").alias("stat_date"),
        weekday(hour_start.cast("date")).alias("weekday"),
        hour(hour_start).alias("hour"),
    )
    return (
        horizon.join(hourly, ["stat_date", "hour"], "left")
        .join(weekday_totals, "weekday", "left")
        .join(hour_shares, "hour", "left")
        .select(
            "hour_start",
            coalesce_zero("count").alias("actual"),
            coalesce_zero(col("day_total") * col("share")).alias("forecast"),
        )
    )
