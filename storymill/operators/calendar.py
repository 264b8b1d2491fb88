"""Helpers for DataFrames with one row per date. Their size is bounded by the date range, not the story count."""

import datetime as dt
import heapq
from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    sequence,
    unix_date,
    when,
)

from storymill.schemas import DATE, columns
from storymill.session import create_report_df


def collect_distinct_dates(
    df: DataFrame, date_col: Column | str = "run_date"
) -> list[dt.date]:
    """Collect a column's distinct non-null dates in ascending order."""
    return sorted(
        day for (day,) in df.select(date_col).distinct().collect() if day is not None
    )


def get_covering_date_ranges(
    dates: Iterable[dt.date], max_ranges: int = 8
) -> list[tuple[dt.date, dt.date]]:
    """Return at most ``max_ranges`` inclusive ranges that cover all the dates with as few extra days as possible."""
    dates = sorted(set(dates))
    gaps = [
        (before, after)
        for before, after in pairwise(dates)
        if (after - before).days > 1
    ]
    largest_gaps = sorted(
        heapq.nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    starts = [*dates[:1], *(after for _, after in largest_gaps)]
    ends = [*(before for before, _ in largest_gaps), *dates[-1:]]
    return list(zip(starts, ends))


def create_run_date_df(spark: SparkSession, run_dates: Iterable[dt.date]) -> DataFrame:
    """Create a DataFrame with the given dates in a ``run_date`` column."""
    return create_report_df(
        spark, [(day,) for day in run_dates], columns(run_date=DATE)
    )


def fill_missing_dates(daily_df: DataFrame, date_col: str) -> DataFrame:
    """Add a row for each missing date between the first and the last, with all other columns null."""
    day = col(date_col)
    fill_end = coalesce(date_sub(lead(day).over(Window.orderBy(day)), 1), day)
    exploded = daily_df.withColumn("until", fill_end).withColumn(
        "filled", explode(sequence(day, "until"))
    )
    return exploded.select(
        col("filled").alias(date_col),
        *(
            when(col("filled") == day, col(name)).alias(name)
            for name in daily_df.columns
            if name != date_col
        ),
    )


def trailing_days_window(date_col: str, days: int | None = None) -> WindowSpec:
    """Return a window over the ``days`` calendar days ending on each row's date; cumulative by default."""
    start = Window.unboundedPreceding if days is None else 1 - days
    return Window.orderBy(unix_date(date_col)).rangeBetween(start, Window.currentRow)
