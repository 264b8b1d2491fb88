"""Refresh the tables aggregated by posting day. Days without stories are left unchanged."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from storymill.functions.timestamps import posting_date
from storymill.operators import rollup, sketches
from storymill.operators.calendar import collect_distinct_dates
from storymill.operators.quality import is_loaded_as_of
from storymill.sources.warehouse import Warehouse


def refresh_days(
    warehouse: Warehouse, days: Sequence[dt.date], *, stories: DataFrame | None = None
) -> DataFrame:
    """Recompute and upsert stats for the given posting days, and return those rows read back from the table.

    Reads the warehouse's stories table unless ``stories`` is given.
    """
    source = warehouse.stories.read() if stories is None else stories
    table = warehouse.daily_stats
    refreshed_days = table.upsert(
        rollup.daily_stats(rollup.filter_posted_on(source, days))
    )
    return rollup.filter_stats_by_date(table.read(), refreshed_days)


def refresh_run_dates(
    warehouse: Warehouse,
    stories: DataFrame,
    days: Sequence[dt.date],
    backfill_dates: Sequence[dt.date],
) -> DataFrame:
    """Refresh stats for stories posted on each run date, excluding those loaded by later dates of the backfill."""
    stories_as_of = stories.where(is_loaded_as_of(posting_date(), backfill_dates))
    return refresh_days(warehouse, days, stories=stories_as_of)


def repair_late_days(
    warehouse: Warehouse, run_dates: Sequence[dt.date]
) -> list[dt.date]:
    """Recompute stats for every posting day with stories loaded on the run dates, and return those days.

    The days are derived from the stories table, so this can run any time after a load, even in another process.
    """
    affected_days = collect_distinct_dates(
        warehouse.stories.loaded_on(run_dates), posting_date()
    )
    refresh_days(warehouse, affected_days)
    return affected_days


def refresh_author_counts(
    warehouse: Warehouse,
    days: Sequence[dt.date] | None = None,
    *,
    stories: DataFrame | None = None
) -> DataFrame:
    """Upsert author sketches for the given days (default: all), and return estimates for every stored day.

    Seven-day and cumulative counts come from merging stored sketches, so a new day reads only its own stories.
    """
    source = warehouse.stories.read() if stories is None else stories
    table = warehouse.author_sketches
    table.upsert(
        sketches.author_sketches(
            source if days is None else rollup.filter_posted_on(source, days)
        )
    )
    return sketches.estimate_distinct_authors(table.read())
