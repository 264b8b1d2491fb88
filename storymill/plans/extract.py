"""Extract one raw snapshot per run date from landed feed and item responses."""

import datetime as dt
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from storymill.functions.timestamps import date_in
from storymill.operators.calendar import create_run_date_df
from storymill.operators.feeds import candidates
from storymill.operators.items import fetched_stories
from storymill.operators.quality import raw_report
from storymill.plans.gates import GateReport
from storymill.plans.mirror import Mirror, mirror_snapshots
from storymill.session import cached
from storymill.settings import DEFAULT_SETTINGS, Settings
from storymill.sources.snapshots import RawSnapshots
from storymill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REUSED = "reused"
EXTRACTED = "extracted"
FAILED = "failed"


class ExtractionResult(NamedTuple):
    """A run date's extraction status and snapshot row count (None on failure)."""

    run_date: dt.date
    action: str
    rows: int | None


def extract(
    warehouse: Warehouse,
    feed_responses: DataFrame,
    item_responses: DataFrame,
    run_dates: Sequence[dt.date],
    *,
    mirror: Mirror | None = None,
    advise: bool = True,
    settings: Settings = DEFAULT_SETTINGS,
) -> list[ExtractionResult]:
    """Write a raw snapshot for each run date that does not already have a valid one with enough rows.

    A date with too few stories is not written and keeps its existing files. Write failures raise.
    With ``advise``, the raw quality checks run on the new snapshots and are logged, but are non-blocking.
    """
    raw = warehouse.raw
    reused_counts, saved_counts = find_reusable_snapshots(raw, run_dates, settings), {}
    if pending_dates := [day for day in run_dates if day not in reused_counts]:
        is_pending = date_in("run_date", pending_dates)
        candidate_ids = candidates(
            feed_responses.where(is_pending), settings.feed_limits
        )
        stories = fetched_stories(
            candidate_ids, item_responses.where(is_pending), warehouse.item_schema
        )
        saved_counts = _save(
            raw,
            stories.withColumnRenamed("response_id", "record_no"),
            pending_dates,
            advise,
            settings,
        )
    if reused_counts or saved_counts:
        # An earlier run may have stopped between saving a snapshot and backing it up.
        mirror_snapshots(raw, list(saved_counts), mirror, if_absent=list(reused_counts))

    results = {day: ExtractionResult(day, FAILED, None) for day in sorted(run_dates)}
    results.update(
        {
            day: ExtractionResult(day, REUSED, count)
            for day, count in reused_counts.items()
        }
    )
    results.update(
        {
            day: ExtractionResult(day, EXTRACTED, count)
            for day, count in saved_counts.items()
        }
    )
    return list(results.values())


def find_reusable_snapshots(
    raw: RawSnapshots,
    run_dates: Sequence[dt.date],
    settings: Settings = DEFAULT_SETTINGS,
) -> dict[dt.date, int]:
    """Return row counts by run date for stored snapshots that have enough rows and no corrupt records."""
    stored_dates = raw.dates(among=run_dates)
    if not stored_dates:
        return {}
    snapshot_stats = (
        raw.scan(stored_dates)
        .groupBy("run_date")
        .agg(F.count("*"), bool_or("corrupt"))
        .collect()
    )
    return {
        day: count
        for day, count, is_corrupt in snapshot_stats
        if count >= settings.min_raw_rows and not is_corrupt
    }


def _save(
    raw: RawSnapshots,
    stories: DataFrame,
    run_dates: Sequence[dt.date],
    advise: bool,
    settings: Settings,
) -> dict[dt.date, int]:
    """Write snapshots for the dates that have enough stories, and return their row counts."""
    with cached(stories):
        fetched_counts = dict(stories.groupBy("run_date").count().collect())
        eligible_counts = {
            day: count
            for day, count in fetched_counts.items()
            if count >= settings.min_extracted_stories
        }
        for day in run_dates:
            if day not in eligible_counts:
                log.error(
                    "%s: only %d stories were fetched, so nothing is saved",
                    day,
                    fetched_counts.get(day, 0),
                )
        if eligible_counts:
            eligible_stories = stories.where(date_in("run_date", eligible_counts))
            raw.replace(eligible_stories)
            if advise:
                GateReport(
                    "raw",
                    raw_report(
                        eligible_stories,
                        create_run_date_df(raw.spark, eligible_counts),
                        settings,
                    ).collect(),
                ).log()
    return eligible_counts
