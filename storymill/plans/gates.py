"""Quality gates: run a check suite on stored data, save its report, and determine which run dates may proceed.

Missing or unreadable data fails the ``readable`` check instead of raising.
"""

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from storymill import schemas
from storymill.functions.timestamps import date_in
from storymill.operators import quality
from storymill.operators.calendar import create_run_date_df
from storymill.session import SPARK_ERRORS, summarize_error, create_report_df
from storymill.settings import DEFAULT_SETTINGS, Settings
from storymill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_CheckRow = Row(*schemas.QUALITY_REPORT.names)


@dataclass(frozen=True)
class GateReport:
    """Check results for one stage: about six rows per run date."""

    stage: str
    checks: Sequence[Row]

    def failed_dates(self) -> set[dt.date | None]:
        return {check.run_date for check in self.checks if check.status == quality.FAIL}

    def observed(self, check_name: str) -> dict[dt.date | None, float]:
        """Return the named check's observed value for each run date."""
        return {
            check.run_date: check.observed
            for check in self.checks
            if check.check_name == check_name
        }

    def enforce(self) -> None:
        """Raise ``QualityError`` if any check failed. Warnings never raise."""
        quality.enforce(self.checks)

    def frame(self, spark: SparkSession) -> DataFrame:
        return create_report_df(spark, self.checks, schemas.QUALITY_REPORT)

    def log(self) -> None:
        for day, check_name, _, status, observed, threshold in self.checks:
            if status != quality.PASS:
                prefix = f"{self.stage} {day}" if day else self.stage
                log.warning(
                    "%s: %s %s (observed %g, threshold %g)",
                    prefix,
                    status,
                    check_name,
                    observed,
                    threshold,
                )


def check_raw(
    warehouse: Warehouse,
    run_dates: Sequence[dt.date],
    settings: Settings = DEFAULT_SETTINGS,
    *,
    raw_items: DataFrame | None = None,
) -> GateReport:
    """Validate the raw snapshots for the run dates, reading from the warehouse unless ``raw_items`` is given."""

    def build_report(dates: Sequence[dt.date]) -> DataFrame:
        if raw_items is None:
            items = warehouse.raw.scan(warehouse.raw.dates(among=dates))
        else:
            items = raw_items.where(date_in("run_date", dates))
        return quality.raw_report(
            items, create_run_date_df(warehouse.spark, dates), settings
        )

    return _log_and_save_report(
        warehouse, GateReport("raw", _check_snapshots(build_report, run_dates))
    )


def check_curated(
    warehouse: Warehouse,
    run_dates: Sequence[dt.date],
    settings: Settings = DEFAULT_SETTINGS,
) -> GateReport:
    """Validate the curated snapshots for the run dates, using the schema stored in their files."""

    def build_report(dates: Sequence[dt.date]) -> DataFrame:
        curated = warehouse.curated.read_as_stored(warehouse.curated.dates(among=dates))
        return quality.check_curated_snapshots(
            curated, create_run_date_df(warehouse.spark, dates), settings
        )

    return _log_and_save_report(
        warehouse, GateReport("curated", _check_snapshots(build_report, run_dates))
    )


def check_stories(
    warehouse: Warehouse,
    run_dates: Sequence[dt.date] = (),
    settings: Settings = DEFAULT_SETTINGS,
    *,
    read_stories: Callable[[], DataFrame] | None = None,
) -> GateReport:
    """Validate the stories table as of each run date's load, or in its current state if no dates are given."""
    return _log_and_save_report(
        warehouse,
        check_table(
            read_stories or warehouse.stories.read_partitioned, run_dates, settings
        ),
    )


def check_table(
    read_stories: Callable[[], DataFrame],
    run_dates: Sequence[dt.date] = (),
    settings: Settings = DEFAULT_SETTINGS,
) -> GateReport:
    """Validate a stories table from any source, such as a database. The report is not saved."""
    try:
        checks = quality.check_stories_table(
            read_stories(), run_dates, settings
        ).collect()
    except SPARK_ERRORS as error:
        log.error("the stories table cannot be read: %s", summarize_error(error))
        checks = [_unreadable_check_row(day) for day in run_dates or [None]]
    return GateReport("load", checks)


def _check_snapshots(
    build_report: Callable[[Sequence[dt.date]], DataFrame], dates: Sequence[dt.date]
) -> list[Row]:
    """Validate all dates in one pass. On a Spark error, retry each date separately to isolate unreadable ones."""
    try:
        return build_report(dates).collect()
    except SPARK_ERRORS as error:
        if len(dates) != 1:
            return [
                check
                for day in dates
                for check in _check_snapshots(build_report, [day])
            ]
        log.error(
            "the snapshot of %s cannot be read: %s", dates[0], summarize_error(error)
        )
        return [_unreadable_check_row(dates[0])]


def _unreadable_check_row(day: dt.date | None) -> Row:
    return _CheckRow(day, "readable", None, quality.FAIL, 0.0, 1.0)


def _log_and_save_report(warehouse: Warehouse, report: GateReport) -> GateReport:
    """Log a report, and save it under its run dates if it has any."""
    report.log()
    if any(check.run_date for check in report.checks):
        warehouse.quality_reports(report.stage).replace(report.frame(warehouse.spark))
    return report
