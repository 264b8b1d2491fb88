"""The daily pipeline: extract, curate, load and roll up, with quality gates in between.

Each stage processes all run dates as one batch, so a backfill makes the same number of passes over the data
as a single day and produces the same tables as running the dates sequentially. A date that fails a stage
keeps its output from earlier stages and does not block other dates.

Every stage is idempotent and all state is in the warehouse: to recover from a crash, restart the same run.
"""

import datetime as dt
import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from storymill.operators.calendar import collect_distinct_dates
from storymill.plans import gates, load, stats, transform
from storymill.plans.extract import FAILED, extract
from storymill.plans.mirror import Mirror
from storymill.schemas import BIGINT, DATE, DOUBLE, INT, STRING, columns
from storymill.session import create_report_df
from storymill.settings import DEFAULT_SETTINGS, Settings
from storymill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# A stage takes the active run dates and returns those that failed.
Stage = Callable[[list[dt.date]], Iterable[dt.date]]


@dataclass
class RunOutcome:
    """Status and metrics for one run date. A metric is None if the stage that produces it did not complete."""

    run_date: dt.date
    stopped_at: str | None = None
    raw_rows: int | None = None
    curated_rows: int | None = None
    inserted: int | None = None
    skipped: int | None = None
    rows_after: int | None = None
    total_stories: int | None = None
    avg_score: float | None = None
    top_domain: str | None = None
    most_active_author: str | None = None


OUTCOME_SCHEMA = columns(
    run_date=DATE,
    stopped_at=STRING,
    raw_rows=BIGINT,
    curated_rows=BIGINT,
    inserted=BIGINT,
    skipped=BIGINT,
    rows_after=BIGINT,
    total_stories=INT,
    avg_score=DOUBLE,
    top_domain=STRING,
    most_active_author=STRING,
)


class BacklogRun:
    """Runs the pipeline for already extracted dates, from the raw quality gate through the rollup.

    Raw snapshots are read from the warehouse unless ``raw_items`` is given.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run_dates: Iterable[dt.date],
        *,
        raw_items: DataFrame | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.warehouse = warehouse
        self.raw_items = raw_items
        self.settings = settings
        self.outcomes = {day: RunOutcome(day) for day in sorted(run_dates)}
        self._rows_before: int | None = None

    def run(self) -> DataFrame:
        """Run all stages and return one row per run date with its :class:`RunOutcome`."""
        for stage_name in self.steps():
            log.info("finished %s", stage_name)
        return create_report_df(
            self.warehouse.spark, map(astuple, self.outcomes.values()), OUTCOME_SCHEMA
        )

    def steps(self) -> Iterator[str]:
        """Run one stage at a time, yielding its name once its writes are complete."""
        load.create_tables(self.warehouse)
        for name, stage in self._stages().items():
            active_dates = [
                day
                for day, outcome in self.outcomes.items()
                if outcome.stopped_at is None
            ]
            if not active_dates:
                break
            for day in stage(active_dates):
                self.outcomes[day].stopped_at = name
            yield name
        self._record_table_sizes()

    def _stages(self) -> dict[str, Stage]:
        return {
            "raw_quality_gate": self._check_raw,
            "curate_snapshots": self._curate,
            "curated_quality_gate": self._check_curated,
            "load_new_stories": self._load,
            "load_quality_gate": self._check_stories,
            "refresh_daily_stats": self._roll_up,
        }

    def _check_raw(self, dates: list[dt.date]) -> Iterable[dt.date]:
        return gates.check_raw(
            self.warehouse, dates, self.settings, raw_items=self.raw_items
        ).failed_dates()

    def _curate(self, dates: list[dt.date]) -> Iterable[dt.date]:
        transform.write_curated(self.warehouse, dates, raw_items=self.raw_items)
        return ()

    def _check_curated(self, dates: list[dt.date]) -> Iterable[dt.date]:
        report = gates.check_curated(self.warehouse, dates, self.settings)
        row_counts = report.observed("row_count")
        for day in dates:
            self.outcomes[day].curated_rows = int(row_counts.get(day, 0))
        return report.failed_dates()

    def _load(self, dates: list[dt.date]) -> Iterable[dt.date]:
        results = load.load_snapshots(self.warehouse, dates)
        self._rows_before = results[0].rows_before
        for result in results:
            if not result.refused:
                outcome = self.outcomes[result.run_date]
                outcome.inserted, outcome.skipped = result.inserted, result.skipped
        return [result.run_date for result in results if result.refused]

    def _check_stories(self, dates: list[dt.date]) -> Iterable[dt.date]:
        report = gates.check_stories(
            self.warehouse,
            dates,
            self.settings,
            read_stories=lambda: self._loaded_stories,
        )
        return report.failed_dates()

    def _roll_up(self, dates: list[dt.date]) -> Iterable[dt.date]:
        for row in stats.refresh_run_dates(
            self.warehouse, self._loaded_stories, dates, list(self.outcomes)
        ).collect():
            outcome = self.outcomes[row.stat_date]
            outcome.total_stories, outcome.avg_score = row.total_stories, row.avg_score
            outcome.top_domain, outcome.most_active_author = (
                row.top_domain,
                row.most_active_author,
            )
        return ()

    @cached_property
    def _loaded_stories(self) -> DataFrame:
        """The stories table after the load, shared by later stages so that its files are listed only once."""
        return self.warehouse.stories.read_partitioned()

    def _record_table_sizes(self) -> None:
        """Set ``rows_after`` from the load results, counting the table only if no date reached the load stage."""
        row_count = (
            self._loaded_stories.count()
            if self._rows_before is None
            else self._rows_before
        )
        for outcome in self.outcomes.values():
            row_count += outcome.inserted or 0
            outcome.rows_after = row_count


class DailyRun(BacklogRun):
    """Runs the full pipeline, starting from landed feed and item responses."""

    def __init__(
        self,
        warehouse: Warehouse,
        feed_responses: DataFrame,
        item_responses: DataFrame,
        run_dates: Iterable[dt.date],
        *,
        mirror: Mirror | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(warehouse, run_dates, settings=settings)
        self.replies = (feed_responses, item_responses)
        self.mirror = mirror

    def _stages(self) -> dict[str, Stage]:
        return {"extract_snapshots": self._extract, **super()._stages()}

    def _extract(self, dates: list[dt.date]) -> Iterable[dt.date]:
        # Skip the advisory checks, because the raw quality gate runs the same checks next.
        results = extract(
            self.warehouse,
            *self.replies,
            dates,
            mirror=self.mirror,
            advise=False,
            settings=self.settings,
        )
        for result in results:
            self.outcomes[result.run_date].raw_rows = result.rows
        return [result.run_date for result in results if result.action == FAILED]


def replay_backlog(
    warehouse: Warehouse,
    start_date: dt.date = dt.date.min,
    end_date: dt.date = dt.date.max,
    *,
    raw_items: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backfill from the extracted snapshots between ``start_date`` and ``end_date``, inclusive."""
    extracted_dates = (
        warehouse.raw.dates()
        if raw_items is None
        else collect_distinct_dates(raw_items)
    )
    run_dates = [day for day in extracted_dates if start_date <= day <= end_date]
    outcomes = BacklogRun(
        warehouse, run_dates, raw_items=raw_items, settings=settings
    ).run()
    return outcomes.drop("raw_rows").withColumn(
        "inserted", coalesce("inserted", lit(0))
    )
