"""Three data quality suites. Each validates any number of run dates in one pass and reports a row per check.

A violated check either fails, which stops the run, or only warns.
"""

import datetime as dt
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import TimestampNTZType, TimestampType

from storymill.functions.measures import coalesce_zero
from storymill.functions.timestamps import age_hours, at_hour, date_in, posting_date
from storymill.operators.calendar import fill_missing_dates, create_run_date_df
from storymill.settings import DEFAULT_SETTINGS, Settings

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"

# Fields required for a raw item to be complete, and curated columns that must not be null.
REQUIRED_FIELDS = ("id", "title", "by", "score", "time")
CRITICAL_COLUMNS = ("id", "title", "posted_at")

_Sql = str | float  # a SQL expression or a number


class QualityError(Exception):
    """Raised when one or more data quality checks fail."""

    def __init__(self, failures: Sequence[str]) -> None:
        super().__init__(
            f"{len(failures)} failed quality check(s): {', '.join(failures)}"
        )
        self.failures = list(failures)


def is_incomplete() -> Column:
    """Return whether any required field of a raw item is null. Zero and '' count as present."""
    return reduce(operator.or_, (col(name).isNull() for name in REQUIRED_FIELDS))


def raw_report(
    items: DataFrame,
    run_dates: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Check raw snapshots for presence, row count, duplicate ids, completeness, score outliers and freshness.

    ``run_dates`` lists the expected dates and defaults to every day from the first snapshot to the last.
    A date with no rows, or with a ``corrupt`` row, fails the ``readable`` check and skips the remaining checks.
    """
    is_corrupt = col("corrupt") if "corrupt" in items.columns else lit(False)
    # Group by id first to count distinct ids, including null, in the same pass as the other metrics.
    per_id = items.groupBy("run_date", "id").agg(
        count("*").alias("rows"),
        bool_or(is_corrupt).alias("corrupt"),
        count_if(is_incomplete()).alias("incomplete"),
        F.max(nullif("score", lit(0))).alias("max_score"),
        F.max(nullif("time", lit(0))).alias("newest"),
    )
    collected_at = at_hour(col("run_date"), lit(settings.collection_hour))
    metrics = per_id.groupBy("run_date").agg(
        (~bool_or("corrupt")).alias("readable"),
        F.sum("rows").alias("rows"),
        count("*").alias("ids"),
        F.sum("incomplete").alias("incomplete"),
        coalesce_zero(F.max("max_score")).alias("max_score"),
        age_hours(F.max("newest"), collected_at).alias("age"),
    )
    checks = [
        _check_min("row_count", "rows", settings.min_raw_rows),
        _check_max("unique_ids", "rows - ids", 0),
        _check_max(
            "completeness",
            "incomplete",
            f"rows * double({settings.max_incomplete_percent}) / 100",
        ),
        _check_max("max_score", "max_score", settings.max_score, WARN),
        _check_max("freshness", "age", settings.max_age_hours, WARN),
    ]
    return _build_snapshot_report(metrics, run_dates, checks)


def check_curated_snapshots(
    curated: DataFrame,
    run_dates: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Check curated snapshots for row count, critical nulls, timestamp type, story type variety and domain coverage."""
    metrics = curated.groupBy("run_date").agg(
        lit(True).alias("readable"),
        count("*").alias("rows"),
        sum(count_if(col(name).isNull()) for name in CRITICAL_COLUMNS).alias(
            "critical_nulls"
        ),
        count_distinct("story_type").alias("story_types"),
        count_if(col("domain").isNull()).alias("null_domains"),
    )
    is_timestamp = isinstance(
        curated.schema["posted_at"].dataType, TimestampType | TimestampNTZType
    )
    checks = [
        _check_min("row_count", "rows", settings.min_curated_rows),
        _check_max("critical_nulls", "critical_nulls", 0),
        _check_min("timestamp_type", int(is_timestamp), 1),
        _check_min("type_variety", "story_types", settings.min_story_types, WARN),
        _check_max(
            "domain_coverage",
            "100 * null_domains / rows",
            settings.max_null_domain_percent,
            WARN,
        ),
    ]
    return _build_snapshot_report(metrics, run_dates, checks)


def check_stories_table(
    stories: DataFrame,
    run_dates: Sequence[dt.date] = (),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Check the stories table for row count and duplicate ids, and report row counts for its latest posting dates.

    Without ``run_dates``, the table is checked once under a null run date. Otherwise it must have a
    ``loaded_on`` column and is checked as of each date's load. Loads never insert duplicate ids, so any
    duplicate predates all loads and is reported for every date.
    """
    if run_dates:
        daily_counts = (
            stories.groupBy("loaded_on", posting_date().alias("posted_date"))
            .agg(count("*").alias("rows"))
            .withColumn("run_date", explode(lit(list(run_dates))))
            .where(is_loaded_as_of(col("run_date"), run_dates))
            .groupBy("run_date", "posted_date")
            .agg(F.sum("rows").alias("rows"))
        )
    else:
        daily_counts = stories.groupBy(posting_date().alias("posted_date")).agg(
            count("*").alias("rows")
        )

    # ``undated`` puts null dates first in the descending sort. The list has one entry per posting date.
    date_entry = struct(
        col("posted_date").isNull().alias("undated"), "posted_date", "rows"
    )
    metrics = (
        create_run_date_df(stories.sparkSession, run_dates or [None])
        .unionByName(daily_counts, allowMissingColumns=True)
        .groupBy("run_date")
        .agg(
            coalesce_zero(F.sum("rows")).alias("rows"),
            sort_array(
                collect_list(when(col("rows") > 0, date_entry)), asc=False
            ).alias("days"),
        )
    )
    duplicate_id_count = stories.groupBy("id").count().agg(count_if(col("count") > 1))
    checks = array(
        _check_min("row_count", "rows", settings.min_stored_rows),
        _check_max("unique_ids", "repeats", 0),
    )
    date_rows_sql = _check_sql(
        "date_rows", f"'{PASS}'", "day.rows", "NULL", "day.posted_date"
    )
    date_checks = expr(
        f"transform(slice(days, 1, {settings.reported_posting_dates}), day -> {date_rows_sql})"
    )
    return metrics.withColumn("repeats", duplicate_id_count.scalar()).select(
        "run_date", inline(concat(checks, date_checks))
    )


def is_loaded_as_of(as_of_date: Column, run_dates: Sequence[dt.date]) -> Column:
    """Return whether a story was in the table after the ``as_of_date`` load, assuming ``run_dates`` load in order."""
    loaded_on = col("loaded_on")
    return (
        loaded_on.isNull()
        | (loaded_on <= as_of_date)
        | ~date_in("loaded_on", run_dates)
    )


def summarize_checks(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Count passed, failed and warned checks per stage and run date, and flag whether the run may continue."""
    stage_reports = (
        report.select(lit(stage).alias("stage"), "run_date", "check_name", "status")
        for stage, report in reports.items()
    )
    # Collect distinct check names, so a check with several rows is counted once.
    check_names = {
        status: collect_set(when(col("status") == status, col("check_name")))
        for status in (PASS, FAIL, WARN)
    }
    return (
        reduce(DataFrame.unionByName, stage_reports)
        .groupBy("stage", "run_date")
        .agg(
            size(check_names[PASS]).cast("bigint").alias("passed"),
            size(check_names[FAIL]).cast("bigint").alias("failed"),
            size(check_names[WARN]).cast("bigint").alias("warned"),
            (size(check_names[FAIL]) == 0).alias("may_continue"),
            array_join(sort_array(check_names[FAIL]), ",").alias("failed_checks"),
        )
    )


def enforce(checks: Iterable[Row]) -> None:
    """Raise :class:`QualityError` if any check in a report failed. Warnings never raise."""
    failures = [
        (check.check_name, check.run_date) for check in checks if check.status == FAIL
    ]
    if failures:
        raise QualityError(
            sorted(
                f"{name} on {run_date}" if run_date else name
                for name, run_date in failures
            )
        )


def _build_snapshot_report(
    metrics: DataFrame, run_dates: DataFrame | None, checks: list[Column]
) -> DataFrame:
    """Return one row per expected date and check, omitting checks whose observed value is null."""
    if run_dates is None:
        daily_metrics = fill_missing_dates(metrics, "run_date")
    else:
        daily_metrics = (
            run_dates.select("run_date").distinct().join(metrics, "run_date", "left")
        )
    readable_check = _check_min("readable", "if(readable, 1, 0)", 1)
    results = when(col("readable"), array(readable_check, *checks)).otherwise(
        array(readable_check)
    )
    return daily_metrics.select("run_date", inline(results)).where(
        "observed IS NOT NULL"
    )


def _check_min(
    name: str, observed: _Sql, threshold: _Sql, severity: str = FAIL
) -> Column:
    return expr(
        _check_sql(
            name,
            f"if({observed} < {threshold}, '{severity}', '{PASS}')",
            observed,
            threshold,
        )
    )


def _check_max(
    name: str, observed: _Sql, threshold: _Sql, severity: str = FAIL
) -> Column:
    return expr(
        _check_sql(
            name,
            f"if({observed} > {threshold}, '{severity}', '{PASS}')",
            observed,
            threshold,
        )
    )


def _check_sql(
    name: str, status: _Sql, observed: _Sql, threshold: _Sql, posted_date: _Sql = "NULL"
) -> str:
    return f"""struct('{name}' AS check_name, date({posted_date}) AS posted_date, {status} AS status,
                      double({observed}) AS observed, double({threshold}) AS threshold)"""
