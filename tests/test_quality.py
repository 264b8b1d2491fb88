import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from storymill.operators import quality
from storymill.operators.curation import curate
from storymill.plans import gates
from storymill.plans.transform import write_curated
from storymill.queries.quality import load_quality_gate
from storymill.settings import Settings
from tests.rows import (
    DAY1,
    DAY2,
    DAY3,
    DAY4,
    SMALL_DATA_SETTINGS,
    at,
    to_epoch_seconds,
    raw,
    story,
    table,
    values,
)


def collect_failed_checks(spark, report_fn, snapshots):
    """Return the non-passing checks for each ``(size, override_fn)`` snapshot; ``override_fn`` gives per-row fields."""
    days = [DAY1 + dt.timedelta(days=offset) for offset in range(len(snapshots))]
    rows = [
        raw(index, day)
        | {"title": "Show HN" if index == 0 else "Title"}
        | override_fn(day, index)
        for day, (size, override_fn) in zip(days, snapshots)
        for index in range(size)
    ]
    checks = (
        report_fn(table(spark, "raw_items", rows))
        .where(col("status") != "PASS")
        .collect()
    )
    return [
        [(c.check_name, c.status, c.observed) for c in checks if c.run_date == day]
        for day in days
    ]


def first(count, **overrides):
    return lambda day, index: overrides if index < count else {}


def make_age_override(age_seconds):
    return lambda day, index: {"time": to_epoch_seconds(day, 8) - age_seconds}


def test_raw_checks_at_threshold_boundaries(spark):
    cases = [
        ((400, first(0)), []),
        ((399, first(0)), [("row_count", "FAIL", 399)]),
        ((400, first(1, id=None)), []),
        ((400, first(2, id=None)), [("unique_ids", "FAIL", 1)]),
        ((400, first(3, id=1)), [("unique_ids", "FAIL", 2)]),
        ((400, first(40, by=None, score=None)), []),
        ((400, first(41, time=None)), [("completeness", "FAIL", 41)]),
        ((400, first(400, by="", score=0, time=0)), []),
        ((400, first(1, score=10_000)), []),
        ((400, first(1, score=10_001)), [("max_score", "WARN", 10_001)]),
        ((400, make_age_override(48 * 3600)), []),
        (
            (400, make_age_override(48 * 3600 + 1)),
            [("freshness", "WARN", pytest.approx(48 + 1 / 3600))],
        ),
    ]
    snapshots, expected = zip(*cases)
    assert collect_failed_checks(spark, quality.raw_report, snapshots) == list(expected)


def test_curated_checks_at_threshold_boundaries(spark):
    cases = [
        ((300, first(0)), []),
        ((299, first(0)), [("row_count", "FAIL", 299)]),
        ((300, first(1, id=None, time=None)), [("critical_nulls", "FAIL", 2)]),
        ((300, first(1, title="Title")), [("type_variety", "WARN", 1)]),
        ((300, first(90, url=None)), []),
        ((300, first(300, url="")), []),
        (
            (300, first(91, url=None)),
            [("domain_coverage", "WARN", pytest.approx(91 / 3))],
        ),
    ]
    snapshots, expected = zip(*cases)
    assert collect_failed_checks(
        spark, lambda df: quality.check_curated_snapshots(curate(df)), snapshots
    ) == list(expected)


@pytest.mark.parametrize(("minimum", "status"), [(4, "PASS"), (5, "FAIL")])
def test_load_report_counts_duplicated_ids_not_duplicate_rows(spark, minimum, status):
    stories_df = table(
        spark, "stories", [story(1), story(1), story(1, at(DAY2)), story(2, None)]
    )
    report_df = quality.check_stories_table(
        stories_df, settings=Settings(min_stored_rows=minimum, reported_posting_dates=2)
    )
    assert values(report_df, "check_name", "posted_date", "status", "observed") == [
        ("date_rows", None, "PASS", 1),
        ("date_rows", DAY2, "PASS", 1),
        ("row_count", None, status, 4),
        ("unique_ids", None, "FAIL", 1),
    ]


@pytest.fixture
def landed(spark, warehouse):
    rows = [
        raw(item_id, day, score=20_000)
        for day in (DAY1, DAY2, DAY3)
        for item_id in range(3)
    ]
    warehouse.raw.replace(table(spark, "raw_items", rows))
    return warehouse


def test_missing_and_corrupt_raw_snapshots_fail_without_raising(landed):
    # Simulate a truncated JSON line.
    Path(landed.path("raw", f"run_date={DAY2}", "extra.json")).write_text(
        '{"id": 7, "tit'
    )
    report = gates.check_raw(landed, [DAY1, DAY2, DAY4], SMALL_DATA_SETTINGS)

    other_checks = [
        (check.run_date, check.check_name, check.status)
        for check in report.checks
        if check.run_date != DAY1
    ]
    assert sorted(other_checks) == [
        (DAY2, "readable", "FAIL"),
        (DAY4, "readable", "FAIL"),
    ]
    assert values(landed.quality_reports("raw").read()) == values(
        report.frame(landed.spark)
    )
    with pytest.raises(quality.QualityError, match="^2 failed"):
        report.enforce()


def test_warnings_do_not_raise(landed):
    report = gates.check_raw(landed, [DAY1], SMALL_DATA_SETTINGS)
    assert "WARN" in {check.status for check in report.checks}
    report.enforce()


def test_curated_checks_fail_only_for_invalid_or_missing_partitions(landed):
    write_curated(landed, [DAY1, DAY2])
    # Simulate a corrupt Parquet file.
    Path(landed.path("curated", f"run_date={DAY2}", "extra.parquet")).write_text(
        "not Parquet at all"
    )
    wrong_schema_df = curate(landed.raw.read([DAY3])).withColumn(
        "posted_at", col("posted_at").cast("string")
    )
    wrong_schema_df.drop("run_date").write.parquet(
        landed.path("curated", f"run_date={DAY3}")
    )

    report = gates.check_curated(landed, [DAY1, DAY2, DAY3, DAY4], SMALL_DATA_SETTINGS)
    failures = sorted(
        (check.run_date, check.check_name)
        for check in report.checks
        if check.status == "FAIL"
    )
    assert failures == [
        (DAY2, "readable"),
        (DAY3, "timestamp_type"),
        (DAY4, "readable"),
    ]


def test_missing_table_raises_only_on_enforce(warehouse):
    report = gates.check_stories(warehouse)
    with pytest.raises(quality.QualityError, match="^1 failed .*readable$"):
        report.enforce()


def test_unreadable_table_returns_failed_check(spark, tmp_path):
    # Simulate a corrupt Parquet file.
    (tmp_path / "stories.parquet").write_text("not Parquet at all")
    assert values(load_quality_gate(spark, str(tmp_path))) == [
        ("readable", None, "FAIL", 0, 1)
    ]
