"""Transform raw snapshots into curated Parquet and CSV exports. A rerun overwrites only its own dates."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from storymill.functions.timestamps import date_in
from storymill.operators.curation import (
    curate,
    serialize_nested_columns,
    build_wide_stories,
)
from storymill.sources.warehouse import Warehouse


def write_curated(
    warehouse: Warehouse,
    run_dates: Sequence[dt.date] | None = None,
    *,
    raw_items: DataFrame | None = None
) -> None:
    """Write curated snapshots for the given run dates (default: all).

    Reads the warehouse's raw snapshots unless ``raw_items`` is given.
    """
    warehouse.curated.replace(
        curate(read_snapshot_items(warehouse, run_dates, raw_items)), run_dates or ()
    )


def export_csv(
    warehouse: Warehouse,
    run_dates: Sequence[dt.date] | None = None,
    *,
    raw_items: DataFrame | None = None
) -> None:
    """Export stories for the given run dates (default: all) to CSV, with all raw and derived columns."""
    wide_stories = serialize_nested_columns(
        build_wide_stories(read_snapshot_items(warehouse, run_dates, raw_items))
    )
    warehouse.exports.replace(wide_stories, run_dates or ())


def read_snapshot_items(
    warehouse: Warehouse,
    run_dates: Sequence[dt.date] | None,
    raw_items: DataFrame | None,
) -> DataFrame:
    """Read items for the run dates (all if None) from ``raw_items`` if given, otherwise from the raw snapshots."""
    if raw_items is None:
        return warehouse.raw.read(run_dates)
    return (
        raw_items
        if run_dates is None
        else raw_items.where(date_in("run_date", run_dates))
    )
