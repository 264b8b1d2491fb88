"""Recovery jobs: restore the stories table from backup files, and repair raw snapshots."""

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from storymill import schemas
from storymill.operators.curation import CURATED_SOURCE_COLUMNS, curate
from storymill.operators.files import parse_files
from storymill.operators.keyed import first_per_key
from storymill.operators.merging import batch_facts
from storymill.plans.load import (
    insert_new_stories,
    quarantine_unloadable,
    write_quarantine,
)
from storymill.session import cached
from storymill.sources.warehouse import Warehouse

_FILE_ORDER = ("run_date", "file_id", "pos")


class RepairResult(NamedTuple):
    """Whether a raw snapshot was rewritten, and its row count before the repair."""

    run_date: dt.date
    rewritten: bool
    rows_before: int


REPAIR_SCHEMA = schemas.columns(
    run_date=schemas.DATE, rewritten=schemas.BOOLEAN, rows_before=schemas.BIGINT
)


def restore_stories(warehouse: Warehouse, snapshot_files: DataFrame) -> None:
    """Restore missing stories from backed-up JSON array files, keeping the first version of each id.

    Unlike a daily load, this accepts partial batches: unparseable files are listed in the ``corrupt_files``
    quarantine, and items that violate the table's constraints go to ``unrestored_stories`` with the reason.
    """
    warehouse.stories.create()
    with cached(
        parse_files(
            snapshot_files, schemas.select_fields(schemas.ITEM, *CURATED_SOURCE_COLUMNS)
        )
    ) as items:
        curated = curate(items, keep=_FILE_ORDER)
        batch_stats = batch_facts(curated).collect()
        corrupt_files = items.where("corrupt").select("run_date", "file_id")
        write_quarantine(
            warehouse,
            "corrupt_files",
            corrupt_files,
            [batch.run_date for batch in batch_stats],
        )
        loadable = quarantine_unloadable(
            warehouse, "unrestored_stories", curated, batch_stats
        )
        insert_new_stories(warehouse.stories, loadable, batch_stats, _FILE_ORDER)


def repair_raw(
    warehouse: Warehouse, run_dates: Sequence[dt.date] | None = None
) -> list[RepairResult]:
    """Drop null ids from raw snapshots and deduplicate each snapshot, keeping the first record per id.

    Partitions without null or duplicate ids are not rewritten.
    """
    raw = warehouse.raw
    counts = (
        raw.read(run_dates)
        .groupBy("run_date")
        .agg(count("*"), count_distinct("id"))
        .collect()
    )
    results = sorted(
        RepairResult(day, row_count > id_count, row_count)
        for day, row_count, id_count in counts
    )
    dates_to_repair = [result.run_date for result in results if result.rewritten]
    if dates_to_repair:
        rows_with_id = raw.read_lossless(dates_to_repair).where(col("id").isNotNull())
        raw.replace(
            first_per_key(rows_with_id, ["run_date", "id"], ["record_no"]),
            dates_to_repair,
        )
    return results
