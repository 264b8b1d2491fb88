"""Bulk import stories from external sources, enforcing the table's primary key."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from storymill import schemas
from storymill.functions.measures import total
from storymill.operators.constraints import violates_schema
from storymill.operators.prefilter import bloom_might_contain
from storymill.sources.tables import ConstraintViolationError, StoriesTable
from storymill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class ImportReport(NamedTuple):
    """A batch's row count and violation counts: null ids, duplicate ids, existing ids and schema-violating rows."""

    batch_rows: int
    null_keys: int
    repeated_keys: int
    stored_keys: int
    unfit_rows: int

    def faults(self) -> list[str]:
        return [
            f"{name}: {count}"
            for name, count in list(self._asdict().items())[1:]
            if count
        ]


class ImportRejectedError(ConstraintViolationError):
    """A batch violates the primary key or a column constraint. Nothing was written; see ``report`` for details."""

    def __init__(self, report: ImportReport) -> None:
        super().__init__(
            f"stories: refused {report.batch_rows} rows ({', '.join(report.faults())})"
        )
        self.report = report


def import_batch(warehouse: Warehouse, stories: DataFrame) -> ImportReport:
    """Append all rows, or raise ``ImportRejectedError`` and append none. Existing rows are never modified.

    The batch is rejected, even on the initial load, if it has a null, duplicate or existing id, or a value that
    its column cannot store losslessly. Columns are matched by name, and extra columns are ignored.
    """
    table = warehouse.stories
    table.create()
    report = _build_import_report(stories, table)
    if report.faults():
        raise ImportRejectedError(report)
    table.append_history(stories)
    log.info("imported %d stories", report.batch_rows)
    return report


def import_stories(warehouse: Warehouse, stories: DataFrame) -> ImportReport:
    """Like ``import_batch``, but skip rows whose ids already exist, which makes the import idempotent."""
    warehouse.stories.create()
    return import_batch(
        warehouse, stories.join(warehouse.stories.read(), "id", "left_anti")
    )


def _build_import_report(stories: DataFrame, table: StoriesTable) -> ImportReport:
    key = col("id").try_cast("bigint")
    has_key = col("id").isNotNull()
    count_exprs = (
        F.count("*"),
        count_if(~has_key),
        count_if(violates_schema(stories, schemas.STORIES)),
    )
    batch_rows, null_keys, invalid_rows, min_id, max_id = stories.agg(
        *count_exprs, F.min(key), F.max(key)
    ).first()

    batch_ids = stories.select(key.alias("id")).dropna()
    # The range predicate is pushed down to the scan, which skips files and pages outside it.
    existing = table.read().where(
        col("id").between(min_id, max_id)
        & bloom_might_contain(col("id"), batch_ids, batch_rows)
    )
    tagged_ids = batch_ids.select("id", lit(1).alias("offered")).union(
        existing.select("id", lit(0))
    )
    key_counts = tagged_ids.groupBy("id").agg(
        total("offered").alias("offered"), F.count("*").alias("rows")
    )
    is_duplicate = col("offered") > 1
    is_existing = col("offered").between(1, col("rows") - 1)
    duplicate_keys, existing_keys = key_counts.agg(
        count_if(is_duplicate), count_if(is_existing)
    ).first()
    return ImportReport(
        batch_rows, null_keys, duplicate_keys, existing_keys, invalid_rows
    )
