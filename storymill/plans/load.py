"""Create the warehouse tables and load stories into them."""

import datetime as dt
import logging
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from storymill.functions.timestamps import date_in
from storymill.operators.constraints import split_loadable
from storymill.operators.merging import (
    SNAPSHOT_ORDER,
    batch_facts,
    story_changes,
    unseen_stories,
)
from storymill.operators.prefilter import bloom_might_contain
from storymill.session import cached
from storymill.sources.scratch import materialize_to_parquet
from storymill.sources.tables import StoriesTable
from storymill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """Load status and row counts for one run date."""

    run_date: dt.date
    batch_rows: int
    refused: bool
    rows_before: int
    inserted: int
    skipped: int
    rows_after: int


def create_tables(warehouse: Warehouse) -> None:
    """Create ``stories`` and ``daily_stats`` if they do not exist. Existing rows are kept."""
    warehouse.stories.create()
    warehouse.daily_stats.create()


def load_snapshots(
    warehouse: Warehouse, run_dates: Sequence[dt.date]
) -> list[LoadResult]:
    """Insert new stories from the run dates' curated snapshots, keeping the first version of each id.

    A snapshot is rejected entirely if any row violates the table's constraints; the others still load. A missing
    snapshot raises ``MissingSnapshotError``. All dates load in one write, equivalent to loading them in order.
    """
    table = warehouse.stories
    table.create()
    stats_by_date = {
        batch.run_date: batch
        for batch in batch_facts(warehouse.curated.read(run_dates)).collect()
    }
    accepted = {
        day: batch for day, batch in stats_by_date.items() if not batch.unloadable_rows
    }
    stored, insert_counts = table.read(), Counter()
    row_count = stored.count()
    if accepted:
        insert_counts = insert_new_stories(
            table,
            warehouse.curated.read(sorted(accepted)),
            list(accepted.values()),
            stored=stored,
        )

    results = []
    for day in sorted(run_dates):
        batch_rows = stats_by_date[day].batch_rows if day in stats_by_date else 0
        refused = day in stats_by_date and day not in accepted
        inserted = insert_counts[day]
        skipped = 0 if refused else batch_rows - inserted
        results.append(
            LoadResult(
                day,
                batch_rows,
                refused,
                row_count,
                inserted,
                skipped,
                row_count + inserted,
            )
        )
        row_count += inserted
        if refused:
            log.error(
                "%s: refused, as %d rows do not fit the table",
                day,
                stats_by_date[day].unloadable_rows,
            )
        else:
            log.info("%s", results[-1])
    return results


def insert_new_stories(
    table: StoriesTable,
    curated: DataFrame,
    batch_stats: Sequence[Row],
    order_by: Sequence[str] = SNAPSHOT_ORDER,
    *,
    stored: DataFrame | None = None,
) -> Counter[dt.date]:
    """Append the first version of each id not yet in the table, and return the insert count per run date.

    ``batch_stats`` are the ``batch_facts`` rows for ``curated``. Pass ``stored`` to reuse an existing table read.
    """
    candidates = _prefilter_stored_stories(
        table.read() if stored is None else stored, curated, batch_stats
    )
    with cached(
        unseen_stories(curated, candidates, order_by).withColumnRenamed(
            "run_date", "loaded_on"
        )
    ) as new_stories:
        insert_counts = Counter(
            dict(new_stories.groupBy("loaded_on").count().collect())
        )
        table.append(new_stories)
    return insert_counts


def upsert_latest(warehouse: Warehouse, curated: DataFrame) -> DataFrame:
    """Upsert the latest version of each id, and return ``id`` and ``change`` for the changed rows.

    Rows that violate the table's constraints go to the ``unmerged_stories`` quarantine. If any story is updated,
    only the partitions with changes are rewritten; otherwise new stories are simply appended.
    """
    table = warehouse.stories
    table.create()
    batch_stats = batch_facts(curated).collect()
    loadable = quarantine_unloadable(
        warehouse, "unmerged_stories", curated, batch_stats
    )

    changes = materialize_to_parquet(
        story_changes(
            loadable,
            _prefilter_stored_stories(table.read_partitioned(), curated, batch_stats),
        )
    )
    affected_partitions = (
        changes.select(*table.partition_columns, "change").distinct().collect()
    )
    if any(partition.change == "updated" for partition in affected_partitions):
        unchanged = table.in_folders(affected_partitions).join(
            changes, "id", "left_anti"
        )
        table.rewrite(unchanged.unionByName(changes.drop("change")))
    elif affected_partitions:
        table.append(changes)
    return changes.select("id", "change")


def quarantine_unloadable(
    warehouse: Warehouse, name: str, curated: DataFrame, batch_stats: Sequence[Row]
) -> DataFrame:
    """Quarantine rows that violate the table's constraints, scanning only affected dates, and return the rest."""
    loadable, unloadable = split_loadable(curated)
    is_affected_date = date_in(
        "run_date", (batch.run_date for batch in batch_stats if batch.unloadable_rows)
    )
    write_quarantine(
        warehouse,
        name,
        unloadable.where(is_affected_date),
        [batch.run_date for batch in batch_stats],
    )
    return loadable


def write_quarantine(
    warehouse: Warehouse, name: str, rows: DataFrame, run_dates: Sequence[dt.date]
) -> None:
    """Overwrite the named quarantine's partitions for the run dates with ``rows``, clearing stale entries."""
    quarantine = warehouse.quarantine(name, rows.schema)
    quarantine.replace(rows, quarantine.dates(among=run_dates))


def _prefilter_stored_stories(
    stored: DataFrame, curated: DataFrame, batch_stats: Sequence[Row]
) -> DataFrame:
    """Return the stored stories whose ids may also be in the incoming batches.

    Files outside the batches' id range are pruned. A batch usually has a few very old ids, so most files' ids
    are still scanned, but a Bloom filter on the batch ids drops nearly all of them before the shuffle.
    """
    id_bounds = [
        bound
        for batch in batch_stats
        for bound in (batch.min_id, batch.max_id)
        if bound is not None
    ]
    if not id_bounds:
        return stored.limit(0)
    maybe_in_batch = bloom_might_contain(
        col("id"), curated.select("id"), sum(batch.batch_rows for batch in batch_stats)
    )
    return stored.where(
        col("id").between(min(id_bounds), max(id_bounds)) & maybe_in_batch
    )
