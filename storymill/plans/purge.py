"""Purge stories deleted on the source site from the snapshots, ``stories`` and ``daily_stats``."""

import datetime as dt
import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    lit,
    max_by,
    struct,
)

from storymill.functions.timestamps import posting_date
from storymill.operators import rollup
from storymill.operators.calendar import collect_distinct_dates
from storymill.operators.prefilter import bloom_might_contain
from storymill.plans.load import create_tables
from storymill.session import create_report_df
from storymill.sources.scratch import delete_materialized, materialize_to_parquet
from storymill.sources.snapshots import DatedFolder
from storymill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# A hash table of this many ids uses no more memory than the largest Bloom filter.
MAX_BROADCAST_IDS = 500_000


class PurgeResult(NamedTuple):
    """The number of deleted ids, and the affected posting days and snapshot dates."""

    withdrawn: int
    posting_days: list[dt.date]
    curated_dates: list[dt.date]
    raw_dates: list[dt.date]


class _DeletedIdSet:
    """A materialized set of deleted ids, with a Bloom filter that keeps nearly all rows out of join shuffles."""

    def __init__(self, ids: DataFrame) -> None:
        self.ids, self.count = ids, ids.count()
        self._suspected = (
            bloom_might_contain(col("id"), ids, self.count) & col("id").isNotNull()
        )

    def among(self, rows: DataFrame) -> DataFrame:
        return rows.where(self._suspected).join(self.ids, "id", "left_semi")

    def removed_from(self, rows: DataFrame) -> DataFrame:
        """Drop rows with a deleted id. With too many ids to broadcast, scan twice to avoid a full shuffle."""
        if self.count <= MAX_BROADCAST_IDS:
            return rows.join(broadcast(self.ids), "id", "left_anti")
        return rows.where(~self._suspected).unionByName(
            rows.where(self._suspected).join(self.ids, "id", "left_anti")
        )


class PurgePlan(NamedTuple):
    """The deleted ids and their row counts (``removed``) per ``store``, ``day`` and stories table partition."""

    withdrawn: _DeletedIdSet
    counts: DataFrame

    def in_store(self, store: str) -> DataFrame:
        return self.counts.where(col("store") == store)


def find_deleted_ids(raw_items: DataFrame) -> DataFrame:
    """Return the ids whose latest record is marked as deleted."""
    is_deleted = max_by("deleted", struct("run_date", "record_no")).alias("deleted")
    return (
        raw_items.where(col("id").isNotNull())
        .groupBy("id")
        .agg(is_deleted)
        .where("deleted")
        .select("id")
    )


def plan_purge(warehouse: Warehouse) -> PurgePlan:
    """Find the rows to purge, scanning all three stores in one job. No rows are modified."""
    create_tables(warehouse)
    raw = warehouse.raw.read()
    table = warehouse.stories
    deleted_ids = _DeletedIdSet(materialize_to_parquet(find_deleted_ids(raw)))

    stories = _select_row_locations(
        table.read_partitioned(), "stories", posting_date(), *table.partition_columns
    )
    curated = _select_row_locations(
        warehouse.curated.read(), "curated", col("run_date")
    )
    locations = stories.unionByName(
        curated.union(_select_row_locations(raw, "raw", col("run_date"))),
        allowMissingColumns=True,
    )
    counts = (
        deleted_ids.among(locations)
        .groupBy("store", "day", *table.partition_columns)
        .agg(count("*").alias("removed"))
    )
    # The result size is bounded by the number of dates. A single partition avoids a shuffle on later lookups.
    return PurgePlan(
        deleted_ids,
        create_report_df(warehouse.spark, counts.collect(), counts.schema).coalesce(1),
    )


def purge_deleted(warehouse: Warehouse, plan: PurgePlan | None = None) -> PurgeResult:
    """Remove all rows with a deleted id, and recompute the daily stats of the affected posting days.

    Only partitions containing a deleted id are rewritten. Each store is updated before the store its changes are
    derived from, with the raw snapshots last, so rerunning completes an interrupted purge.
    Exports and mirrors are separate copies: regenerate them for the returned raw dates.

    Pass ``plan`` to reuse a freshly computed plan. It is single-use, but its counts remain readable afterwards.
    """
    plan = plan or plan_purge(warehouse)
    deleted_ids = plan.withdrawn
    result = PurgeResult(
        deleted_ids.count,
        _purge_tables(warehouse, deleted_ids, plan.in_store("stories")),
        _purge_snapshots(warehouse.curated, deleted_ids, plan.in_store("curated")),
        _purge_snapshots(warehouse.raw, deleted_ids, plan.in_store("raw")),
    )
    delete_materialized(deleted_ids.ids)
    log.info("%s", result)
    return result


def _select_row_locations(
    rows: DataFrame, store: str, day: Column, *partition_columns: str
) -> DataFrame:
    return rows.select(
        "id", lit(store).alias("store"), day.alias("day"), *partition_columns
    )


def _purge_tables(
    warehouse: Warehouse, deleted_ids: _DeletedIdSet, counts: DataFrame
) -> list[dt.date]:
    table = warehouse.stories
    stories = warehouse.stories.read_partitioned()
    partitions = (
        counts.groupBy(*table.partition_columns)
        .agg(collect_set("day").alias("days"))
        .collect()
    )
    days = sorted({day for partition in partitions for day in partition.days})
    if partitions:
        remaining = deleted_ids.removed_from(rollup.filter_posted_on(stories, days))
        warehouse.daily_stats.upsert(rollup.daily_stats(remaining), or_delete=days)
        table.rewrite(
            deleted_ids.removed_from(table.in_folders(partitions)), partitions
        )
    return days


def _purge_snapshots(
    snapshots: DatedFolder, deleted_ids: _DeletedIdSet, counts: DataFrame
) -> list[dt.date]:
    dates = collect_distinct_dates(counts, "day")
    if dates:
        snapshots.replace(
            deleted_ids.removed_from(snapshots.read_lossless(dates)), dates
        )
    return dates
