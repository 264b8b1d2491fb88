"""Compact the small files that loads leave in the stories table."""

import datetime as dt
import logging
import math
from collections.abc import Sequence

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from storymill.functions.timestamps import date_in
from storymill.sources.tables import StoriesTable

log = logging.getLogger(__name__)

TARGET_BYTES = 128 << 20


def compact_stories(
    table: StoriesTable,
    target_bytes: int = TARGET_BYTES,
    run_dates: Sequence[dt.date] | None = None,
) -> int:
    """Compact fragmented partitions and return the number of partitions rewritten.

    A partition is fragmented if it has at least two files smaller than a quarter of ``target_bytes``.
    Output files are close to the target size and sorted by id, which lets loads skip them by id range.
    If ``run_dates`` is given, only data loaded on those dates is considered. Rows are unchanged, and the job
    can be rerun after a crash.
    """
    table.create()
    partitions = _find_fragmented_partitions(table, target_bytes, run_dates)
    rewritten_count = len(partitions)
    while partitions:
        file_count = sum(partition.files for partition in partitions)
        log.info("merging %d files in %d folders", file_count, len(partitions))
        _compact_partitions(table, partitions, target_bytes)
        # Tiny files are mostly overhead, so the compacted files may still be small enough for another pass.
        remaining = _find_fragmented_partitions(table, target_bytes, run_dates)
        partitions = (
            remaining
            if sum(partition.files for partition in remaining) < file_count
            else []
        )
    return rewritten_count


def _find_fragmented_partitions(
    table: StoriesTable, target_bytes: int, run_dates: Sequence[dt.date] | None
) -> list[Row]:
    files = (
        table.files()
        if run_dates is None
        else table.files().where(date_in("loaded_on", run_dates))
    )
    partition_stats = files.groupBy(*table.partition_columns).agg(
        count("*").alias("files"),
        F.sum("length").alias("bytes"),
        count_if(4 * col("length") < target_bytes).alias("small"),
    )
    return partition_stats.where(col("small") > 1).collect()


def _compact_partitions(
    table: StoriesTable, folders: Sequence[Row], target_bytes: int
) -> None:
    """Rewrite partitions that each fit in one file as a batch, and range-partition each larger one by id."""
    sort_columns = [*table.partition_columns, "id"]
    if small_partitions := [
        partition for partition in folders if partition.bytes <= target_bytes
    ]:
        table.rewrite(
            table.in_folders(small_partitions)
            .repartition(*table.partition_columns)
            .sortWithinPartitions(*sort_columns)
        )
    for partition in (
        partition for partition in folders if partition.bytes > target_bytes
    ):
        file_count = min(math.ceil(partition.bytes / target_bytes), partition.files - 1)
        table.rewrite(
            table.in_folders([partition])
            .repartitionByRange(file_count, "id")
            .sortWithinPartitions(*sort_columns)
        )
