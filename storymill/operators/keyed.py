"""Skew-tolerant helpers for deduplicating, ranking and numbering rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    shiftright,
    struct,
)

from storymill.sources.scratch import materialize_to_parquet

Ordering = Sequence[Column | str]

# ``monotonically_increasing_id`` stores the row index in this many low bits, with the partition id above them.
_ROW_BITS = 33


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Return the first row per key by ``order_by``. Partial aggregation shuffles one row per key and task."""
    return _pick_per_key(df, key_cols, order_by, min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Return the last row per key by ``order_by``."""
    return _pick_per_key(df, key_cols, order_by, max_by)


def add_row_number(df: DataFrame, order_by: Ordering, col_name: str) -> DataFrame:
    """Sort rows and number them from 1. This runs in a single partition, so aggregate or limit first."""
    return df.withColumn(
        col_name, row_number().over(Window.orderBy(*order_by))
    ).orderBy(col_name)


def add_sequential_index(df: DataFrame, order_by: Ordering, col_name: str) -> DataFrame:
    """Add a contiguous zero-based index at any scale. Eagerly materializes a range-partitioned sort once."""
    indexed = materialize_to_parquet(
        df.orderBy(*order_by).withColumn(col_name, monotonically_increasing_id())
    )
    with_partition = indexed.withColumn("_part", shiftright(col_name, _ROW_BITS))
    start_index = F.sum("count").over(Window.orderBy("_part")) - col("count")
    # There is only one offset per partition, so the offsets are safe to broadcast.
    offsets = (
        with_partition.groupBy("_part")
        .count()
        .select("_part", (start_index - shiftleft("_part", _ROW_BITS)).alias("_shift"))
    )
    reindexed = with_partition.join(broadcast(offsets), "_part").withColumn(
        col_name, col(col_name) + col("_shift")
    )
    return reindexed.drop("_part", "_shift")


def top_n_rows(
    df: DataFrame, order_by: Ordering, limit: int, col_name: str = "rank"
) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1. Each task emits only its local top ``limit``."""
    return add_row_number(df.orderBy(*order_by).limit(limit), order_by, col_name)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Ordering, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group with their ``rank``. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= limit)


def _pick_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Ordering,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key_cols]
    deduplicated = df.groupBy(*key_cols).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("picked")
    )
    return deduplicated.select(*key_cols, "picked.*").select(df.columns)
