"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from storymill.llm.arrays import run_offsets
from storymill.session import use_default_options
from storymill.sources.scratch import materialize_to_parquet

Batches = Iterator[pa.RecordBatch]

# Planning a data mix collects one row per source to the driver and sends the result to every task.
MAX_SOURCES = 10_000

_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_SCRATCH_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already configures a size.

    A batch's intermediate arrays are tens of times larger than its text, so this limit bounds worker memory.
    The option is not restored, because DataFrames are evaluated lazily, after the operator returns.
    """
    if spark.conf.get(_BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(_BATCH_BYTES_OPTION, str(_BATCH_BYTES))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` over batches of bounded size."""

    def apply(batches: Batches) -> Batches:
        with _release_memory_on_exit():
            yield from func(batches)

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Release unused memory on exit, so that reused Python workers do not retain each task's peak allocation.

    With Arrow on the system allocator, all libraries reuse each other's freed memory, and one call releases it.
    """
    previous_pool = pa.default_memory_pool()
    previous_pool.release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.default_memory_pool().release_unused()
        pa.set_memory_pool(previous_pool)


def map_each_batch(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Transform each batch with ``func``, which returns a dict of output columns keyed by name."""
    return map_batches(
        df, lambda batches: (pa.record_batch(func(batch)) for batch in batches), schema
    )


def map_grouped_batches(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Like ``map_each_batch``, but rows sharing a non-null integer key are contiguous and in the same batch.

    Use when groups are too numerous and small for one Python call each. The caller must bound the group size.
    """

    def apply(batches: Batches) -> Batches:
        return (
            pa.record_batch(func(batch))
            for batch in _align_batches_to_groups(batches, key)
        )

    return map_batches(df.repartition(key).sortWithinPartitions(key), apply, schema)


def _align_batches_to_groups(batches: Batches, key: str) -> Batches:
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = [batch.slice(last_group_start)]
    yield from pending


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a write's shuffle files as soon as the write completes."""
    return use_default_options(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as compressed Parquet in shared storage, so that it survives executor loss."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize_to_parquet(df, **_SCRATCH_OPTIONS)


def get_unused_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with the DataFrame's existing columns."""
    existing_names = {column.lower() for column in df.columns}
    while existing_names.intersection(names):
        names = [f"_{name}" for name in names]
    return list(names)


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types the batch functions expect, plus any extra columns."""
    return docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
    )


def sum_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def estimate_partition_count(docs: DataFrame, partition_bytes: int) -> int:
    """Return a multiple of the core count that leaves at most about ``partition_bytes`` of text per partition."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(sum_text_bytes(docs) / (partition_bytes * cores)))


def range_partition_and_sort(
    df: DataFrame, num_partitions: int, *order: Column | str
) -> DataFrame:
    """Sort the rows globally into ``num_partitions`` range partitions of roughly equal size."""
    return df.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order)


def compute_partition_offsets(sizes: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Given ``(partition id, size)`` pairs, map each id to the total size of the preceding partitions."""
    sizes = dict(sorted(sizes))
    return dict(zip(sizes, accumulate(sizes.values(), initial=0)))


def sum_by_source(df: DataFrame, size_col: str) -> dict[str | None, int]:
    """Sum ``size_col`` per ``source``. Sources are ordered by code point, with null last."""
    totals = df.groupBy("source").agg(F.sum(size_col)).take(MAX_SOURCES + 1)
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    return dict(sorted(totals, key=lambda row: (row[0] is None, row[0])))
