"""Deterministically shuffle documents into equally sized shards.

Documents are numbered in ``doc_id`` order. A keyed Feistel network permutes the row numbers, and dividing the
shuffled position by the shard count gives the slot (quotient) and shard (remainder). Both directions can be
computed per row, so a training job can find the document in any slot, or reshuffle with a new seed, without a
lookup table.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)

from storymill.llm.arrays import mix64
from storymill.llm.frames import (
    eager_shuffle_cleanup,
    range_partition_and_sort,
    get_unused_column_names,
    compute_partition_offsets,
    materialize_to_storage,
)
from storymill.session import get_shuffle_partitions

_FEISTEL_ROUNDS = 8
# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class Permutation:
    """A seeded permutation of the integers in ``[0, size)``.

    The Feistel domain is ``size`` rounded up to a power of four. Out-of-range results are re-encrypted until
    they fall in range (cycle walking), which takes fewer than four iterations on average.
    """

    size: int
    seed: int = 0

    def forward(self, numbers: np.ndarray) -> np.ndarray:
        return self._walk(numbers, self._encrypt)

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, self._decrypt)

    def _walk(
        self, numbers: np.ndarray, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        numbers = np.asarray(numbers, np.int64)
        if ((numbers < 0) | (numbers >= self.size)).any():
            raise ValueError(f"numbers must lie from 0 to {self.size - 1}")
        result = numbers.astype(np.uint64)
        pending = np.arange(len(numbers))
        while len(pending):
            result[pending] = cipher(result[pending])
            pending = pending[result[pending] >= self.size]
        return result.astype(np.int64)

    def _encrypt(self, numbers: np.ndarray) -> np.ndarray:
        left, right = np.divmod(numbers, self._half)
        for key in self._keys:
            left, right = right, left ^ (mix64(right ^ key) % self._half)
        return left * self._half + right

    def _decrypt(self, numbers: np.ndarray) -> np.ndarray:
        left, right = np.divmod(numbers, self._half)
        for key in self._keys[::-1]:
            left, right = right ^ (mix64(left ^ key) % self._half), left
        return left * self._half + right

    @property
    def _half(self) -> int:
        return 1 << ((self.size - 1).bit_length() + 1) // 2

    @property
    def _keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(str(self.seed).encode()).digest(8 * _FEISTEL_ROUNDS),
            "<u8",
        )


def assign_shards(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Add ``row_number`` (zero-based, ordered by ``doc_id``), ``shard`` and ``slot`` columns.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The result depends on the rows and
    the seed, not on the input partitioning. Existing columns with these names are overwritten.

    Every row gets its own slot, including duplicates; identical texts are not colocated. Null ids sort first,
    and ties on ``doc_id`` are broken by a hash of the text. Empty input returns an empty DataFrame.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    (row_id_col,) = get_unused_column_names(docs, "serial")
    sorted_df = range_partition_and_sort(
        docs, get_shuffle_partitions(docs.sparkSession), "doc_id", xxhash64("text")
    )
    # Materialize the row ids so they stay stable if tasks are retried later.
    numbered_df = materialize_to_storage(
        sorted_df.withColumn(row_id_col, monotonically_increasing_id())
    )
    partition_sizes = (
        numbered_df.groupBy(shiftright(row_id_col, _ROW_BITS)).count().collect()
    )
    offsets = compute_partition_offsets(partition_sizes)
    partition_starts = np.array(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    permutation = Permutation(sum(size for _, size in partition_sizes), seed)

    @arrow_udf("row_number long, shard int, slot long")
    def compute_assignments(row_ids: pa.Array) -> pa.Array:
        partition_id, row_index = np.divmod(row_ids.to_numpy(), 1 << _ROW_BITS)
        row_number = partition_starts[partition_id] + row_index
        slot, shard = np.divmod(permutation.forward(row_number), shards)
        return pa.StructArray.from_arrays(
            [row_number, shard.astype(np.int32), slot], ["row_number", "shard", "slot"]
        )

    assigned_df = numbered_df.withColumn(row_id_col, compute_assignments(row_id_col))
    return assigned_df.withColumns(
        {name: col(row_id_col)[name] for name in ("row_number", "shard", "slot")}
    ).drop(row_id_col)


def write_shards(assigned_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by shard and return the data read back. ``path`` must not already exist.

    A shard is written by multiple tasks; reading its files in filename order yields its rows in slot order.
    """
    spark = assigned_df.sparkSession
    sorted_df = range_partition_and_sort(
        assigned_df, get_shuffle_partitions(spark), "shard", "slot"
    )
    with eager_shuffle_cleanup(spark):
        sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return spark.read.schema(assigned_df.schema).parquet(path)
