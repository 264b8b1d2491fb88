"""Salted joins for skewed data, where a single key may account for a third of the larger side's rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when

from storymill.session import configured, choose_partition_count

# Salts are hash-partitioned, so an even distribution needs many more salts than partitions.
_SALTS_PER_PARTITION = 16
# A key with this few rows cannot cause a straggler task, however skewed the data is.
_SKEW_ROW_THRESHOLD = 2000


@dataclass(frozen=True)
class HotKeys:
    """Keys with more rows than an average partition, and a salted join that distributes them.

    A hot key's rows are spread across many salts, and matching rows on the other side are replicated per salt.
    There are always fewer hot keys than partitions, which bounds both the key list and the replication.
    """

    keys: Sequence
    partitions: int

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> "HotKeys":
        """Detect hot keys by counting the rows for each value of ``key``."""
        return cls.from_counts(rows.groupBy(key).count(), rows.count())

    @classmethod
    def from_counts(cls, counts: DataFrame, total_rows: int) -> "HotKeys":
        """Detect hot keys from a two-column (key, row count) DataFrame whose counts sum to ``total_rows``."""
        num_partitions = choose_partition_count(counts.sparkSession, total_rows)
        threshold = max(total_rows / num_partitions, _SKEW_ROW_THRESHOLD)
        hot_key_counts = (
            counts.where(counts[1] > threshold).collect()
            if total_rows > threshold
            else []
        )
        return cls([key for key, _ in hot_key_counts], num_partitions)

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        key: str,
        *extra_keys: str,
        how: str = "inner"
    ) -> DataFrame:
        """Inner- or left-join ``rows``, which is skewed on ``key``, to ``other``, salting the hot keys."""
        join_keys = [*self.join_columns(key), *extra_keys]
        return (
            self.spread(rows, key)
            .join(self.copied(other, key), join_keys, how)
            .drop("salt")
        )

    def join_columns(self, key: str) -> list[str]:
        return [key, "salt"] if self.keys else [key]

    def spread(self, rows: DataFrame, key: str) -> DataFrame:
        """Salt hot-key rows by hashing their content, so that salts are deterministic across task retries."""
        if not self.keys:
            return rows
        salt = pmod(F.hash(*rows.columns), self._salts)
        return rows.withColumn(
            "salt", when(col(key).isin(self.keys), salt).otherwise(0)
        )

    def copied(self, other: DataFrame, key: str) -> DataFrame:
        """Replicate each row of ``other`` once for every salt its key can have."""
        if not self.keys:
            return other
        max_salt = when(col(key).isin(self.keys), self._salts - 1).otherwise(0)
        return other.withColumn("salt", explode(sequence(lit(0), max_salt)))

    @property
    def _salts(self) -> int:
        return self.partitions * _SALTS_PER_PARTITION


class SaltedRows:
    """A DataFrame prepared for repeated joins on one non-null key, against lookups with one row per key.

    The rows are salted, partitioned once and cached, so each join shuffles only the lookup side.
    Use it as a context manager, which releases the cache on exit.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        self._key, self._hot = key, HotKeys.of(rows, key)
        self._rows = self._hot.spread(rows, key).repartition(
            self._hot.partitions, *self._hot.join_columns(key)
        )

    def __enter__(self) -> "SaltedRows":
        # A cache planned with AQE loses its output partitioning, so every join would reshuffle it.
        with configured(
            self._rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}
        ):
            self._rows.persist()
        return self

    def __exit__(self, *_) -> None:
        self._rows.unpersist()

    def join(self, lookup: DataFrame) -> DataFrame:
        """Inner-join the cached rows to ``lookup``, using a shuffle hash join to avoid sorting them."""
        lookup = self._hot.copied(lookup, self._key).hint("shuffle_hash")
        return self._rows.join(lookup, self._hot.join_columns(self._key)).drop("salt")
