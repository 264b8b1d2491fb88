"""Base class and output sinks for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from storymill import schemas
from storymill.operators.keyed import last_per_key
from storymill.session import use_default_options, create_report_df
from storymill.sources.filesystem import Folder
from storymill.sources.snapshots import DatedFolder
from storymill.sources.warehouse import Warehouse

# Default to off-heap RocksDB state with changelog checkpointing. Session settings take precedence.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class BatchLog:
    """A Parquet sink partitioned by micro-batch. A retried batch overwrites its own partition."""

    folder: Folder
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return its rows read back from storage."""
        df.select(self.schema.names).write.mode("overwrite").parquet(
            self._path(batch_id)
        )
        return self.batch(batch_id)

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self.folder.spark.read.schema(self.schema).parquet(self._path(batch_id))

    def batch_ids(self) -> list[int]:
        """Return the stored batch ids in ascending order."""
        return sorted(
            int(name.removeprefix("batch_id=")) for name in self.folder.names()
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch_id`` column."""
        spark = self.folder.spark
        schema = schemas.joined(self.schema, schemas.columns(batch_id=schemas.BIGINT))
        paths = [
            self._path(batch_id)
            for batch_id in (self.batch_ids() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return create_report_df(spark, [], schema)
        return (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def _path(self, batch_id: int) -> str:
        return f"{self.folder.path}/batch_id={batch_id}"


class ChangeLog:
    """A keyed, merge-on-read sink to which each batch writes only its changed rows.

    Changes are compacted into a full snapshot every ``fold_every`` batches, so reads open only one
    snapshot and the subsequent changes, regardless of how long the job has run.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        key: Sequence[str],
        fold_every: int = 100,
    ) -> None:
        self._changes = BatchLog(folder / "changes", schema)
        self._copies = BatchLog(folder / "copies", schema)
        self._key = key
        self._fold_every = fold_every

    def write(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's changed rows and return them read back from storage."""
        stored_df = self._changes.write(changes_df, batch_id)
        if (batch_id + 1) % self._fold_every == 0:
            self._copies.write(self.current(), batch_id)
        return stored_df

    def current(self) -> DataFrame:
        """Return the latest row for each key, by batch id."""
        batch_ids = self._changes.batch_ids()
        # Skip the latest batch's snapshot: that batch may still be retried, so the snapshot may be incomplete.
        snapshot_ids = [
            batch_id
            for batch_id in self._copies.batch_ids()
            if batch_id < batch_ids[-1]
        ][-1:]
        delta_ids = [
            batch_id
            for batch_id in batch_ids
            if batch_id > max(snapshot_ids, default=-1)
        ]
        versions = self._copies.read(snapshot_ids).unionByName(
            self._changes.read(delta_ids)
        )
        return last_per_key(versions, self._key, ["batch_id"]).drop("batch_id")


class StreamingJob(ABC):
    """Base class for jobs that store their checkpoint and datasets under ``streams/<name>`` in a warehouse.

    Spark retries interrupted batches, so all writes must be idempotent.
    With a trigger ``interval`` such as ``"1 minute"``, the job runs until stopped. Without one, it
    processes all available data and terminates.
    """

    name: str
    inputs: tuple[str, ...]

    def __init__(self, warehouse: Warehouse, interval: str | None = None) -> None:
        self.warehouse = warehouse
        self.interval = interval

    @abstractmethod
    def start(self, *sources: DataFrame) -> StreamingQuery:
        """Start or resume the query, given one source stream per table in ``inputs``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all data processed so far."""

    @abstractmethod
    def _write_batch(self, batch_df: DataFrame, batch_id: int, /) -> None:
        """Write the output of one micro-batch."""

    def _start(self, stream: DataFrame, output_mode: str = "append") -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(self._write_batch)
            .trigger(**trigger)
        )
        with use_default_options(stream.sparkSession, _STATE_STORE_CONF):
            return writer.option("checkpointLocation", self._path("checkpoint")).start()

    def _batch_log(self, name: str, schema: StructType) -> BatchLog:
        return BatchLog(Folder(self.warehouse.spark, self._path(name)), schema)

    def _change_log(self, name: str, schema: StructType, *key: str) -> ChangeLog:
        return ChangeLog(Folder(self.warehouse.spark, self._path(name)), schema, key)

    def _dated_folder(
        self, name: str, schema: StructType, date_column: str = "run_date"
    ) -> DatedFolder:
        return DatedFolder(self.warehouse.spark, self._path(name), schema, date_column)

    def _path(self, name: str) -> str:
        return self.warehouse.path("streams", self.name, name)
