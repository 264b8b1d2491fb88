"""Replay stored tables through a streaming job to backfill it or test checkpoint recovery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from storymill.operators.calendar import collect_distinct_dates
from storymill.session import configured, choose_partition_count
from storymill.sources.inputs import stream_input
from storymill.sources.scratch import create_scratch_folder
from storymill.streaming.runner import StreamingJob


class Deliveries:
    """An input table's unmodified rows, split into batches that are published to a stream in sequence.

    The rows are copied to scratch space, so pass only the columns that the job reads.
    """

    def __init__(
        self, name: str, rows: DataFrame, batch_index: Column, num_batches: int
    ) -> None:
        self.count = num_batches
        self.total_rows = rows.count()
        folder = create_scratch_folder(rows.sparkSession, "replay")
        self._waiting = folder / "waiting"
        self._landed = folder / "landed"
        rows.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
            self._waiting.path
        )
        self._landed.create()
        self.stream = stream_input(rows.sparkSession, self._landed.path, name).select(
            rows.columns
        )

    @classmethod
    def by_run_date(
        cls, name: str, rows: DataFrame, num_batches: int = 3
    ) -> "Deliveries":
        """Split rows into batches of complete snapshots, oldest run date first."""
        dates = collect_distinct_dates(rows)
        start_dates = [
            dates[len(dates) * index // num_batches]
            for index in range(1, num_batches)
            if dates
        ]
        batch_index = sum(
            ((col("run_date") >= start_date).cast("int") for start_date in start_dates),
            lit(0),
        )
        return cls(name, rows, batch_index, num_batches)

    @classmethod
    def out_of_order(
        cls, name: str, rows: DataFrame, key: str, num_batches: int = 2
    ) -> "Deliveries":
        """Hash-partition rows into batches by ``key`` to simulate late-arriving data."""
        return cls(name, rows, pmod(xxhash64(key), num_batches), num_batches)

    def land(self, batch_index: int) -> None:
        """Atomically publish a batch to the stream's source directory."""
        batch_dir = self._waiting / f"delivery={batch_index}"
        if batch_dir.exists():
            batch_dir.move_to(self._landed / f"delivery-{batch_index}")


def replay(job: StreamingJob, *sources: Deliveries) -> DataFrame:
    """Publish the batches in order, restarting the job from its checkpoint between them, and return its result."""
    spark = job.warehouse.spark
    # The number of state store partitions is fixed when a query first starts.
    num_partitions = choose_partition_count(
        spark, sum(source.total_rows for source in sources)
    )
    for batch_index in range(max(source.count for source in sources)):
        for source in sources:
            source.land(batch_index)
        with configured(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            query = job.start(*(source.stream for source in sources))
        query.awaitTermination()
    return job.result()
