"""Writers for datasets with Hive-style partitioning."""

import secrets
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter

from storymill.session import use_default_options, create_report_df
from storymill.sources.filesystem import Folder

# Each task writes only a few dates, so concurrent writers avoid a sort. Above this limit, Spark falls back to sorting.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
_DATA_FILE_GLOB = "[!._]*"


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.format("parquet")


@dataclass(frozen=True)
class PartitionedOutput:
    """Writer for a partitioned dataset. A write becomes visible only after all its tasks have succeeded."""

    path: str
    columns: Sequence[str]
    writer: Callable[[DataFrame], DataFrameWriter] = parquet_writer

    def append(self, rows: DataFrame) -> None:
        """Append the rows to their partitions as new files.

        Hadoop commits the output of all completed tasks that share the job's attempt id, which defaults to 0.
        A random attempt id prevents this write from also committing files left by a killed application.
        """
        self._save(
            rows,
            "append",
            {"mapreduce.job.application.attempt.id": str(secrets.randbits(31))},
        )

    def replace(self, rows: DataFrame, folders: Sequence[Folder] = ()) -> None:
        """Overwrite the partitions present in ``rows``, leaving the others unchanged.

        Any partition listed in ``folders`` that receives no rows is also overwritten, with an empty file.
        """
        first_files = [folder.first(_DATA_FILE_GLOB) for folder in folders]
        self._save(rows, "overwrite", {"partitionOverwriteMode": "dynamic"})
        # Every write uses new file names, so an unchanged first file means the partition received no rows.
        for folder, first_file in zip(folders, first_files):
            if folder.first(_DATA_FILE_GLOB) == first_file:
                empty_df = create_report_df(
                    rows.sparkSession, [], rows.drop(*self.columns).schema
                )
                self.writer(empty_df).mode("overwrite").save(folder.path)

    def _save(self, rows: DataFrame, mode: str, options: dict[str, str]) -> None:
        with use_default_options(rows.sparkSession, _CONCURRENT_WRITER_CONF):
            self.writer(rows).partitionBy(*self.columns).options(**options).mode(
                mode
            ).save(self.path)
