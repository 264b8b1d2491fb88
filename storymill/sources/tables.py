"""Warehouse tables stored as partitioned Parquet.

Spark commits a write only after all its tasks succeed, so a rejected or failed write leaves the table
unchanged. If the application crashes during the commit, the next writer completes it. Parquet has no
locking, so each table supports only one writer at a time.
"""

import datetime as dt
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct
from pyspark.sql.types import StructType

from storymill import schemas
from storymill.functions.timestamps import date_in, truncate_to_month, posting_date
from storymill.operators.constraints import conform_to_schema
from storymill.session import cached, create_report_df
from storymill.sources.filesystem import Folder
from storymill.sources.partitions import PartitionedOutput

log = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConstraintViolationError(ValueError):
    """Raised when a row violates a key, length or range constraint. Nothing is written."""


class Table:
    """A typed, date-partitioned table whose constraints are stored in Parquet field metadata."""

    name: str
    schema: StructType
    partition_columns: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._output = PartitionedOutput(self.folder.path, self.partition_columns)

    def exists(self) -> bool:
        return self.folder.first(f"{self.partition_columns[0]}=*") is not None

    def create(self) -> None:
        """Recover interrupted commits, then create the table as a schema-only file if it does not exist."""
        self.recover()
        if not self.exists():
            path = self._partition(dict.fromkeys(self.partition_columns)).path
            conform_to_schema(
                create_report_df(self.spark, [], self.schema), self.schema
            ).write.mode("append").parquet(path)

    def recover(self) -> None:
        """Commit partitions that a killed application had fully staged but not yet moved into place.

        Spark deletes the old partition just before moving the new one in, so the staged data may be the only copy.
        """
        for staging_dir in self.folder.matching(".spark-staging-*"):
            recovery_marker = staging_dir / "_RECOVERED"
            if (staging_dir / "_SUCCESS").exists() and not recovery_marker.exists():
                log.warning(
                    "%s: completing the interrupted rewrite in %s",
                    self.name,
                    staging_dir.path,
                )
                self._output.replace(self._read_from(staging_dir))
                recovery_marker.create()

    def read(self) -> DataFrame:
        """Read the table's current contents. Files added later are not visible to the returned DataFrame."""
        return self.read_partitioned().drop(*self.partition_columns)

    def read_partitioned(self) -> DataFrame:
        """Read the table with its partition columns, so that filters can prune partitions."""
        return self._read_from(self.folder)

    def files(self) -> DataFrame:
        """List each data file's partition values and ``length`` in bytes without opening it."""
        files_df = self.spark.read.format("binaryFile").load(self.folder.path)
        return files_df.select(
            *(col(name).cast("date") for name in self.partition_columns), "length"
        )

    def rewrite(self, df: DataFrame, folders: Iterable[Mapping | Row] = ()) -> None:
        """Overwrite the partitions present in ``df``, which may itself be read from this table.

        Partitions listed in ``folders`` by their partition values are emptied if they receive no rows.
        """
        self._write(
            df,
            partial(
                self._output.replace,
                folders=[self._partition(partition) for partition in folders],
            ),
        )

    def describe(self) -> DataFrame:
        """Return each stored column's position, type, constraints and non-null count."""
        table_df = self.spark.read.parquet(self.folder.path).drop(
            *self.partition_columns
        )
        column_summaries = [
            struct(
                lit(self.name).alias("table_name"),
                lit(field.name).alias("column_name"),
                lit(position).alias("position"),
                lit(field.dataType.simpleString()).alias("data_type"),
                lit(field.metadata.get(schemas.MAX_LENGTH))
                .cast("int")
                .alias("max_length"),
                lit(field.metadata.get(schemas.IS_KEY, False)).alias("is_key"),
                count(field.name).alias("filled_rows"),
            )
            for position, field in enumerate(table_df.schema, start=1)
        ]
        return table_df.agg(array(*column_summaries).alias("columns")).select(
            inline("columns")
        )

    def _partition(self, values: Mapping | Row) -> Folder:
        return self.folder / "/".join(
            f"{name}={values[name] or _NULL_PARTITION}"
            for name in self.partition_columns
        )

    def _read_from(self, folder: Folder) -> DataFrame:
        partition_schema = schemas.columns(
            **dict.fromkeys(self.partition_columns, schemas.DATE)
        )
        return self.spark.read.schema(
            schemas.joined(self.schema, partition_schema)
        ).parquet(folder.path)

    def _write(self, df: DataFrame, write_fn: Callable[[DataFrame], None]) -> None:
        try:
            write_fn(conform_to_schema(df, self.schema, keep=self.partition_columns))
        except SparkRuntimeException as error:
            if error.getCondition() != "USER_RAISED_EXCEPTION":
                raise
            raise ConstraintViolationError(
                f"{self.name}: {error.getMessageParameters()['errorMessage']}"
            ) from error


class StoriesTable(Table):
    """One row per story, partitioned by load month (``cohort``) and the run date that loaded it (``loaded_on``).

    Each load adds one partition, so its inserts can be read back after a restart. Imported history has no
    load date and is partitioned by posting month instead, to avoid a single oversized partition.

    A story never changes partition, so an update rewrites only the partition containing it. Ids and posting times
    increase across partitions, so filters on either can skip old files using Parquet statistics.
    """

    name = "stories"
    schema = schemas.STORIES
    partition_columns = ("cohort", "loaded_on")

    def loaded_on(self, run_dates: Iterable[dt.date]) -> DataFrame:
        """Return the stories inserted on the given run dates, including partition columns."""
        return self.read_partitioned().where(date_in("loaded_on", run_dates))

    def in_folders(self, folders: Sequence[Row]) -> DataFrame:
        """Return the stories in the given (``cohort``, ``loaded_on``) partitions, including partition columns."""
        load_date_filter = date_in(
            "loaded_on",
            (partition.loaded_on for partition in folders if partition.loaded_on),
        )
        cohort_filter = date_in(
            "cohort",
            (partition.cohort for partition in folders if not partition.loaded_on),
        )
        return self.read_partitioned().where(
            load_date_filter | (col("loaded_on").isNull() & cohort_filter)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, which must include ``loaded_on`` and have ids that are not already in the table."""
        self._write(
            df.withColumn(
                "cohort", truncate_to_month(coalesce("loaded_on", posting_date()))
            ),
            self._output.append,
        )

    def append_history(self, stories: DataFrame) -> None:
        """Append historical stories with no load date. Ids must be unique and new, as checked by ``plans.imports``."""
        self.append(stories.withColumn("loaded_on", lit(None).cast("date")))


class DailyTable(Table):
    """A table with one row per posting date (``stat_date``), stored as one small file per month."""

    partition_columns = ("stat_month",)

    def upsert(self, df: DataFrame, or_delete: Iterable[dt.date] = ()) -> list[dt.date]:
        """Upsert rows by ``stat_date`` and return their dates. Delete dates in ``or_delete`` absent from ``df``."""
        self.recover()
        with cached(
            df.select(
                *self.schema.names, truncate_to_month("stat_date").alias("stat_month")
            )
        ) as output_df:
            upsert_dates = sorted(
                day for (day,) in output_df.select("stat_date").dropna().collect()
            )
            if len(set(upsert_dates)) < len(upsert_dates):
                raise ConstraintViolationError(
                    f"{self.name}: a stat_date is given twice"
                )
            delete_dates = set(or_delete).difference(upsert_dates)
            if self.exists():
                changed_dates = [*upsert_dates, *delete_dates]
                is_retained = date_in(
                    "stat_month", _get_month_starts(changed_dates)
                ) & ~date_in("stat_date", changed_dates)
                output_df = output_df.unionByName(
                    self.read_partitioned().where(is_retained)
                )
            self.rewrite(
                output_df.repartition("stat_month"),
                [{"stat_month": month} for month in _get_month_starts(delete_dates)],
            )
        self.create()
        return upsert_dates


def _get_month_starts(dates: Iterable[dt.date]) -> set[dt.date]:
    return {day.replace(day=1) for day in dates}


class DailyStatsTable(DailyTable):
    """Story count, mean score, top domain and most active author per posting date."""

    name = "daily_stats"
    schema = schemas.DAILY_STATS


class AuthorSketchesTable(DailyTable):
    """Story count and a mergeable sketch of authors per posting date."""

    name = "author_sketches"
    schema = schemas.AUTHOR_SKETCHES
