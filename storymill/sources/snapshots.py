"""Date-partitioned datasets whose partitions can be read or overwritten independently."""

import datetime as dt
import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    format_string,
    lit,
    shiftleft,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from storymill import schemas
from storymill.functions.payloads import STRICT_JSON_OPTIONS
from storymill.operators.files import parse_files
from storymill.operators.keyed import first_per_key, add_sequential_index
from storymill.schemas import RAW_JSON_COLUMN, quoted
from storymill.session import create_report_df
from storymill.sources.filesystem import Folder
from storymill.sources.partitions import PartitionedOutput, parquet_writer

_BUNDLES = schemas.joined(
    schemas.SNAPSHOT_FILES, schemas.columns(file_no=schemas.BIGINT)
)
# Enough bits to index every item in the largest string Spark can hold.
_POSITION_BITS = 30
# Multiline CSV files are not splittable, so cap their size.
_CSV_ROWS_PER_FILE = 500_000


class MissingSnapshotError(FileNotFoundError):
    """Raised when a requested date has no partition."""


class DatedFolder:
    """A Parquet dataset partitioned as ``<path>/<date column>=YYYY-MM-DD``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_column: str = "run_date",
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = self.lossless_schema = schema
        self.date_column = date_column
        self._output = PartitionedOutput(self.folder.path, [date_column], self._writer)

    def dates(self, among: Iterable[dt.date] | None = None) -> list[dt.date]:
        """Return the partition dates in ascending order, optionally restricted to ``among``."""
        pattern = re.compile(rf"{self.date_column}=(\d{{4}}-\d\d-\d\d)")
        matches = map(pattern.fullmatch, self.folder.names())
        stored_dates = {dt.date.fromisoformat(match[1]) for match in matches if match}
        return sorted(
            stored_dates if among is None else stored_dates.intersection(among)
        )

    def read(self, dates: Sequence[dt.date] | None = None) -> DataFrame:
        """Read the given dates (all by default), listing files only in those partitions."""
        return self._load(self._reader(), self.schema, dates)

    def read_lossless(self, dates: Sequence[dt.date] | None = None) -> DataFrame:
        """Read all stored columns, for jobs that copy or rewrite snapshots."""
        return self.read(dates)

    def tagged_copy(self, path: str, tag_schema: StructType) -> "DatedFolder":
        """Return a dataset of the same type at ``path``, with its schema extended by ``tag_schema``."""
        return type(self)(
            self.spark, path, schemas.joined(self.schema, tag_schema), self.date_column
        )

    def read_near(self, df: DataFrame, column: str, margin: int = 0) -> DataFrame:
        """Read stored rows for the dates in ``df``, within its range of integer ``column`` padded by ``margin``.

        If the column increases over time, Parquet statistics skip all but the latest few files in each partition.
        """
        ranges = (
            df.groupBy(self.date_column).agg(F.min(column), F.max(column)).collect()
            if self.dates()
            else []
        )
        if not ranges:
            return self.read([])
        dates, min_values, max_values = zip(*ranges)
        in_range = col(column).between(
            min(min_values) - margin, max(max_values) + margin
        )
        return self.read(self.dates(among=dates)).where(in_range)

    def read_as_stored(self, dates: Sequence[dt.date]) -> DataFrame:
        """Read the given dates with the schema inferred from their files. Raises if the file schemas conflict."""
        if not dates:
            return self.read(dates)
        return (
            self._reader()
            .options(mergeSchema=True, basePath=self.folder.path)
            .load(self._paths(dates))
        )

    def replace(self, df: DataFrame, dates: Iterable[dt.date] = ()) -> None:
        """Overwrite the date partitions present in ``df``, leaving the others unchanged.

        Any date in ``dates`` that has no rows is also overwritten, with an empty snapshot.
        """
        self._output.replace(
            df.select(_quote_column_names(self.lossless_schema)),
            [self._folder(day) for day in dates],
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to their date partitions."""
        self._output.append(df.select(self.schema.names))

    def append_unseen(self, df: DataFrame, sequence_col: str, *extra_keys: str) -> None:
        """Deduplicate by date, sequence number and any extra keys, then append only new rows. Idempotent."""
        keys = [self.date_column, sequence_col, *extra_keys]
        self.append(
            first_per_key(df, keys, [sequence_col]).join(
                self.read_near(df, sequence_col), keys, "left_anti"
            )
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return parquet_writer(df)

    def _folder(self, day: dt.date) -> Folder:
        return self.folder / f"{self.date_column}={day}"

    def _paths(self, dates: Sequence[dt.date] | None) -> list[str]:
        stored_dates = self.dates(among=dates)
        missing_dates = sorted(set(dates or ()).difference(stored_dates))
        if missing_dates:
            raise MissingSnapshotError(
                f"{self.folder.path} has no snapshot for {', '.join(map(str, missing_dates))}"
            )
        return [self._folder(day).path for day in stored_dates]

    def _load(
        self,
        reader: DataFrameReader,
        schema: StructType,
        dates: Sequence[dt.date] | None,
    ) -> DataFrame:
        paths = self._paths(dates)
        if not paths:
            return create_report_df(self.spark, [], schema)
        return (
            reader.schema(schema)
            .option("basePath", self.folder.path)
            .load(paths)
            .select(_quote_column_names(schema))
        )


class JsonFolder(DatedFolder):
    """A date-partitioned JSON Lines dataset. Unlike JSON array files, JSON Lines files are splittable."""

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("json").options(
            **STRICT_JSON_OPTIONS, pathGlobFilter="*.json*"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("json")


class RawSnapshots(JsonFolder):
    """Lossless snapshots of the items fetched on each run date.

    Extraction writes JSON Lines with the declared fields. Items that do not round-trip through that schema,
    because they have extra fields or nulls, also keep their original JSON in ``_item``.

    External snapshots with one JSON array per file can be imported with ``adopt``. Their contents are preserved
    verbatim, even if malformed, but compacted into Parquet to avoid listing and opening many small files.
    Both formats are read through the same interface.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        item_schema: StructType = schemas.ITEM,
        tag_schema: StructType = StructType(),
    ) -> None:
        super().__init__(
            spark,
            path,
            schemas.joined(schemas.SNAPSHOT_POSITION, item_schema, tag_schema),
        )
        self.item_schema = item_schema
        self.lossless_schema = schemas.joined(
            self.schema, schemas.columns(**{RAW_JSON_COLUMN: schemas.STRING})
        )

    def tagged_copy(self, path: str, tag_schema: StructType) -> "RawSnapshots":
        return RawSnapshots(self.spark, path, self.item_schema, tag_schema)

    def replace(self, df: DataFrame, dates: Iterable[dt.date] = ()) -> None:
        if RAW_JSON_COLUMN not in df.columns:
            df = df.withColumn(RAW_JSON_COLUMN, lit(None).cast("string"))
        super().replace(df, dates)

    def adopt(self, snapshot_files: DataFrame) -> None:
        """Import files, overwriting their run dates' snapshots. Records are ordered by ``file_id``, then position."""
        keys = ["run_date", "file_id"]
        file_numbers = add_sequential_index(
            snapshot_files.select(keys).distinct(), keys, "file_no"
        )
        bundle_output = PartitionedOutput(self.folder.path, [self.date_column])
        bundle_output.replace(
            snapshot_files.join(file_numbers, keys).select(_BUNDLES.names)
        )

    def scan(
        self, dates: Sequence[dt.date] | None = None, *, lossless: bool = False
    ) -> DataFrame:
        """Return one row per item, plus a row flagged ``corrupt`` for each line or file that fails to parse."""
        read_schema = self.lossless_schema if lossless else self.schema
        schema = schemas.joined(read_schema, schemas.columns(corrupt=schemas.STRING))
        lines = self._load(
            self._reader().option("columnNameOfCorruptRecord", "corrupt"), schema, dates
        )
        # Spark disallows JSON scans that read only the corrupt record column, so the flag also references id.
        corrupt_record = coalesce(
            when(col("id").isNull(), col("corrupt")), col("corrupt")
        )
        items = lines.withColumn("corrupt", corrupt_record.isNotNull())
        imported_dates = [
            day
            for day in self.dates(among=dates)
            if self._folder(day).first("*.parquet")
        ]
        if not imported_dates:
            return items
        bundles = self._load(
            self.spark.read.format("parquet").option("pathGlobFilter", "*.parquet"),
            _BUNDLES,
            imported_dates,
        )
        imported_items = parse_files(
            bundles.withColumn("file_id", col("file_no")),
            self.item_schema,
            originals=lossless,
        )
        record_no = shiftleft("file_id", _POSITION_BITS) + col("pos")
        return items.unionByName(
            imported_items.withColumn("record_no", record_no).select(items.columns)
        )

    def read(self, dates: Sequence[dt.date] | None = None) -> DataFrame:
        """Read the declared item fields for the given dates. Corrupt records fail the job to prevent data loss."""
        return _assert_not_corrupt(self.scan(dates))

    def read_lossless(self, dates: Sequence[dt.date] | None = None) -> DataFrame:
        return _assert_not_corrupt(self.scan(dates, lossless=True))

    def read_whole(self, dates: Sequence[dt.date] | None = None) -> DataFrame:
        """Read the declared fields plus ``item``, a JSON string semantically equal to the fetched payload."""
        item_json = coalesce(
            RAW_JSON_COLUMN,
            to_json(struct(*self.item_schema.names), {"ignoreNullFields": "true"}),
        )
        return (
            self.read_lossless(dates)
            .withColumn("item", item_json)
            .drop(RAW_JSON_COLUMN)
        )


def _assert_not_corrupt(items: DataFrame) -> DataFrame:
    message = format_string(
        "the raw snapshot of %s is corrupt", col("run_date").cast("string")
    )
    return items.where(assert_true(~col("corrupt"), message).isNull()).drop("corrupt")


def _quote_column_names(schema: StructType) -> list[str]:
    return [quoted(name) for name in schema.names]


class CsvFolder(DatedFolder):
    """Date-partitioned CSV with a header. Quotes are doubled; null is written as an empty field and '' as ``""``."""

    _DIALECT = {
        "header": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    }

    def _reader(self) -> DataFrameReader:
        # Spark reads "" as null by default, so set nullValue to a random sentinel that will not occur in the data.
        return self.spark.read.format("csv").options(
            **self._DIALECT, multiLine=True, nullValue=uuid.uuid4().hex
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("csv").options(
            **self._DIALECT, maxRecordsPerFile=_CSV_ROWS_PER_FILE
        )
