"""Storage layout for all job outputs under a single warehouse root."""

from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from storymill import schemas
from storymill.operators.curation import serialize_nested_columns, build_wide_stories
from storymill.session import create_report_df
from storymill.sources.filesystem import Folder
from storymill.sources.scratch import create_scratch_folder
from storymill.sources.snapshots import CsvFolder, DatedFolder, RawSnapshots
from storymill.sources.tables import AuthorSketchesTable, DailyStatsTable, StoriesTable


@dataclass(frozen=True)
class Warehouse:
    """Stateless access to the datasets under a root path or URI. All state is stored in the files.

    ``item_schema`` defines the item fields read as typed columns. Raw snapshots also preserve all other fields.
    """

    spark: SparkSession
    root: str
    item_schema: StructType = field(default_factory=lambda: schemas.ITEM)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open the warehouse at ``root``, including any fields previously added to its item schema."""
        warehouse = cls(spark, root)
        if not warehouse._added_fields.names():
            return warehouse
        return warehouse._extended(
            spark.read.parquet(warehouse._added_fields.path, mergeSchema=True).schema
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch space for trial runs."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path)

    @property
    def raw(self) -> RawSnapshots:
        return RawSnapshots(self.spark, self.path("raw"), self.item_schema)

    @property
    def curated(self) -> DatedFolder:
        return DatedFolder(self.spark, self.path("curated"), schemas.CURATED_SNAPSHOT)

    @property
    def exports(self) -> CsvFolder:
        schema = serialize_nested_columns(
            build_wide_stories(create_report_df(self.spark, [], self.raw.schema))
        ).schema
        return CsvFolder(self.spark, self.path("exports"), schema)

    @property
    def stories(self) -> StoriesTable:
        return StoriesTable(self.spark, self.path("tables", StoriesTable.name))

    @property
    def daily_stats(self) -> DailyStatsTable:
        return DailyStatsTable(self.spark, self.path("tables", DailyStatsTable.name))

    @property
    def author_sketches(self) -> AuthorSketchesTable:
        return AuthorSketchesTable(
            self.spark, self.path("tables", AuthorSketchesTable.name)
        )

    @property
    def sentiments(self) -> DatedFolder:
        return DatedFolder(self.spark, self.path("sentiments"), schemas.SENTIMENTS)

    def quality_reports(self, stage: str) -> DatedFolder:
        """Return the data quality reports for the ``raw``, ``curated`` or ``load`` stage, partitioned by run date."""
        return DatedFolder(
            self.spark, self.path("quality", stage), schemas.QUALITY_REPORT
        )

    def quarantine(self, name: str, schema: StructType) -> DatedFolder:
        """Return a quarantine dataset for rejected rows, partitioned by run date."""
        return DatedFolder(self.spark, self.path("quarantine", name), schema)

    def add_item_fields(self, fields: StructType) -> "Warehouse":
        """Extend the item schema and return the updated warehouse. The new fields are null for existing items.

        The fields are persisted in an empty Parquet file so that later rewrites and backups preserve them.
        """
        updated_warehouse = self._extended(fields)
        create_report_df(self.spark, [], fields).write.mode("append").parquet(
            self._added_fields.path
        )
        return updated_warehouse

    def path(self, *parts: str) -> str:
        return "/".join([str(self.root).rstrip("/"), *parts])

    @property
    def _added_fields(self) -> Folder:
        return Folder(self.spark, self.path("item_fields"))

    def _extended(self, fields: StructType) -> "Warehouse":
        column_types = {column.name: column.dataType for column in self.item_schema}
        for column in sorted(fields, key=lambda new_field: new_field.name):
            if column_types.setdefault(column.name, column.dataType) != column.dataType:
                raise ValueError(
                    f"{column.name} is already kept as {column_types[column.name].simpleString()}"
                )
        return replace(self, item_schema=schemas.columns(**column_types))
