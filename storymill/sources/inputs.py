"""Readers for the input tables, each stored as a ``NAME.parquet`` file or folder under a common root."""

from pyspark.sql import DataFrame, SparkSession

from storymill import schemas
from storymill.sources.filesystem import Folder
from storymill.sources.warehouse import Warehouse

INPUT_SCHEMAS = {
    "feed_responses": schemas.FEED_RESPONSES,
    "item_responses": schemas.ITEM_RESPONSES,
    "snapshot_files": schemas.SNAPSHOT_FILES,
    "raw_items": schemas.RAW_ITEMS,
    "stories": schemas.STORIES,
    "daily_stats": schemas.DAILY_STATS,
    "title_labels": schemas.TITLE_LABELS,
    "subject_labels": schemas.SUBJECT_LABELS,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    If the input file is missing and ``data_dir`` is a warehouse root, fall back to the warehouse's ``stories``,
    ``daily_stats`` or raw snapshots, so that every query can run on the daily job's output.
    """
    warehouse = Warehouse(spark, data_dir)
    table = {
        "stories": warehouse.stories,
        "daily_stats": warehouse.daily_stats,
        "raw_items": warehouse.raw,
    }.get(name)
    input_location = Folder(spark, data_dir) / f"{name}.parquet"
    if table and not input_location.exists() and table.folder.exists():
        return table.read()
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_location.path)


def stream_input(
    spark: SparkSession, folder: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream the named table's Parquet files from a folder and its subfolders.

    Each micro-batch reads all new files, or only the oldest ``max_files`` to process a backlog incrementally.
    """
    options = {"recursiveFileLookup": True} | (
        {"maxFilesPerTrigger": max_files} if max_files else {}
    )
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name]).options(**options).parquet(folder)
    )
