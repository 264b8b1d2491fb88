"""Reader for snapshots stored as JSON array files, with one folder per run date."""

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    substring_index,
    xxhash64,
)

from storymill.sources.filesystem import Folder, list_input_files

_DATE_FOLDER_PATTERN = r"(?:run_date=)?(\d{4}-\d\d-\d\d)"


def read_array_files(
    spark: SparkSession, path: str, run_date: dt.date | None = None
) -> DataFrame:
    """Read the full text of each file under ``<path>/YYYY-MM-DD`` or ``<path>/run_date=YYYY-MM-DD`` into one row.

    The result has the ``snapshot_files`` columns plus ``file_name``. Files with a numeric name, such as ``17.json``,
    use that number as ``file_id``; others use a hash of the run date and file name.
    """
    root = Folder(spark, path)
    matches = filter(
        None, (re.fullmatch(_DATE_FOLDER_PATTERN, name) for name in root.names())
    )
    partitions = [
        (dt.date.fromisoformat(match[1]), root / match[0]) for match in matches
    ]
    partitions = [
        (day, folder) for day, folder in partitions if run_date in (None, day)
    ]
    if not partitions:
        raise FileNotFoundError(
            f"{path} has no folder for {run_date or 'any run date'}"
        )

    paths = [folder.path for _, folder in partitions]
    text_df = spark.read.text(paths, wholetext=True)
    file_contents = text_df.select(
        *_file_key("_metadata.file_path"), col("value").alias("content")
    )
    # Spark lists zero-byte files but returns no rows for them, so find them by subtracting the non-empty files.
    non_empty_files = (
        spark.read.format("binaryFile")
        .load(paths)
        .select(*_file_key("_metadata.file_path"))
    )
    empty_files = (
        list_input_files(text_df).select(*_file_key("path")).subtract(non_empty_files)
    )
    file_number = regexp_extract("file_name", r"^(\d+)\.json(\.\w+)?$", 1).try_cast(
        "bigint"
    )
    return file_contents.unionByName(empty_files.withColumn("content", lit(""))).select(
        coalesce(file_number, xxhash64("run_date", "file_name")).alias("file_id"),
        "run_date",
        "content",
        "file_name",
    )


def _file_key(path_col: str) -> tuple[Column, Column]:
    run_date = regexp_extract(path_col, f"{_DATE_FOLDER_PATTERN}/[^/]+$", 1).cast(
        "date"
    )
    return run_date.alias("run_date"), substring_index(path_col, "/", -1).alias(
        "file_name"
    )
