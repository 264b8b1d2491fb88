"""Parse snapshot files, each a single JSON array, and check whether a snapshot can be reused."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    count,
    count_if,
    posexplode_outer,
    size,
    when,
)
from pyspark.sql.types import StructType

from storymill import schemas
from storymill.functions.measures import coalesce_zero
from storymill.functions.payloads import parse_json_array, with_pushdown_barrier
from storymill.settings import DEFAULT_SETTINGS, Settings


def parse_files(
    snapshot_files: DataFrame,
    item_schema: StructType = schemas.ITEM,
    *,
    originals: bool = False,
) -> DataFrame:
    """Return one row per item with its zero-based position, and one ``corrupt`` row per malformed file.

    A valid file is a JSON array of objects; malformed files are never partially parsed. With ``originals``,
    each item's raw JSON is appended after its fields.
    """
    is_corrupt = col("items").isNull()
    items = col("items")
    fields = ["item.*"]
    if originals:
        items = arrays_zip(
            "items",
            parse_json_array(col("content"), schemas.STRING).alias(
                schemas.RAW_JSON_COLUMN
            ),
        )
        fields = ["item.items.*", f"item.{schemas.RAW_JSON_COLUMN}"]
    return (
        _with_items(snapshot_files, item_schema)
        .where(is_corrupt | (size("items") > 0))
        .select(
            "file_id", "run_date", is_corrupt.alias("corrupt"), items.alias("items")
        )
        .select(
            "file_id",
            "run_date",
            "corrupt",
            posexplode_outer("items").alias("pos", "item"),
        )
        .select("file_id", "run_date", "pos", "corrupt", *fields)
    )


def reuse_status(
    snapshot_files: DataFrame,
    run_dates: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Classify each date with files, or in ``run_dates``, as ``missing``, ``corrupt``, ``short`` or ``reusable``."""
    counts = (
        _with_items(snapshot_files, schemas.select_fields(schemas.ITEM, "id"))
        .groupBy("run_date")
        .agg(
            count("*").alias("files"),
            count_if(col("items").isNull()).alias("corrupt_files"),
            F.sum(array_size("items")).alias("item_rows"),
        )
    )
    file_count = coalesce_zero("files")
    corrupt_file_count = coalesce_zero("corrupt_files")
    item_count = coalesce_zero(when(corrupt_file_count == 0, col("item_rows")))
    status = (
        when(file_count == 0, "missing")
        .when(corrupt_file_count > 0, "corrupt")
        .when(item_count < settings.min_raw_rows, "short")
        .otherwise("reusable")
    )
    return counts.join(
        run_dates.select("run_date").distinct(), "run_date", "full"
    ).select(
        "run_date",
        file_count.alias("files"),
        corrupt_file_count.alias("corrupt_files"),
        item_count.alias("item_rows"),
        status.alias("status"),
    )


def _with_items(snapshot_files: DataFrame, item_schema: StructType) -> DataFrame:
    items = with_pushdown_barrier(parse_json_array(col("content"), item_schema))
    return snapshot_files.select("file_id", "run_date", "content", items.alias("items"))
