"""Filters and derived columns that turn raw items into stories. None of these transformations shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, hour, to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from storymill import schemas
from storymill.functions.links import extract_authority, extract_domain
from storymill.functions.text import story_type
from storymill.functions.timestamps import from_epoch_seconds, is_weekend

# The item fields that curation reads.
CURATED_SOURCE_COLUMNS = ("id", "title", "by", "score", "time", "url")
# The item fields that ``build_wide_stories`` reads, and the columns that it adds.
WIDE_SOURCE_COLUMNS = ("type", "title", "time", "url")
WIDE_DERIVED_COLUMNS = (
    "posted_at",
    "hour_posted",
    "is_weekend",
    "domain",
    "story_type",
)


def is_story() -> Column:
    """Return whether an item's type is exactly ``story``, rather than a job, poll or comment."""
    return col("type") == "story"


def filter_story_items(items: DataFrame) -> DataFrame:
    """Return the items of type ``story``."""
    return items.where(is_story())


def filter_titled_items(items: DataFrame) -> DataFrame:
    """Return the items with a non-null title, including empty titles."""
    return items.where(col("title").isNotNull())


def curate(
    items: DataFrame, keep: Sequence[str] = ("run_date", "record_no")
) -> DataFrame:
    """Map titled items of any type to the curated story schema, with ``keep`` columns first. Does not deduplicate."""
    posted_at = from_epoch_seconds(col("time"))
    derived_columns = {
        "posted_at": posted_at,
        "hour_posted": hour(posted_at),
        "domain": extract_domain(col("url")),
        "story_type": story_type(col("title")),
    }
    return (
        filter_titled_items(items)
        .withColumns(derived_columns)
        .select(*keep, *schemas.CURATED_STORY.names)
    )


def build_wide_stories(items: DataFrame) -> DataFrame:
    """Return titled stories with all raw columns plus five derived ones; ``domain`` is the URL authority."""
    posted_at = from_epoch_seconds(col("time"))
    derived_columns = {
        "posted_at": posted_at,
        "hour_posted": hour(posted_at),
        "is_weekend": is_weekend(posted_at),
        "domain": extract_authority(col("url")),
        "story_type": story_type(col("title")),
    }
    return filter_story_items(filter_titled_items(items)).withColumns(derived_columns)


def serialize_nested_columns(df: DataFrame) -> DataFrame:
    """Convert array, map and struct columns to JSON strings, for formats that do not support nested types."""
    nested_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]
    return df.withColumns({name: to_json(name) for name in nested_columns})
