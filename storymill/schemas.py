"""Explicit schemas for every dataset. Schemas are never inferred, so missing fields are read as null."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()  # Values are always UTC

# Field metadata keys that declare a warehouse table's constraints.
IS_KEY = "is_key"
MAX_LENGTH = "max_length"

# Maximum lengths of names (author or domain) and story types in the warehouse tables.
MAX_NAME_LENGTH = 255
MAX_TYPE_LENGTH = 50


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def joined(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas in order."""
    return StructType([field for schema in schemas for field in schema])


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])


def quoted(name: str) -> str:
    """Quote a column name with backticks to escape dots and other special characters."""
    return "`" + name.replace("`", "``") + "`"


# Column holding an item's original JSON, which the raw store keeps when the declared schema would lose data.
RAW_JSON_COLUMN = "_item"

ITEM = columns(
    id=BIGINT,
    type=STRING,
    title=STRING,
    by=STRING,
    score=BIGINT,
    time=BIGINT,
    url=STRING,
    descendants=BIGINT,
    kids=ArrayType(BIGINT),
    text=STRING,
    dead=BOOLEAN,
    deleted=BOOLEAN,
)

_RESPONSE_FIELDS = columns(
    attempt=INT, fetched_at=TIMESTAMP, http_status=INT, body=STRING
)
FEED_RESPONSES = joined(
    columns(response_id=BIGINT, run_date=DATE, board_id=BIGINT, feed=STRING),
    _RESPONSE_FIELDS,
)
ITEM_RESPONSES = joined(
    columns(response_id=BIGINT, run_date=DATE, item_id=BIGINT), _RESPONSE_FIELDS
)

SNAPSHOT_FILES = columns(file_id=BIGINT, run_date=DATE, content=STRING)
SNAPSHOT_POSITION = columns(run_date=DATE, record_no=BIGINT)
RAW_ITEMS = joined(SNAPSHOT_POSITION, ITEM)
TITLE_LABELS = columns(story_id=BIGINT, sentiment=STRING)
SUBJECT_LABELS = columns(story_id=BIGINT, subject=STRING)

# A story before loading: the table's constraints do not apply yet.
CURATED_STORY = columns(
    id=BIGINT,
    title=STRING,
    by=STRING,
    score=BIGINT,
    posted_at=TIMESTAMP,
    hour_posted=INT,
    domain=STRING,
    story_type=STRING,
)
CURATED_SNAPSHOT = joined(SNAPSHOT_POSITION, CURATED_STORY)

STORIES = StructType(
    [
        StructField("id", BIGINT, metadata={IS_KEY: True}),
        StructField("title", STRING),
        StructField("by", STRING, metadata={MAX_LENGTH: MAX_NAME_LENGTH}),
        StructField("score", INT),
        StructField("posted_at", TIMESTAMP),
        StructField("hour_posted", INT),
        StructField("domain", STRING, metadata={MAX_LENGTH: MAX_NAME_LENGTH}),
        StructField("story_type", STRING, metadata={MAX_LENGTH: MAX_TYPE_LENGTH}),
    ]
)

DAILY_STATS = StructType(
    [
        StructField("stat_date", DATE, metadata={IS_KEY: True}),
        StructField("total_stories", INT),
        StructField("avg_score", DOUBLE),
        StructField("top_domain", STRING, metadata={MAX_LENGTH: MAX_NAME_LENGTH}),
        StructField(
            "most_active_author", STRING, metadata={MAX_LENGTH: MAX_NAME_LENGTH}
        ),
    ]
)

AUTHOR_SKETCHES = joined(
    select_fields(DAILY_STATS, "stat_date"),
    columns(story_count=BIGINT, authors=BinaryType()),
)
SENTIMENTS = columns(run_date=DATE, id=BIGINT, sentiment=STRING, confidence=DOUBLE)

QUALITY_REPORT = columns(
    run_date=DATE,
    check_name=STRING,
    posted_date=DATE,
    status=STRING,
    observed=DOUBLE,
    threshold=DOUBLE,
)
