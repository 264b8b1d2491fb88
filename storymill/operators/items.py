"""Parse item responses, match them to candidates, and profile their payloads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    json_object_keys,
    min_by,
    posexplode_outer,
    size,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from storymill import schemas
from storymill.functions.measures import coalesce_zero
from storymill.functions.payloads import (
    infer_json_field_types,
    json_type,
    parse_json_strict,
    with_pushdown_barrier,
)
from storymill.operators.curation import is_story, filter_story_items
from storymill.operators.feeds import candidates, is_successful
from storymill.operators.keyed import first_per_key
from storymill.settings import DEFAULT_SETTINGS, Settings

_ITEM_KEY = ["run_date", "id"]


def parse_item_responses(
    item_responses: DataFrame,
    item_schema: StructType = schemas.ITEM,
    *,
    originals: bool = False
) -> DataFrame:
    """Return every response with its item fields parsed into columns and a ``readable`` flag.

    A response is readable if it succeeded and its body is a JSON object. ``id`` is the requested id.
    """
    item = when(is_successful(), parse_json_strict(col("body"), item_schema))
    return item_responses.withColumn("item", with_pushdown_barrier(item)).select(
        *(name for name in item_responses.columns if name != "item_id"),
        col("item").isNotNull().alias("readable"),
        col("item_id").alias("id"),
        *(col("item")[name].alias(name) for name in _fields(item_schema)),
        *(
            [
                when(~_has_only_known_fields(), col("body")).alias(
                    schemas.RAW_JSON_COLUMN
                )
            ]
            if originals
            else []
        ),
    )


def _has_only_known_fields() -> Column:
    """Return whether a body has the requested id and contains only non-null fields from the item schema."""
    non_null_count = sum(
        col("item")[name].isNotNull().cast("int") for name in schemas.ITEM.names
    )
    return col("item")["id"].eqNullSafe(col("item_id")) & (
        size(json_object_keys("body")) == non_null_count
    )


def fetched_stories(
    candidate_ids: DataFrame,
    item_responses: DataFrame,
    item_schema: StructType = schemas.ITEM,
) -> DataFrame:
    """Return the item fields of each candidate whose first readable response on the run date is a story.

    The raw JSON is retained when the item cannot be fully reconstructed from the parsed fields.
    """
    responses = parse_item_responses(item_responses, item_schema, originals=True).where(
        "readable"
    )
    responses = responses.select(
        *_ITEM_KEY, "response_id", *_fields(item_schema), schemas.RAW_JSON_COLUMN
    )
    items = first_per_key(responses, _ITEM_KEY, ["response_id"])
    return filter_story_items(items).join(candidate_ids, _ITEM_KEY, "left_semi")


def lookup_outcomes(candidate_ids: DataFrame, item_responses: DataFrame) -> DataFrame:
    """Classify each candidate's lookup as ``story``, ``other_type``, ``unusable`` or ``no_reply``."""
    lookup_schema = schemas.select_fields(schemas.ITEM, "type", "title", "score")
    readable_item = when(col("readable"), struct("response_id", *lookup_schema.names))
    lookups = (
        parse_item_responses(item_responses, lookup_schema)
        .groupBy(*_ITEM_KEY)
        .agg(
            count_distinct("response_id").alias("replies"),
            F.min(readable_item).alias("item"),
        )
        .select(*_ITEM_KEY, "replies", "item.*")
    )
    outcome = (
        when(is_story(), "story")
        .when(col("response_id").isNotNull(), "other_type")
        .when(col("replies").isNotNull(), "unusable")
        .otherwise("no_reply")
    )
    return candidate_ids.join(lookups, _ITEM_KEY, "left").select(
        *_ITEM_KEY,
        outcome.alias("outcome"),
        coalesce_zero("replies").alias("replies"),
        "title",
        "score",
    )


def extraction_counts(
    feed_responses: DataFrame,
    item_responses: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count candidates, fetched stories and failures per run date, and report whether there is enough to save."""
    responses = parse_item_responses(
        item_responses, schemas.select_fields(schemas.ITEM, "type")
    ).where("readable")
    items = responses.groupBy(*_ITEM_KEY).agg(
        min_by(is_story(), "response_id").alias("is_story")
    )
    counts = (
        candidates(feed_responses, settings.feed_limits)
        .join(items, _ITEM_KEY, "left")
        .groupBy("run_date")
        .agg(count("*").alias("candidates"), count_if("is_story").alias("fetched"))
    )
    candidate_count = coalesce_zero("candidates")
    fetched_count = coalesce_zero("fetched")
    status = (
        when(candidate_count == 0, "no_ids")
        .when(fetched_count < settings.min_extracted_stories, "too_few")
        .otherwise("ok")
    )
    return (
        feed_responses.select("run_date")
        .distinct()
        .join(counts, "run_date", "left")
        .select(
            "run_date",
            candidate_count.alias("candidates"),
            fetched_count.alias("fetched"),
            (candidate_count - fetched_count).alias("failed"),
            status.alias("verdict"),
        )
    )


def retry_outcomes(item_responses: DataFrame) -> DataFrame:
    """Count the requested ids per run date that succeeded on the first attempt, on a retry, or never.

    ``retries`` counts the responses to second and later attempts. ``rescue_rate`` is the share of
    initially failed ids that were recovered by a retry.
    """
    responses = parse_item_responses(
        item_responses, schemas.select_fields(schemas.ITEM, "id")
    )
    attempt = col("attempt")
    attempts_needed = col("attempts_needed")
    per_id = responses.groupBy(*_ITEM_KEY).agg(
        F.min(when(col("readable"), attempt)).alias("attempts_needed"),
        count_distinct(when(attempt > 1, col("response_id"))).alias("retries"),
    )
    recovered_count = count_if(attempts_needed > 1)
    failed_count = count_if(attempts_needed.isNull())
    return per_id.groupBy("run_date").agg(
        count("*").alias("requested"),
        count_if(attempts_needed <= 1).alias("first_try"),
        recovered_count.alias("rescued"),
        failed_count.alias("lost"),
        F.sum("retries").alias("retries"),
        try_divide(recovered_count, recovered_count + failed_count).alias(
            "rescue_rate"
        ),
    )


def profile_payload_fields(item_responses: DataFrame) -> DataFrame:
    """Count payloads by run date, top-level field and JSON type.

    Each payload is reduced to its schema before any shuffle, and schemas are counted before being exploded.
    """
    schema_counts = (
        item_responses.where(is_successful())
        .select(
            "run_date",
            "response_id",
            with_pushdown_barrier(infer_json_field_types(col("body"))).alias("shape"),
        )
        .where(col("shape").isNotNull())
        .distinct()
        .groupBy("run_date", "shape")
        .count()
    )
    # Add each schema's count to the daily total only once: on its first field, or on the null row if it is empty.
    field_counts = (
        schema_counts.select(
            "run_date", "count", posexplode_outer("shape").alias("pos", "entry")
        )
        .groupBy(
            "run_date",
            col("entry.key").alias("field"),
            json_type(col("entry.value")).alias("json_type"),
        )
        .agg(
            F.sum("count").alias("payloads"),
            F.sum(when(coalesce_zero("pos") == 0, col("count"))).alias("objects"),
        )
    )
    return field_counts.select(
        "run_date",
        "field",
        "json_type",
        "payloads",
        (col("payloads") / F.sum("objects").over(Window.partitionBy("run_date"))).alias(
            "share"
        ),
        F.min("run_date").over(Window.partitionBy("field")).alias("first_seen"),
    ).where(col("field").isNotNull())


def _fields(item_schema: StructType) -> list[str]:
    return [name for name in item_schema.names if name != "id"]
