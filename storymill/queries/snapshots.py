"""Queries that filter, curate, store, export, back up and repair the raw snapshots."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length, lit

from storymill.functions import timestamps
from storymill.functions.measures import coalesce_zero, total
from storymill.operators import curation
from storymill.plans import transform
from storymill.plans.mirror import (
    TRANSFORMATION,
    Mirror,
    mirror_snapshots,
    verify_mirror,
)
from storymill.plans.recovery import REPAIR_SCHEMA, repair_raw
from storymill.queries.shared_sql import AUTHORITY, POSTED_AT, STORY_TYPE, curated_sql
from storymill.session import create_report_df
from storymill.settings import DEFAULT_SETTINGS
from storymill.sources.inputs import read_input
from storymill.sources.warehouse import Warehouse

_RAW_ITEMS_SQL = "SELECT run_date, * EXCLUDE (run_date) FROM raw_items"


def filter_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw items that are stories, excluding jobs, polls and comments."""
    return curation.filter_story_items(read_input(spark, data_dir, "raw_items"))


FILTER_STORIES_SQL = f"{_RAW_ITEMS_SQL} WHERE type = 'story'"


def filter_titled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw items with a non-null title."""
    return curation.filter_titled_items(read_input(spark, data_dir, "raw_items"))


FILTER_TITLED_SQL = f"{_RAW_ITEMS_SQL} WHERE title IS NOT NULL"


def curate_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive posting time, hour, domain and story type for raw items with a title, without writing output."""
    return curation.curate(read_input(spark, data_dir, "raw_items"))


CURATE_STORIES_SQL = curated_sql("raw_items")


def wide_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stories that have a title, with all raw fields (including nested ones) and five derived columns."""
    return curation.build_wide_stories(read_input(spark, data_dir, "raw_items"))


WIDE_STORIES_SQL = f"""
SELECT *, {POSTED_AT} AS posted_at, hour(posted_at)::INT AS hour_posted, isodow(posted_at) >= 6 AS is_weekend,
       {AUTHORITY} AS domain, {STORY_TYPE} AS story_type
FROM ({FILTER_STORIES_SQL}) WHERE title IS NOT NULL"""


def age_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw item's age in hours at the time its snapshot was collected."""
    collected_at = timestamps.at_hour(
        col("run_date"), lit(DEFAULT_SETTINGS.collection_hour)
    )
    age = timestamps.age_hours(col("time"), collected_at)
    return read_input(spark, data_dir, "raw_items").select(
        "run_date", "record_no", "id", age.alias("age_hours")
    )


AGE_HOURS_SQL = """
SELECT run_date, record_no, id, (epoch(run_date + INTERVAL 8 HOUR) - time) / 3600 AS age_hours FROM raw_items"""


def raw_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw items as JSON partitioned by run date, then read them back."""
    return _landed(spark, data_dir).raw.read()


RAW_JSON_SINK_SQL = _RAW_ITEMS_SQL


def run_date_scan(
    spark: SparkSession, data_dir: str, run_date: dt.date | None = None
) -> DataFrame:
    """Write all curated snapshots, then read only the ``run_date`` partition (the latest by default)."""
    warehouse = Warehouse.temporary(spark)
    transform.write_curated(
        warehouse, raw_items=read_input(spark, data_dir, "raw_items")
    )
    return warehouse.curated.read(
        [run_date] if run_date else warehouse.curated.dates()[-1:]
    )


RUN_DATE_SCAN_SQL = (
    f"SELECT * FROM ({CURATE_STORIES_SQL}) QUALIFY run_date = max(run_date) OVER ()"
)


def curate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw items as JSON, curate them into Parquet, then read the curated rows back."""
    warehouse = _landed(spark, data_dir)
    transform.write_curated(warehouse)
    return warehouse.curated.read()


CURATE_SNAPSHOTS_SQL = CURATE_STORIES_SQL


def export_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stories as CSV with all raw and derived columns, then read them back."""
    warehouse = Warehouse.temporary(spark)
    transform.export_csv(warehouse, raw_items=read_input(spark, data_dir, "raw_items"))
    return warehouse.exports.read()


EXPORT_WIDE_CSV_SQL = (
    f"SELECT * REPLACE (to_json(kids)::VARCHAR AS kids) FROM ({WIDE_STORIES_SQL})"
)


def mirror_raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror all raw snapshots twice, simulate a failed backup to an unavailable path, and summarise the mirror."""
    warehouse = _landed(spark, data_dir)
    raw = warehouse.raw
    mirror = Mirror.now(warehouse.path("mirror"))
    for target_path in (mirror.path, mirror.path, "unavailable:///mirror"):
        mirror_snapshots(raw, raw.dates(), Mirror.now(target_path))
    return (
        mirror.folder(raw)
        .read()
        .groupBy("run_date")
        .agg(
            count("*").alias("mirror_rows"),
            count_distinct("id").alias("distinct_ids"),
            total("score").alias("score_sum"),
            total(length("title")).alias("title_chars"),
            F.max("stage").alias("stage"),
            F.max("uploaded_at").alias("uploaded_at"),
        )
    )


def mirror_curated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated snapshots, back them up as Parquet, and verify each date's copy by checksum."""
    warehouse = Warehouse.temporary(spark)
    transform.write_curated(
        warehouse, raw_items=read_input(spark, data_dir, "raw_items")
    )
    curated = warehouse.curated
    mirror = Mirror.now(warehouse.path("mirror"), TRANSFORMATION)
    mirror_snapshots(curated, curated.dates(), mirror)
    return verify_mirror(curated, mirror)


MIRROR_CURATED_SNAPSHOTS_SQL = """
SELECT run_date, count(*) AS original_rows, count(*) AS copy_rows, 'current' AS status
FROM raw_items WHERE title IS NOT NULL GROUP BY run_date"""


def repair_raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite only the snapshots with null or duplicate ids, and report every snapshot's row count before and after."""
    warehouse = _landed(spark, data_dir)
    repairs = create_report_df(spark, repair_raw(warehouse), REPAIR_SCHEMA)
    totals = (
        warehouse.raw.read()
        .groupBy("run_date")
        .agg(count("*").alias("rows"), F.sum("score").alias("points"))
    )
    return repairs.join(totals, "run_date", "left").select(
        *REPAIR_SCHEMA.names,
        coalesce_zero("rows").alias("rows_after"),
        coalesce_zero("points").alias("score_sum"),
    )


REPAIR_RAW_SNAPSHOTS_SQL = """
SELECT run_date, NOT bool_and(kept) AS rewritten, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
       coalesce(sum(score) FILTER (kept), 0)::BIGINT AS score_sum
FROM (SELECT *, id IS NOT NULL AND row_number() OVER (PARTITION BY run_date, id ORDER BY record_no) = 1 AS kept
      FROM raw_items)
GROUP BY run_date"""


def _landed(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse with its raw snapshots populated from the ``raw_items`` table."""
    warehouse = Warehouse.temporary(spark)
    warehouse.raw.replace(read_input(spark, data_dir, "raw_items"))
    return warehouse
