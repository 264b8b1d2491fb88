"""Drill-down queries that identify the rows or dates behind a failed check, a warning or a suspect backup."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from storymill.functions.links import extract_authority, extract_domain
from storymill.functions.measures import coalesce_zero
from storymill.functions.text import STORY_TYPES
from storymill.operators.quality import REQUIRED_FIELDS, is_incomplete

PROFILED_COLUMNS = ("id", "title", "by", "score", "posted_at", "domain")


def missing_fields(raw_items: DataFrame) -> DataFrame:
    """Return incomplete items with the names of their missing required fields."""
    missing_names = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in REQUIRED_FIELDS)
    )
    return raw_items.where(is_incomplete()).select(
        "run_date",
        "record_no",
        "id",
        missing_names.alias("missing_fields"),
        coalesce("deleted", lit(False)).alias("was_deleted"),
    )


def find_duplicate_ids(raw_items: DataFrame) -> DataFrame:
    """Return ids duplicated within a snapshot. ``records`` is 1 for copies of one record and higher for refetches."""
    return (
        raw_items.groupBy("run_date", "id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("record_no").alias("records"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
        .where(col("row_count") > 1)
    )


def profile_columns(
    curated: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Count nulls per column and rows per story type for each run date, including zero counts."""
    conditions = [("nulls", name, col(name).isNull()) for name in columns]
    conditions += [
        ("story_type", name, col("story_type") == name) for name in STORY_TYPES
    ]
    counts = (
        struct(
            lit(measure).alias("measure"),
            lit(name).alias("name"),
            count_if(condition).alias("row_count"),
            (count_if(condition) / count("*")).alias("share"),
        )
        for measure, name, condition in conditions
    )
    return (
        curated.groupBy("run_date")
        .agg(array(*counts).alias("counts"))
        .select("run_date", inline("counts"))
    )


def find_domain_mismatches(raw_items: DataFrame) -> DataFrame:
    """Return URLs whose curated domain differs from the exported authority. Only mismatched rows are shuffled."""
    url = col("url")
    return (
        raw_items.select(
            url,
            extract_domain(url).alias("domain"),
            extract_authority(url).alias("authority"),
        )
        .where(col("domain") != col("authority"))
        .groupBy("url", "domain", "authority")
        .agg(count("*").alias("row_count"))
    )


def compare_snapshots(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Return both row counts and the copy's status per run date: ``missing``, ``orphan``, ``current`` or ``stale``.

    Dates are compared by a checksum (the sum of row hashes), which is order-independent and avoids shuffling rows.
    """
    # xxhash64 skips nulls, so hash a null indicator alongside each value.
    row_hash = xxhash64(
        *(part for name in original.columns for part in (isnull(name), col(name)))
    )

    def summarise_snapshot(df: DataFrame, side: str) -> DataFrame:
        checksum = F.sum(row_hash.cast("decimal(38,0)"))
        return df.groupBy("run_date").agg(
            count("*").alias(f"{side}_rows"), checksum.alias(side)
        )

    status = (
        when(col("copy").isNull(), "missing")
        .when(col("original").isNull(), "orphan")
        .when(col("original") == col("copy"), "current")
        .otherwise("stale")
    )
    joined = summarise_snapshot(original, "original").join(
        summarise_snapshot(copy, "copy"), "run_date", "full"
    )
    row_counts = (
        coalesce_zero(name).alias(name) for name in ("original_rows", "copy_rows")
    )
    return joined.select("run_date", *row_counts, status.alias("status"))
