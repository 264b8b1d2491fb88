"""Track story changes across raw snapshots.

Each operator first deduplicates to one row per id and run date, so window partitions are bounded by
the number of run dates regardless of how many duplicates an id has.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    size,
    struct,
    unix_date,
    when,
)

from storymill.functions.measures import total
from storymill.functions.timestamps import posting_date
from storymill.settings import HIT_SCORE


def observations(raw_items: DataFrame, *fields: str) -> DataFrame:
    """Return the given fields from the first record per id and snapshot."""
    return (
        raw_items.where(col("id").isNotNull())
        .groupBy("id", "run_date")
        .agg(*(min_by(name, "record_no").alias(name) for name in fields))
    )


def summarize_score_history(
    raw_items: DataFrame, hit_score: int = HIT_SCORE
) -> DataFrame:
    """Return each id's first, latest and peak score, snapshot count, and first date at or above ``hit_score``.

    The aggregates are insensitive to row order and duplicates, so this also works on streaming DataFrames.
    """
    observation = struct("run_date", "record_no", "score")
    first = F.min(observation)
    last = F.max(observation)
    return (
        raw_items.where(col("id").isNotNull() & col("score").isNotNull())
        .groupBy("id")
        .agg(
            first["run_date"].alias("first_run_date"),
            first["score"].alias("first_score"),
            last["run_date"].alias("last_run_date"),
            last["score"].alias("last_score"),
            F.max("score").alias("peak_score"),
            size(collect_set("run_date")).cast("bigint").alias("snapshots"),
            F.min(when(col("score") >= hit_score, col("run_date"))).alias("hit_date"),
        )
    )


def score_drift(stories: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Compare each stored score, which is never updated after its first load, with the latest fetched score."""
    latest_scores = (
        raw_items.where(col("score").isNotNull())
        .groupBy("id", "run_date")
        .agg(max_by("score", "record_no").alias("score"))
        .groupBy("id")
        .agg(
            max_by("score", "run_date").alias("latest_score"),
            F.max("run_date").alias("last_run_date"),
            count("*").alias("sightings"),
        )
    )
    return stories.join(latest_scores, "id").select(
        "id",
        col("score").alias("stored_score"),
        "latest_score",
        "last_run_date",
        (col("latest_score") - col("score")).alias("gain"),
        "sightings",
    )


def compute_score_deltas(raw_items: DataFrame) -> DataFrame:
    """Compute each story's score change between consecutive snapshots, skipping null scores."""
    scored = observations(raw_items, "score").where(col("score").isNotNull())
    deltas = scored.select(
        "id",
        "run_date",
        lag("run_date").over(_id_window()).alias("previous_date"),
        "score",
        (col("score") - lag("score").over(_id_window())).alias("gain"),
    )
    return deltas.where(col("previous_date").isNotNull()).withColumn(
        "gain_per_day", col("gain") / datediff("run_date", "previous_date")
    )


def edit_history(raw_items: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each story's title and URL, with run dates as validity bounds."""
    tracked_fields = struct("title", "url")
    flagged = observations(raw_items, "title", "url").withColumns(
        {
            "starts_version": ~tracked_fields.eqNullSafe(
                lag(tracked_fields).over(_id_window())
            ),
            "seen": row_number().over(_id_window()),
            "sightings": count("*").over(
                _id_window().rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    next_version_start = coalesce(lead("seen").over(_id_window()), col("sightings") + 1)
    return flagged.where("starts_version").select(
        "id",
        row_number().over(_id_window()).alias("version"),
        "title",
        "url",
        col("run_date").alias("valid_from"),
        lead("run_date").over(_id_window()).alias("valid_to"),
        (next_version_start - col("seen")).alias("snapshots"),
    )


def compute_snapshot_churn(raw_items: DataFrame) -> DataFrame:
    """Count the ids per snapshot that are new, retained from the previous one, returning after a gap, or dropped."""
    # Null ids are kept but not counted, so a snapshot with only null ids still produces a row.
    transitions = (
        raw_items.select("id", "run_date")
        .distinct()
        .withColumn("last_seen", lag("run_date").over(_id_window()))
        .groupBy("run_date", "last_seen")
        .agg(count("id").alias("ids"))
    )
    # The unpartitioned windows below process at most one row per pair of run dates.
    prior_dates_window = Window.orderBy(unix_date("run_date")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    id_count = col("ids")
    last_seen = col("last_seen")
    previous_run_date = col("predecessor")
    snapshots = (
        transitions.withColumn(
            "predecessor", F.max("run_date").over(prior_dates_window)
        )
        .groupBy("run_date")
        .agg(
            total(id_count).alias("ids"),
            total(when(last_seen.isNull(), id_count)).alias("first_seen"),
            total(when(last_seen == previous_run_date, id_count)).alias("kept"),
            total(when(last_seen < previous_run_date, id_count)).alias("returned"),
        )
    )
    return snapshots.withColumn(
        "dropped", lag(id_count, 1, 0).over(Window.orderBy("run_date")) - col("kept")
    )


def arrival_delays(curated: DataFrame, stories: DataFrame) -> DataFrame:
    """Count the stories not yet stored by the number of days between posting and first collection.

    Daily statistics are written on the morning of the same day, so ``share_by_then`` shows their initial
    completeness and for how many days late-arriving stories keep changing them.
    """
    story_observations = observations(curated, "posted_at")
    first_seen = story_observations.groupBy("id").agg(
        min_by(datediff("run_date", posting_date()), "run_date").alias("days_late")
    )
    delays = (
        first_seen.where(col("days_late").isNotNull())
        .join(stories, "id", "left_anti")
        .groupBy("days_late")
        .agg(count("*").alias("story_count"))
    )
    # There is one row per distinct delay, so the date range bounds the unpartitioned windows.
    story_total = F.sum("story_count")
    return delays.withColumn(
        "share_by_then",
        story_total.over(Window.orderBy("days_late"))
        / story_total.over(Window.partitionBy()),
    )


def _id_window() -> WindowSpec:
    return Window.partitionBy("id").orderBy("run_date")
