"""Queries that run the daily job, or its extraction stage, on copies of the tables and report the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from storymill import schemas
from storymill.functions.measures import total
from storymill.operators.calendar import collect_distinct_dates
from storymill.operators.rollup import with_stat_date
from storymill.plans.daily import DailyRun, replay_backlog
from storymill.plans.extract import FAILED, extract
from storymill.plans.mirror import Mirror
from storymill.queries.common import create_temp_warehouse
from storymill.queries.ingest import SNAPSHOT_STATUS_SQL
from storymill.queries.quality import curated_checks_sql, raw_checks_sql
from storymill.queries.shared_sql import (
    EXTRACTION_CTES,
    FILE_CTES,
    UNLOADABLE,
    curated_sql,
    inserted_sql,
    rollup_sql,
    upserted_sql,
)
from storymill.session import create_report_df
from storymill.sources.inputs import read_input
from storymill.sources.warehouse import Warehouse


def extract_snapshots(
    spark: SparkSession, data_dir: str, mirror: Mirror | None = None
) -> DataFrame:
    """Extract every run date's stories from the ingested responses, then read the snapshots back."""
    feed_responses, item_responses = _read_responses(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    extract(
        warehouse,
        feed_responses,
        item_responses,
        collect_distinct_dates(feed_responses),
        mirror=mirror,
    )
    return warehouse.raw.read().drop("record_no")


EXTRACT_SNAPSHOTS_SQL = (
    f"WITH {EXTRACTION_CTES} SELECT * EXCLUDE (record_no) FROM extracted"
)


def extract_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume interrupted extractions: reuse valid snapshots, re-extract the rest, and report totals per run date."""
    feeds, items = _read_responses(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.raw.adopt(read_input(spark, data_dir, "snapshot_files"))
    results = extract(
        warehouse,
        feeds,
        items,
        sorted({*warehouse.raw.dates(), *collect_distinct_dates(feeds)}),
    )
    snapshot_totals = (
        warehouse.raw.read(
            [result.run_date for result in results if result.action != FAILED]
        )
        .groupBy("run_date")
        .agg(count("*").alias("snapshot_rows"), total("score").alias("score_sum"))
    )
    actions = create_report_df(
        spark, results, schemas.columns(run_date=schemas.DATE, action=schemas.STRING)
    )
    return actions.join(snapshot_totals, "run_date", "left")


EXTRACT_RESUME_SQL = f"""
WITH {EXTRACTION_CTES}, {FILE_CTES}, states AS ({SNAPSHOT_STATUS_SQL}),
reused AS (SELECT run_date FROM states WHERE status = 'reusable'),
kept AS (
    SELECT run_date, action, count(*) AS snapshot_rows, coalesce(sum(score), 0)::BIGINT AS score_sum
    FROM (SELECT run_date, 'reused' AS action, score FROM file_items SEMI JOIN reused USING (run_date)
          UNION ALL SELECT run_date, 'extracted', score FROM extracted ANTI JOIN reused USING (run_date))
    GROUP BY ALL)
SELECT run_date, coalesce(action, 'failed') AS action, snapshot_rows, score_sum
FROM states LEFT JOIN kept USING (run_date)"""


def _run_ctes_sql(snapshots_table: str, run_dates_sql: str) -> str:
    """Build CTEs for the stages from the raw quality gate onward, ending with ``outcomes`` per run date."""
    return f"""
    run_dates AS ({run_dates_sql}),
    saved AS (SELECT * FROM {snapshots_table} WHERE run_date IN (SELECT day FROM run_dates)),
    past_raw_gate AS (
        SELECT run_date AS day FROM ({raw_checks_sql("saved", "SELECT * FROM run_dates")})
        GROUP BY run_date HAVING NOT bool_or(status = 'FAIL')),
    curated AS (SELECT * FROM ({curated_sql("saved")}) WHERE run_date IN (FROM past_raw_gate)),
    past_curated_gate AS (
        SELECT run_date FROM ({curated_checks_sql("curated", "SELECT * FROM past_raw_gate")})
        GROUP BY run_date HAVING NOT bool_or(status = 'FAIL')),
    offered AS (SELECT * FROM curated WHERE run_date IN (FROM past_curated_gate)),
    added AS ({inserted_sql("offered")}),
    loaded AS (SELECT * FROM stories UNION ALL BY NAME SELECT * FROM added),
    sizes AS (
        SELECT day AS run_date,
               (SELECT count(*) FROM saved WHERE run_date = day) AS raw_rows,
               (SELECT count(*) FROM curated WHERE run_date = day) AS curated_rows,
               (SELECT count(*) FROM added WHERE run_date = day) AS inserted,
               (SELECT count(*) FROM loaded WHERE run_date IS NULL OR run_date <= day) AS rows_after
        FROM run_dates),
    progress AS (
        SELECT *, CASE WHEN raw_rows = 0 THEN 'extract_snapshots'
                       WHEN run_date NOT IN (FROM past_raw_gate) THEN 'raw_quality_gate'
                       WHEN run_date NOT IN (FROM past_curated_gate) THEN 'curated_quality_gate'
                       WHEN run_date IN (SELECT run_date FROM offered WHERE {UNLOADABLE}) THEN 'load_new_stories'
                       WHEN rows_after < 300 THEN 'load_quality_gate' END AS stopped_at
        FROM sizes),
    in_time AS (SELECT * FROM loaded WHERE run_date IS NULL OR run_date <= posted_at::DATE),
    fresh AS (
        SELECT * FROM ({rollup_sql("in_time")})
        WHERE stat_date IN (SELECT run_date FROM progress WHERE stopped_at IS NULL)),
    outcomes AS (SELECT * FROM progress LEFT JOIN fresh ON stat_date = run_date)"""


def daily_run(
    spark: SparkSession, data_dir: str, mirror: Mirror | None = None
) -> DataFrame:
    """Run the full daily job for every ingested run date and report each run's outcome."""
    feeds, items = _read_responses(spark, data_dir)
    warehouse = create_temp_warehouse(spark, data_dir, "stories", "daily_stats")
    return (
        DailyRun(warehouse, feeds, items, collect_distinct_dates(feeds), mirror=mirror)
        .run()
        .drop("rows_after")
    )


DAILY_RUN_SQL = f"""
WITH {EXTRACTION_CTES}, {_run_ctes_sql("extracted", "SELECT DISTINCT run_date AS day FROM feed_responses")}
SELECT run_date, stopped_at, nullif(raw_rows, 0) AS raw_rows,
       if(run_date IN (FROM past_raw_gate), curated_rows, NULL) AS curated_rows,
       if(was_loaded, inserted, NULL) AS inserted, if(was_loaded, curated_rows - inserted, NULL) AS skipped,
       total_stories, avg_score, top_domain, most_active_author
FROM (SELECT *, stopped_at IS NULL OR stopped_at = 'load_quality_gate' AS was_loaded FROM outcomes)"""


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate restarts: interrupt the latest date's run twice, complete it, rerun it, and summarise both tables.

    Each attempt is a new run with the same arguments and shares state with earlier attempts only through files.
    """
    feeds, items = _read_responses(spark, data_dir)
    warehouse = create_temp_warehouse(spark, data_dir, "stories", "daily_stats")
    run_dates = collect_distinct_dates(feeds)[-1:]
    for stop_after in ("extract_snapshots", "load_new_stories", None, None):
        for stage in DailyRun(warehouse, feeds, items, run_dates).steps():
            if stage == stop_after:
                break

    metric_columns = ["story_rows", "distinct_ids", "score_sum"]
    daily_totals = (
        with_stat_date(warehouse.stories.read())
        .groupBy("stat_date")
        .agg(count("*"), count_distinct("id"), F.sum("score"))
        .toDF("stat_date", *metric_columns)
    )
    return daily_totals.join(warehouse.daily_stats.read(), "stat_date", "full").fillna(
        0, metric_columns
    )


DAILY_RUN_RESTART_SQL = f"""
WITH {EXTRACTION_CTES}, {_run_ctes_sql("extracted", "SELECT max(run_date) AS day FROM feed_responses")},
days AS (
    SELECT posted_at::DATE AS stat_date, count(*) AS n, count(DISTINCT id) AS ids, sum(score) AS points
    FROM loaded WHERE posted_at IS NOT NULL GROUP BY 1)
SELECT stat_date, coalesce(n, 0) AS story_rows, coalesce(ids, 0) AS distinct_ids,
       coalesce(points, 0)::BIGINT AS score_sum, total_stories, avg_score, top_domain, most_active_author
FROM days FULL JOIN ({upserted_sql("fresh")}) USING (stat_date)"""


def replay_raw_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, curate, load and roll up every extracted snapshot, and report the outcome per run date."""
    warehouse = create_temp_warehouse(spark, data_dir, "stories", "daily_stats")
    outcomes = replay_backlog(
        warehouse, raw_items=read_input(spark, data_dir, "raw_items")
    )
    return outcomes.drop("curated_rows", "skipped")


REPLAY_RAW_BACKLOG_SQL = f"""
WITH {_run_ctes_sql("raw_items", "SELECT DISTINCT run_date AS day FROM raw_items")}
SELECT run_date, stopped_at, inserted, rows_after, total_stories, avg_score, top_domain, most_active_author
FROM outcomes"""


def _read_responses(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "feed_responses"), read_input(
        spark, data_dir, "item_responses"
    )
