"""Data quality reports and drill-down queries. ``plans.gates`` wraps the reports in gates that raise on failure."""

from pyspark.sql import DataFrame, SparkSession

from storymill.operators import constraints, diagnostics, history, quality, trends
from storymill.operators.calendar import collect_distinct_dates
from storymill.operators.curation import curate
from storymill.operators.leaderboards import latest_posting_dates
from storymill.plans.gates import check_curated, check_table
from storymill.plans.transform import write_curated
from storymill.queries.shared_sql import AUTHORITY, DOMAIN, calendar_sql, curated_sql
from storymill.settings import DEFAULT_SETTINGS, Settings
from storymill.sources.inputs import read_input
from storymill.sources.warehouse import Warehouse

_CURATED_CTE = f"curated AS ({curated_sql('raw_items')})"


def raw_checks_sql(items_table: str, days_sql: str) -> str:
    """Build SQL that runs the raw checks on ``items_table`` for each ``day`` in ``days_sql``."""
    return _checks_sql(
        f"""
        SELECT run_date, count(*) AS n, count(DISTINCT id) + max((id IS NULL)::INT) AS ids,
               count(*) FILTER (id IS NULL OR title IS NULL OR "by" IS NULL OR score IS NULL OR time IS NULL) AS gaps,
               coalesce(max(nullif(score, 0)), 0) AS top,
               (epoch(run_date + INTERVAL 8 HOUR) - max(nullif(time, 0))) / 3600 AS age
        FROM {items_table} GROUP BY run_date""",
        days_sql,
        "'row_count', n, 400, n < 400, 'FAIL'",
        "'unique_ids', n - ids, 0, n > ids, 'FAIL'",
        "'completeness', gaps, n / 10, 10 * gaps > n, 'FAIL'",
        "'max_score', top, 10000, top > 10000, 'WARN'",
        "'freshness', age, 48, age > 48, 'WARN'",
    )


def curated_checks_sql(curated_table: str, days_sql: str) -> str:
    """Build SQL that runs the curated checks on ``curated_table`` for each ``day`` in ``days_sql``."""
    return _checks_sql(
        f"""
        SELECT run_date, count(*) AS n, 3 * n - count(id) - count(title) - count(posted_at) AS gaps,
               count(DISTINCT story_type) AS kinds, 100 * (n - count(domain)) / n AS unlinked
        FROM {curated_table} GROUP BY run_date""",
        days_sql,
        "'row_count', n, 300, n < 300, 'FAIL'",
        "'critical_nulls', gaps, 0, gaps > 0, 'FAIL'",
        "'timestamp_type', 1, 1, false, 'FAIL'",
        "'type_variety', kinds, 2, kinds < 2, 'WARN'",
        "'domain_coverage', unlinked, 30, unlinked > 30, 'WARN'",
    )


def _checks_sql(metrics_sql: str, days_sql: str, *checks: str) -> str:
    """Build report SQL from ``metrics_sql``. Each check lists name, value, threshold, breach condition and severity."""
    union_clauses = " ".join(
        f"UNION ALL SELECT run_date, {check} FROM measures" for check in checks
    )
    return f"""
    WITH measures AS ({metrics_sql}),
    checks (run_date, check_name, observed, threshold, breached, severity) AS (
        SELECT day, 'readable', (n IS NOT NULL)::DOUBLE, 1::DOUBLE, n IS NULL, 'FAIL'
        FROM ({days_sql}) LEFT JOIN measures ON run_date = day {union_clauses})
    SELECT run_date, check_name, CASE WHEN breached THEN severity ELSE 'PASS' END AS status, observed, threshold
    FROM checks WHERE observed IS NOT NULL"""


def raw_quality_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the raw checks for every day from the first snapshot to the last; days with no snapshot fail."""
    return quality.raw_report(
        read_input(spark, data_dir, "raw_items"), settings=settings
    ).drop("posted_date")


RAW_QUALITY_GATE_SQL = raw_checks_sql(
    "raw_items", calendar_sql("raw_items", "run_date")
)


def curated_quality_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the curated snapshots and validate the files for every run date."""
    raw_items = read_input(spark, data_dir, "raw_items")
    warehouse = Warehouse.temporary(spark)
    write_curated(warehouse, raw_items=raw_items)
    return (
        check_curated(warehouse, collect_distinct_dates(raw_items), settings)
        .frame(spark)
        .drop("posted_date")
    )


CURATED_QUALITY_GATE_SQL = curated_checks_sql(
    f"({curated_sql('raw_items')})", "SELECT DISTINCT run_date AS day FROM raw_items"
)


def load_quality_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check the stories table's row count and id uniqueness, and count rows for its latest posting dates."""
    report = check_table(
        lambda: read_input(spark, data_dir, "stories"), settings=settings
    )
    return report.frame(spark).drop("run_date")


def date_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored stories for each of the seven latest posting dates."""
    return latest_posting_dates(read_input(spark, data_dir, "stories"))


DATE_DISTRIBUTION_SQL = """
SELECT posted_at::DATE AS posted_date, count(*) AS story_count
FROM stories GROUP BY 1 ORDER BY 1 DESC NULLS FIRST LIMIT 7"""

LOAD_QUALITY_GATE_SQL = f"""
SELECT 'row_count' AS check_name, NULL::DATE AS posted_date, if(count(*) < 300, 'FAIL', 'PASS') AS status,
       count(*)::DOUBLE AS observed, 300::DOUBLE AS threshold
FROM stories
UNION ALL SELECT 'unique_ids', NULL, if(count(*) > 0, 'FAIL', 'PASS'), count(*), 0
FROM (SELECT id FROM stories GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'date_rows', posted_date, 'PASS', story_count, NULL FROM ({DATE_DISTRIBUTION_SQL})"""


def quality_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count checks by status for each stage and run date, and report whether the run may continue."""
    raw_items = read_input(spark, data_dir, "raw_items")
    return quality.summarize_checks(
        {
            "raw": quality.raw_report(raw_items, settings=settings),
            "curated": quality.check_curated_snapshots(
                curate(raw_items), raw_items, settings
            ),
            "load": quality.check_stories_table(
                read_input(spark, data_dir, "stories"), settings=settings
            ),
        }
    )


QUALITY_SUMMARY_SQL = f"""
SELECT stage, run_date, count(*) FILTER (status = 'PASS') AS passed, count(*) FILTER (status = 'FAIL') AS failed,
       count(*) FILTER (status = 'WARN') AS warned, failed = 0 AS may_continue,
       coalesce(string_agg(check_name, ',' ORDER BY check_name) FILTER (status = 'FAIL'), '') AS failed_checks
FROM (SELECT 'raw' AS stage, run_date, check_name, status FROM ({RAW_QUALITY_GATE_SQL})
      UNION SELECT 'curated', run_date, check_name, status FROM ({CURATED_QUALITY_GATE_SQL})
      UNION SELECT 'load', NULL, check_name, status FROM ({LOAD_QUALITY_GATE_SQL}))
GROUP BY stage, run_date"""


def incomplete_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw items that are missing required fields, with the names of those fields."""
    return diagnostics.missing_fields(read_input(spark, data_dir, "raw_items"))


INCOMPLETE_ITEMS_SQL = """
SELECT run_date, record_no, id,
       concat_ws(',', if(id IS NULL, 'id', NULL), if(title IS NULL, 'title', NULL), if("by" IS NULL, 'by', NULL),
                 if(score IS NULL, 'score', NULL), if(time IS NULL, 'time', NULL)) AS missing_fields,
       deleted IS TRUE AS was_deleted
FROM raw_items WHERE missing_fields <> ''"""


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids duplicated within a raw snapshot, whether exact copies or refetched versions."""
    return diagnostics.find_duplicate_ids(read_input(spark, data_dir, "raw_items"))


DUPLICATE_IDS_SQL = """
SELECT run_date, id, count(*) AS row_count, count(DISTINCT record_no) AS records,
       min(score) AS min_score, max(score) AS max_score
FROM raw_items GROUP BY ALL HAVING count(*) > 1"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column and rows per story type for each curated snapshot."""
    return diagnostics.profile_columns(curate(read_input(spark, data_dir, "raw_items")))


COLUMN_PROFILE_SQL = f"""
WITH {_CURATED_CTE},
counts AS (
    SELECT run_date, count(*) AS n, n - count(id) AS id, n - count(title) AS title, n - count("by") AS "by",
           n - count(score) AS score, n - count(posted_at) AS posted_at, n - count(domain) AS domain,
           count(*) FILTER (story_type = 'Show HN') AS "Show HN", count(*) FILTER (story_type = 'Ask HN') AS "Ask HN",
           count(*) FILTER (story_type = 'Article') AS "Article"
    FROM curated GROUP BY run_date)
SELECT run_date, if(name IN ('Show HN', 'Ask HN', 'Article'), 'story_type', 'nulls') AS measure, name,
       row_count, row_count / n AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (run_date, n)) INTO NAME name VALUE row_count)"""


def load_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that would fail a load, with the constraint that each one violates."""
    return constraints.find_violations(curate(read_input(spark, data_dir, "raw_items")))


LOAD_VIOLATIONS_SQL = f"""
WITH {_CURATED_CTE}
SELECT record_no, 'null_id' AS rule, run_date, id, NULL::BIGINT AS observed FROM curated WHERE id IS NULL
UNION SELECT record_no, 'score_range', run_date, id, score FROM curated
      WHERE score NOT BETWEEN -2147483648 AND 2147483647
UNION SELECT record_no, 'by_length', run_date, id, length("by") FROM curated WHERE length("by") > 255
UNION SELECT record_no, 'domain_length', run_date, id, length(domain) FROM curated WHERE length(domain) > 255"""


def domain_rule_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs whose curated domain differs from the URL authority used in the export."""
    return diagnostics.find_domain_mismatches(read_input(spark, data_dir, "raw_items"))


DOMAIN_RULE_MISMATCH_SQL = f"""
SELECT url, {DOMAIN} AS domain, {AUTHORITY} AS authority, count(*) AS row_count
FROM raw_items WHERE domain <> authority GROUP BY ALL"""


def snapshot_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, retained, returning and dropped ids for each raw snapshot."""
    return history.compute_snapshot_churn(read_input(spark, data_dir, "raw_items"))


SNAPSHOT_TURNOVER_SQL = """
WITH members AS (SELECT DISTINCT run_date, id FROM raw_items WHERE id IS NOT NULL),
debuts AS (SELECT id, min(run_date) AS run_date FROM members GROUP BY id),
dates AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS earlier FROM raw_items GROUP BY run_date),
counts AS (
    SELECT run_date,
           (SELECT count(*) FROM members WHERE run_date = d.run_date) AS ids,
           (SELECT count(*) FROM members WHERE run_date = d.earlier) AS earlier_ids,
           (SELECT count(*) FROM debuts WHERE run_date = d.run_date) AS first_seen,
           (SELECT count(*) FROM members a JOIN members b USING (id)
            WHERE a.run_date = d.run_date AND b.run_date = d.earlier) AS kept
    FROM dates d)
SELECT run_date, ids, first_seen, kept, ids - first_seen - kept AS returned, earlier_ids - kept AS dropped
FROM counts"""


def volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag posting days with no stories, or with a count far from the trailing median for that weekday."""
    return trends.volume_alerts(read_input(spark, data_dir, "stories"))


VOLUME_ALERTS_SQL = f"""
WITH days AS (
    SELECT day AS stat_date, count(id) AS total_stories
    FROM ({calendar_sql("stories", "posted_at::DATE")}) LEFT JOIN stories ON posted_at::DATE = day GROUP BY day),
compared AS (
    SELECT *, (SELECT if(count(*) = 4, median(total_stories), NULL) FROM days
               WHERE d.stat_date - stat_date IN (7, 14, 21, 28)) AS baseline
    FROM days d)
SELECT *, CASE WHEN total_stories = 0 THEN 'gap' WHEN baseline IS NULL THEN 'no_baseline'
               WHEN total_stories > 2 * baseline THEN 'surge' WHEN total_stories < baseline / 2 THEN 'drop'
               ELSE 'ok' END AS alert
FROM compared"""
