"""Dashboard queries and ad hoc SQL."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storymill.operators import leaderboards
from storymill.plans.adhoc import run_sql
from storymill.plans.dashboard import refresh_dashboard
from storymill.queries.common import TODAY, YESTERDAY
from storymill.sources.inputs import read_input


def _grouped_stats_sql(key: str, order: str, condition: str = "true") -> str:
    """Build SQL for story count and mean score per ``key``, ranked and sorted by ``order``."""
    return f"""
    SELECT {key}, count(*) AS story_count, avg(score) AS avg_score,
           row_number() OVER (ORDER BY {order})::INT AS position
    FROM stories WHERE {condition} GROUP BY {key} ORDER BY position"""


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return story count and mean score per story type, ordered by count descending."""
    return leaderboards.type_distribution(read_input(spark, data_dir, "stories"))


TYPE_DISTRIBUTION_SQL = _grouped_stats_sql(
    "story_type", "story_count DESC, story_type NULLS LAST"
)


def hour_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return story count and mean score per posting hour, ordered by hour."""
    return leaderboards.hour_distribution(read_input(spark, data_dir, "stories"))


HOUR_DISTRIBUTION_SQL = _grouped_stats_sql("hour_posted", "hour_posted NULLS LAST")


def hours_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank posting hours by mean score."""
    return leaderboards.hours_by_score(read_input(spark, data_dir, "stories"))


HOURS_BY_SCORE_SQL = f"""
SELECT * RENAME (story_count AS posts)
FROM ({_grouped_stats_sql("hour_posted", "avg_score DESC NULLS FIRST, hour_posted NULLS LAST")})"""


def best_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting hour with the highest mean score."""
    return leaderboards.best_hour(read_input(spark, data_dir, "stories"))


BEST_HOUR_SQL = """
SELECT hour_posted, avg(score) AS avg_score FROM stories WHERE hour_posted IS NOT NULL AND score IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1"""


def top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most posted domains, excluding links without a host."""
    return leaderboards.top_domains(read_input(spark, data_dir, "stories"))


TOP_DOMAINS_SQL = (
    _grouped_stats_sql("domain", "story_count DESC, domain", "domain <> ''")
    + " LIMIT 15"
)


def popular_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most posted domains, grouping links without a host as a single domain."""
    return leaderboards.top_domains(
        read_input(spark, data_dir, "stories"), keep_hostless=True
    )


POPULAR_DOMAINS_SQL = (
    _grouped_stats_sql("domain", "story_count DESC, domain", "domain IS NOT NULL")
    + " LIMIT 15"
)


def overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics: latest stats date, story count, mean and max score, and distinct authors."""
    return leaderboards.compute_overall_stats(*_read_tables(spark, data_dir))


OVERALL_STATS_SQL = """
SELECT (SELECT max(stat_date) FROM daily_stats) AS latest_stat_date, count(*) AS total_stories,
       avg(score) AS avg_score, max(score) AS max_score, count(DISTINCT "by") AS unique_authors
FROM stories"""


def top_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-scoring stories of all time."""
    return leaderboards.top_stories(read_input(spark, data_dir, "stories"))


_RANKED_COLUMNS_SQL = 'row_number() OVER (ORDER BY score DESC NULLS FIRST, id)::INT AS rank, id, title, score, "by" AS author'
TOP_STORIES_SQL = f"SELECT {_RANKED_COLUMNS_SQL}, domain, posted_at FROM stories ORDER BY rank LIMIT 20"


def stories_last_week(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Return the stories posted since midnight seven days before ``today``."""
    return leaderboards.filter_posted_since(
        read_input(spark, data_dir, "stories"), today
    )


STORIES_LAST_WEEK_SQL = f"SELECT * FROM stories WHERE posted_at >= DATE '{TODAY}' - 7"


def top_stories_week(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Return the ten highest-scoring stories of the past week."""
    return leaderboards.top_stories_of_week(
        read_input(spark, data_dir, "stories"), today
    )


TOP_STORIES_WEEK_SQL = f"SELECT {_RANKED_COLUMNS_SQL}, domain FROM ({STORIES_LAST_WEEK_SQL}) ORDER BY rank LIMIT 10"


def recent_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 latest ``daily_stats`` rows for the trend charts, flagging the newest with ``is_latest``."""
    recent = leaderboards.recent_days(read_input(spark, data_dir, "daily_stats"))
    return recent.withColumn("is_latest", col("position") == 1).drop("position")


RECENT_DAILY_STATS_SQL = """
SELECT *, stat_date = max(stat_date) OVER () AS is_latest FROM daily_stats ORDER BY stat_date DESC LIMIT 30"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all six dashboard panels in a common schema, computed from a consistent view of the tables."""
    return refresh_dashboard(*_read_tables(spark, data_dir)).cells()


DASHBOARD_REFRESH_SQL = f"""
WITH totals AS ({OVERALL_STATS_SQL})
SELECT 'days' AS panel, row_number() OVER (ORDER BY stat_date DESC)::INT AS position,
       stat_date::VARCHAR AS label, total_stories::BIGINT AS amount, avg_score
FROM ({RECENT_DAILY_STATS_SQL})
UNION ALL SELECT 'stories', rank, title, score, NULL FROM ({TOP_STORIES_SQL})
UNION ALL SELECT 'types', position, story_type, story_count, avg_score FROM ({TYPE_DISTRIBUTION_SQL})
UNION ALL SELECT 'hours', position, hour_posted::VARCHAR, story_count, avg_score FROM ({HOUR_DISTRIBUTION_SQL})
UNION ALL SELECT 'domains', position, domain, story_count, avg_score FROM ({TOP_DOMAINS_SQL})
UNION ALL SELECT 'totals', 1, 'total_stories', total_stories, avg_score FROM totals
UNION ALL SELECT 'totals', 2, 'max_score', max_score, NULL FROM totals
UNION ALL SELECT 'totals', 3, 'unique_authors', unique_authors, NULL FROM totals"""


WEEK_VS_STORED_MEAN_QUERY = """
WITH week AS (
    SELECT story_type, score, (SELECT max(avg_score) FROM daily_stats WHERE stat_date = :day) AS stored_avg
    FROM stories
    WHERE CAST(posted_at AS DATE) BETWEEN :day - 6 AND :day)
SELECT story_type, count(*) AS story_count, avg(score) AS avg_score, max(stored_avg) AS stored_avg,
       count(*) FILTER (WHERE score > stored_avg) AS above_stored
FROM week GROUP BY story_type"""


def adhoc_sql(
    spark: SparkSession, data_dir: str, day: dt.date = YESTERDAY
) -> DataFrame:
    """Run parameterised SQL comparing each story type's seven-day scores with the stored mean for ``day``."""
    return run_sql(
        *_read_tables(spark, data_dir), WEEK_VS_STORED_MEAN_QUERY, {"day": day}
    )


ADHOC_SQL_SQL = WEEK_VS_STORED_MEAN_QUERY.replace(":day", f"DATE '{YESTERDAY}'")


def _read_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "stories"), read_input(
        spark, data_dir, "daily_stats"
    )
