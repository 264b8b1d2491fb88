"""Analytical queries over the stored stories: trends, rankings, profiles and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from storymill.operators import leaderboards, profiles, sketches, trends
from storymill.plans.stats import refresh_author_counts
from storymill.queries.shared_sql import calendar_sql
from storymill.sources.inputs import read_input
from storymill.sources.warehouse import Warehouse


def rolling_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series of story volume and mean score, with seven-day and cumulative metrics."""
    return trends.rolling_trend(read_input(spark, data_dir, "stories"))


ROLLING_DAILY_TREND_SQL = f"""
SELECT day AS stat_date, count(*) FILTER (age = 0) AS total_stories, count(*) FILTER (age < 7) AS stories_7d,
       avg(score) FILTER (age < 7) AS avg_score_7d, count(*) AS running_stories,
       if(max(age) >= 7, total_stories - count(*) FILTER (age = 7), NULL) AS week_change
FROM (SELECT day, score, day - posted_at::DATE AS age
      FROM ({calendar_sql("stories", "posted_at::DATE")}) JOIN stories ON posted_at::DATE <= day)
GROUP BY day"""


def posting_time_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return story count, mean score and distinct authors over a cube of story type, weekend and posting hour."""
    return leaderboards.posting_time_cube(read_input(spark, data_dir, "stories"))


POSTING_TIME_CUBE_SQL = """
SELECT grouping(story_type, is_weekend, hour_posted)::INT AS level, story_type, is_weekend, hour_posted,
       count(*) AS story_count, avg(score) AS avg_score, count(DISTINCT "by") AS unique_authors
FROM (SELECT *, isodow(posted_at) >= 6 AS is_weekend FROM stories)
GROUP BY CUBE (story_type, is_weekend, hour_posted) HAVING count(*) > 0"""


def daily_top_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring stories per posting day and story type."""
    return leaderboards.top_stories_by_day(read_input(spark, data_dir, "stories"))


DAILY_TOP_STORIES_SQL = """
SELECT posted_at::DATE AS stat_date, story_type,
       row_number() OVER (PARTITION BY stat_date, story_type ORDER BY score DESC, id)::INT AS rank,
       id, title, score, count(*) OVER (PARTITION BY stat_date, story_type) AS group_size
FROM stories WHERE posted_at IS NOT NULL AND score IS NOT NULL QUALIFY rank <= 10"""


def weekly_domain_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most posted domains per week, with their share and previous week's rank."""
    return trends.weekly_domain_ranks(read_input(spark, data_dir, "stories"))


WEEKLY_DOMAIN_RANKS_SQL = """
WITH ranked AS (
    SELECT date_trunc('week', posted_at)::DATE AS week_start, domain, count(*) AS story_count,
           row_number() OVER (PARTITION BY week_start ORDER BY story_count DESC, domain) AS rank,
           story_count / sum(story_count) OVER (PARTITION BY week_start) AS share
    FROM stories WHERE posted_at IS NOT NULL AND domain <> '' GROUP BY 1, 2)
SELECT r.week_start, r.rank::INT AS rank, r.domain, r.story_count, r.share, earlier.rank AS previous_rank
FROM ranked r LEFT JOIN ranked earlier ON earlier.domain = r.domain AND earlier.week_start = r.week_start - 7
WHERE r.rank <= 15"""


def domain_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and 90th percentile score per domain, since outliers skew the mean."""
    return profiles.domain_percentiles(read_input(spark, data_dir, "stories"))


DOMAIN_SCORE_PERCENTILES_SQL = """
SELECT domain, count(*) AS story_count, avg(score) AS avg_score,
       quantile_cont(score::DOUBLE, 0.5) AS median_score, quantile_cont(score::DOUBLE, 0.9) AS p90_score
FROM stories WHERE score IS NOT NULL AND domain <> '' GROUP BY domain HAVING count(*) >= 5"""


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's story count, total score, active days, longest daily streak and top domain share."""
    return profiles.author_profiles(read_input(spark, data_dir, "stories"))


AUTHOR_PROFILES_SQL = """
WITH posts AS (SELECT "by" AS author, score, domain, posted_at::DATE AS day FROM stories WHERE "by" IS NOT NULL),
runs AS (
    SELECT author, count(DISTINCT day) AS days
    FROM (SELECT *, day - dense_rank() OVER (PARTITION BY author ORDER BY day)::INT AS run FROM posts)
    GROUP BY author, run),
favourites AS (
    SELECT author, domain AS top_domain, count(*) AS n FROM posts WHERE domain <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY author ORDER BY n DESC, domain) = 1)
SELECT * EXCLUDE (n), n / story_count AS top_domain_share
FROM (SELECT author, count(*) AS story_count, coalesce(sum(score), 0)::BIGINT AS total_score,
             count(DISTINCT day) AS active_days FROM posts GROUP BY author)
JOIN (SELECT author, max(days) AS longest_streak FROM runs GROUP BY author) USING (author)
LEFT JOIN favourites USING (author)"""


def trending_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's ten title words with the highest week-over-week growth."""
    return trends.trending_words(read_input(spark, data_dir, "stories"))


TRENDING_TITLE_WORDS_SQL = """
WITH titles AS (
    SELECT id, title, date_trunc('week', posted_at)::DATE AS week_start
    FROM stories WHERE title IS NOT NULL AND posted_at IS NOT NULL),
counts AS (
    SELECT week_start, lower(token) AS word, count(DISTINCT id) AS n
    FROM (SELECT *, unnest(regexp_extract_all(title, '[A-Za-z]{3,}')) AS token FROM titles) GROUP BY ALL),
growing AS (
    SELECT c.week_start, c.word, c.n AS story_count, coalesce(p.n, 0) AS previous_count,
           (story_count + 1) / (previous_count + 1) AS growth
    FROM counts c LEFT JOIN counts p ON p.word = c.word AND p.week_start = c.week_start - 7
    WHERE c.n >= 3 AND c.week_start - 7 IN (SELECT week_start FROM titles))
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, word)::INT AS rank,
       word, story_count, previous_count, growth
FROM growing QUALIFY rank <= 10"""


def approx_unique_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, seven-day and cumulative distinct authors from one stored sketch per day."""
    return refresh_author_counts(
        Warehouse.temporary(spark), stories=read_input(spark, data_dir, "stories")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile score per story type and posting hour."""
    return sketches.score_quantiles(read_input(spark, data_dir, "stories"))


def approx_heavy_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter domains (at least 0.5% of all fetched links) using fixed memory."""
    return sketches.find_frequent_domains(read_input(spark, data_dir, "raw_items"))
