"""Queries that replay a table through a streaming job, including a stop and restart, and return the job's output."""

from pyspark.sql import DataFrame, SparkSession

from storymill.operators.curation import CURATED_SOURCE_COLUMNS
from storymill.queries.common import create_temp_warehouse
from storymill.queries.shared_sql import (
    FEED_CTES,
    FEED_LIMIT,
    ITEM_CTES,
    STORY_COLUMNS,
    UNLOADABLE,
    curated_sql,
    rollup_sql,
    upserted_sql,
)
from storymill.sources.inputs import read_input
from storymill.sources.warehouse import Warehouse
from storymill.streaming.replay import Deliveries, replay
from storymill.streaming.replies import CandidateMatcher, FetchMonitor, ItemParser
from storymill.streaming.snapshots import ScoreTracker, StoryLoader
from storymill.streaming.stories import BurstDetector, DailyStatsUpdater, DomainWatcher


def stream_parse_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and curate item responses as they arrive, quarantining malformed payloads."""
    job = ItemParser(Warehouse.temporary(spark))
    return replay(job, _response_batches(spark, data_dir, "item_responses"))


STREAM_PARSE_ITEMS_SQL = f"""
WITH {ITEM_CTES}, story_replies AS (SELECT * FROM parsed_replies WHERE type = 'story')
{curated_sql("story_replies", keep="response_id, run_date")}"""


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item responses by outcome in five-minute windows, flagging failure rates above 10%."""
    job = FetchMonitor(Warehouse.temporary(spark))
    responses = read_input(spark, data_dir, "item_responses").drop("body")
    return replay(
        job, Deliveries.out_of_order("item_responses", responses, "response_id")
    )


STREAM_FETCH_HEALTH_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTE, fetched_at) AS window_start, count(*) AS replies,
       count(*) FILTER (http_status = 200) AS ok, count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (http_status IS NULL) AS timeouts, count(*) FILTER (attempt > 1) AS retries,
       10 * (replies - ok) > replies AS alert
FROM (SELECT DISTINCT * FROM item_responses) GROUP BY 1"""


def stream_resolve_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the feed and item response streams and return the delay between listing and fetching each story."""
    job = CandidateMatcher(Warehouse.temporary(spark))
    return replay(
        job,
        _response_batches(spark, data_dir, "feed_responses"),
        _response_batches(spark, data_dir, "item_responses"),
    )


STREAM_RESOLVE_CANDIDATES_SQL = f"""
WITH {FEED_CTES}, {ITEM_CTES},
listed AS (
    SELECT response_id, run_date, feed, fetched_at, id, min(pos)::INT AS pos
    FROM (SELECT *, unnest(ids) AS id, generate_subscripts(ids, 1) - 1 AS pos
          FROM (SELECT *, body::JSON::BIGINT[] AS ids FROM good_feeds))
    WHERE pos < {FEED_LIMIT} GROUP BY ALL)
SELECT f.response_id AS feed_response_id, i.response_id AS item_response_id, run_date, feed, id, pos,
       (epoch_us(i.fetched_at) - epoch_us(f.fetched_at)) / 1000000 AS wait_seconds
FROM listed f JOIN parsed_replies i USING (run_date, id)
WHERE type = 'story' AND wait_seconds BETWEEN 0 AND 3600"""


def stream_load_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new stories into a copy of the table as snapshots arrive, and return the appended rows."""
    warehouse = create_temp_warehouse(spark, data_dir, "stories")
    return replay(
        StoryLoader(warehouse),
        _snapshot_batches(spark, data_dir, *CURATED_SOURCE_COLUMNS),
    )


STREAM_LOAD_STORIES_SQL = f"""
SELECT {STORY_COLUMNS}, run_date FROM ({curated_sql("raw_items")})
WHERE NOT {UNLOADABLE} AND id NOT IN (SELECT id FROM stories)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date, record_no) = 1"""


def stream_story_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each story's first, latest and peak score as snapshots arrive."""
    job = ScoreTracker(Warehouse.temporary(spark))
    return replay(job, _snapshot_batches(spark, data_dir, "id", "score"))


STREAM_STORY_TRACKER_SQL = """
SELECT id, min(run_date) AS first_run_date, first(score ORDER BY run_date, record_no) AS first_score,
       max(run_date) AS last_run_date, last(score ORDER BY run_date, record_no) AS last_score,
       max(score) AS peak_score, count(DISTINCT run_date) AS snapshots,
       min(run_date) FILTER (score >= 50) AS hit_date
FROM raw_items WHERE id IS NOT NULL AND score IS NOT NULL GROUP BY id"""


def stream_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a copy of ``daily_stats`` as stories arrive out of order, and return it."""
    warehouse = create_temp_warehouse(spark, data_dir, "daily_stats")
    return replay(
        DailyStatsUpdater(warehouse),
        _stories(spark, data_dir, "by", "domain", "score", deliveries=3),
    )


STREAM_DAILY_STATS_SQL = (
    f"WITH fresh AS ({rollup_sql('stories')}) {upserted_sql('fresh')}"
)


def stream_domain_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return domains with at least two stories in a 24-hour window that slides every six hours."""
    job = DomainWatcher(Warehouse.temporary(spark))
    return replay(job, _stories(spark, data_dir, "domain", "score"))


STREAM_DOMAIN_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 6 HOUR, posted_at) - to_hours(back) AS window_start, domain,
       count(*) AS story_count, max(score) AS max_score
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM stories WHERE posted_at IS NOT NULL AND domain <> '')
GROUP BY ALL HAVING count(*) >= 2"""


def stream_author_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each author's posts and flag sessions with three or more stories as bursts."""
    job = BurstDetector(Warehouse.temporary(spark))
    return replay(job, _stories(spark, data_dir, "by"))


STREAM_AUTHOR_BURSTS_SQL = """
WITH posts AS (
    SELECT "by" AS author, posted_at,
           posted_at > lag(posted_at) OVER (PARTITION BY "by" ORDER BY posted_at) + INTERVAL 30 MINUTE AS paused
    FROM stories WHERE "by" IS NOT NULL AND posted_at IS NOT NULL)
SELECT author, min(posted_at) AS first_posted, max(posted_at) AS last_posted, count(*) AS story_count,
       count(*) >= 3 AS is_burst
FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY author ORDER BY posted_at) AS session FROM posts)
GROUP BY author, session"""


def _response_batches(
    spark: SparkSession, data_dir: str, table_name: str
) -> Deliveries:
    return Deliveries.out_of_order(
        table_name, read_input(spark, data_dir, table_name), "response_id"
    )


def _snapshot_batches(spark: SparkSession, data_dir: str, *columns: str) -> Deliveries:
    raw_items = read_input(spark, data_dir, "raw_items").select(
        "run_date", "record_no", *columns
    )
    return Deliveries.by_run_date("raw_items", raw_items)


def _stories(
    spark: SparkSession, data_dir: str, *columns: str, deliveries: int = 2
) -> Deliveries:
    stories = read_input(spark, data_dir, "stories").select("id", "posted_at", *columns)
    return Deliveries.out_of_order("stories", stories, "id", deliveries)
