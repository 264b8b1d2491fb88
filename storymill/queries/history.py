"""Queries that track stories across daily snapshots: score changes, edits and reposts."""

import string

from pyspark.sql import DataFrame, SparkSession

from storymill.operators import history, reposts
from storymill.operators.curation import curate
from storymill.queries.shared_sql import curated_sql
from storymill.sources.inputs import read_input

_OBSERVATIONS_CTE = """
observations AS (
    SELECT * FROM raw_items WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, run_date ORDER BY record_no) = 1)"""


def frozen_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each story's score at first load with its latest fetched score."""
    return history.score_drift(
        read_input(spark, data_dir, "stories"), read_input(spark, data_dir, "raw_items")
    )


FROZEN_SCORE_DRIFT_SQL = """
SELECT id, s.score AS stored_score, last(r.score ORDER BY run_date, record_no) AS latest_score,
       max(run_date) AS last_run_date, latest_score - stored_score AS gain, count(DISTINCT run_date) AS sightings
FROM stories s JOIN raw_items r USING (id) WHERE r.score IS NOT NULL GROUP BY id, s.score"""


def score_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each story's score change, in total and per day, between the snapshots in which it appears."""
    return history.compute_score_deltas(read_input(spark, data_dir, "raw_items"))


SCORE_VELOCITY_SQL = f"""
WITH {_OBSERVATIONS_CTE}
SELECT id, run_date, lag(run_date) OVER w AS previous_date, score, score - lag(score) OVER w AS gain,
       gain / (run_date - previous_date) AS gain_per_day
FROM observations WHERE score IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY run_date) QUALIFY previous_date IS NOT NULL"""


def story_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each story's title and URL, with each version's validity dates."""
    return history.edit_history(read_input(spark, data_dir, "raw_items"))


STORY_EDIT_HISTORY_SQL = f"""
WITH {_OBSERVATIONS_CTE},
edits AS (
    SELECT *, row_number() OVER w = 1 OR title IS DISTINCT FROM lag(title) OVER w
              OR url IS DISTINCT FROM lag(url) OVER w AS edited
    FROM observations WINDOW w AS (PARTITION BY id ORDER BY run_date)),
versions AS (SELECT *, sum(edited::INT) OVER (PARTITION BY id ORDER BY run_date)::INT AS version FROM edits)
SELECT id, version, title, url, min(run_date) AS valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, count(*) AS snapshots
FROM versions GROUP BY id, version, title, url"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new stories by days from posting to first ingestion, showing how long daily stats can still change."""
    curated = curate(read_input(spark, data_dir, "raw_items"))
    return history.arrival_delays(curated, read_input(spark, data_dir, "stories"))


LATE_ARRIVALS_SQL = f"""
WITH new_stories AS (
    SELECT run_date - posted_at::DATE AS days FROM ({curated_sql("raw_items")}) ANTI JOIN stories USING (id)
    WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date, record_no) = 1)
SELECT days::INT AS days_late, count(*) AS story_count,
       sum(count(*)) OVER (ORDER BY days) / sum(count(*)) OVER () AS share_by_then
FROM new_stories WHERE days IS NOT NULL GROUP BY days"""


def reposted_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links submitted more than once, with their first and highest-scoring submissions."""
    return reposts.reposted_links(read_input(spark, data_dir, "raw_items"))


REPOSTED_LINKS_SQL = rf"""
WITH submissions AS (
    SELECT *, regexp_extract(url, '^([hH][tT][tT][pP][sS]?://)([^/?#]*)([^#]*)', ['scheme', 'host', 'rest']) AS part
    FROM raw_items WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date, record_no) = 1)
SELECT regexp_replace(translate(part.host, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '^www\.', '')
           || part.rest AS link,
       count(*) AS submissions, count(DISTINCT "by") AS authors,
       first(id ORDER BY time NULLS LAST, id) AS first_id,
       first(id ORDER BY score DESC NULLS LAST, id) AS best_id, max(score) AS best_score
FROM submissions WHERE part.scheme <> '' GROUP BY link HAVING count(*) > 1"""


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reposts by finding the connected components of stories that share a URL or title."""
    return reposts.repost_clusters(read_input(spark, data_dir, "raw_items"))


REPOST_CLUSTERS_SQL = """
WITH RECURSIVE texts AS (
    SELECT id, 'url' AS field, url AS text FROM raw_items UNION SELECT id, 'title', title FROM raw_items),
links AS (
    SELECT id AS a, min(id) OVER (PARTITION BY field, text) AS b FROM texts
    WHERE id IS NOT NULL AND trim(text, ' ') <> '' QUALIFY a <> b),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached (id, origin) AS (
    SELECT a, a FROM edges GROUP BY a HAVING a < min(b)
    UNION SELECT b, origin FROM reached JOIN edges ON a = id)
SELECT id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM reached GROUP BY id"""
