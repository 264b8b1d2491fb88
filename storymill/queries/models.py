"""Queries that fit a model to the stored stories and return its output."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from storymill.models import (
    hits,
    hour_effects,
    influence,
    schedules,
    sentiment,
    topics,
    volume,
)
from storymill.plans.labelling import train_sentiment
from storymill.queries.common import TODAY
from storymill.sources.inputs import read_input
from storymill.sources.scratch import materialize_to_parquet

log = logging.getLogger(__name__)

_START_OF_MONTH = TODAY.replace(day=1)
_ONE_WEEK_AGO = TODAY - dt.timedelta(days=7)


def title_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a title sentiment classifier on rater labels, log the held-out accuracy, and classify every story."""
    stories = read_input(spark, data_dir, "stories")
    model, _ = train_sentiment(stories, read_input(spark, data_dir, "title_labels"))
    return sentiment.predict_sentiment(model, stories)


def predict_hit_stories(
    spark: SparkSession, data_dir: str, cutoff: dt.date = _START_OF_MONTH
) -> DataFrame:
    """Train a hit classifier on stories before ``cutoff``, predict on the later ones, and log the AUC."""
    stories = read_input(spark, data_dir, "stories")
    predictions = materialize_to_parquet(
        hits.predict_hits(hits.fit_hit_classifier(stories, cutoff), stories, cutoff)
    )
    log.info(
        "area under the ROC curve from %s on: %.3f",
        cutoff,
        hits.area_under_roc(predictions),
    )
    return predictions


def forecast_hourly_volume(
    spark: SparkSession, data_dir: str, start: dt.date = _ONE_WEEK_AGO
) -> DataFrame:
    """Forecast a week of hourly story counts from the history before ``start``, alongside the actual counts."""
    return volume.forecast_volume(read_input(spark, data_dir, "stories"), start)


def author_schedule_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequent authors into three segments by posting time of day."""
    return schedules.segment_authors(read_input(spark, data_dir, "stories"))


def title_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to the titles and return each topic's keywords, volume and mean score."""
    return topics.summarise_topics(read_input(spark, data_dir, "stories"))


def topic_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the inferred topics against rater labels and assign each its most frequent label."""
    return topics.summarise_topic_labels(
        read_input(spark, data_dir, "stories"),
        read_input(spark, data_dir, "subject_labels"),
    )


def domain_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score domains and authors with weighted PageRank on the bipartite author-domain graph."""
    return influence.compute_influence_scores(read_input(spark, data_dir, "stories"))


DOMAIN_INFLUENCE_SQL = """
WITH RECURSIVE pairs AS (
    SELECT {kind: 'author', name: "by"} AS a, {kind: 'domain', name: domain} AS b, count(*) AS weight
    FROM stories WHERE "by" IS NOT NULL AND domain <> '' GROUP BY ALL),
edges AS MATERIALIZED (
    SELECT *, weight / sum(weight) OVER (PARTITION BY a) AS part
    FROM (SELECT a, b, weight FROM pairs UNION ALL SELECT b, a, weight FROM pairs)),
scores (step, node, story_count, influence) AS (
    SELECT 0, a, sum(weight), 1::DOUBLE FROM edges GROUP BY a
    UNION ALL
    SELECT step + 1, b, sum(weight), 0.15 + 0.85 * sum(influence * part)
    FROM scores JOIN edges ON a = node WHERE step < 15 GROUP BY step, b)
SELECT node.kind, node.name, story_count::BIGINT AS story_count, influence FROM scores WHERE step = 15"""


def adjusted_hour_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean log score per posting hour, both raw and adjusted for author and domain effects."""
    return hour_effects.estimate_hour_effects(read_input(spark, data_dir, "stories"))


ADJUSTED_HOUR_EFFECTS_SQL = """
WITH RECURSIVE fitted (step, author, domain, hour_posted, y, m, a, d, h) AS (
    SELECT 0, "by", domain, hour_posted, ln(1 + score::DOUBLE) AS y, avg(y) OVER (), 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
    FROM stories WHERE hour_posted IS NOT NULL AND score >= 0
    UNION ALL
    SELECT step + 1, author, domain, hour_posted, y, m,
           if(step % 3 = 0, sum(y - m - d - h) OVER by_author / (count(*) OVER by_author + 5), a),
           if(step % 3 = 1, sum(y - m - a - h) OVER by_domain / (count(*) OVER by_domain + 5), d),
           if(step % 3 = 2, sum(y - m - a - d) OVER by_hour / (count(*) OVER by_hour + 5), h)
    FROM fitted WHERE step < 30
    WINDOW by_author AS (PARTITION BY author), by_domain AS (PARTITION BY domain),
           by_hour AS (PARTITION BY hour_posted))
SELECT hour_posted, count(*) AS story_count, avg(y) AS raw_mean, max(m + h) AS adjusted_mean
FROM fitted WHERE step = 30 GROUP BY hour_posted"""
