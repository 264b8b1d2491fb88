"""Queries on ingested data: feed responses, item responses and existing snapshot files."""

from pyspark.sql import DataFrame, SparkSession

from storymill.operators import feeds, files, items
from storymill.queries.shared_sql import FEED_CTES, FILE_CTES, FEED_LIMIT, ITEM_CTES
from storymill.sources.inputs import read_input


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each feed's first valid response into one row per entry, in rank order."""
    return feeds.explode_feed_entries(_read_feed_lists(spark, data_dir))


FEED_SCAN_SQL = (
    f"WITH {FEED_CTES} SELECT *, pos < {FEED_LIMIT} AS within_limit FROM entries"
)


def feed_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries within the feed limits: the first 200 top, 200 new and 100 best ids per board."""
    return feeds.feed_heads(_read_feed_lists(spark, data_dir))


FEED_HEADS_SQL = f"WITH {FEED_CTES} SELECT * FROM heads"


def candidate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ids to fetch per run date, with their source feeds and board count."""
    return feeds.candidate_sources(feed_heads(spark, data_dir))


CANDIDATE_IDS_SQL = f"""
WITH {FEED_CTES}
SELECT run_date, id, bool_or(feed = 'top') AS in_top, bool_or(feed = 'new') AS in_new,
       bool_or(feed = 'best') AS in_best, count(DISTINCT board_id) AS boards, min(pos) AS best_pos
FROM heads GROUP BY ALL"""


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries, distinct ids and exclusive ids of each feed per run date."""
    return feeds.feed_overlap(feed_heads(spark, data_dir))


FEED_OVERLAP_SQL = f"""
WITH {FEED_CTES}
SELECT run_date, feed, count(*) AS entries, count(DISTINCT id) AS ids,
       count(DISTINCT id) FILTER (NOT EXISTS (
           FROM heads o WHERE o.run_date = h.run_date AND o.id = h.id AND o.feed <> h.feed)) AS exclusive_ids
FROM heads h GROUP BY run_date, feed"""


def resolve_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup outcome for each candidate, including failed lookups."""
    return items.lookup_outcomes(
        _read_candidates(spark, data_dir), read_input(spark, data_dir, "item_responses")
    )


RESOLVE_ITEMS_SQL = f"""
WITH {FEED_CTES}, {ITEM_CTES},
asked AS (SELECT run_date, item_id AS id, count(DISTINCT response_id) AS n FROM item_responses GROUP BY ALL)
SELECT run_date, id,
       CASE WHEN type = 'story' THEN 'story' WHEN response_id IS NOT NULL THEN 'other_type'
            WHEN n > 0 THEN 'unusable' ELSE 'no_reply' END AS outcome,
       coalesce(n, 0) AS replies, title, score
FROM candidates LEFT JOIN asked USING (run_date, id) LEFT JOIN items USING (run_date, id)"""


def extraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidates, fetched stories and failures per run date, and report if the extraction can be saved."""
    return items.extraction_counts(
        read_input(spark, data_dir, "feed_responses"),
        read_input(spark, data_dir, "item_responses"),
    )


EXTRACTION_SUMMARY_SQL = f"""
SELECT run_date, count(id) AS candidates, count(*) FILTER (outcome = 'story') AS fetched,
       candidates - fetched AS failed,
       CASE WHEN candidates = 0 THEN 'no_ids' WHEN fetched < 300 THEN 'too_few' ELSE 'ok' END AS verdict
FROM (SELECT DISTINCT run_date FROM feed_responses) LEFT JOIN ({RESOLVE_ITEMS_SQL}) USING (run_date)
GROUP BY run_date"""


def fetch_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items fetched on the first attempt, after a retry or not at all, per run date."""
    return items.retry_outcomes(read_input(spark, data_dir, "item_responses"))


FETCH_RETRY_OUTCOMES_SQL = f"""
WITH {ITEM_CTES},
asked AS (
    SELECT run_date, count(DISTINCT item_id) AS requested, count(DISTINCT response_id) FILTER (attempt > 1) AS retries
    FROM item_responses GROUP BY run_date)
SELECT run_date, requested, count(DISTINCT item_id) FILTER (attempt <= 1) AS first_try,
       count(DISTINCT item_id) - first_try AS rescued, requested - count(DISTINCT item_id) AS lost, retries,
       rescued / nullif(rescued + lost, 0) AS rescue_rate
FROM asked LEFT JOIN good_replies USING (run_date) GROUP BY run_date, requested, retries"""


def incremental_fetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate ids not yet stored or extracted, so that a run can fetch incrementally."""
    stored_ids, extracted_ids = (
        read_input(spark, data_dir, name).select("id")
        for name in ("stories", "raw_items")
    )
    return feeds.find_new_candidates(
        _read_candidates(spark, data_dir), stored_ids.union(extracted_ids)
    )


INCREMENTAL_FETCH_LIST_SQL = f"""
WITH {FEED_CTES}
SELECT id, min(run_date) AS first_run_date, count(*) AS run_dates
FROM candidates ANTI JOIN stories USING (id) ANTI JOIN raw_items USING (id) GROUP BY id"""


def feed_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rank changes in each board's top feed between consecutive runs, including entries and exits."""
    return feeds.compute_rank_changes(_read_feed_lists(spark, data_dir))


FEED_RANK_MOVES_SQL = f"""
WITH {FEED_CTES},
pairs AS (
    SELECT *, lag(ids) OVER (PARTITION BY board_id ORDER BY run_date) AS earlier
    FROM lists WHERE feed = 'top' QUALIFY earlier IS NOT NULL),
ranks AS (
    SELECT run_date, board_id, id, list_position(ids, id) AS rank, list_position(earlier, id) AS previous_rank
    FROM (SELECT *, unnest(list_distinct(ids || earlier)) AS id FROM pairs))
SELECT *, CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
               WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down' ELSE 'same' END AS move
FROM ranks"""


def new_to_top_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of new stories that reach their board's top feed within two days."""
    return feeds.promotion_rates(feed_heads(spark, data_dir))


NEW_TO_TOP_CONVERSION_SQL = f"""
WITH {FEED_CTES},
newcomers AS (SELECT board_id, id, min(run_date) AS first_date FROM heads WHERE feed = 'new' GROUP BY ALL),
waits AS (
    SELECT n.board_id, n.id, first_date, min(t.run_date - first_date) AS days
    FROM newcomers n LEFT JOIN heads t
      ON t.feed = 'top' AND t.board_id = n.board_id AND t.id = n.id AND t.run_date - first_date BETWEEN 0 AND 2
    GROUP BY ALL)
SELECT first_date, count(*) AS newcomers, count(days) AS promoted, count(days) / count(*) AS rate,
       avg(days) AS avg_days
FROM waits GROUP BY first_date"""


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of item payloads per run date to detect schema drift."""
    return items.profile_payload_fields(read_input(spark, data_dir, "item_responses"))


PAYLOAD_FIELD_CENSUS_SQL = f"""
WITH {ITEM_CTES},
fields AS (
    SELECT run_date, entry.key AS field,
           CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(entry.type)
                ELSE 'number' END AS json_type,
           count(*) AS payloads
    FROM good_replies, json_each(body) entry GROUP BY ALL)
SELECT fields.*, payloads / objects AS share, min(run_date) OVER (PARTITION BY field) AS first_seen
FROM fields JOIN (SELECT run_date, count(*) AS objects FROM good_replies GROUP BY ALL) USING (run_date)"""


def raw_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON array files into one typed row per item and one marker row per corrupt file.

    To read from a directory instead of a table, pass the result of ``read_array_files`` to ``parse_files``.
    """
    return files.parse_files(read_input(spark, data_dir, "snapshot_files"))


RAW_JSON_SCAN_SQL = f"""
WITH {FILE_CTES}
SELECT file_id, run_date, pos, false AS corrupt, * EXCLUDE (file_id, run_date, pos) FROM file_items
UNION ALL BY NAME SELECT file_id, run_date, corrupt FROM files WHERE corrupt"""


def snapshot_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run date's existing snapshot can be reused or must be re-extracted."""
    return files.reuse_status(
        read_input(spark, data_dir, "snapshot_files"),
        read_input(spark, data_dir, "feed_responses"),
    )


SNAPSHOT_STATUS_SQL = f"""
WITH {FILE_CTES}
SELECT run_date, count(file_id) AS files, count(*) FILTER (corrupt) AS corrupt_files,
       CASE WHEN corrupt_files = 0 THEN coalesce(sum(len(elements)), 0) ELSE 0 END::BIGINT AS item_rows,
       CASE WHEN count(file_id) = 0 THEN 'missing' WHEN corrupt_files > 0 THEN 'corrupt'
            WHEN item_rows < 400 THEN 'short' ELSE 'reusable' END AS status
FROM (SELECT run_date FROM files UNION SELECT run_date FROM feed_responses) LEFT JOIN files USING (run_date)
GROUP BY run_date"""


def _read_feed_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.feed_lists(read_input(spark, data_dir, "feed_responses"))


def _read_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.candidates(read_input(spark, data_dir, "feed_responses"))
