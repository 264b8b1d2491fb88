"""Shared DuckDB SQL fragments used to build the SQL equivalents of the queries."""

POSTED_AT = "make_timestamp(time * 1000000)"
DOMAIN = "regexp_extract(url, 'https?://([^/]+)', 1)"
AUTHORITY = "regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1)"
STORY_TYPE = """CASE WHEN contains(title, 'Show HN') THEN 'Show HN'
                     WHEN contains(title, 'Ask HN') THEN 'Ask HN' ELSE 'Article' END"""
STORY_COLUMNS = (
    'id, title, "by", score::INT AS score, posted_at, hour_posted, domain, story_type'
)
UNLOADABLE = """coalesce(id IS NULL OR score NOT BETWEEN -2147483648 AND 2147483647
                         OR length("by") > 255 OR length(domain) > 255, false)"""
FEED_LIMIT = (
    "CASE feed WHEN 'top' THEN 200 WHEN 'new' THEN 200 WHEN 'best' THEN 100 ELSE 0 END"
)

# Extract every item field except id from the JSON object in the ``body`` column.
ITEM_FIELDS = """
    body ->> 'type' AS type, body ->> 'title' AS title, body ->> 'by' AS "by",
    (body ->> 'score')::BIGINT AS score, (body ->> 'time')::BIGINT AS time, body ->> 'url' AS url,
    (body ->> 'descendants')::BIGINT AS descendants, (body -> 'kids')::BIGINT[] AS kids,
    body ->> 'text' AS text, (body ->> 'dead')::BOOLEAN AS dead, (body ->> 'deleted')::BOOLEAN AS deleted"""

FEED_CTES = rf"""
good_feeds AS MATERIALIZED (
    SELECT DISTINCT * FROM feed_responses
    WHERE http_status = 200 AND regexp_full_match(body, '\s*\[\s*(-?\d+\s*(,\s*-?\d+\s*)*)?\]\s*')),
lists AS (
    SELECT run_date, board_id, feed, arg_min(body, response_id)::JSON::BIGINT[] AS ids
    FROM good_feeds GROUP BY ALL),
entries AS (
    SELECT run_date, board_id, feed, (generate_subscripts(ids, 1) - 1)::INT AS pos, unnest(ids) AS id FROM lists),
heads AS (SELECT * FROM entries WHERE pos < {FEED_LIMIT}),
candidates AS (SELECT DISTINCT run_date, id FROM heads)"""

ITEM_CTES = f"""
good_replies AS MATERIALIZED (
    SELECT DISTINCT * FROM item_responses
    WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END),
parsed_replies AS (SELECT response_id, fetched_at, run_date, item_id AS id, {ITEM_FIELDS} FROM good_replies),
items AS (
    SELECT * FROM parsed_replies QUALIFY row_number() OVER (PARTITION BY run_date, id ORDER BY response_id) = 1)"""

EXTRACTION_CTES = f"""{FEED_CTES}, {ITEM_CTES},
extracted AS (
    SELECT items.* EXCLUDE (fetched_at) RENAME (response_id AS record_no)
    FROM items JOIN candidates USING (run_date, id)
    WHERE type = 'story' QUALIFY count(*) OVER (PARTITION BY run_date) >= 300)"""

FILE_CTES = f"""
arrays AS MATERIALIZED (
    SELECT file_id, run_date,
           CASE WHEN NOT json_valid(content) THEN NULL
                WHEN json_type(content) = 'ARRAY' THEN json_extract(content, '$[*]') END AS elements
    FROM snapshot_files),
files AS MATERIALIZED (
    SELECT *, coalesce(len([e FOR e IN elements IF json_type(e) IS DISTINCT FROM 'OBJECT']) > 0, true) AS corrupt
    FROM arrays),
file_items AS (
    SELECT file_id, run_date, pos, (body ->> 'id')::BIGINT AS id, {ITEM_FIELDS}
    FROM (SELECT file_id, run_date, (generate_subscripts(elements, 1) - 1)::INT AS pos, unnest(elements) AS body
          FROM files WHERE NOT corrupt))"""


def curated_sql(items_table: str, keep: str = "run_date, record_no") -> str:
    """Build SQL that curates ``items_table``, passing through the columns in ``keep``."""
    return f"""
    SELECT {keep}, id, title, "by", score, {POSTED_AT} AS posted_at, hour({POSTED_AT})::INT AS hour_posted,
           {DOMAIN} AS domain, {STORY_TYPE} AS story_type
    FROM {items_table} WHERE title IS NOT NULL"""


def inserted_sql(curated_table: str) -> str:
    """Build SQL for the rows inserted into ``stories`` when ``curated_table`` is loaded batch by batch."""
    return f"""
    SELECT run_date, {STORY_COLUMNS} FROM (
        SELECT * FROM {curated_table}
        WHERE run_date NOT IN (SELECT run_date FROM {curated_table} WHERE {UNLOADABLE})
          AND id NOT IN (SELECT id FROM stories)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date, record_no) = 1)"""


# Mean score rounded to two decimal places (half away from zero) using integer arithmetic.
ROUNDED_MEAN = """(sign(sum(score)) * ((200 * abs(sum(score)) + count(score)) // nullif(2 * count(score), 0)))
                  ::DOUBLE / 100"""


def daily_mode_sql(stories_table: str, value_expr: str) -> str:
    """Build SQL for the most frequent non-null value of ``value_expr`` per day."""
    return f"""
    SELECT stat_date, first(name ORDER BY n DESC, name) AS leader, max(n) AS story_count
    FROM (SELECT posted_at::DATE AS stat_date, {value_expr} AS name, count(*) AS n FROM {stories_table} GROUP BY 1, 2)
    WHERE stat_date IS NOT NULL AND name IS NOT NULL GROUP BY stat_date"""


def rollup_sql(stories_table: str) -> str:
    """Build SQL that aggregates ``stories_table`` into daily statistics."""
    return f"""
    SELECT stat_date, total_stories, avg_score,
           coalesce(domains.leader, 'N/A') AS top_domain, coalesce(authors.leader, 'N/A') AS most_active_author
    FROM (SELECT posted_at::DATE AS stat_date, count(*)::INT AS total_stories, {ROUNDED_MEAN} AS avg_score
          FROM {stories_table} WHERE posted_at IS NOT NULL GROUP BY 1)
    LEFT JOIN ({daily_mode_sql(stories_table, "nullif(domain, '')")}) domains USING (stat_date)
    LEFT JOIN ({daily_mode_sql(stories_table, '"by"')}) authors USING (stat_date)"""


def upserted_sql(updates_table: str) -> str:
    """Build SQL for the contents of ``daily_stats`` after upserting ``updates_table``."""
    return f"""
    SELECT * FROM {updates_table}
    UNION ALL SELECT * FROM daily_stats WHERE stat_date NOT IN (SELECT stat_date FROM {updates_table})"""


def calendar_sql(table: str, date: str) -> str:
    """Build SQL for a date spine with one ``day`` row from the table's earliest date to its latest."""
    return f"SELECT unnest(generate_series(min({date}), max({date}), INTERVAL 1 DAY))::DATE AS day FROM {table}"
