"""Parse ranked id lists from feed responses and track ids across feeds and run dates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    lit,
    posexplode,
    size,
    when,
)

from storymill.functions.payloads import parse_json_array, with_pushdown_barrier
from storymill.operators.keyed import first_per_key
from storymill.schemas import BIGINT
from storymill.settings import FEED_LIMITS

HTTP_OK = 200
_LIST_KEY = ["run_date", "board_id", "feed"]


def is_successful() -> Column:
    """Return whether a response has HTTP status 200. Its body may still be malformed."""
    return col("http_status") == HTTP_OK


def parse_feed_responses(feed_responses: DataFrame) -> DataFrame:
    """Parse successful responses into ``ids``, dropping those whose body is not a JSON array of integers."""
    parsed = feed_responses.where(is_successful()).withColumn(
        "ids", with_pushdown_barrier(parse_json_array(col("body"), BIGINT))
    )
    return parsed.where(col("ids").isNotNull()).drop("body")


def feed_lists(feed_responses: DataFrame) -> DataFrame:
    """Return the id list of the first valid response per run date, board and feed. Empty arrays are valid."""
    responses = parse_feed_responses(feed_responses).select(
        *_LIST_KEY, "response_id", "ids"
    )
    return first_per_key(responses, _LIST_KEY, ["response_id"]).drop("response_id")


def feed_limit(limits: Mapping[str, int] = FEED_LIMITS) -> Column:
    """Return the entry limit for a row's ``feed``, or 0 if none is configured."""
    return coalesce(
        *(when(col("feed") == feed, limit) for feed, limit in limits.items()), lit(0)
    )


def explode_feed_entries(
    id_lists: DataFrame, limits: Mapping[str, int] = FEED_LIMITS
) -> DataFrame:
    """Explode id lists into one row per entry, with a zero-based position and a ``within_limit`` flag."""
    entries = id_lists.select(*_LIST_KEY, posexplode("ids").alias("pos", "id"))
    return entries.withColumn("within_limit", col("pos") < feed_limit(limits))


def feed_heads(
    id_lists: DataFrame, limits: Mapping[str, int] = FEED_LIMITS
) -> DataFrame:
    """Return the entries within each feed's limit, slicing the lists before exploding them."""
    return id_lists.select(
        *_LIST_KEY, posexplode(F.slice("ids", 1, feed_limit(limits))).alias("pos", "id")
    )


def candidates(
    feed_responses: DataFrame, limits: Mapping[str, int] = FEED_LIMITS
) -> DataFrame:
    """Return the distinct ids to fetch per run date, taken from all feeds up to their limits."""
    return (
        feed_heads(feed_lists(feed_responses), limits)
        .select("run_date", "id")
        .distinct()
    )


def candidate_sources(feed_entries: DataFrame) -> DataFrame:
    """Return each candidate's source feeds, board count and best position."""
    return feed_entries.groupBy("run_date", "id").agg(
        *(bool_or(col("feed") == feed).alias(f"in_{feed}") for feed in FEED_LIMITS),
        count_distinct("board_id").alias("boards"),
        F.min("pos").alias("best_pos"),
    )


def feed_overlap(feed_entries: DataFrame) -> DataFrame:
    """Count entries, distinct ids and ids exclusive to the feed, per run date and feed."""
    # Aggregate to one row per id and feed, so each window partition is bounded by the number of feeds.
    entry_counts = feed_entries.groupBy("run_date", "id", "feed").count()
    is_exclusive = count("*").over(Window.partitionBy("run_date", "id")) == 1
    return (
        entry_counts.withColumn("is_exclusive", is_exclusive)
        .groupBy("run_date", "feed")
        .agg(
            F.sum("count").alias("entries"),
            count("*").alias("ids"),
            count_if("is_exclusive").alias("exclusive_ids"),
        )
    )


def find_new_candidates(candidate_ids: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Return the candidates not in ``known_ids``, with their first run date and number of run dates."""
    candidate_stats = candidate_ids.groupBy("id").agg(
        F.min("run_date").alias("first_run_date"), count("*").alias("run_dates")
    )
    return candidate_stats.join(known_ids.select("id").distinct(), "id", "left_anti")


def compute_rank_changes(id_lists: DataFrame, feed: str = "top") -> DataFrame:
    """Compare each id's rank with its rank in the board's previous list.

    Lists are paired before exploding, so the window shuffles only one row per board and run date.
    """
    board_window = Window.partitionBy("board_id").orderBy("run_date")
    paired = (
        id_lists.where(col("feed") == feed)
        .withColumn("previous_ids", lag("ids").over(board_window))
        .where(col("previous_ids").isNotNull())
    )
    entries = paired.select(
        "run_date",
        "board_id",
        size("ids").alias("length"),
        posexplode(concat("ids", "previous_ids")).alias("pos", "id"),
    )
    position = col("pos") + 1
    length = col("length")
    ranks = entries.groupBy("run_date", "board_id", "id").agg(
        F.min(when(position <= length, position)).alias("rank"),
        F.min(when(position > length, position - length)).alias("previous_rank"),
    )
    rank = col("rank")
    previous_rank = col("previous_rank")
    change_type = (
        when(previous_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    return ranks.withColumn("move", change_type)


def promotion_rates(feed_entries: DataFrame, within_days: int = 2) -> DataFrame:
    """Compute the share of ids reaching a board's ``top`` feed within ``within_days``, by first date in ``new``."""
    feed = col("feed")
    first_date = col("first_date")
    # An id has at most one row per run date and feed position, so window partitions stay small.
    id_window = Window.partitionBy("board_id", "id")
    entries = feed_entries.where(feed.isin("new", "top")).withColumn(
        "first_date", F.min(when(feed == "new", col("run_date"))).over(id_window)
    )
    days_elapsed = datediff("run_date", first_date)
    new_ids = (
        entries.where(first_date.isNotNull())
        .groupBy("board_id", "id", "first_date")
        .agg(
            F.min(
                when(
                    (feed == "top") & days_elapsed.between(0, within_days), days_elapsed
                )
            ).alias("days")
        )
    )
    return new_ids.groupBy("first_date").agg(
        count("*").alias("newcomers"),
        count("days").alias("promoted"),
        (count("days") / count("*")).alias("rate"),
        avg("days").alias("avg_days"),
    )
