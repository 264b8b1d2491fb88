"""Streaming jobs that consume feed and item responses.

Duplicate responses can arrive arbitrarily late, so no watermark could safely evict a response from the state
store. These jobs therefore keep no Spark state and deduplicate against date-partitioned datasets. A duplicate
has the same date as its original, so each batch reads only the dates and sequence number range that it covers.
"""

import datetime as dt
import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from storymill import schemas
from storymill.functions.timestamps import (
    MICROS_PER_SECOND,
    format_interval,
    epoch_micros,
    from_epoch_micros,
)
from storymill.operators.curation import (
    CURATED_SOURCE_COLUMNS,
    curate,
    is_story,
    filter_story_items,
)
from storymill.operators.feeds import feed_limit, parse_feed_responses, is_successful
from storymill.operators.items import parse_item_responses
from storymill.operators.skew import HotKeys
from storymill.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    columns,
)
from storymill.session import cached
from storymill.settings import FEED_LIMITS
from storymill.sources.snapshots import DatedFolder
from storymill.streaming.runner import ChangeLog, StreamingJob

log = logging.getLogger(__name__)

HTTP_TOO_MANY_REQUESTS = 429

_PARSED_STORIES = schemas.joined(
    columns(response_id=BIGINT, run_date=DATE), schemas.CURATED_STORY
)
_MALFORMED_REPLIES = columns(response_id=BIGINT, run_date=DATE, id=BIGINT, body=STRING)
_FETCHES = columns(
    fetch_date=DATE,
    window_micros=BIGINT,
    response_id=BIGINT,
    http_status=INT,
    attempt=INT,
)
_FETCH_HEALTH = columns(
    window_start=TIMESTAMP,
    replies=BIGINT,
    ok=BIGINT,
    rate_limited=BIGINT,
    timeouts=BIGINT,
    retries=BIGINT,
    alert=BOOLEAN,
)
# One occurrence of an id in a feed response or, when ``feed`` is null, in an item response.
_CANDIDATE_EVENTS = columns(
    run_date=DATE,
    id=BIGINT,
    is_listing=BOOLEAN,
    response_id=BIGINT,
    fetched_micros=BIGINT,
    feed=STRING,
    pos=INT,
    batch_id=BIGINT,
)
_MATCHES = columns(
    feed_response_id=BIGINT,
    item_response_id=BIGINT,
    run_date=DATE,
    feed=STRING,
    id=BIGINT,
    pos=INT,
    wait_seconds=DOUBLE,
)


class ItemParser(StreamingJob):
    """Curates incoming story responses and quarantines successful responses that are not JSON objects."""

    name = "parse_items"
    inputs = ("item_responses",)

    @property
    def unreadable(self) -> DatedFolder:
        return self.warehouse.quarantine("unreadable_replies", _MALFORMED_REPLIES)

    def start(self, item_responses: DataFrame) -> StreamingQuery:
        item_schema = schemas.select_fields(
            schemas.ITEM, "type", *CURATED_SOURCE_COLUMNS
        )
        parsed_df = parse_item_responses(
            item_responses.where(is_successful()), item_schema
        )
        malformed_body = when(~col("readable"), col("body")).alias("body")
        projected_df = parsed_df.select(
            "response_id", "run_date", "readable", malformed_body, *item_schema.names
        )
        return self._start(projected_df)

    def result(self) -> DataFrame:
        """Return one curated row per response containing a story with a title."""
        return self._stories.read()

    @property
    def _stories(self) -> DatedFolder:
        return self._dated_folder("curated", _PARSED_STORIES)

    def _write_batch(self, responses: DataFrame, batch_id: int) -> None:
        with cached(responses):
            self._stories.append_unseen(
                curate(filter_story_items(responses), keep=["response_id", "run_date"]),
                "response_id",
            )
            self.unreadable.append_unseen(
                responses.where(~col("readable")), "response_id"
            )


class FetchMonitor(StreamingJob):
    """Counts item responses by outcome in tumbling windows and alerts when the failure rate exceeds a threshold."""

    name = "fetch_health"
    inputs = ("item_responses",)
    window = dt.timedelta(minutes=5)
    max_failed_percent = 10

    def start(self, item_responses: DataFrame) -> StreamingQuery:
        window_start = col("window.start")
        fetches = item_responses.withColumn(
            "window", F.window("fetched_at", format_interval(self.window))
        ).withColumns(
            {
                "fetch_date": window_start.cast("date"),
                "window_micros": epoch_micros(window_start),
            }
        )
        return self._start(fetches.select(_FETCHES.names))

    def result(self) -> DataFrame:
        """Return the current counts for each window that has responses."""
        return self._windows.current()

    def on_alert(self, windows: DataFrame) -> None:
        """Log the windows that exceed the failure threshold. Called after each batch; override to page on-call."""
        alert_count, latest_start = windows.agg(
            count("*"), F.max("window_start")
        ).first()
        if alert_count:
            log.warning(
                "too many item requests failed in %d window(s), the latest from %s",
                alert_count,
                latest_start,
            )

    @property
    def _windows(self) -> ChangeLog:
        return self._change_log("windows", _FETCH_HEALTH, "window_start")

    def _write_batch(self, fetches: DataFrame, batch_id: int) -> None:
        fetch_store = self._dated_folder("fetches", _FETCHES, "fetch_date")
        with cached(fetches):
            fetch_store.append_unseen(fetches, "response_id")
            # Recompute the windows in the batch's time range from scratch so that retries are idempotent.
            counts = self._count(fetch_store.read_near(fetches, "window_micros"))
            updated_windows = counts.join(
                fetches.select("window_micros").distinct(), "window_micros", "left_semi"
            )
            self.on_alert(self._windows.write(updated_windows, batch_id).where("alert"))

    def _count(self, fetches: DataFrame) -> DataFrame:
        status = col("http_status")
        total_count = col("replies")
        counts = fetches.groupBy("window_micros").agg(
            from_epoch_micros(col("window_micros")).alias("window_start"),
            count("*").alias("replies"),
            count_if(is_successful()).alias("ok"),
            count_if(status == HTTP_TOO_MANY_REQUESTS).alias("rate_limited"),
            count_if(status.isNull()).alias("timeouts"),
            count_if(col("attempt") > 1).alias("retries"),
        )
        return counts.withColumn(
            "alert",
            (total_count - col("ok")) * 100 > total_count * self.max_failed_percent,
        )


class CandidateMatcher(StreamingJob):
    """Joins each feed listing to the story responses fetched up to ``max_wait`` later, regardless of arrival order."""

    name = "resolve_candidates"
    inputs = ("feed_responses", "item_responses")
    max_wait = dt.timedelta(hours=1)
    feed_limits: Mapping[str, int] = FEED_LIMITS

    def start(
        self, feed_responses: DataFrame, item_responses: DataFrame
    ) -> StreamingQuery:
        response_cols = [
            "run_date",
            "response_id",
            epoch_micros(col("fetched_at")).alias("fetched_micros"),
        ]
        listings = (
            parse_feed_responses(feed_responses)
            .select(
                *response_cols,
                "feed",
                F.slice("ids", 1, feed_limit(self.feed_limits)).alias("head")
            )
            .withColumn("id", explode(array_distinct("head")))
            .withColumn("pos", (array_position("head", col("id")) - 1).cast("int"))
            .drop("head")
        )
        stories = parse_item_responses(
            item_responses, schemas.select_fields(schemas.ITEM, "type")
        ).where(is_story())
        events = listings.unionByName(
            stories.select(*response_cols, "id"), allowMissingColumns=True
        )
        return self._start(events.withColumn("is_listing", col("feed").isNotNull()))

    def result(self) -> DataFrame:
        """Return one row per matched pair of feed and item responses, with the delay in seconds."""
        return self._batch_log("matches", _MATCHES).read().drop("batch_id")

    @property
    def _max_micros(self) -> int:
        return self.max_wait // dt.timedelta(microseconds=1)

    def _write_batch(self, events: DataFrame, batch_id: int) -> None:
        event_store = self._dated_folder("sightings", _CANDIDATE_EVENTS)
        with cached(
            events.withColumn("batch_id", lit(batch_id).cast("bigint"))
        ) as batch_events:
            event_store.append_unseen(batch_events, "response_id", "is_listing", "id")
            stored_events = event_store.read_near(
                batch_events, "fetched_micros", self._max_micros
            )
        # Emit each match in the batch where the second of its two events arrives.
        listings = stored_events.where("is_listing")
        items = stored_events.where(~col("is_listing"))
        is_new = col("batch_id") == batch_id
        hot_keys = HotKeys.of(items, "id")
        new_listing_matches = self._pair(listings.where(is_new), items, hot_keys)
        old_listing_matches = self._pair(
            listings.where(~is_new), items.where(is_new), hot_keys
        )
        self._batch_log("matches", _MATCHES).write(
            new_listing_matches.union(old_listing_matches), batch_id
        )

    def _pair(
        self, listings: DataFrame, items: DataFrame, hot_keys: HotKeys
    ) -> DataFrame:
        """Range-join listings to items with the same id and run date that were fetched up to ``max_wait`` later.

        The join key includes a time bucket of width ``max_wait``, so even an id with many responses is
        compared only within adjacent buckets. Hot keys are also salted.
        """

        def floor_to_bucket(micros: Column) -> Column:
            return micros - pmod(micros, self._max_micros)

        fetch_time = col("fetched_micros")
        candidate_buckets = explode(
            array(
                floor_to_bucket(fetch_time),
                floor_to_bucket(fetch_time - self._max_micros),
            )
        )
        bucketed_items = items.withColumnRenamed(
            "response_id", "item_response_id"
        ).select(
            "run_date",
            "id",
            "item_response_id",
            fetch_time,
            candidate_buckets.alias("period"),
        )
        bucketed_listings = listings.withColumnRenamed(
            "response_id", "feed_response_id"
        ).select(
            "run_date",
            "id",
            "feed_response_id",
            "feed",
            "pos",
            fetch_time.alias("since"),
            floor_to_bucket(fetch_time).alias("period"),
        )
        wait_micros = fetch_time - col("since")
        matches = hot_keys.join(
            bucketed_items, bucketed_listings, "id", "run_date", "period"
        ).where(wait_micros.between(0, self._max_micros))
        return matches.withColumn("wait_seconds", wait_micros / MICROS_PER_SECOND)
