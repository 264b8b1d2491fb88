"""Streaming jobs over loaded stories. Late-arriving stories are counted regardless of their delay."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from storymill.functions.links import has_domain
from storymill.functions.timestamps import (
    format_interval,
    epoch_micros,
    from_epoch_micros,
    truncate_to_month,
    timestamp,
)
from storymill.operators.keyed import first_per_key
from storymill.operators.rollup import compute_daily_aggregates, stats_from_aggregates
from storymill.schemas import BIGINT, BOOLEAN, DATE, INT, STRING, TIMESTAMP, columns
from storymill.session import cached
from storymill.sources.snapshots import DatedFolder
from storymill.sources.warehouse import Warehouse
from storymill.streaming.runner import ChangeLog, StreamingJob

_LEADERS = columns(
    stat_date=DATE,
    facet=STRING,
    value=STRING,
    stories=BIGINT,
    scored=BIGINT,
    points=BIGINT,
    is_new=BOOLEAN,
)
_DOMAIN_WINDOWS = columns(
    window_start=TIMESTAMP, domain=STRING, story_count=BIGINT, max_score=INT
)
_SESSIONS = columns(
    end_month=DATE,
    author=STRING,
    first_posted=TIMESTAMP,
    last_posted=TIMESTAMP,
    story_count=BIGINT,
    batch_id=BIGINT,
)


class DailyStatsUpdater(StreamingJob):
    """Upserts the days changed by each micro-batch into ``daily_stats``. The input must include all of a day's stories.

    Running aggregates live in Spark's state store. Counts only increase, so a day's new top value is either
    the previous one or among the updated aggregates, and a batch never has to rescan a full day.
    """

    name = "daily_stats"
    inputs = ("stories",)

    def start(self, stories: DataFrame) -> StreamingQuery:
        self.warehouse.daily_stats.create()
        return self._start(compute_daily_aggregates(stories), "update")

    def result(self) -> DataFrame:
        """Return the ``daily_stats`` table."""
        return self.warehouse.daily_stats.read()

    def _write_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        # Each batch persists the top aggregates for all days (three rows per day) as input to the next batch.
        log = self._batch_log("leaders", _LEADERS)
        candidates_df = updates_df.withColumn("is_new", lit(True))
        if batch_id > 0:
            candidates_df = candidates_df.unionByName(
                log.batch(batch_id - 1).withColumn("is_new", lit(False))
            )
        rank_order = [col("value").isNull(), -col("stories"), "value"]
        leaders_df = log.write(
            first_per_key(candidates_df, ["stat_date", "facet"], rank_order), batch_id
        )
        day_changed = bool_or("is_new").over(Window.partitionBy("stat_date"))
        self.warehouse.daily_stats.upsert(
            stats_from_aggregates(
                leaders_df.withColumn("is_new", day_changed).where("is_new")
            )
        )


class DomainWatcher(StreamingJob):
    """Finds the domains that are posted repeatedly within a sliding window.

    By default every window stays open for late data. Setting ``max_lateness`` adds a watermark that bounds
    the state by evicting older windows, so stories arriving later than that may be dropped.
    """

    name = "domain_windows"
    inputs = ("stories",)
    window = dt.timedelta(hours=24)
    slide = dt.timedelta(hours=6)
    min_stories = 2

    def __init__(
        self,
        warehouse: Warehouse,
        interval: str | None = None,
        max_lateness: dt.timedelta | None = None,
    ) -> None:
        super().__init__(warehouse, interval)
        self.max_lateness = max_lateness

    def start(self, stories: DataFrame) -> StreamingQuery:
        # Watermarks need a time-zone-aware timestamp. Converting via epoch time avoids using the session time zone.
        links_df = stories.where(has_domain()).withColumn(
            "instant", timestamp_micros(epoch_micros(col("posted_at")))
        )
        if self.max_lateness is not None:
            links_df = links_df.withWatermark(
                "instant", format_interval(self.max_lateness)
            )
        counts_df = (
            links_df.groupBy(
                F.window(
                    "instant", format_interval(self.window), format_interval(self.slide)
                ),
                "domain",
            )
            .agg(count("*").alias("story_count"), F.max("score").alias("max_score"))
            .where(col("story_count") >= self.min_stories)
            .withColumn("window_start", from_epoch_micros(unix_micros("window.start")))
        )
        return self._start(counts_df.select(_DOMAIN_WINDOWS.names), "update")

    def result(self) -> DataFrame:
        """Return the current count and maximum score for each window and domain with at least ``min_stories``."""
        return self._windows.current()

    @property
    def _windows(self) -> ChangeLog:
        return self._change_log("windows", _DOMAIN_WINDOWS, "window_start", "domain")

    def _write_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        self._windows.write(updates_df, batch_id)


class BurstDetector(StreamingJob):
    """Sessionizes each author's stories, ending a session after more than ``gap`` of inactivity.

    A late story may merge two existing sessions, which ``session_window`` supports only by rewriting all
    sessions in every batch. Instead, each batch logs only the sessions it created or extended. Sessions
    never shrink, so when logged sessions overlap, the largest is the current version.
    """

    name = "author_bursts"
    inputs = ("stories",)
    gap = dt.timedelta(minutes=30)
    burst_stories = 3

    def start(self, stories: DataFrame) -> StreamingQuery:
        posts_df = stories.select(col("by").alias("author"), "posted_at").dropna()
        return self._start(posts_df)

    def result(self) -> DataFrame:
        """Return all current sessions, including open ones, with an ``is_burst`` flag."""
        sessions_df = self._chain(self._logged_sessions.read(), F.max("story_count"))
        return sessions_df.withColumn(
            "is_burst", col("story_count") >= self.burst_stories
        )

    @property
    def _logged_sessions(self) -> DatedFolder:
        return self._dated_folder("sessions", _SESSIONS, "end_month")

    def _write_batch(self, posts_df: DataFrame, batch_id: int) -> None:
        # Stories in the same gap-sized tumbling window always share a session. Pre-aggregating them reduces
        # even the most active author to a few dozen intervals per day.
        intervals_df = posts_df.groupBy(
            "author", F.window("posted_at", format_interval(self.gap))
        ).agg(
            F.min("posted_at").alias("first_posted"),
            F.max("posted_at").alias("last_posted"),
            count("*").alias("story_count"),
        )
        with cached(intervals_df.drop("window")) as new_df:
            earliest, latest = new_df.agg(
                F.min("first_posted"), F.max("last_posted")
            ).first()
            if earliest is None:
                return
            existing_df = self._sessions_touching(
                earliest - self.gap, latest + self.gap, batch_id
            )
            combined_df = existing_df.withColumn("is_new", lit(False)).unionByName(
                new_df.withColumn("is_new", lit(True))
            )
            merged_df = self._chain(
                combined_df, F.sum("story_count"), bool_or("is_new").alias("changed")
            )
            end_month = truncate_to_month(col("last_posted").cast("date"))
            metadata_cols = {
                "end_month": end_month,
                "batch_id": lit(batch_id).cast("bigint"),
            }
            self._logged_sessions.append(
                merged_df.where("changed").withColumns(metadata_cols)
            )

    def _sessions_touching(
        self, start: dt.datetime, end: dt.datetime, before_batch: int
    ) -> DataFrame:
        """Return the sessions logged before the given batch that overlap ``[start, end]``."""
        months = [
            month
            for month in self._logged_sessions.dates()
            if month >= start.date().replace(day=1)
        ]
        logged_df = self._logged_sessions.read(months).where(
            (col("batch_id") < before_batch)
            & (col("last_posted") >= timestamp(start))
            & (col("first_posted") <= timestamp(end))
        )
        return self._chain(logged_df, F.max("story_count"))

    def _chain(
        self, intervals_df: DataFrame, count_agg: Column, *extra_aggs: Column
    ) -> DataFrame:
        """Merge each author's intervals that overlap or are at most ``gap`` apart."""
        author_window = Window.partitionBy("author").orderBy("first_posted")
        cutoff = F.max("last_posted").over(
            author_window.rowsBetween(Window.unboundedPreceding, -1)
        ) + lit(self.gap)
        new_session_start = when(
            cutoff.isNull() | (col("first_posted") > cutoff), col("first_posted")
        )
        return (
            intervals_df.withColumn("opened", new_session_start)
            .withColumn("session_start", F.max("opened").over(author_window))
            .groupBy("author", "session_start")
            .agg(
                F.max("last_posted").alias("last_posted"),
                count_agg.alias("story_count"),
                *extra_aggs
            )
            .withColumnRenamed("session_start", "first_posted")
        )
