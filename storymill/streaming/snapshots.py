"""Streaming jobs that consume raw snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from storymill import schemas
from storymill.operators.constraints import split_loadable
from storymill.operators.curation import curate
from storymill.operators.history import summarize_score_history
from storymill.operators.merging import batch_facts
from storymill.plans.load import insert_new_stories
from storymill.schemas import BIGINT, DATE, STRING, columns
from storymill.session import cached
from storymill.sources.snapshots import DatedFolder
from storymill.streaming.runner import ChangeLog, StreamingJob

_QUARANTINED_ROWS = schemas.joined(schemas.CURATED_SNAPSHOT, columns(reason=STRING))
_SCORE_RECORDS = columns(
    id=BIGINT,
    first_run_date=DATE,
    first_score=BIGINT,
    last_run_date=DATE,
    last_score=BIGINT,
    peak_score=BIGINT,
    snapshots=BIGINT,
    hit_date=DATE,
)


class StoryLoader(StreamingJob):
    """Inserts new ids into the stories table as snapshots arrive and quarantines rows that violate its constraints.

    The job deduplicates against the table itself, so it has no streaming state that could grow.
    """

    name = "load_stories"
    inputs = ("raw_items",)

    @property
    def unloadable(self) -> DatedFolder:
        return self.warehouse.quarantine("unloaded_stories", _QUARANTINED_ROWS)

    def start(self, raw_items: DataFrame) -> StreamingQuery:
        self.warehouse.stories.create()
        return self._start(curate(raw_items))

    def result(self) -> DataFrame:
        """Return the stories loaded from snapshots, each with the ``run_date`` that inserted it."""
        loaded_df = self.warehouse.stories.read_partitioned().where(
            col("loaded_on").isNotNull()
        )
        return loaded_df.select(
            *schemas.STORIES.names, col("loaded_on").alias("run_date")
        )

    def _write_batch(self, curated_df: DataFrame, batch_id: int) -> None:
        with cached(curated_df):
            batch_stats = batch_facts(curated_df).collect()
            valid_df, invalid_df = split_loadable(curated_df)
            if any(stats.unloadable_rows for stats in batch_stats):
                self.unloadable.append_unseen(invalid_df, "record_no")
            insert_new_stories(self.warehouse.stories, valid_df, batch_stats)


class ScoreTracker(StreamingJob):
    """Tracks the first, latest and peak score of each story. Each batch writes only the changed records."""

    name = "story_tracker"
    inputs = ("raw_items",)

    def start(self, raw_items: DataFrame) -> StreamingQuery:
        return self._start(summarize_score_history(raw_items), "update")

    def result(self) -> DataFrame:
        """Return the current score record for each story."""
        return self._records.current()

    @property
    def _records(self) -> ChangeLog:
        return self._change_log("records", _SCORE_RECORDS, "id")

    def _write_batch(self, changes_df: DataFrame, batch_id: int) -> None:
        self._records.write(changes_df, batch_id)
