"""Streaming jobs must match their batch results despite duplicates across micro-batches and batch replays."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from storymill.plans.imports import import_stories
from storymill.schemas import BIGINT, columns
from storymill.session import create_report_df
from storymill.sources.filesystem import Folder
from storymill.sources.inputs import stream_input
from storymill.streaming import JOBS
from storymill.streaming.replies import CandidateMatcher, FetchMonitor, ItemParser
from storymill.streaming.runner import ChangeLog
from storymill.streaming.snapshots import StoryLoader
from storymill.streaming.stories import BurstDetector, DomainWatcher
from tests.awkward import generate_edge_case_tables
from tests.comparing import EXPECTED_SQL, assert_matches_sql
from tests.rows import (
    DAY1,
    DAY2,
    DAY4,
    at,
    make_feed_reply,
    item_reply,
    raw,
    story,
    table,
    values,
    write_table,
    write_tables,
)

# Only the loader depends on arrival order, because it keeps the first version of each story.
ORDER_INDEPENDENT_JOBS = [name for name in JOBS if name != StoryLoader.name]


class StreamingJobHarness:
    """Writes rows to a landing directory and runs a streaming job on them."""

    def __init__(self, folder):
        self.folder = folder
        self.deliveries = 0

    def run(self, job, crash=False, **tables):
        """Write the input tables and run the job to completion.

        With ``crash``, the job first fails after writing but before Spark commits the batch, and is then restarted.
        """
        self.deliveries += 1
        for name, rows in tables.items():
            write_table(self.folder / name / f"{self.deliveries}.parquet", name, rows)
        sources = [
            stream_input(job.warehouse.spark, str(self.folder / name), name)
            for name in job.inputs
        ]
        if crash:

            class FailingJob(type(job)):
                def _write_batch(self, batch_df, batch_id):
                    super()._write_batch(batch_df, batch_id)
                    raise RuntimeError("killed")

            with pytest.raises(StreamingQueryException, match="killed"):
                FailingJob(job.warehouse).start(*sources).awaitTermination()
        query = job.start(*sources)
        query.awaitTermination()
        return query


@pytest.fixture
def landing(tmp_path):
    return StreamingJobHarness(tmp_path / "landing")


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS)
def test_matches_batch_result_after_out_of_order_input_and_crash(
    warehouse, landing, tmp_path, name
):
    job = JOBS[name](warehouse)
    tables = {
        source: rows
        for source, rows in generate_edge_case_tables(seed=1).items()
        if source in job.inputs
    }
    landing.run(job, **{source: rows[::2] for source, rows in tables.items()})
    landing.run(
        job, crash=True, **{source: rows[1::2] for source, rows in tables.items()}
    )
    assert_matches_sql(
        job.result(),
        EXPECTED_SQL[f"stream_{name}"],
        write_tables(tmp_path / "all", **tables),
    )


def test_loader_stores_or_quarantines_each_row_once(spark, warehouse, landing):
    import_stories(warehouse, table(spark, "stories", [story(1, score=10)]))
    job = StoryLoader(warehouse)
    landing.run(job, raw_items=[raw(1), raw(2, score=7), raw(3, score=2**31)])
    landing.run(
        job,
        crash=True,
        raw_items=[raw(2, DAY2), raw(3, DAY2, score=4), raw(None, DAY2)],
    )
    assert values(warehouse.stories.read(), "id", "score") == [(1, 10), (2, 7), (3, 4)]
    assert values(job.unloadable.read(), "run_date", "reason") == [
        (DAY1, "score_range"),
        (DAY2, "null_id"),
    ]


def test_malformed_replies_are_quarantined_once(warehouse, landing):
    # The malformed bodies are synthetic.
    truncated_reply = item_reply(1, body='{"id"')
    job = ItemParser(warehouse)
    landing.run(
        job,
        item_responses=[
            truncated_reply,
            item_reply(2, body="<html>", http_status=503),
            item_reply(3, body="{}"),
        ],
    )
    landing.run(job, item_responses=[truncated_reply, item_reply(4, body=None)])
    assert values(job.unreadable.read(), "id", "body") == [(1, '{"id"'), (4, None)]
    assert job.result().isEmpty()


def test_monitor_alerts_only_above_ten_percent_failure_rate(warehouse, landing, caplog):
    job = FetchMonitor(warehouse)
    landing.run(
        job, item_responses=[*map(item_reply, range(9)), item_reply(9, http_status=429)]
    )
    assert "too many" not in caplog.text
    landing.run(job, item_responses=[item_reply(9, http_status=None, attempt=2)])
    assert "too many" in caplog.text
    assert values(job.result()) == [(at(DAY1, 8), 11, 9, 1, 1, 1, True)]


def test_skewed_join_key_returns_all_matches(warehouse, landing):
    job = CandidateMatcher(warehouse)
    replies = [item_reply(2), *(item_reply(1) for _ in range(3000))]
    landing.run(
        job,
        feed_responses=[make_feed_reply([1, 2]), make_feed_reply([1], board_id=2)],
        item_responses=replies,
    )
    assert values(job.result().groupBy("id").count()) == [(1, 6000), (2, 1)]


def test_late_story_merges_two_sessions(warehouse, landing):
    job = BurstDetector(warehouse)
    after_session_gap = at(DAY1, 2, 30, 0, 1)
    landing.run(
        job,
        stories=[
            story(1, at(DAY1, 1)),
            story(2, at(DAY1, 2)),
            story(3, after_session_gap),
        ],
    )
    landing.run(job, stories=[story(4, at(DAY1, 1, 30))])
    landing.run(job, stories=[story(5, at(DAY1, 1))])
    assert values(job.result()) == [
        ("ann", at(DAY1, 1), at(DAY1, 2), 4, True),
        ("ann", after_session_gap, after_session_gap, 1, False),
    ]


def test_watermark_evicts_expired_windows_from_state(warehouse, landing):
    job = DomainWatcher(warehouse, max_lateness=dt.timedelta(hours=1))
    query = landing.run(job, stories=[story(1), story(2), story(3, at(DAY4))])
    assert query.lastProgress["stateOperators"][0]["numRowsRemoved"] == 4
    assert values(job.result(), "story_count") == [2, 2, 2, 2]


def test_change_log_reads_only_latest_snapshot_and_later_changes(spark, tmp_path):
    schema = columns(key=BIGINT, value=BIGINT)
    log = ChangeLog(Folder(spark, tmp_path), schema, ["key"], fold_every=3)
    expected = {}
    assert log.current().isEmpty()
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 5, 6):
        changes = {batch_id: batch_id, 0: batch_id}
        log.write(create_report_df(spark, changes.items(), schema), batch_id)
        expected |= changes
        assert dict(log.current().collect()) == expected
    scanned_partitions = {
        "/".join(path.split("/")[-3:-1]) for path in log.current().inputFiles()
    }
    assert scanned_partitions == {"copies/batch_id=5", "changes/batch_id=6"}
