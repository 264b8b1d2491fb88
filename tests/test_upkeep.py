import csv
import datetime as dt
import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from storymill.cli import main
from storymill.operators.quality import QualityError
from storymill.plans import load, purge
from storymill.plans.compaction import compact_stories
from storymill.plans.extract import extract
from storymill.plans.imports import ImportRejectedError, import_batch, import_stories
from storymill.plans.recovery import repair_raw, restore_stories
from storymill.plans.star import StarSchema
from storymill.plans.transform import write_curated
from storymill.queries import upkeep
from storymill.sources.tables import ConstraintViolationError
from storymill.sources.warehouse import Warehouse
from tests.rows import (
    DAY1,
    DAY2,
    DAY3,
    DAY4,
    at,
    to_epoch_seconds,
    make_feed_reply,
    read_data_files,
    item,
    item_reply,
    raw,
    stats_row,
    story,
    table,
    values,
    write_table,
    write_tables,
)

EDGE_CASE_ITEMS = {
    1: item(1),
    2: item(2, flags={"pinned": True, "by": [None]}, parts=[], ratio=0.1),
    3: item(3, url=None, text=""),
    4: {
        "type": "story",
        "title": "No id",
        "Title": "other case",
        "domain": "own",
        "a.`b": 10**30,
        "": "nameless",
    },
    5: item(99, title=None),
}


def read_full_items(snapshots):
    return {row.id: json.loads(row.item) for row in snapshots.read_whole().collect()}


def count_scans(scans, folder_name):
    return sum(folder_name in path.parts for path in scans)


def test_archive_report_counts_populated_fields(spark, tmp_path):
    bodies = {item_id: item(item_id) for item_id in range(1, 401)} | EDGE_CASE_ITEMS
    feeds = [
        make_feed_reply(list(range(1, 201))),
        make_feed_reply(list(range(201, 401)), feed="new"),
    ]
    replies = [item_reply(key, body=body) for key, body in bodies.items()]
    data_dir = write_tables(tmp_path, feed_responses=feeds, item_responses=replies)
    rows = sorted(upkeep.archive_whole_items(spark, data_dir).collect())
    assert [json.loads(row.item) for row in rows] == list(bodies.values())
    assert [row.field_names for row in rows] == [
        sorted(body) for body in bodies.values()
    ]
    assert [row.exported_fields for row in rows[:6]] == [7, 10, 6, 6, None, 7]


@pytest.mark.parametrize(
    ("run_dates", "mirror_scans"),
    [([DAY1, DAY2], 1), ([DAY1, DAY2, DAY3, DAY4], 1 + 4)],
)
def test_archive_scans_mirror_once_unless_many_dates_differ_in_schema(
    spark, tmp_path, scans, run_dates, mirror_scans
):
    feeds, replies, expected = [], [], []
    for day in run_dates:
        bodies = (
            {item_id: item(item_id) for item_id in range(1, 301)}
            | EDGE_CASE_ITEMS
            | {6: item(6, **{str(day): 1})}
        )
        feeds += [
            make_feed_reply(list(range(1, 201)), day),
            make_feed_reply(list(range(200, 302)), day, feed="new"),
        ]
        replies += [
            item_reply(key, day, body=body)
            for key, body in (bodies | {301: None}).items()
        ] * 2
        field_counts = [7, 10, 6, 6, None, 8, *[7] * 294]
        expected += [
            (day, key, body, sorted(body), count)
            for (key, body), count in zip(bodies.items(), field_counts)
        ]
    data_dir = write_tables(tmp_path, feed_responses=feeds, item_responses=replies)
    rows = sorted(upkeep.archive_whole_items(spark, data_dir).collect())
    assert [
        (day, key, json.loads(text), *rest) for day, key, text, *rest in rows
    ] == expected
    assert count_scans(scans, "mirror") == mirror_scans


def test_import_rejects_entire_batch_and_reports_violations(spark, warehouse):
    with pytest.raises(ConstraintViolationError, match="repeated_keys: 1"):
        import_stories(
            warehouse, table(spark, "stories", [story(1), story(1), story(2)])
        )
    assert import_batch(warehouse, table(spark, "stories", [story(1)])) == (
        1,
        0,
        0,
        0,
        0,
    )
    files_before = read_data_files(Path(warehouse.root))

    batch = [
        story(1),
        story(1),
        story(2),
        story(None),
        story(None),
        story(3, by="x" * 256, domain="y" * 256),
    ]
    with pytest.raises(ImportRejectedError) as exc_info:
        import_batch(warehouse, table(spark, "stories", batch))
    assert (
        exc_info.value.report == (6, 2, 1, 1, 1)
        and read_data_files(Path(warehouse.root)) == files_before
    )


def test_import_detects_existing_ids_at_batch_range_boundaries(spark, warehouse):
    import_batch(warehouse, table(spark, "stories", map(story, (-6, -5, 9, 10, 11))))
    batch = table(spark, "stories", map(story, (-5, 2, 9, 10)))
    for input_df in (batch, batch.withColumn("id", col("id").cast("string"))):
        with pytest.raises(ImportRejectedError) as exc_info:
            import_batch(warehouse, input_df)
        assert exc_info.value.report == (4, 0, 0, 3, 0)


def test_import_report_counts_edge_case_rows_without_extra_scans(
    spark, tmp_path, scans
):
    items = [
        raw(1),
        raw(2),
        raw(None, DAY2),
        *[raw(3, DAY2)] * 2,
        raw(4, DAY2, score=2**31),
    ]
    items += [
        raw(2, DAY3),
        raw(5, DAY3, title=None),
        raw(5, DAY4, time=None),
        raw(6, DAY4, by=None),
    ]
    data_dir = write_tables(
        tmp_path, raw_items=items, stories=[story(1), story(1), story(9, None)]
    )
    assert values(upkeep.import_story_batches(spark, data_dir)) == [
        (DAY1, 1, 1, 0, 0, 0, 0, True, 4, 3),
        (DAY2, 1, 4, 1, 1, 0, 1, False, 4, 3),
        (DAY3, 1, 0, 0, 0, 0, 0, True, 4, 3),
        (DAY4, 1, 2, 0, 0, 0, 0, True, 6, 5),
        (DAY4, 2, 2, 0, 0, 2, 0, False, 6, 5),
    ]
    # One scan to build the batches, one per batch that has ids, and two for all the table counts.
    assert count_scans(scans, "stories") == 1 + 4 + 2


def test_fractional_values_are_rejected_instead_of_truncated(spark, warehouse):
    stories = table(spark, "stories", [story(1)])
    daily_stats = table(spark, "daily_stats", [stats_row(DAY1)])
    with pytest.raises(ConstraintViolationError, match="unfit_rows: 1"):
        import_stories(warehouse, stories.withColumn("score", lit(1.9)))
    with pytest.raises(ConstraintViolationError, match="total_stories does not fit"):
        warehouse.daily_stats.upsert(daily_stats.withColumn("total_stories", lit(0.5)))
    import_stories(warehouse, stories.withColumn("score", lit(2.0)))
    assert values(warehouse.stories.read(), "score") == [2]


def test_compaction_approximates_target_file_size_and_is_idempotent(spark, warehouse):
    rng = random.Random(0)
    stories = table(
        spark,
        "stories",
        [story(story_id, title=rng.randbytes(100).hex()) for story_id in range(3000)],
    )
    import_batch(warehouse, stories.repartition(40))
    partition_dir = Path(warehouse.stories.folder.path, f"cohort={DAY1}")

    assert compact_stories(warehouse.stories, 200_000) == 1
    compacted_files = read_data_files(partition_dir)
    assert 3 <= len(compacted_files) <= 4 and all(
        100_000 < len(content) < 250_000 for content in compacted_files.values()
    )
    assert [
        i
        for path in sorted(compacted_files)
        for i in pq.ParquetFile(path).read()["id"].to_pylist()
    ] == list(range(3000))
    assert (
        compact_stories(warehouse.stories, 200_000) == 0
        and read_data_files(partition_dir) == compacted_files
    )
    assert values(warehouse.stories.read()) == values(stories)


def test_compaction_report_aggregates_by_posting_date(spark, tmp_path):
    items = [
        raw(1),
        raw(2, title="🚀"),
        raw(3, DAY2, time=to_epoch_seconds(DAY1), score=None),
    ]
    data_dir = write_tables(
        tmp_path, stories=[story(1, None, title=None)], raw_items=items
    )
    rows = values(upkeep.compact_stories(spark, data_dir))
    assert rows == [(None, 1, 1, 1, 0, 3, 3), (DAY1, 2, 2, 1, 8, 3, 3)]


@pytest.mark.parametrize("stop_before", [None, "curated", "raw"])
def test_purge_removes_only_deleted_stories_even_after_interruption(
    spark, warehouse, monkeypatch, stop_before
):
    january = dt.date(2024, 1, 5)
    february = dt.date(2024, 2, 5)
    items = [
        raw(4, deleted=True),
        raw(None),
        raw(1, DAY2),
        raw(4, DAY2),
        *(raw(n, DAY3, deleted=True) for n in (1, 2)),
    ]
    warehouse.raw.replace(table(spark, "raw_items", items))
    write_curated(warehouse)
    stories = [
        story(1, at(january)),
        story(2, at(february)),
        story(3, at(february)),
        story(4),
    ]
    import_batch(warehouse, table(spark, "stories", stories))
    warehouse.daily_stats.upsert(
        table(spark, "daily_stats", map(stats_row, (january, february, DAY1)))
    )
    unaffected_files = {
        path: content
        for path, content in read_data_files(Path(warehouse.root)).items()
        if str(DAY1) in str(path)
    }

    if stop_before:
        with monkeypatch.context() as patch, pytest.raises(TypeError):
            patch.setattr(type(getattr(warehouse, stop_before)), "replace", None)
            purge.purge_deleted(warehouse)
    assert purge.purge_deleted(warehouse).raw_dates == [DAY2, DAY3]

    for snapshots in (warehouse.raw, warehouse.curated):
        assert values(snapshots.read(), "run_date", "id") == [
            (DAY1, None),
            (DAY1, 4),
            (DAY2, 4),
        ]
    assert values(warehouse.stories.read(), "id") == [3, 4]
    assert values(warehouse.daily_stats.read(), "stat_date", "total_stories") == [
        (february, 1),
        (DAY1, 99),
    ]
    files_after_purge = read_data_files(Path(warehouse.root))
    assert unaffected_files.items() <= files_after_purge.items()
    assert (
        purge.purge_deleted(warehouse) == (0, [], [], [])
        and read_data_files(Path(warehouse.root)) == files_after_purge
    )


@pytest.mark.parametrize("ids_fit_a_broadcast", [True, False])
def test_purge_report_counts_edge_case_rows_without_extra_scans(
    spark, tmp_path, monkeypatch, scans, ids_fit_a_broadcast
):
    if not ids_fit_a_broadcast:
        monkeypatch.setattr(purge, "MAX_BROADCAST_IDS", 1)
    items = [
        *[raw(1)] * 2,
        raw(None, deleted=True),
        raw(4, deleted=True, score=None),
        raw(4, DAY2, score=7),
    ]
    items += [
        raw(1, DAY3, deleted=True, title=None),
        raw(2, DAY3, deleted=True),
        raw(3, DAY3, deleted=True),
    ]
    stories = [story(1, None), story(2), story(3, at(DAY2)), story(4, score=5)]
    data_dir = write_tables(
        tmp_path, raw_items=items, stories=stories, daily_stats=[stats_row(DAY2)]
    )
    no_stats = (None,) * 4
    assert values(upkeep.purge_deleted_stories(spark, data_dir)) == [
        ("curated", DAY1, 2, 2, 1, *no_stats),
        ("curated", DAY2, 0, 1, 7, *no_stats),
        ("curated", DAY3, 2, 0, 0, *no_stats),
        ("raw", DAY1, 2, 2, 1, *no_stats),
        ("raw", DAY2, 0, 1, 7, *no_stats),
        ("raw", DAY3, 3, 0, 0, *no_stats),
        ("stories", None, 1, 0, 0, *no_stats),
        ("stories", DAY1, 1, 1, 5, 1, 5.0, "a.example", "ann"),
        ("stories", DAY2, 1, 0, 0, *no_stats),
    ]
    # Each dataset is searched, rewritten and read back. Curation, the deleted-id lookup and the rollup add a scan each.
    scan_counts = [
        count_scans(scans, dataset) for dataset in ("raw", "curated", "stories")
    ]
    assert scan_counts == ([5, 3, 4] if ids_fit_a_broadcast else [6, 4, 6])


@pytest.mark.parametrize(
    "query",
    [
        upkeep.archive_whole_items,
        upkeep.import_story_batches,
        upkeep.purge_deleted_stories,
    ],
)
def test_empty_tables_produce_empty_report(spark, tmp_path, query):
    assert values(query(spark, write_tables(tmp_path))) == []


def test_star_schema_surrogate_keys_are_stable_across_incremental_loads(
    spark, warehouse
):
    items = [raw(1, score=5), raw(1, by="second"), raw(2, by=None, url=None)]
    items += [raw(3, title=None, by="untitled"), raw(None)]
    items += [
        raw(1, DAY3, by="", url="none", title="Ask HN: why?", descendants=2),
        raw(4, DAY3, by=None),
        raw(5, DAY2),
    ]
    warehouse.raw.replace(table(spark, "raw_items", items))
    star = StarSchema(warehouse)
    star.add([DAY1])
    initial_files = read_data_files(Path(warehouse.path("star")))
    star.add([DAY3])
    rows = values(star.read())
    assert rows == [
        (DAY1, 1, "Article", 5, None, 2, "ann", DAY1, 2, "a.example", DAY1),
        (DAY1, 2, "Article", 1, None, 1, None, DAY1, 1, None, DAY1),
        (DAY3, 1, "Ask HN", 1, 2, 3, "", DAY3, 3, "", DAY3),
        (DAY3, 4, "Article", 1, None, 1, None, DAY1, 2, "a.example", DAY1),
    ]
    star.add([DAY3])
    assert (
        values(star.read()) == rows
        and initial_files.items()
        <= read_data_files(Path(warehouse.path("star"))).items()
    )
    with pytest.raises(ValueError, match="lies before"):
        star.add([DAY2])

    authors = star.dimensions[0].members
    authors.replace(authors.read().withColumn("author_key", lit(1).cast("long")))
    with pytest.raises(
        QualityError, match="2 null or repeated keys, author: 2 unknown keys"
    ):
        star.validate()


def test_maintenance_cli_commands(spark, warehouse, tmp_path):
    def run_cli(*args):
        return main([*map(str, args), "--root", warehouse.root])

    write_table(tmp_path / "batch.parquet", "stories", [story(1), story(2)])
    warehouse.raw.replace(table(spark, "raw_items", [raw(1), raw(2, deleted=True)]))
    assert [
        run_cli("import", "--from", tmp_path / "batch.parquet") for _ in range(2)
    ] == [0, 1]
    assert (
        run_cli("purge")
        == run_cli("compact")
        == run_cli("star", "--date", DAY1)
        == run_cli("export-whole", "--date", DAY1)
        == 0
    )
    assert (
        values(warehouse.stories.read(), "id")
        == values(StarSchema(warehouse).read(), "id")
        == [1]
    )
    assert main(["query", "top_stories_week", "--input", warehouse.root]) == 1
