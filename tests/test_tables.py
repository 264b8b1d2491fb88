import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from storymill.operators.curation import curate
from storymill.plans import load, stats
from storymill.plans.compaction import compact_stories
from storymill.plans.imports import import_stories
from storymill.plans.recovery import restore_stories
from storymill.plans.transform import write_curated
from storymill.session import configured
from storymill.sources.snapshots import MissingSnapshotError
from storymill.sources.tables import ConstraintViolationError
from tests.rows import (
    DAY1,
    DAY2,
    DAY3,
    DAY4,
    at,
    to_epoch_seconds,
    read_data_files,
    item,
    raw,
    make_snapshot_file,
    stats_row,
    story,
    table,
    values,
    write_table,
)


def load_items(warehouse, rows):
    write_curated(warehouse, raw_items=table(warehouse.spark, "raw_items", rows))
    return load.load_snapshots(warehouse, sorted({row["run_date"] for row in rows}))


def read_quarantined_rows(warehouse, name, *columns):
    return values(
        warehouse.spark.read.parquet(warehouse.path("quarantine", name)), *columns
    )


def test_new_tables_are_empty_with_expected_schema(spark, warehouse):
    load.create_tables(warehouse)
    assert values(
        warehouse.daily_stats.describe(),
        "position",
        "data_type",
        "max_length",
        "is_key",
        "filled_rows",
    ) == [
        (1, "date", None, True, 0),
        (2, "int", None, False, 0),
        (3, "double", None, False, 0),
        (4, "string", 255, False, 0),
        (5, "string", 255, False, 0),
    ]


def test_import_matches_columns_by_name_and_skips_existing_ids(spark, warehouse):
    stories = table(spark, "stories", [story(1, by="🚀" * 255, score=None), story(2)])
    import_stories(warehouse, stories.where("id = 1"))
    import_stories(
        warehouse, stories.select(lit(0).alias("unknown"), *reversed(stories.columns))
    )
    assert values(warehouse.stories.read()) == values(stories)


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        ({"id": None}, "id is null"),
        ({"score": 2**31}, "score does not fit int"),
        ({"by": "x" * 255 + " "}, "by has over 255 characters"),
    ],
)
def test_one_invalid_row_fails_entire_write(spark, warehouse, fault, message):
    warehouse.stories.create()
    raw_df = table(
        spark, "raw_items", [*map(raw, range(20)), raw(20) | fault]
    ).repartition(4)
    with configured(spark, {"spark.sql.ansi.enabled": "false"}), pytest.raises(
        ConstraintViolationError, match=message
    ):
        warehouse.stories.append(
            curate(raw_df).withColumnRenamed("run_date", "loaded_on")
        )
    assert warehouse.stories.read().isEmpty()


def test_load_keeps_first_version_and_rejects_only_invalid_batch(spark, warehouse):
    import_stories(warehouse, table(spark, "stories", [story(1, score=10)]))
    rows = [
        *(raw(1, DAY1, score=99), raw(2, DAY1, score=7), raw(2, DAY1, score=3)),
        *(raw(3, DAY2, score=20), raw(None, DAY2)),
        *(raw(2, DAY3, score=1), raw(3, DAY3, score=None)),
    ]
    assert load_items(warehouse, rows) == [
        (DAY1, 3, False, 1, 1, 2, 2),
        (DAY2, 2, True, 2, 0, 0, 2),
        (DAY3, 2, False, 2, 1, 1, 3),
    ]
    assert load.load_snapshots(warehouse, [DAY1]) == [(DAY1, 3, False, 3, 0, 3, 3)]
    assert values(warehouse.stories.read(), "id", "score") == [
        (1, 10),
        (2, 7),
        (3, None),
    ]
    with pytest.raises(MissingSnapshotError):
        load.load_snapshots(warehouse, [DAY4])


def test_load_does_not_commit_task_output_of_interrupted_load(warehouse):
    # Simulate task output that is still waiting for its job to commit.
    uncommitted_file = f"_temporary/0/task_20240301_0001_m_000000/cohort={DAY1}/loaded_on={DAY1}/part-0.parquet"
    warehouse.stories.create()
    write_table(
        Path(warehouse.stories.folder.path, uncommitted_file), "stories", [story(1)]
    )
    load_items(warehouse, [raw(1), raw(2)])
    assert values(warehouse.stories.read(), "id") == [1, 2]


def test_upsert_rewrites_only_changed_partitions(spark, warehouse):
    import_stories(warehouse, table(spark, "stories", [story(1), story(2)]))
    load_items(warehouse, [raw(3, DAY1)])
    table_dir = Path(warehouse.stories.folder.path)
    unaffected_files = read_data_files(table_dir / f"loaded_on={DAY1}")
    versions = [
        raw(1, DAY2, score=5),
        raw(1, DAY3, score=None),
        raw(3, DAY1),
        raw(4, DAY3),
        raw(4, DAY4, score=2**31),
    ]
    curated = curate(table(spark, "raw_items", versions))

    assert values(load.upsert_latest(warehouse, curated)) == [
        (1, "updated"),
        (4, "inserted"),
    ]
    assert values(warehouse.stories.read(), "id", "score") == [
        (1, None),
        (2, 1),
        (3, 1),
        (4, 1),
    ]
    assert read_data_files(table_dir / f"loaded_on={DAY1}") == unaffected_files

    files_after_upsert = read_data_files(table_dir)
    assert load.upsert_latest(warehouse, curated).isEmpty()
    assert read_data_files(table_dir) == files_after_upsert
    assert read_quarantined_rows(warehouse, "unmerged_stories", "id", "reason") == [
        (4, "score_range")
    ]


def test_upsert_preserves_unaffected_monthly_import_partitions(spark, warehouse):
    january = dt.date(2024, 1, 1)
    february = dt.date(2024, 2, 1)
    history = [
        story(1, at(january)),
        story(2, at(february)),
        story(3, None),
        story(4, None),
        story(5, at(DAY1)),
    ]
    import_stories(warehouse, table(spark, "stories", history))
    load_items(warehouse, [raw(6, DAY1)])
    table_dir = Path(warehouse.stories.folder.path)
    unaffected_files = read_data_files(
        table_dir / f"cohort={january}"
    ) | read_data_files(table_dir / f"cohort={DAY1}")

    load.upsert_latest(
        warehouse,
        curate(table(spark, "raw_items", [raw(n, DAY2, score=9) for n in (2, 3, 7)])),
    )

    assert values(
        warehouse.stories.read_partitioned(), "id", "score", "cohort", "loaded_on"
    ) == [
        (1, 1, january, None),
        (2, 9, february, None),
        (3, 9, None, None),
        (4, 1, None, None),
        (5, 1, DAY1, None),
        (6, 1, DAY1, DAY1),
        (7, 9, DAY1, DAY2),
    ]
    assert (
        len(unaffected_files) == 3
        and unaffected_files.items() <= read_data_files(table_dir).items()
    )


def test_interrupted_overwrite_is_recovered_once(spark, warehouse):
    load_items(warehouse, [raw(3, DAY2)])
    # Simulate two staged writes: a complete one whose first old partition is already deleted, and an incomplete one.
    complete_dir, incomplete_dir = (
        Path(warehouse.stories.folder.path, f".spark-staging-{job_id}")
        for job_id in (1, 2)
    )
    staged_partitions = [
        (complete_dir, DAY1, [story(1), story(2)]),
        (complete_dir, DAY2, [story(3, score=8)]),
        (incomplete_dir, DAY4, [story(9)]),
    ]
    for staging_dir, day, rows in staged_partitions:
        write_table(
            staging_dir / f"cohort={DAY1}" / f"loaded_on={day}" / "part-0.parquet",
            "stories",
            rows,
        )
    (complete_dir / "_SUCCESS").touch()

    load.upsert_latest(
        warehouse, curate(table(spark, "raw_items", [raw(1, DAY3, score=5)]))
    )
    load.create_tables(warehouse)

    assert values(warehouse.stories.read(), "id", "score") == [(1, 5), (2, 1), (3, 8)]


def test_compaction_merges_files_only_for_requested_dates(warehouse):
    for story_id in (3, 1):
        load_items(warehouse, [raw(story_id, DAY1), raw(story_id + 1, DAY2)])
    day1_dir, day2_dir = (
        Path(warehouse.stories.folder.path, f"cohort={DAY1}", f"loaded_on={day}")
        for day in (DAY1, DAY2)
    )
    rows = values(warehouse.stories.read_partitioned())
    unaffected_files = read_data_files(day2_dir)

    compact_stories(warehouse.stories, run_dates=[DAY1])

    (compacted_file,) = read_data_files(day1_dir)
    assert pq.read_table(compacted_file)["id"].to_pylist() == [1, 3]
    assert (
        values(warehouse.stories.read_partitioned()) == rows
        and read_data_files(day2_dir) == unaffected_files
    )


def test_restore_loads_valid_rows_and_quarantines_invalid_input(spark, warehouse):
    # The truncated file is synthetic.
    truncated_file = make_snapshot_file('[{"id": 9, "title": "lost"}', DAY3)
    earliest_file = make_snapshot_file(
        [
            item(1, score=2**31, by="x" * 256),
            item(2, score=8),
            item(2, score=3),
            item(None),
        ]
    )
    files = table(
        spark,
        "snapshot_files",
        [
            truncated_file,
            make_snapshot_file([item(1, score=6), item(2)], DAY2),
            earliest_file,
        ],
    )
    for _ in range(2):
        restore_stories(warehouse, files)
    assert values(warehouse.stories.read(), "id", "score") == [(1, 6), (2, 8)]
    assert read_quarantined_rows(warehouse, "corrupt_files", "file_id") == [
        truncated_file["file_id"]
    ]
    assert read_quarantined_rows(warehouse, "unrestored_stories", "reason") == [
        "null_id",
        "score_range,by_length",
    ]


def test_refresh_preserves_stats_for_unrequested_and_empty_days(spark, warehouse):
    february = dt.date(2024, 2, 1)
    import_stories(
        warehouse,
        table(
            spark, "stories", [story(day.day, at(day)) for day in (DAY1, DAY3, DAY4)]
        ),
    )
    warehouse.daily_stats.upsert(
        table(spark, "daily_stats", map(stats_row, (february, DAY1, DAY2, DAY4)))
    )
    for _ in range(2):
        assert values(
            stats.refresh_days(warehouse, [DAY1, DAY2, DAY3]), "stat_date"
        ) == [DAY1, DAY3]
    assert values(warehouse.daily_stats.read(), "stat_date", "total_stories") == [
        (february, 99),
        (DAY1, 1),
        (DAY2, 99),
        (DAY3, 1),
        (DAY4, 99),
    ]


def test_refresh_creates_table_for_empty_input(spark, warehouse):
    assert stats.refresh_days(
        warehouse, [DAY1], stories=table(spark, "stories", [])
    ).isEmpty()
    assert warehouse.daily_stats.exists()


def test_late_stories_update_stats_for_their_posting_date(warehouse):
    load_items(
        warehouse,
        [
            raw(1, DAY1),
            raw(2, DAY2),
            raw(2, DAY4, time=to_epoch_seconds(DAY2)),
            raw(3, DAY4, time=to_epoch_seconds(DAY1)),
        ],
    )
    assert stats.repair_late_days(warehouse, [DAY4]) == [DAY1]
    assert values(warehouse.daily_stats.read(), "stat_date", "total_stories") == [
        (DAY1, 2)
    ]


def test_author_counts_reuse_sketches_from_earlier_days(spark, warehouse):
    first_batch = table(spark, "stories", [story(1, by="ann"), story(2, by="bob")])
    second_batch = table(
        spark,
        "stories",
        [story(3, by="left out"), story(4, at(DAY2)), story(5, at(DAY2), by="cy")],
    )
    stats.refresh_author_counts(warehouse, stories=first_batch)
    for _ in range(2):
        counts = stats.refresh_author_counts(warehouse, [DAY2], stories=second_batch)
        assert values(counts) == [(DAY1, 2, 2, 2, 2), (DAY2, 2, 2, 3, 3)]
