import csv
import datetime as dt
import itertools
import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from storymill import schemas
from storymill.operators.files import parse_files
from storymill.plans.extract import extract
from storymill.plans.recovery import repair_raw
from storymill.plans.transform import export_csv, write_curated
from storymill.queries.snapshots import mirror_raw_snapshots
from storymill.session import configured
from storymill.sources.array_files import read_array_files
from storymill.sources.snapshots import MissingSnapshotError
from storymill.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.rows import (
    DAY1,
    DAY2,
    DAY3,
    DAY4,
    SMALL_DATA_SETTINGS,
    at,
    make_feed_reply,
    read_data_files,
    item,
    item_reply,
    raw,
    make_snapshot_file,
    table,
    values,
    write_tables,
)


def read_partition_files(warehouse, dataset, day):
    return read_data_files(Path(warehouse.path(dataset, f"run_date={day}")))


def replies(spark, ids_by_day):
    feeds = [make_feed_reply(ids, day) for day, ids in ids_by_day.items()]
    items = [
        item_reply(item_id, day) for day, ids in ids_by_day.items() for item_id in ids
    ]
    return table(spark, "feed_responses", feeds), table(spark, "item_responses", items)


@pytest.mark.parametrize(
    ("job", "dataset"), [(write_curated, "curated"), (export_csv, "exports")]
)
def test_rerun_overwrites_only_requested_partitions_even_if_empty(
    spark, warehouse, job, dataset
):
    warehouse.raw.replace(
        table(spark, "raw_items", [raw(1, DAY1), raw(2, DAY2), raw(3, DAY3)])
    )
    job(warehouse)
    original_files = read_partition_files(warehouse, dataset, DAY1)

    warehouse.raw.replace(
        table(spark, "raw_items", [raw(4, DAY2), raw(5, DAY3, title=None)])
    )
    job(warehouse, [DAY2, DAY3])

    output = getattr(warehouse, dataset)
    assert values(output.read([DAY1, DAY2, DAY3]), "run_date", "id") == [
        (DAY1, 1),
        (DAY2, 4),
    ]
    assert read_partition_files(warehouse, dataset, DAY1) == original_files
    with pytest.raises(MissingSnapshotError, match=str(DAY4)):
        job(warehouse, [DAY4])


def test_special_characters_round_trip_through_json_and_csv(spark, warehouse):
    alphabet = ' \t\r\n",\\#\x00aé🚀'
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    expected = list(enumerate([*texts, None]))
    warehouse.raw.replace(
        table(
            spark, "raw_items", [raw(item_id, text=text) for item_id, text in expected]
        )
    )
    export_csv(warehouse)
    assert_same_rows(warehouse.exports.read().select("id", "text").collect(), expected)


def test_export_is_standard_csv(spark, warehouse):
    title = ' a "b", c\\\nd'
    export_csv(
        warehouse,
        raw_items=table(spark, "raw_items", [raw(1, title=title, kids=[2, 3])]),
    )
    (path,) = read_partition_files(warehouse, "exports", DAY1)
    with path.open(newline="") as file:
        (row,) = csv.DictReader(file)
    assert (row["title"], row["kids"], row["posted_at"]) == (
        title,
        "[2,3]",
        "2024-03-01 01:00:00",
    )


def test_raw_snapshots_respect_session_compression_config(spark, warehouse):
    option = "mapreduce.output.fileoutputformat.compress"
    with configured(
        spark,
        {option: "true", f"{option}.codec": "org.apache.hadoop.io.compress.GzipCodec"},
    ):
        warehouse.raw.replace(table(spark, "raw_items", [raw(1)]))
    assert [path.suffix for path in read_partition_files(warehouse, "raw", DAY1)] == [
        ".gz"
    ]
    assert values(warehouse.raw.read(), "id") == [1]


def test_corrupt_raw_text_is_not_silently_skipped(spark, warehouse):
    # Simulate a truncated file.
    warehouse.raw.adopt(
        table(
            spark,
            "snapshot_files",
            [make_snapshot_file([item(1)]), make_snapshot_file("[{", DAY2)],
        )
    )
    assert warehouse.raw.read([DAY1]).count() == 1
    with pytest.raises(PySparkException, match=f"{DAY2} is corrupt"):
        write_curated(warehouse)


def test_reads_array_files_from_date_directories(spark, tmp_path):
    # Simulate empty and truncated files alongside valid ones.
    file_contents = {
        f"{DAY1}/1.json": json.dumps([item(7), {"unknown": 1}], indent=2),
        f"{DAY1}/2.json": "",
        f"{DAY1}/_SUCCESS": "",
        f"run_date={DAY2}/3.json": '[{"id": 8}, {"id"',
        f"run_date={DAY2}/stories.json": "[]",
    }
    for name, text in file_contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)

    items_df = parse_files(read_array_files(spark, str(tmp_path)))
    assert values(items_df, "file_id", "run_date", "pos", "corrupt", "id") == [
        (1, DAY1, 0, False, 7),
        (1, DAY1, 1, False, None),
        (2, DAY1, None, True, None),
        (3, DAY2, None, True, None),
    ]
    assert values(read_array_files(spark, str(tmp_path), DAY2), "file_name") == [
        "3.json",
        "stories.json",
    ]


def test_extraction_reuses_overwrites_or_fails_per_date(spark, warehouse):
    # Simulate a corrupt snapshot with an empty file.
    complete = [item(1), item(2), item(2)]
    corrupt = ""
    existing_snapshots = [
        (complete, DAY1),
        (complete, DAY2),
        (corrupt, DAY2),
        (complete[:2], DAY3),
    ]
    warehouse.raw.adopt(
        table(
            spark,
            "snapshot_files",
            [make_snapshot_file(*file) for file in existing_snapshots],
        )
    )
    original_files = [
        read_partition_files(warehouse, "raw", day) for day in (DAY1, DAY3)
    ]
    response_dfs = replies(spark, {DAY1: [8, 9], DAY2: [8, 9], DAY3: [8]})

    results = extract(
        warehouse, *response_dfs, [DAY1, DAY2, DAY3, DAY4], settings=SMALL_DATA_SETTINGS
    )

    assert results == [
        (DAY1, "reused", 3),
        (DAY2, "extracted", 2),
        (DAY3, "failed", None),
        (DAY4, "failed", None),
    ]
    assert values(warehouse.raw.read([DAY2]), "id") == [8, 9]
    assert [
        read_partition_files(warehouse, "raw", day) for day in (DAY1, DAY3)
    ] == original_files
    assert warehouse.raw.dates() == [DAY1, DAY2, DAY3]


def test_raw_write_failure_raises(spark, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(Exception, match="Mkdirs failed|not a directory"):
        extract(
            Warehouse(spark, str(tmp_path / "file")),
            *replies(spark, {DAY1: [1, 2]}),
            [DAY1],
            settings=SMALL_DATA_SETTINGS,
        )


def test_export_includes_extended_schema_fields(spark, tmp_path):
    flags_schema = schemas.columns(flags=schemas.columns(pinned=schemas.BOOLEAN))
    warehouse = Warehouse(
        spark, str(tmp_path), schemas.joined(schemas.ITEM, flags_schema)
    )
    items = [item_reply(1, body=item(None, flags={"pinned": True})), item_reply(2)]
    feeds_df = table(spark, "feed_responses", [make_feed_reply([1, 2])])
    extract(
        warehouse,
        feeds_df,
        table(spark, "item_responses", items),
        [DAY1],
        advise=False,
        settings=SMALL_DATA_SETTINGS,
    )
    export_csv(warehouse)
    assert values(warehouse.exports.read(), "id", "flags") == [
        (1, '{"pinned":true}'),
        (2, None),
    ]


def test_mirror_raw_snapshots_reports_backup_stats_and_metadata(spark, tmp_path):
    duplicate = raw(1, title="🚀 ", score=4)
    data_dir = write_tables(
        tmp_path,
        raw_items=[duplicate, duplicate, raw(None, DAY2, title=None, score=None)],
    )
    started_at = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    rows = values(mirror_raw_snapshots(spark, data_dir))
    assert [row[:-1] for row in rows] == [
        (DAY1, 2, 1, 8, 4, "extraction"),
        (DAY2, 1, 0, 0, 0, "extraction"),
    ]
    assert all(
        started_at < row[-1] < dt.datetime.now(dt.UTC).replace(tzinfo=None)
        for row in rows
    )


def test_repair_rewrites_only_invalid_snapshots(spark, warehouse):
    rows = [raw(1, DAY1), raw(1, DAY2, score=5), raw(1, DAY2, score=2), raw(None, DAY3)]
    warehouse.raw.replace(table(spark, "raw_items", rows))
    original_files = read_partition_files(warehouse, "raw", DAY1)

    assert repair_raw(warehouse) == [(DAY1, False, 1), (DAY2, True, 2), (DAY3, True, 1)]
    assert values(warehouse.raw.read(), "run_date", "score") == [(DAY1, 1), (DAY2, 5)]
    assert read_partition_files(warehouse, "raw", DAY1) == original_files
    assert not any(repair.rewritten for repair in repair_raw(warehouse))
