import json

import pytest
from pyspark.sql.functions import lit

from storymill.cli import main
from storymill.schemas import DAILY_STATS, STORIES
from storymill.sources.filesystem import Folder
from storymill.sources.warehouse import Warehouse
from tests.rows import (
    DAY1,
    DAY2,
    at,
    make_feed_reply,
    item,
    item_reply,
    raw,
    story,
    table,
    values,
    write_table,
    write_tables,
)

MIN_COUNT_ARGS = [
    f"--set=min_{name}=2"
    for name in ("extracted_stories", "raw_rows", "curated_rows", "stored_rows")
]


@pytest.fixture
def run(warehouse):
    return lambda *args: main([*map(str, args), "--root", warehouse.root])


def test_daily_pipeline_end_to_end(spark, run, warehouse, tmp_path, capsys):
    responses = {
        "feed_responses": [make_feed_reply([1, 2])],
        "item_responses": [item_reply(1), item_reply(2)],
    }
    data_dir = write_tables(
        tmp_path / "input", stories=[story(9, by="bob")], **responses
    )

    assert run("init", "--import-from", data_dir) == 0
    assert run("daily", "--input", data_dir, "--date", DAY1) == 1
    assert run("daily", "--input", data_dir, "--date", DAY1, *MIN_COUNT_ARGS) == 0
    assert run("dashboard", "--output", tmp_path / "panels") == 0
    assert values(spark.read.parquet(str(tmp_path / "panels" / "totals"))) == [
        (3, 1.0, 1, 2)
    ]
    capsys.readouterr()
    assert (
        run(
            "sql",
            "SELECT title FROM stories WHERE by = :author",
            "--param",
            "author=bob",
        )
        == 0
    )
    assert "Title 9" in capsys.readouterr().out

    for query, *day_args in (
        ["top_stories_week", "--day", str(DAY2)],
        ["frozen_score_drift"],
    ):
        assert (
            main(
                [
                    "query",
                    query,
                    *day_args,
                    "--input",
                    warehouse.root,
                    "--output",
                    str(tmp_path / query),
                ]
            )
            == 0
        )
    assert values(spark.read.parquet(str(tmp_path / "top_stories_week")), "id") == [
        1,
        2,
        9,
    ]
    assert values(spark.read.parquet(str(tmp_path / "frozen_score_drift")), "id") == [
        1,
        2,
    ]


def test_saved_model_labels_newly_loaded_stories(spark, run, warehouse, tmp_path):
    titles = {
        "negative": "An awful tool",
        "neutral": "Some tool",
        "positive": "A superb tool",
    }
    labels = list(enumerate(list(titles) * 20))
    data_dir = write_tables(
        tmp_path / "input",
        stories=[
            story(story_id, title=titles[sentiment]) for story_id, sentiment in labels
        ],
        title_labels=[
            {"story_id": story_id, "sentiment": sentiment}
            for story_id, sentiment in labels
        ],
    )
    model_args = ["--model", tmp_path / "model"]
    assert run("init", "--import-from", data_dir) == 0
    assert (
        run("train-sentiment", "--input", data_dir, *model_args, "--min-accuracy", 1.1)
        == 1
    )
    assert run("train-sentiment", "--input", data_dir, *model_args) == 0

    new_stories_df = table(
        spark,
        "stories",
        [story(100, title="Superb!"), story(101, title="awful, awful")],
    )
    warehouse.stories.append(new_stories_df.withColumn("loaded_on", lit(DAY2)))
    assert run("label", "--date", DAY2, *model_args) == 0
    assert values(warehouse.sentiments.read([DAY2]), "id", "sentiment") == [
        (100, "positive"),
        (101, "negative"),
    ]


def test_stream_command_loads_stories(run, warehouse, tmp_path):
    write_table(tmp_path / "landing" / "raw_items" / "1.parquet", "raw_items", [raw(1)])
    assert run("stream", "load_stories", "--landing", tmp_path / "landing") == 0
    assert values(warehouse.stories.read(), "id") == [1]


def test_stream_processes_backlog_in_micro_batches(spark, run, warehouse, tmp_path):
    for score in (1, 2):
        write_table(
            tmp_path / "landing" / "raw_items" / f"{score}.parquet",
            "raw_items",
            [raw(1, score=score)],
        )
    assert (
        run(
            "stream",
            "story_tracker",
            "--landing",
            tmp_path / "landing",
            "--max-files",
            1,
        )
        == 0
    )
    assert run("stream-result", "story_tracker", "--output", tmp_path / "records") == 0
    assert values(
        spark.read.parquet(str(tmp_path / "records")), "first_score", "last_score"
    ) == [(1, 2)]
    assert Folder(
        spark, warehouse.path("streams", "story_tracker", "checkpoint", "commits")
    ).names() == ["0", "1"]


def test_repair_raw_preserves_previously_added_item_fields(
    spark, run, warehouse, tmp_path
):
    (tmp_path / "files" / str(DAY1)).mkdir(parents=True)
    (tmp_path / "files" / str(DAY1) / "1.json").write_text(
        json.dumps([item(1, parent=7, parts=[8])] * 2)
    )
    for fields in ("parts ARRAY<BIGINT>", "parent BIGINT, parts ARRAY<BIGINT>"):
        assert run("init", "--item-fields", fields) == 0
    with pytest.raises(ValueError, match="already kept as bigint"):
        run("init", "--item-fields", "parent STRING")

    assert run("adopt", "--files", tmp_path / "files") == 0
    assert run("repair-raw", "--date", DAY1) == 0
    assert values(
        Warehouse.open(spark, warehouse.root).raw.read(), "id", "parent", "parts"
    ) == [(1, 7, [8])]


BAD_SETTINGS = [
    "unknown=1",
    "min_raw_rows",
    'min_raw_rows="many"',
    "max_score=-1",
    "feed_limits=5",
]


@pytest.mark.parametrize(
    "mistake", [["--until", DAY1], *(["--set", setting] for setting in BAD_SETTINGS)]
)
def test_rejects_invalid_arguments(run, mistake):
    with pytest.raises(SystemExit, match="2"):
        run("backlog", "--date", DAY2, *mistake)
