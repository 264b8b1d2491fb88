import dataclasses
import datetime as dt
from pathlib import Path

import pytest

from storymill.plans.daily import BacklogRun, DailyRun, replay_backlog
from storymill.sources.warehouse import Warehouse
from tests.rows import (
    DAY1,
    DAY2,
    SMALL_DATA_SETTINGS,
    at,
    to_epoch_seconds,
    raw,
    table,
    values,
)

DAY5 = dt.date(2024, 3, 5)
DAY6 = dt.date(2024, 3, 6)


def collect_tables(warehouse):
    return values(warehouse.stories.read_partitioned()), values(
        warehouse.daily_stats.read()
    )


def make_snapshot(day, *ids, **last_item_overrides):
    return [
        *(raw(item_id, day) for item_id in ids[:-1]),
        raw(ids[-1], day, **last_item_overrides),
    ]


def test_backfill_matches_sequential_single_day_runs(spark, warehouse):
    late_story = {"time": to_epoch_seconds(DAY1, 20)}
    items_df = table(
        spark,
        "raw_items",
        make_snapshot(DAY1, 1, 2, 3, time=to_epoch_seconds(DAY2))
        + make_snapshot(DAY2, 2, 4, 5, **late_story),
    )
    backfill_results = values(
        BacklogRun(
            warehouse, [DAY2, DAY1], raw_items=items_df, settings=SMALL_DATA_SETTINGS
        ).run()
    )

    sequential_warehouse = Warehouse.temporary(spark)
    sequential_results = [
        values(
            BacklogRun(
                sequential_warehouse,
                [day],
                raw_items=items_df,
                settings=SMALL_DATA_SETTINGS,
            ).run()
        )[0]
        for day in (DAY1, DAY2)
    ]

    assert backfill_results == sequential_results
    assert collect_tables(warehouse) == collect_tables(sequential_warehouse)
    assert values(warehouse.daily_stats.read(), "stat_date", "total_stories") == [
        (DAY1, 2),
        (DAY2, 2),
    ]
