"""Check a small snapshot against hand-computed results, from raw items to the dashboard."""

import datetime as dt

import pytest
from pyspark.sql.functions import lit

from storymill.operators import curation, feeds, leaderboards, rollup
from storymill.plans.adhoc import register_views, run_sql
from storymill.plans.dashboard import refresh_dashboard
from storymill.plans.imports import import_stories
from storymill.plans.load import create_tables
from tests.rows import make_feed_reply, raw, stats_row, story, table, values

JAN4, JAN5, JAN6 = (dt.date(2024, 1, day) for day in (4, 5, 6))


@pytest.fixture(scope="module")
def items(spark):
    rows = [
        raw(1, title="Show HN: a tool", score=10, time=1704499199),
        raw(2, title="Ask HN: why?", by="bob", score=5, time=1704499200, url=None),
        raw(
            3,
            title="Ask HN: is Show HN useful?",
            by="bob",
            score=0,
            time=1704502800,
            url="https://b.example?x=1",
        ),
        raw(
            4,
            title="show hn: lower case",
            score=20,
            time=1704506400,
            url="ftp://c.example/f",
        ),
        raw(
            5,
            title="",
            by=None,
            score=None,
            time=1704506400,
            url="http://a.example:8080/y",
        ),
        raw(6, title=None),
        raw(7, type="job"),
        raw(8, title="Orphan", by=None, score=10001, time=1704412799, url=None),
    ]
    return table(spark, "raw_items", rows)


@pytest.fixture(scope="module")
def stories(items):
    return curation.curate(curation.filter_story_items(items), keep=[])


def test_curation(stories):
    assert values(stories, "id", "hour_posted", "story_type", "domain") == [
        (1, 23, "Show HN", "a.example"),
        (2, 0, "Ask HN", None),
        (3, 1, "Show HN", "b.example?x=1"),
        (4, 2, "Article", ""),
        (5, 2, "Article", "a.example:8080"),
        (8, 23, "Article", None),
    ]


def test_build_wide_stories(items):
    assert values(curation.build_wide_stories(items), "id", "is_weekend", "domain") == [
        (1, False, "a.example"),
        (2, True, None),
        (3, True, "b.example"),
        (4, True, "c.example"),
        (5, True, "a.example:8080"),
        (8, False, None),
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_daily_stats(stories, partitions):
    assert values(rollup.daily_stats(stories.repartition(partitions))) == [
        (JAN4, 1, 10001.0, "N/A", "N/A"),
        (JAN5, 1, 10.0, "a.example", "ann"),
        (JAN6, 4, 8.33, "a.example:8080", "bob"),
    ]


def test_rankings_are_sorted(stories):
    assert [
        row.hour_posted for row in leaderboards.hours_by_score(stories).collect()
    ] == [23, 2, 0, 1]
    assert values(leaderboards.best_hour(stories)) == [(23, 5005.5)]
    top_stories = leaderboards.top_stories_of_week(stories, JAN6 + dt.timedelta(days=7))
    assert [(row.rank, row.id) for row in top_stories.collect()] == [
        (1, 5),
        (2, 4),
        (3, 2),
        (4, 3),
    ]


def test_dashboard_is_sorted_and_ignores_later_loads(spark, warehouse, stories):
    import_stories(warehouse, stories)
    warehouse.daily_stats.upsert(rollup.daily_stats(stories))
    dashboard = refresh_dashboard(
        warehouse.stories.read(), warehouse.daily_stats.read()
    )
    import_stories(warehouse, table(spark, "stories", [story(9, score=None)]))
    warehouse.daily_stats.upsert(table(spark, "daily_stats", [stats_row(JAN6)]))

    assert [(row.stat_date, row.total_stories) for row in dashboard.days.collect()] == [
        (JAN6, 4),
        (JAN5, 1),
        (JAN4, 1),
    ]
    assert [row.id for row in dashboard.stories.collect()] == [5, 8, 4, 1, 2, 3]
    assert [row.story_type for row in dashboard.types.collect()] == [
        "Article",
        "Show HN",
        "Ask HN",
    ]
    assert [row.hour_posted for row in dashboard.hours.collect()] == [0, 1, 2, 23]
    assert [row.domain for row in dashboard.domains.collect()] == [
        "a.example",
        "a.example:8080",
        "b.example?x=1",
    ]
    assert values(dashboard.totals) == [(6, 2007.2, 10001, 2)]


def test_sql_binds_parameters_and_preserves_session_views(spark, stories):
    spark.range(1).select(lit("mine").alias("note")).createOrReplaceTempView("stories")
    query = "SELECT id FROM stories JOIN daily_stats ON stat_date = DATE(posted_at) WHERE most_active_author = :name"
    tables = (stories, rollup.daily_stats(stories))

    assert values(run_sql(*tables, query, {"name": "ann"}), "id") == [1]
    assert values(run_sql(*tables, query, {"name": "' OR '' = '"})) == []
    assert values(spark.table("stories"), "note") == ["mine"]
    assert not spark.catalog.tableExists("daily_stats")
    spark.catalog.dropTempView("stories")


def test_registered_views(spark, warehouse, stories):
    create_tables(warehouse)
    import_stories(warehouse, stories)
    register_views(warehouse)
    assert values(
        spark.sql("SELECT count(*), (SELECT count(*) FROM daily_stats) FROM stories")
    ) == [(6, 0)]
    assert spark.catalog.dropTempView("stories") and spark.catalog.dropTempView(
        "daily_stats"
    )


def test_feed_limits_are_applied_before_merging(spark):
    # The truncated body is synthetic.
    replies = [
        make_feed_reply([3, 1, 2]),
        make_feed_reply([1, 4, 5], feed="new"),
        make_feed_reply("[7,", feed="best"),
    ]
    candidates = feeds.candidates(
        table(spark, "feed_responses", replies), {"top": 2, "new": 2, "best": 2}
    )
    assert values(candidates, "id") == [1, 3, 4]
