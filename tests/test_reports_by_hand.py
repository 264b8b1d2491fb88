"""Compare each report with a small set of expected rows calculated by hand from its definition."""

import datetime as dt
import itertools
import math

import pytest

from tests.comparing import QUERIES, assert_same_rows
from tests.rows import (
    DAY1,
    DAY2,
    DAY3,
    DAY4,
    at,
    to_epoch_seconds,
    make_feed_reply,
    item_reply,
    raw,
    story,
    write_tables,
)

MONDAY = dt.date(2024, 1, 1)
_ids = itertools.count(1)


def day(offset):
    return MONDAY + dt.timedelta(days=offset)


def make_stories(offset, count=1, **fields):
    return [story(next(_ids), at(day(offset)), **fields) for _ in range(count)]


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, write_tables(tmp_path, **tables)
    ).collect()


def test_volume_alerts_at_half_and_double_the_baseline(report):
    daily_count_by_week = [2, 3, 5, 9]
    history = [
        row
        for offset in range(28)
        for row in make_stories(offset, daily_count_by_week[offset // 7])
    ]
    latest = [
        row
        for offset, count in enumerate([1, 2, 8, 0, 9], 28)
        for row in make_stories(offset, count)
    ]
    expected = [
        (day(offset), daily_count_by_week[offset // 7], None, "no_baseline")
        for offset in range(28)
    ]
    expected += [
        (day(28), 1, 4.0, "drop"),
        (day(29), 2, 4.0, "ok"),
        (day(30), 8, 4.0, "ok"),
    ]
    expected += [(day(31), 0, 4.0, "gap"), (day(32), 9, 4.0, "surge")]
    assert_same_rows(report("volume_alerts", stories=history + latest), expected)


def test_load_violations_flags_domains_over_255_characters(report):
    items = [raw(length, url=f"https://{'é' * length}/") for length in (255, 256)]
    assert report("load_violations", raw_items=items) == [
        (items[1]["record_no"], "domain_length", DAY1, 256, 256)
    ]


def test_frozen_score_drift(report):
    stories = [story(1, score=10), story(2, score=None), story(3)]
    items = [
        raw(1, DAY2, score=4),
        raw(1, DAY2, score=7),
        raw(1, DAY1, score=50),
        raw(1, DAY3, score=None),
    ]
    rows = report(
        "frozen_score_drift",
        stories=stories,
        raw_items=[*items, raw(2, score=5), raw(4)],
    )
    assert_same_rows(rows, [(1, 10, 7, DAY2, -3, 2), (2, None, 5, DAY1, None, 1)])


def test_score_velocity(report):
    items = [
        raw(1, DAY1, score=10),
        raw(1, DAY2, score=None),
        raw(1, DAY2, score=99),
        raw(1, DAY3, score=15),
    ]
    rows = report(
        "score_velocity",
        raw_items=[*items, raw(1, DAY4, score=14), raw(2), raw(None), raw(None, DAY2)],
    )
    assert_same_rows(rows, [(1, DAY3, DAY1, 15, 5, 2.5), (1, DAY4, DAY3, 14, -1, -1.0)])


def test_story_edit_history(report):
    titles = {day(0): "a", day(5): "a", day(6): None, day(7): "a"}
    items = [
        raw(1, run_date, title=title, url="u") for run_date, title in titles.items()
    ] + [raw(1, day(0), title="later")]
    assert_same_rows(
        report("story_edit_history", raw_items=items),
        [
            (1, 1, "a", "u", day(0), day(6), 2),
            (1, 2, None, "u", day(6), day(7), 1),
            (1, 3, "a", "u", day(7), None, 1),
        ],
    )


def test_snapshot_turnover(report):
    ids = {DAY1: [1, 2, 2], DAY2: [2, 3, None], DAY4: [1, 3, 4]}
    rows = report(
        "snapshot_turnover",
        raw_items=[
            raw(item_id, run_date) for run_date in ids for item_id in ids[run_date]
        ],
    )
    assert_same_rows(
        rows, [(DAY1, 2, 2, 0, 0, 0), (DAY2, 2, 1, 1, 0, 1), (DAY4, 3, 1, 1, 1, 1)]
    )


def test_late_arrivals(report):
    on_time = [raw(1), raw(2), raw(3), raw(3, DAY2, time=to_epoch_seconds(DAY1))]
    late = raw(4, DAY4, time=to_epoch_seconds(DAY1))
    rows = report(
        "late_arrivals",
        raw_items=[*on_time, late, raw(5), raw(6, time=None)],
        stories=[story(5)],
    )
    assert_same_rows(rows, [(0, 3, 0.75), (3, 1, 1.0)])


def test_rolling_daily_trend(report):
    stories = [
        *make_stories(0, 3, score=2),
        *make_stories(6, score=10),
        *make_stories(7, 2, score=None),
        story(0, None),
    ]
    expected = [
        (day(0), 3, 3, 2.0, 3, None),
        *((day(n), 0, 3, 2.0, 3, None) for n in range(1, 6)),
    ]
    expected += [(day(6), 1, 4, 4.0, 4, None), (day(7), 2, 3, 10.0, 6, -1)]
    assert_same_rows(report("rolling_daily_trend", stories=stories), expected)


def test_weekly_domain_ranks(report):
    first_week = [row for i in range(16) for row in make_stories(6, domain=f"d{i:02}")]
    later_weeks = [
        *make_stories(7, 3, domain="d15"),
        *make_stories(13, domain="new"),
        *make_stories(8, domain=""),
        *make_stories(21, domain="d15"),
    ]
    expected = [(day(0), i + 1, f"d{i:02}", 1, 1 / 16, None) for i in range(15)]
    expected += [
        (day(7), 1, "d15", 3, 0.75, 16),
        (day(7), 2, "new", 1, 0.25, None),
        (day(21), 1, "d15", 1, 1.0, None),
    ]
    assert_same_rows(
        report("weekly_domain_ranks", stories=first_week + later_weeks), expected
    )


def test_trending_title_words(report):
    stories = [
        *make_stories(0, title="Rust"),
        *make_stories(7, 3, title="RUST2rust go zig"),
        *make_stories(8, 2, title="few"),
    ]
    rows = report(
        "trending_title_words",
        stories=stories + make_stories(21, 3, title="unpreceded"),
    )
    assert_same_rows(
        rows, [(day(7), 1, "zig", 3, 0, 4.0), (day(7), 2, "rust", 3, 1, 2.0)]
    )


def test_author_profiles(report):
    ann_stories = [
        *make_stories(0, 2, domain="b"),
        *make_stories(2, 2, domain="a"),
        *make_stories(3, 3, domain=""),
        *make_stories(4, domain=None),
    ]
    stories = [
        *ann_stories,
        story(0, None, by="", score=None, domain=None),
        *make_stories(0, by=None),
    ]
    rows = report("author_profiles", stories=stories)
    assert_same_rows(
        rows, [("ann", 8, 8, 4, 3, "a", 0.25), ("", 1, 0, 0, 0, None, None)]
    )


def test_domain_score_percentiles(report):
    stories = [
        row
        for score in [1, 1, 2, 4, 10, 30, None]
        for row in make_stories(0, domain="a", score=score)
    ]
    rows = report(
        "domain_score_percentiles",
        stories=stories
        + make_stories(0, 4, domain="b")
        + make_stories(0, 5, domain=""),
    )
    assert_same_rows(rows, [("a", 6, 8.0, 3.0, 20.0)])


def test_feed_rank_moves(report):
    feeds = [
        make_feed_reply([1, 2, 3, 4]),
        make_feed_reply([9], DAY2, http_status=500),
        make_feed_reply([2, 1, 3, 5, 2], DAY3),
    ]
    moves = [
        (1, 2, 1, "down"),
        (2, 1, 2, "up"),
        (3, 3, 3, "same"),
        (4, None, 4, "left"),
        (5, 4, None, "entered"),
    ]
    assert_same_rows(
        report("feed_rank_moves", feed_responses=feeds),
        [(DAY3, 1, *move) for move in moves],
    )


def test_new_to_top_conversion(report):
    feeds = [
        make_feed_reply([1, 2, 3, 4], feed="new"),
        make_feed_reply([4, 5], DAY2, "new"),
        make_feed_reply([5], DAY2, board_id=2),
    ]
    feeds += [
        make_feed_reply([1]),
        make_feed_reply([1, 2], DAY3),
        make_feed_reply([3], DAY4),
    ]
    rows = report("new_to_top_conversion", feed_responses=feeds)
    assert_same_rows(rows, [(DAY1, 4, 2, 0.5, 1.0), (DAY2, 1, 0, 0.0, None)])


def test_payload_field_census(report):
    duplicate = item_reply(1, body={"a": 1, "b": {"c": 2}})
    responses = [
        duplicate,
        duplicate,
        item_reply(2, body={}),
        item_reply(3, body=[1]),
        item_reply(4, DAY2, body={"a": None}),
    ]
    assert_same_rows(
        report("payload_field_census", item_responses=responses),
        [
            (DAY1, "a", "number", 1, 0.5, DAY1),
            (DAY1, "b", "object", 1, 0.5, DAY1),
            (DAY2, "a", "null", 1, 1.0, DAY1),
        ],
    )


def test_domain_influence(report):
    # The author, with rank x, receives both domains' total rank of 3 - x, so each iteration gives 2.7 - 0.85 x.
    author_rank = 2.7 / 1.85 + (1 - 2.7 / 1.85) * (-0.85) ** 15
    propagated_rank = 2.7 - author_rank
    rows = report(
        "domain_influence",
        stories=[
            *make_stories(0, 3, domain="ann"),
            *make_stories(0, domain="b"),
            story(0, by=None),
        ],
    )
    domains = [
        ("domain", "ann", 3, 0.15 + propagated_rank * 0.75),
        ("domain", "b", 1, 0.15 + propagated_rank / 4),
    ]
    assert_same_rows(rows, [("author", "ann", 4, author_rank), *domains])


def test_adjusted_hour_effects(report):
    # Author, domain and hour are confounded in each group of 5 stories. For a deviation d from the overall mean,
    # each effect converges to e = (d - 2 e) / 2, which is d / 4.
    low_scoring = [
        story(n, at(DAY1, 1), score=0, by=None, domain=None) for n in range(5)
    ]
    high_scoring = [
        story(n, at(DAY1, 2), score=3, by="", domain="") for n in range(5, 10)
    ]
    rows = sorted(
        report(
            "adjusted_hour_effects",
            stories=[*low_scoring, *high_scoring, story(10, score=-1)],
        )
    )
    log_mean = math.log(2)
    assert [*rows[0], *rows[1]] == pytest.approx(
        [1, 5, 0, 0.75 * log_mean, 2, 5, 2 * log_mean, 1.25 * log_mean], abs=1e-5
    )
