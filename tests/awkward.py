"""Synthetic tables with nulls, ties, duplicates and edge-case text, large enough to pass the data quality checks."""

import datetime as dt
import json
import random

from tests.rows import (
    at,
    to_epoch_seconds,
    make_feed_reply,
    item,
    item_reply,
    raw,
    make_snapshot_file,
    stats_row,
    story,
)

EDGE_CASE_TITLES = [
    "",
    "  ",
    " padded ",
    "Show HN: a tool",
    "Ask HN: is Show HN useful?",
    "show hn: lower case",
    "So, Ask HN",
    'a "quoted", back\\slashed\ntitle\r\non three lines\r',
    "Ünïcödé 試作 🚀 İstanbul \N{KELVIN SIGN}elvin",
    "\ttabbed\x00",
    "null",
    '""',
    "#hash",
    "long " * 400,
]
EDGE_CASE_AUTHORS = [
    "",
    "ann",
    "Ann",
    "ann ",
    "änn",
    "bob",
    "\uffff",
    "🚀",
    "🚀" * 255,
    "a:b",
    "a.example",
]
EDGE_CASE_DOMAINS = [
    "",
    "a.example",
    "A.example",
    "www.a.example",
    "a.example:8080",
    "🚀.example",
    "\uffff.example",
]
EDGE_CASE_URLS = [
    "",
    " ",
    "https://a.example/x",
    "http://WWW.A.example/x#part",
    "HTTPS://www.www.a.example/X",
    "https://a.example?q=/1",
    "https://u:p@a.example:8080/a b",
    "https:///nothing http://b.example",
    "see https://a.example/x",
    "//a.example/x",
    "a.example/x",
    "ftp://c.example/f",
    "https://",
    "https://Ä.example\n/x\n",
]
BAD_BODIES = [
    None,
    "",
    "null",
    "[1,",
    '{"id": 1',
    "<html></html>",
    "7",
    '"text"',
    "[1] trailing",
    "{} {}",
]


def generate_edge_case_tables(seed=0):
    """Generate all input tables as lists of rows. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    march = [dt.date(2024, 3, day) for day in range(1, 32)]

    def maybe_null(value, null_rate=0.1):
        return None if rng.random() < null_rate else value

    def edge_case_or(edge_cases, default):
        return rng.choice(edge_cases) if rng.random() < 0.3 else default

    def random_fields(item_id, day):
        return {
            "type": (
                "story" if rng.random() < 0.96 else rng.choice(["job", "Story", None])
            ),
            "title": maybe_null(
                edge_case_or(EDGE_CASE_TITLES, f"Title {item_id // 2}"), 0.01
            ),
            "by": maybe_null(rng.choice(EDGE_CASE_AUTHORS), 0.01),
            "score": maybe_null(
                rng.choice([0, -3, 1, 49, 50, 2**31 - 1, -(2**31)]), 0.01
            ),
            "time": rng.choice(
                [
                    0,
                    4102444799,
                    to_epoch_seconds(day, 2),
                    to_epoch_seconds(day) - 1,
                    to_epoch_seconds(day, 23) + 3600,
                ]
            ),
            "url": maybe_null(
                edge_case_or(
                    EDGE_CASE_URLS, f"https://h{item_id % 7}.example/{item_id // 3}"
                )
            ),
            "kids": maybe_null(rng.choice([[], [2**40, 2], [None]])),
            "text": maybe_null(rng.choice(EDGE_CASE_TITLES), 0.5),
            "deleted": maybe_null(True, 0.9),
        }

    def random_posted_at():
        day = dt.date(2024, 3, 2) - dt.timedelta(
            days=rng.choice([*range(12), *range(27, 50, 2)])
        )
        return maybe_null(
            at(
                day,
                rng.choice([0, 1, 6, 23]),
                rng.choice([0, 30, 59]),
                0,
                rng.choice([0, 1]),
            )
        )

    stories = [
        story(
            story_id,
            random_posted_at(),
            title=maybe_null(rng.choice(EDGE_CASE_TITLES)),
            by=maybe_null(edge_case_or(EDGE_CASE_AUTHORS, f"user{rng.randrange(9)}")),
            score=maybe_null(rng.choice([-7, 0, 1, 2, 50, 2**31 - 1]), 0.02),
            hour_posted=maybe_null(rng.randrange(24)),
            domain=maybe_null(
                edge_case_or(EDGE_CASE_DOMAINS, f"h{rng.randrange(30)}.example")
            ),
            story_type=maybe_null(rng.choice(["Article", "Show HN", "Ask HN"])),
        )
        for story_id in range(-100, 500)
    ]

    # Field overrides for the extra items, if any, that make each day's snapshot invalid.
    faults_by_day = [
        [],
        [],
        [{"time": None}],
        [{"by": "x" * 255 + " "}],
        [],
        [{"score": 2**31}],
        [],
    ]
    raw_items = []
    for day_index, (day, faults) in enumerate(
        zip(march[:3] + march[6:], faults_by_day)
    ):
        ids = rng.sample(range(300 + 100 * day_index, 900 + 100 * day_index), 420)
        raw_items += [raw(i, day, **random_fields(i, day)) for i in ids] + [
            raw(5000, day, **overrides) for overrides in faults
        ]
    raw_items += [
        raw(
            maybe_null(rng.randrange(450, 520)),
            march[11],
            **random_fields(1, march[11]),
        )
        for _ in range(200)
    ]
    raw_items += raw_items[-40:] + [
        raw(None, march[12], title=None),
        raw(460, march[13], time=0, score=0),
    ]

    feed_responses, item_responses = [], []
    for day_index, (day, faults) in enumerate(zip(march[14:], faults_by_day[:5])):
        ids = rng.sample(range(400 + 100 * day_index, 1100 + 100 * day_index), 560)
        for feed, feed_item_ids in {
            "top": [5000, *ids[:230]],
            "new": ids[220:440] * 2,
            "best": ids[440:],
            "Top": [1],
        }.items():
            feed_responses += [
                make_feed_reply(body, day, feed)
                for body in rng.sample([*BAD_BODIES, "[1.5]", "[1,null]"], 3)
            ]
            feed_responses += [
                make_feed_reply([2], day, feed, http_status=500),
                make_feed_reply(feed_item_ids, day, feed),
            ]
            feed_responses += [
                make_feed_reply(ids[:3] * 2, day, feed),
                make_feed_reply(ids[: day_index % 2 * 5], day, feed, board_id=2),
            ]
        for i in ids:
            fetched_at = at(day, 8) + dt.timedelta(
                seconds=rng.choice([-0.5, 0, 299.5, 300, 3600, 3600.000001])
            )
            if rng.random() < 0.2:
                status = rng.choice([200, 429, None])
                item_responses.append(
                    item_reply(
                        i, day, rng.choice([*BAD_BODIES, "[{}]"]), http_status=status
                    )
                )
            for attempt in range(1, rng.choice([1, *[2] * 30, 3, 3])):
                body = item(
                    maybe_null(i),
                    day,
                    **random_fields(i, day),
                    **edge_case_or([{"": 1.5}, {"flags": {"id": "x"}}], {}),
                )
                item_responses.append(
                    item_reply(i, day, body, attempt=attempt, fetched_at=fetched_at)
                )
        item_responses += [
            item_reply(5000, day, item(5000, day, **overrides)) for overrides in faults
        ] + [item_reply(9, day, "{}")]
    feed_responses += [
        make_feed_reply(None, march[12], http_status=None),
        make_feed_reply([1, 2], march[13]),
    ]

    def make_items(count, day):
        return [
            item(maybe_null(i % 300, 0.02), day, **random_fields(i, day))
            for i in range(count)
        ]

    files = [
        make_snapshot_file(make_items(200, march[14]), march[14]) for _ in range(2)
    ]
    files += [
        make_snapshot_file(make_items(399, march[15]), march[15]),
        make_snapshot_file([], march[15]),
    ]
    files += [
        make_snapshot_file(make_items(400, march[16]), march[16]),
        make_snapshot_file([item(7000, score=2**31), {}], march[13]),
    ]
    files += [
        make_snapshot_file(text, march[16])
        for text in ["", "{}", "[null]", "[1]", json.dumps([item(8000)])[:-1]]
    ]
    files += [make_snapshot_file("[] []", march[20])]

    sentiments = ["negative", "neutral", "positive", "unsure", None]
    tables = {
        "stories": stories,
        "daily_stats": [
            stats_row(dt.date(2024, 2, day), maybe_null(day), maybe_null(2.5))
            for day in range(10, 29)
        ],
        "raw_items": raw_items,
        "feed_responses": feed_responses + rng.sample(feed_responses, 30),
        "item_responses": item_responses + rng.sample(item_responses, 300),
        "snapshot_files": files,
        "title_labels": [
            {"story_id": rng.randrange(-150, 550), "sentiment": rng.choice(sentiments)}
            for _ in range(300)
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
