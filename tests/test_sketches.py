"""Compare sketch estimates with exact results computed by brute force."""

import datetime as dt
import random
from collections import Counter, defaultdict

from storymill.queries import analysis
from tests.rows import DAY1, at, raw, story, write_tables


def test_distinct_author_estimates_are_within_five_percent(spark, tmp_path):
    rng = random.Random(0)
    authors = {
        offset: [f"user{rng.randrange(40_000)}" for _ in range(6000)]
        for offset in (2, 3, 8, 9, 10)
    }
    authors |= {0: [None], 1: ["", "ann", "ann ", "Ann", "ann", None], 30: [""]}
    posts = [
        (DAY1 + dt.timedelta(days=offset), author)
        for offset, names in authors.items()
        for author in names
    ]
    stories = [
        story(-1, None),
        *(story(i, at(day), by=author) for i, (day, author) in enumerate(posts)),
    ]

    rows = analysis.approx_unique_authors(
        spark, write_tables(tmp_path, stories=stories)
    ).collect()

    assert {(row.stat_date - DAY1).days: row.story_count for row in rows} == {
        d: len(a) for d, a in authors.items()
    }
    for row in rows:
        end_offset = (row.stat_date - DAY1).days
        for estimate, window_days in (
            (row.authors_day, 1),
            (row.authors_7d, 7),
            (row.authors_to_date, 99),
        ):
            exact = len(
                {
                    author
                    for offset, names in authors.items()
                    if 0 <= end_offset - offset < window_days
                    for author in names
                }
                - {None}
            )
            assert abs(estimate - exact) <= 0.05 * exact


def test_quantile_rank_error_is_within_half_a_percent(spark, tmp_path):
    rng = random.Random(0)
    stories = [story(i, score=int(rng.paretovariate(1) * 100)) for i in range(30_000)]
    stories += [
        story(-1, None, story_type=None, score=-4),
        story(-2, score=None),
        story(-3, at(DAY1, 5), score=None),
    ]
    scores_by_group = defaultdict(list)
    for row in stories:
        if row["score"] is not None:
            scores_by_group[row["story_type"], row["hour_posted"]].append(row["score"])

    rows = analysis.approx_score_quantiles(
        spark, write_tables(tmp_path, stories=stories)
    ).collect()

    assert {row[:2]: row.story_count for row in rows} == {
        key: len(scores) for key, scores in scores_by_group.items()
    }
    for row in rows:
        scores = scores_by_group[row[:2]]
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert estimate in scores
            assert sum(score < estimate for score in scores) <= (
                quantile + 0.005
            ) * len(scores)
            assert sum(score <= estimate for score in scores) >= (
                quantile - 0.005
            ) * len(scores)


def test_finds_heavy_hitters_when_domains_exceed_sketch_capacity(spark, tmp_path):
    counts = Counter({"big": 20_000, "Big": 3000, "just-heavy": 300, "too-light": 239})
    counts.update(f"rare{i}" for i in range(60_000 - counts.total()))
    urls = [
        None,
        "",
        "ftp://big/",
        *(f"https://{domain}/" for domain in counts.elements()),
    ]
    random.Random(0).shuffle(urls)

    data_dir = write_tables(tmp_path, raw_items=[raw(1, url=url) for url in urls])
    rows = analysis.approx_heavy_domains(spark, data_dir).collect()

    assert {row.domain for row in rows} == {"big", "Big", "just-heavy"}
    assert all(
        abs(row.estimated_rows - counts[row.domain]) <= 60 and row.total_rows == 60_000
        for row in rows
    )
