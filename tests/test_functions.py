import datetime as dt
import itertools

import pytest
from pyspark.sql.functions import col, lit, struct, transform
from pyspark.sql.types import ArrayType

from storymill.functions import links, measures, payloads, text, timestamps
from storymill.schemas import BIGINT, STRING, TIMESTAMP, columns
from storymill.session import create_report_df


@pytest.fixture
def check(spark):
    """Return a helper that checks a column expression against an {input: expected} dictionary."""

    def check_cases(expression, cases, input_type=STRING):
        df = create_report_df(
            spark, [(input_value,) for input_value in cases], columns(given=input_type)
        )
        assert dict(df.select("given", expression(col("given"))).collect()) == cases

    return check_cases


def test_domain_and_authority(check):
    cases = {
        "https://www.a.example/x": ("www.a.example", "www.a.example"),
        "https://u:p@A.example:80/a b": ("u:p@A.example:80", "u:p@A.example:80"),
        "HTTPS://a.example/x": ("", "a.example"),
        "https://a.example#f": ("a.example#f", "a.example"),
        "https://a.example?x=1": ("a.example?x=1", "a.example"),
        "see https://a.example/x": ("a.example", ""),
        "https:///x http://b.example": ("b.example", ""),
        "ftp://a.example/x": ("", "a.example"),
        "//a.example/x": ("", "a.example"),
        "a.example/x": ("", ""),
        None: (None, None),
    }
    check(
        lambda url: struct(links.extract_domain(url), links.extract_authority(url)),
        cases,
    )


def test_canonical_link(check):
    cases = {
        "HTTP://WWW.A.example/Path#part": "a.example/Path",
        "https://www.www.a.example?Q": "www.a.example?Q",
        "https://Ä.example": "Ä.example",
        "https://": "",
        " https://a.example": None,
        "ftp://a.example": None,
    }
    check(links.canonical_link, cases)


def test_story_type(check):
    cases = {
        "Ask HN: is Show HN useful?": "Show HN",
        "So, Ask HN": "Ask HN",
        "show hn": "Article",
        "": "Article",
    }
    check(text.story_type, cases)


def test_distinct_words_extracts_ascii_letter_sequences(check):
    cases = {
        "The THE cat's 3dog ox": ["the", "cat", "dog"],
        "\N{KELVIN SIGN}elvin café": ["elvin", "caf"],
    }
    check(text.distinct_words, cases)


def test_from_epoch_seconds_uses_utc_regardless_of_session_timezone(check):
    cases = {
        0: dt.datetime(1970, 1, 1),
        1710037800: dt.datetime(
            2024, 3, 10, 2, 30
        ),  # Falls in the session time zone's DST gap
        4102444800: dt.datetime(2100, 1, 1),
        None: None,
    }
    check(timestamps.from_epoch_seconds, cases, BIGINT)


def test_epoch_micros(check):
    cases = {
        dt.datetime(2024, 3, 10, 2, 30, 0, 5): 1710037800000005,
        dt.datetime(1969, 12, 31, 23, 59, 59): -1000000,
    }
    check(timestamps.epoch_micros, cases, TIMESTAMP)


def test_weekend_starts_and_ends_at_midnight(check):
    second = dt.timedelta(seconds=1)
    saturday = dt.datetime(2024, 1, 6)
    monday = dt.datetime(2024, 1, 8)
    cases = {
        saturday - second: False,
        saturday: True,
        monday - second: True,
        monday: False,
        None: None,
    }
    check(timestamps.is_weekend, cases, TIMESTAMP)


def test_mean_rounds_half_away_from_zero(check):
    check(
        lambda total: measures.rounded_mean(total, lit(200)),
        {201: 1.01, -201: -1.01, 200: 1.0},
        BIGINT,
    )
    check(
        lambda count: measures.rounded_mean(lit(25), count), {3: 8.33, 0: None}, BIGINT
    )


def test_parse_json_array_accepts_only_valid_integer_arrays(check):
    # The invalid payloads are synthetic.
    invalid_payloads = [
        "",
        "null",
        "[1,",
        "[1] x",
        "[1],[2]",
        "[1]]",
        "[1.0]",
        '["1"]',
        "[null]",
        "[[1]]",
        "{}",
        "1",
        None,
    ]
    cases = {" [1,\n-2] ": [1, -2], "[]": [], f"[{2**63}]": None} | dict.fromkeys(
        invalid_payloads
    )
    check(lambda body: payloads.parse_json_array(body, BIGINT), cases)


def test_parse_json_strict_accepts_only_valid_objects(check):
    # The invalid payloads are synthetic.
    invalid_payloads = [
        "null",
        '{"id": 1',
        '{"id": 1}}',
        '{"id": 1} {}',
        "{'id': 1}",
        '{"x": NaN}',
        '{"id": 1,}',
        '[{"id": 1}]',
    ]
    cases = {'{"id": 1, "more": {"id": 2}}': (1,), "{}": (None,)} | dict.fromkeys(
        invalid_payloads
    )
    check(lambda body: payloads.parse_json_strict(body, columns(id=BIGINT)), cases)


@pytest.mark.parametrize(
    ("value", "data_type"),
    [("[7,8]", ArrayType(BIGINT)), ('{"id":5}', columns(id=BIGINT))],
)
def test_parser_rejects_json_injection(check, value, data_type):
    # Each synthetic suffix tries to close or reopen any JSON wrapper around the value.
    fragments = [
        "]",
        "}",
        ",",
        ',"x":',
        ',"value":',
        ',"closed":true',
        "[",
        '{"value":',
        value,
        "null",
        " junk",
    ]
    suffixes = (
        "".join(parts)
        for length in range(1, 5)
        for parts in itertools.product(fragments, repeat=length)
    )
    check(
        lambda body: payloads.parse_json_strict(body, data_type),
        dict.fromkeys(value + suffix for suffix in suffixes),
    )
    check(
        lambda body: payloads.parse_json_array(body, columns(id=BIGINT)),
        {'[{"id":5,"title":"x"}]],"x":[': None},
    )


def test_json_field_types(check):
    body = '{"a": "1", "A": 1e400, "": null, "b": true, "c": [1, "x"], "d": {"e": 1}}'
    expected_types = [
        ("a", "string"),
        ("A", "number"),
        ("", "null"),
        ("b", "boolean"),
        ("c", "array"),
        ("d", "object"),
    ]

    def get_field_types(json_col):
        return transform(
            payloads.infer_json_field_types(json_col),
            lambda field: struct(field["key"], payloads.json_type(field["value"])),
        )

    check(get_field_types, {body: expected_types, "{}": [], "[]": None})
