import random
import re
from collections import Counter

import pytest

from storymill.llm.quality import LINE_RULES, clean_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_document,
    frame,
    generate_text,
    split_words,
    with_conflicting_columns,
)

# Synthetic lines mapped to the rule each should fail, or None if the line is valid.
LINES = {
    "A plain sentence.": None,
    'She said "stop."': None,
    "A sentence. And a tail": None,
    "これは文です。": None,
    "It rose by 5% & fell.\r": None,
    "": None,
    "   ": None,
    "The privacy policy " + "was long " * 20 + "indeed.": None,
    "A heading without an end": "punctuation",
    "A sentence. And then a long tail": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "we### like$$$ it.": "punctuation",
    "News | Sport | Weather.": "navigation",
    "Shop > Shoes > Boots": "navigation",
    "« Read more...": "navigation",
    "© 2020 Example. All Rights Reserved.": "boilerplate",
    "Home | Privacy Policy": "boilerplate",
}


def compute_expected_metrics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_lines_are_flagged_by_expected_rule(spark):
    for row in clean_lines(
        frame(spark, [make_document(1, line) for line in LINES])
    ).collect():
        assert [rule for rule in LINE_RULES if row[f"n_{rule}_lines"]] == [
            LINES[row.text]
        ] * bool(LINES[row.text])
        assert row.clean_text == ("" if LINES[row.text] else row.text)


def test_rejects_document_when_removed_chars_exceed_threshold(spark):
    body = " ".join(f"w{n:03}" for n in range(69)) + " end."
    menus = [
        " ".join(f"m{n:03}" for n in range(entry_count)) for entry_count in (30, 31)
    ]
    cleaned_df = clean_lines(
        frame(
            spark, [make_document(i, f"{menu}\n{body}") for i, menu in enumerate(menus)]
        )
    ).orderBy("doc_id")
    assert cleaned_df.select(
        "clean_text", "lost_chars", "word_chars", "base_failed", "kept"
    ).collect() == [
        (body, 120, 400, False, True),
        (body, 124, 404, False, False),
    ]


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", "#", "é\t"], k=rng.randrange(90)))
        for _ in range(200)
    ]
    boundary_texts = ["a a a", "a a a a", generate_text(1, 49), generate_text(1, 50)]
    rows = [
        *EDGE_CASE_ROWS,
        *(
            make_document(100 + i, text)
            for i, text in enumerate(random_texts + boundary_texts)
        ),
    ]
    cleaned = clean_lines(with_conflicting_columns(frame(spark, rows))).collect()
    assert Counter(row[:5] for row in cleaned) == Counter(rows)
    for row in cleaned:
        actual = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert (
            actual == compute_expected_metrics(row.text)
            and not (row.kept and row.base_failed)
            and row.words == "own words"
        )
    assert {row.doc_id for row in cleaned if row.kept} == {
        None,
        -5,
        7,
        8,
        9,
        303,
        2**62,
    }


@pytest.mark.parametrize("rows", [[], [make_document(1, "x")]])
def test_cleaning_plan_has_no_shuffle_or_python_udf(spark, tmp_path, rows):
    frame(spark, rows).write.parquet(str(tmp_path / "docs"))
    valid_df = clean_lines(spark.read.parquet(str(tmp_path / "docs"))).where("kept")
    assert valid_df.collect() == []
    assert not re.search(
        "Exchange|Python", valid_df._jdf.queryExecution().executedPlan().toString()
    )
