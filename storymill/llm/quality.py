"""Line-level quality filtering: remove non-prose lines, then reject documents that lost too much text.

All logic uses row-level column expressions, so the job is a single scan with no shuffle or Python UDFs.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from storymill.llm.frames import get_unused_column_names
from storymill.llm.words import SPACE_PATTERN, WORD_PATTERN, extract_words

LINE_RULES = ("boilerplate", "navigation", "punctuation")

# Characters that indicate markup or decoration rather than prose.
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Sentence terminators in Latin, CJK, Arabic and Indic scripts, followed by any closing quotes or brackets.
SENTENCE_END_PATTERN = r"""[.!?…。！？؟۔।]["'”’»）)\]」]*"""
# Punctuation repeated for emphasis.
REPEATED_PUNCTUATION_PATTERN = r"[!?]{2,}"
# Separators between menu or breadcrumb items.
MENU_SEPARATOR_PATTERN = r"[|•·]| [>»›/] "
# Link captions that make up a whole line.
MENU_CAPTIONS = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "log out",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "javascript is disabled",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "©",
)

_REPEAT_WINDOW = 3
_START_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line and document filters. A value equal to its threshold passes."""

    # Maximum words in a boilerplate line; longer lines that contain a boilerplate phrase count as prose.
    max_notice_words: int = 30
    # A line is navigation if its separator count exceeds this percentage of its word count.
    max_separator_percent: int = 20
    # A line fails if its count of symbols and repeated punctuation exceeds this percentage of its word count.
    max_mark_percent: int = 50
    # Maximum words allowed after a line's last complete sentence.
    max_trailing_words: int = 3
    max_lost_percent: int = 30
    min_words: int = 50
    max_repeat_percent: int = 50


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``clean_text``, quality metrics and a ``kept`` flag to each document.

    Text is split on ``\\n``. A non-blank line is removed by the first of these rules that it fails, and counted in
    ``n_<rule>_lines``:

    - boilerplate: it is short and contains a boilerplate phrase;
    - navigation: it is a link caption or a delimited list of menu items;
    - punctuation: it has no sentence terminator at or near its end, or too many symbols and repeated punctuation.

    These metrics cover the full input text: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in trigrams
    that occur more than once). ``base_failed`` flags documents that are too short or too repetitive. The rest
    are ``kept`` unless ``lost_chars`` (word characters in removed lines) exceeds ``max_lost_percent`` of
    ``word_chars``.

    Only ``text`` is read and rows are evaluated independently, so null ids, duplicate rows and empty tables need
    no special handling. Null text is treated as empty: all counts are 0 and the document is not kept. Existing
    columns with the same names as the added ones are overwritten.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    words_col, lines_col, metrics_col = get_unused_column_names(
        docs, "words", "lines", "measures"
    )
    classified_lines = transform(
        split(text, "\n"),
        lambda line: struct(
            line.alias("line"), _first_failed_rule(line, rules).alias("rule")
        ),
    )
    parsed_df = _with_column_no_inline(
        _with_column_no_inline(docs, words_col, extract_words(text)),
        lines_col,
        classified_lines,
    )
    metrics = _compute_text_metrics(text, col(words_col)) | _compute_line_metrics(
        col(lines_col)
    )
    metrics_df = _with_column_no_inline(
        parsed_df,
        metrics_col,
        struct(*(value.alias(name) for name, value in metrics.items())),
    )
    metrics_df = metrics_df.withColumns(
        {name: col(metrics_col)[name] for name in metrics}
    ).drop(words_col, lines_col, metrics_col)

    exceeds_repeat_limit = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    exceeds_loss_limit = 100 * col("lost_chars") > rules.max_lost_percent * col(
        "word_chars"
    )
    flagged_df = metrics_df.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | exceeds_repeat_limit
    )
    return flagged_df.withColumn("kept", ~col("base_failed") & ~exceeds_loss_limit)


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that the line fails, or null if it passes."""

    def classify_line(n_words: Column) -> Column:
        def exceeds_threshold(pattern: str, max_percent: int) -> Column:
            return (
                100 * regexp_count(line, lit(pattern)).cast("long")
                > max_percent * n_words
            )

        is_short = n_words <= rules.max_notice_words
        is_boilerplate = is_short & _bind_once(lower(line), _has_boilerplate_phrase)
        is_caption = is_short & line.rlike(
            rf"(?i)^\PL*+(?:{'|'.join(MENU_CAPTIONS)})\PL*\z"
        )
        trailing_pattern = rf"(?:{SPACE_PATTERN}+{WORD_PATTERN}){{0,{rules.max_trailing_words}}}{SPACE_PATTERN}*\z"
        ends_sentence = line.endswith(".") | line.rlike(
            SENTENCE_END_PATTERN + trailing_pattern
        )
        return (
            when(n_words == 0, None)
            .when(is_boilerplate, "boilerplate")
            .when(
                is_caption
                | exceeds_threshold(
                    MENU_SEPARATOR_PATTERN, rules.max_separator_percent
                ),
                "navigation",
            )
            .when(
                ~ends_sentence
                | exceeds_threshold(
                    f"{SYMBOL_PATTERN}|{REPEATED_PUNCTUATION_PATTERN}",
                    rules.max_mark_percent,
                ),
                "punctuation",
            )
        )

    return _bind_once(_count(extract_words(line)), classify_line)


def _has_boilerplate_phrase(line: Column) -> Column:
    return reduce(operator.or_, map(line.contains, BOILERPLATE_PHRASES))


def _compute_text_metrics(text: Column, words: Column) -> dict[str, Column]:
    return {
        "n_words": _count(words),
        "word_chars": _count_characters(words),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)).cast("long"),
        "n_repeat_words": when(
            size(words) > _REPEAT_WINDOW, _count_repeated_words(words)
        ).otherwise(0),
    }


def _compute_line_metrics(lines: Column) -> dict[str, Column]:
    def count_failures(rule: str) -> Column:
        return _count(F.filter(lines["rule"], lambda failed_rule: failed_rule == rule))

    non_blank_lines = F.filter(lines["line"], lambda line: line.rlike(WORD_PATTERN))
    removed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())["line"]
    return {
        "n_dup_lines": _bind_once(
            non_blank_lines,
            lambda values: _count(values) - _count(array_distinct(values)),
        ),
        **{f"n_{rule}_lines": count_failures(rule) for rule in LINE_RULES},
        "lost_chars": _count_characters(extract_words(array_join(removed_lines, " "))),
        "clean_text": array_join(
            F.filter(lines, lambda line: line["rule"].isNull())["line"], "\n"
        ),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes duplicate n-grams adjacent. A fast first pass sorts integers with the n-gram's hash in the high
    bits and its start index in the low bits. The few remaining candidates are then verified by sorting their text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, _REPEAT_WINDOW)),
        ]

    def pack_key(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _START_BITS).bitwiseOR(start)

    def resolve_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    packed_keys = transform(sequence(lit(0), size(words) - _REPEAT_WINDOW), pack_key)
    candidates = _find_duplicate_entries(
        packed_keys, lambda packed_key: shiftright(packed_key, _START_BITS)
    )
    starts = _find_duplicate_entries(
        transform(candidates, resolve_ngram), lambda entry: entry["window"]
    )["start"]
    covered_positions = transform(
        starts,
        lambda start: F.array(*(start + offset for offset in range(_REPEAT_WINDOW))),
    )
    return _count(array_distinct(flatten(covered_positions)))


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries whose key occurs more than once. ``key`` must be the entries' primary sort key."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return (key(entry) == key(get(sorted_entries, index - 1))) | (
                key(entry) == key(get(sorted_entries, index + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return _bind_once(sort_array(entries), filter_duplicates)


def _bind_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return ``function(value)``, evaluating ``value`` once regardless of how often it is referenced."""
    return transform(F.array(value), function)[0]


def _with_column_no_inline(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator so the optimizer cannot inline it into downstream expressions."""
    return df.withColumn(name, explode_outer(F.array(value)))


def _count(array: Column) -> Column:
    return size(array).cast("long")


def _count_characters(words: Column) -> Column:
    return length(array_join(words, "")).cast("long")
