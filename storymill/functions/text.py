"""Text expressions for classifying, normalizing and tokenizing story titles."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

# Title markers that determine the story type, in order of precedence, and the default when none matches.
TYPE_MARKERS = ("Show HN", "Ask HN")
DEFAULT_TYPE = "Article"
STORY_TYPES = (*TYPE_MARKERS, DEFAULT_TYPE)

# Chinese and Japanese are written without spaces, so each of their characters is a token, as is each pictograph.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
_TOKEN_PATTERN = (
    rf"[{_UNSPACED_SCRIPTS}\p{{So}}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]+"
)


def story_type(title: Column, markers: Sequence[str] = TYPE_MARKERS) -> Column:
    """Return the first of ``markers`` found anywhere in the title (case-sensitive), or ``DEFAULT_TYPE``."""
    return coalesce(
        *(when(title.contains(marker), marker) for marker in markers), lit(DEFAULT_TYPE)
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase only the letters A to Z, using ``lower`` as a fast path for pure ASCII text."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def distinct_words(title: Column) -> Column:
    """Extract the distinct lowercased runs of three or more ASCII letters from a title."""
    return array_distinct(regexp_extract_all(ascii_lower(title), lit("[a-z]{3,}"), 0))


def tokenize_title(title: Column) -> Column:
    """Tokenize a title into distinct lowercased words, numbers and pictographs of any script and length."""
    return array_distinct(
        regexp_extract_all(lower(coalesce(title, lit(""))), lit(_TOKEN_PATTERN), 0)
    )


def null_safe_join_key(text: Column | str) -> Column:
    """Encode a string as a non-null join key that distinguishes null from ''."""
    return coalesce(concat(lit("="), text), lit(""))
