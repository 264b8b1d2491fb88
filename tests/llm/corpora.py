"""Small test corpora. All texts, languages and sources are synthetic."""

import random
import re

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from storymill.session import create_report_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka ta na ma ra ki ti ni mo ro ku su".split(),
    "bb": "sch ber ung ein lich pf ach ge heit st öl zu".split(),
    "cc": "é ou eau que lle ai ç ment tion è oi eux".split(),
}
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "size target taken draws draw rank arc arc_start source_no shard slot row_number serial part tokens n_tokens score "
    "found rejected lang_pred kept words lines measures n_words n_removed owner checksum stretches place label digest "
    "others old_bytes row held_out count"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, n_words, lang="aa"):
    """Generate seeded random text with eight words per sentence and three sentences per line."""
    rng = random.Random(seed)
    word_list = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(word_list[i : i + 8]).capitalize() + "." for i in range(0, n_words, 8)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def make_document(doc_id, text, lang="aa", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def frame(spark, rows, partitions=3):
    return create_report_df(
        spark, rows, StructType.fromDDL(DOCUMENTS_SCHEMA)
    ).repartition(partitions)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit(f"own {name}") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


LONG_TEXT = generate_text("long", 60_000)
EDGE_CASE_ROWS = [
    make_document(-5, generate_text(1, 70)),
    make_document(1, None),
    make_document(2, ""),
    make_document(3, " \t\n\x0b\x0c\r "),
    make_document(4, "one"),
    make_document(5, "12 345 !!", lang=None, source=None),
    make_document(
        6,
        "Grüße aus  Köln,\r\n\n 東京です。 🙂\x00é   x\x1cy <|endoftext|> it's",
        source="É",
    ),
    make_document(7, generate_text(1, 70)),
    make_document(8, generate_text(2, 70, "bb"), "bb"),
    make_document(8, generate_text(2, 70, "bb"), "bb"),
    make_document(9, generate_text(3, 70)),
    make_document(9, generate_text(4, 30) + " " + generate_text(1, 70)),
    make_document(None, generate_text(1, 70), source=None),
    make_document(None, None, None, None),
    make_document(2**62, LONG_TEXT, source="books"),
]
