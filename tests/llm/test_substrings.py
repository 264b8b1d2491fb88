import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storymill.llm import substrings
from storymill.llm.substrings import remove_duplicate_spans, find_duplicate_spans
from storymill.llm.super_kmers import SuperKmers, Windows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_document,
    frame,
    generate_text,
    split_words,
    with_conflicting_columns,
)


def compute_expected_deduplication(rows, width):
    def get_windows(words):
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    min_doc_ids, result = {}, Counter()
    for doc_id, text, *_ in rows:
        for window in get_windows(split_words(text)) if doc_id is not None else ():
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text, *_ in rows:
        words = split_words(text)
        candidate_windows = get_windows(words) if doc_id is not None else []
        duplicate_starts = [
            start
            for start, window in enumerate(candidate_windows)
            if min_doc_ids[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        result[
            doc_id,
            len(words),
            len(removed_positions),
            tuple(
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ),
        ] += 1
    return result


def kept(docs, *args):
    rows = remove_duplicate_spans(docs, *args).collect()
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.text)))
        for row in rows
    )


def make_overlapping_documents():
    rng = random.Random(2)
    passages = [
        generate_text(f"shared{n}", word_count).split()
        for n, word_count in enumerate([5, 12, 13, 14, 30, 60, 200])
    ]
    passages += [["again"] * 70, ["to", "and", "fro"] * 30]
    texts = []
    for n in range(200):
        parts = [
            rng.choice(passages)[rng.randrange(3) :] for _ in range(rng.randrange(4))
        ]
        parts.append(generate_text(n, n % 25).split())
        rng.shuffle(parts)
        texts.append(
            "".join(word + rng.choice("    \n\t") for part in parts for word in part)
        )
    return [
        make_document(doc_id, text)
        for doc_id, text in zip(
            rng.sample(range(-500, 500), 240), texts + texts[:1] * 40
        )
    ]


@pytest.mark.parametrize(
    "width, bucket_bytes",
    [(13, 2 << 20), (13, 3000), (50, 3000), (2, 3000), (1, 2 << 20)],
)
def test_span_removal_matches_brute_force(spark, width, bucket_bytes):
    assert kept(
        frame(spark, make_overlapping_documents()), width, bucket_bytes
    ) == compute_expected_deduplication(make_overlapping_documents(), width)


@given(
    st.lists(
        st.tuples(st.integers(-3, 3), st.text("ab  \n", max_size=120)), min_size=1
    ),
    st.integers(1, 7),
)
@settings(max_examples=150, deadline=None, database=None)
def test_duplicate_spans_match_reference_with_skewed_minimisers(rows, width):
    doc_ids, texts = zip(*rows)
    batch = pa.record_batch(
        {"doc_id": doc_ids, "checksum": list(range(len(rows))), "text": texts}
    )
    skewed_minimisers = np.unique(Windows.of(batch["text"], width).minimisers())[::2]
    payloads = pa.Table.from_batches(
        list(
            substrings._pack_shuffle_payloads(
                [batch[:2], batch[2:]], width, skewed_minimisers, 3, b""
            )
        )
    )
    removed_positions = [set() for _ in rows]
    for span_batch in substrings._find_bucket_duplicates(
        payloads.sort_by("bucket").to_batches(), width, b""
    ):
        for _, row_index, start, count in zip(*span_batch.to_pydict().values()):
            removed_positions[row_index].update(range(start, start + count))
    expected = Counter(
        (doc_id, n_removed)
        for doc_id, _, n_removed, _ in compute_expected_deduplication(
            rows, width
        ).elements()
    )
    assert Counter(zip(doc_ids, map(len, removed_positions))) == expected


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        make_document(1, "a b c"),
        make_document(2, " x\n\na  b\tc y\nz a b c"),
        make_document(3, "a B c"),
        make_document(4, None),
    ]
    texts = (
        remove_duplicate_spans(frame(spark, rows), 3)
        .orderBy("doc_id")
        .select("text")
        .collect()
    )
    assert [text for (text,) in texts] == ["a b c", " x\n\ny\nz ", "a B c", None]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        EDGE_CASE_ROWS[1:3],
        [*EDGE_CASE_ROWS, make_document(10, LONG_TEXT[5000:200_000])],
    ],
    ids=len,
)
def test_span_removal_handles_edge_cases(spark, rows):
    assert kept(
        with_conflicting_columns(frame(spark, rows))
    ) == compute_expected_deduplication(rows, 13)


def test_super_kmers_cover_each_window_once_with_bounded_size_overhead():
    batch = pa.record_batch({"doc_id": [1], "checksum": [0], "text": [LONG_TEXT]})
    kmers, _ = SuperKmers.whole(batch).cut(13)
    assert (kmers.places["n_words"] - 12).sum() == 60_000 - 12 and kmers.places[
        "n_words"
    ].sum() < 3.3 * 60_000


def test_full_window_minimisers_reduce_key_skew():
    windows = Windows.of(
        pa.array(
            [
                f"{generate_text(n, 9)} {generate_text('stock', 8)} {generate_text(-n - 1.5, 9)}"
                for n in range(3000)
            ]
        ),
        13,
    )
    skewed_counts, balanced_counts = (
        np.unique(windows.minimisers(minimiser_length), return_counts=True)[1]
        for minimiser_length in (4, 13)
    )
    assert skewed_counts.max() > 3000 and balanced_counts.max() <= 100


def test_frequent_passage_yields_few_spans_per_occurrence(spark):
    rows = [
        make_document(
            n,
            f"{generate_text(n, 30)} {generate_text('quoted', 100)} {generate_text(n + 0.5, 30)}",
        )
        for n in range(3000)
    ]
    assert (
        find_duplicate_spans(frame(spark, rows), 50, bucket_bytes=30_000).count()
        < 5 * 3000
    )
    assert kept(frame(spark, rows), 50, 30_000) == compute_expected_deduplication(
        rows, 50
    )


def test_heavily_duplicated_document_yields_about_one_span_per_copy(spark):
    duplicates_df = frame(
        spark,
        [make_document(doc_id, generate_text("copied", 300)) for doc_id in range(3000)],
    )
    assert (
        2999
        <= find_duplicate_spans(duplicates_df, 50, bucket_bytes=30_000).count()
        < 3600
    )
