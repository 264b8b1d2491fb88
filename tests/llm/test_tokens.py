import json
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from storymill.llm import queries
from storymill.llm.packing import assemble_sequences, pack_pieces
from storymill.llm.round_robin import RoundRobin
from storymill.llm.token_files import TokenFileLayout, TokenFiles
from storymill.llm.tokenizing import Encoder, Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_document,
    frame,
    generate_text,
    with_conflicting_columns,
)

BYTE_LEVEL = Vocabulary.load("byte_bpe_50k.json", 0)
WORD_LEVEL = Vocabulary.load("word_bpe_49k.json", 1)
TOKENIZERS = {
    vocabulary: Tokenizer.from_str(vocabulary.definition)
    for vocabulary in (BYTE_LEVEL, WORD_LEVEL)
}
ENCODERS = {
    vocabulary: Encoder(vocabulary, vocabulary.splits_at_words())
    for vocabulary in TOKENIZERS
}
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0   　.,'!1aZéΣİ東🙂́\x00",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def encode_full_text(vocabulary, text):
    return TOKENIZERS[vocabulary].encode(text or "", add_special_tokens=False).ids + [
        vocabulary.end_id
    ]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize("vocabulary", TOKENIZERS, ids=["bytes", "words"])
@given(
    texts=st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
@settings(max_examples=400, deadline=None, database=None)
def test_fragment_encoding_matches_full_text_encoding(vocabulary, texts):
    ids, offsets = ENCODERS[vocabulary].encode(pa.array(texts, pa.string()))
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == [
        encode_full_text(vocabulary, text) for text in texts
    ]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(BYTE_LEVEL.definition)
    config["pre_tokenizer"]["add_prefix_space"] = True
    vocabulary = Vocabulary(json.dumps(config), 0)
    assert (
        BYTE_LEVEL.splits_at_words()
        and WORD_LEVEL.splits_at_words()
        and not vocabulary.splits_at_words()
    )
    ids, _ = Encoder(vocabulary, False).encode(pa.array(["One, two.\nThree"]))
    assert ids.tolist() == Tokenizer.from_str(vocabulary.definition).encode(
        "One, two.\nThree"
    ).ids + [0]


def test_token_files_round_trip_edge_cases_in_id_order(spark, tmp_path):
    files = TokenFiles.write(
        with_conflicting_columns(frame(spark, EDGE_CASE_ROWS)),
        str(tmp_path),
        WORD_LEVEL,
    )
    rows = files.documents().orderBy("start").collect()
    assert Counter((row.doc_id, tuple(row.tokens)) for row in rows) == Counter(
        (doc_id, tuple(encode_full_text(WORD_LEVEL, text)))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        -5,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        8,
        9,
        9,
        2**62,
    ]
    assert [row.start for row in rows] == list(
        accumulate((len(row.tokens) for row in rows[:-1]), initial=0)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        TokenFiles.write(frame(spark, []), str(tmp_path), WORD_LEVEL)


@pytest.mark.parametrize(
    "encoding, in_file",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_supports_selective_reads(spark, tmp_path, encoding, in_file):
    rows = [make_document(i, generate_text(i, 100)) for i in range(2000)]
    layout = TokenFileLayout(encoding, row_group_bytes=16 << 10, page_bytes=2 << 10)
    files = TokenFiles.write(frame(spark, rows), str(tmp_path), BYTE_LEVEL, layout)

    paths = sorted((tmp_path / "tokens").glob("*.parquet"))
    assert [
        i for path in paths for i in pq.read_table(path)["doc_id"].to_pylist()
    ] == list(range(2000))
    footer = pq.ParquetFile(paths[0]).metadata
    id_column = footer.row_group(0).column(0)
    token_column = footer.row_group(0).column(4)
    assert footer.num_row_groups > 1 and in_file in token_column.encodings
    assert (
        token_column.has_offset_index
        and id_column.has_column_index
        and "DELTA_BINARY_PACKED" in id_column.encodings
    )

    token_stream = [
        token for _, text, *_ in rows for token in encode_full_text(BYTE_LEVEL, text)
    ]
    for start, stop in [
        (100_000, 100_700),
        (5, 250_000),
        (len(token_stream) - 3, len(token_stream) + 9),
        (7, 7),
        (10**9, 10**10),
    ]:
        pieces = files.token_range(start, stop).orderBy("start").collect()
        assert [token for piece in pieces for token in piece.tokens] == token_stream[
            start:stop
        ]
    assert (
        "tokens:array"
        not in files.metadata()._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_produces_no_tokens(spark, tmp_path):
    assert (
        TokenFiles.write(frame(spark, []), str(tmp_path), WORD_LEVEL)
        .documents()
        .collect()
        == []
    )
    assert (
        assemble_sequences(pack_pieces(frame(spark, []), BYTE_LEVEL), 0).collect() == []
    )


def simulate_deficit_round_robin(sizes, window):
    """Return each queue's token count per window, filling windows sequentially with explicit deficit counters."""
    deficits = [Fraction(0)] * len(sizes)
    remaining = sum(sizes)
    windows = []
    while remaining:
        capacity, allocations = min(window, remaining), []
        remaining -= capacity
        for queue, weight in enumerate(sizes):
            deficits[queue] += Fraction(capacity * weight, sum(sizes[queue:]))
            allocations.append(int(deficits[queue]))
            deficits[queue] -= allocations[-1]
            capacity -= allocations[-1]
        windows.append(allocations)
    return windows


@given(st.lists(st.integers(1, 400), min_size=1, max_size=6), st.integers(1, 40))
@settings(max_examples=100, deadline=None, database=None)
def test_schedule_matches_sequential_simulation(sizes, window):
    schedule = RoundRobin.plan(sizes, sizes, window)
    expected = simulate_deficit_round_robin(sizes, window)
    for queue, size in enumerate(sizes):
        _, positions, lengths = schedule.turns(queue, 0, size)
        expected_turns = [
            (n * window + sum(allocations[:queue]), allocations[queue])
            for n, allocations in enumerate(expected)
            if allocations[queue]
        ]
        assert list(zip(positions, lengths)) == expected_turns


def test_schedule_is_exact_for_trillions_of_tokens():
    sizes = [17 * 10**12 + 1, 9 * 10**12 + 7, 1000]
    schedule = RoundRobin.plan(sizes, sizes, 1024)
    starts, positions, _ = schedule.turns(0, 10**13, 10**13 + 5000)
    assert starts.tolist() == [
        position * sizes[0] // sum(sizes) for position in positions.tolist()
    ]
    assert schedule.turns(2, 0, 1000)[2].tolist() == [1] * 1000


def make_mixed_source_rows():
    sources = ["web"] * 6 + ["books"] * 3 + ["code"]
    return [
        make_document(i, generate_text(i, 5 + i * 7 % 90), source=sources[i % 10])
        for i in range(300)
    ]


def tokens_by_window(pieces, sequences_per_window=1):
    windows = defaultdict(Counter)
    for piece in pieces:
        windows[piece.sequence_id // sequences_per_window][piece.source] += piece.length
    return [windows[index] for index in range(len(windows))]


def assert_contiguous(pieces, length):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(
            position, length
        ) and 0 < piece.length <= length - piece.offset
        position += piece.length


def test_sequences_preserve_source_mix_regardless_of_partitioning(spark):
    pieces = pack_pieces(
        frame(spark, make_mixed_source_rows()), BYTE_LEVEL, 128
    ).collect()
    repartitioned_df = pack_pieces(
        frame(spark, make_mixed_source_rows(), 7), BYTE_LEVEL, 128, part_bytes=4000
    )
    assert sorted(pieces) == sorted(repartitioned_df.collect())
    assert_contiguous(pieces, 128)
    windows = tokens_by_window(pieces)
    source_totals = sum(windows, Counter())
    assert all(
        abs(window[source] - 128 * source_totals[source] / source_totals.total()) < 2
        for window in windows[:-1]
        for source in source_totals
    )


def test_weights_apply_until_source_is_exhausted(spark):
    weights = {"web": 1, "code": 3}
    pieces = pack_pieces(
        frame(spark, make_mixed_source_rows()),
        BYTE_LEVEL,
        50,
        weights,
        window_sequences=4,
    ).collect()
    assert_contiguous(pieces, 50)
    windows = tokens_by_window(pieces, 4)
    code_windows = [window for window in windows if window["code"]]
    assert len(code_windows) > 10 and all(
        abs(window["code"] - 150) <= 1 for window in code_windows[:-1]
    )
    assert windows[len(code_windows)] == {"web": 200} and windows[-2] == {"books": 200}


def test_sequences_contain_each_token_once_for_edge_cases(spark):
    pieces_df = pack_pieces(
        with_conflicting_columns(frame(spark, EDGE_CASE_ROWS)), BYTE_LEVEL, 1000
    )
    sequences = (
        assemble_sequences(pieces_df, pad_id=7, length=1000)
        .orderBy("sequence_id")
        .collect()
    )
    actual = Counter()
    for row in sequences:
        spans = zip(row.doc_ids, row.starts, row.lengths)
        positions = [
            (doc_id, offset)
            for doc_id, start, length in spans
            for offset in range(start, start + length)
        ]
        actual.update(zip(positions, row.input_ids))
        assert len(positions) == row.n_tokens and row.input_ids[row.n_tokens :] == [
            7
        ] * (1000 - row.n_tokens)
    encoded = (
        (doc_id, encode_full_text(BYTE_LEVEL, text))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    expected = (
        ((doc_id, offset), token)
        for doc_id, ids in encoded
        for offset, token in enumerate(ids)
    )
    assert actual == Counter(expected) and all(
        row.n_tokens == 1000 for row in sequences[:-1]
    )


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    pieces_df = pack_pieces(
        frame(spark, [make_document(1, "one two three")]), BYTE_LEVEL
    )
    assert assemble_sequences(pieces_df, 0).first().input_ids == encode_full_text(
        BYTE_LEVEL, "one two three"
    )


def test_token_reports_match_full_text_encoding(spark, data_root):
    data_dir = data_root / "sf0.001"
    texts = dict(
        zip(
            *pq.read_table(data_dir / "documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )
    tokens_by_doc = {
        doc_id: encode_full_text(WORD_LEVEL, texts[doc_id]) for doc_id in sorted(texts)
    }
    starts = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(token_ids), checksum(token_ids))
        for (doc_id, token_ids), start in zip(tokens_by_doc.items(), starts)
    ]
    assert (
        sorted(queries.token_file_contents(spark, str(data_dir)).collect()) == expected
    )

    tokens_by_doc = {
        doc_id: encode_full_text(BYTE_LEVEL, text) for doc_id, text in texts.items()
    }
    pieces = sorted(queries.packed_pieces(spark, str(data_dir)).collect())
    packed_counts = Counter()
    assert_contiguous(pieces, 1024)
    for doc_id, start, length, ids_crc32, doc_token_count, *_ in pieces:
        token_ids = tokens_by_doc[doc_id]
        assert (start, ids_crc32, doc_token_count) == (
            packed_counts[doc_id],
            checksum(token_ids[start : start + length]),
            len(token_ids),
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
