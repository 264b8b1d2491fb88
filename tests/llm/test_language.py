import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from storymill.llm import queries
from storymill.llm.kneser_ney import CharacterModel, Grams
from storymill.llm.language import identify_languages, train_language_models
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_document,
    frame,
    generate_text,
    with_conflicting_columns,
)


def make_labelled_documents(count, first=0):
    languages = list(SYLLABLES)
    return [
        make_document(
            i, generate_text(i, 8 + i % 60, languages[i % 3]), languages[i % 3]
        )
        for i in range(first, first + count)
    ]


@pytest.fixture(scope="module")
def models(spark):
    return train_language_models(frame(spark, make_labelled_documents(600)))


def compute_expected_kneser_ney(counts, ngram):
    if not ngram:
        return 1 / 4096
    lower_order_prob = compute_expected_kneser_ney(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = min(
        max(count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2]), 0.1),
        0.9,
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_hashed_model_matches_reference_kneser_ney():
    ngrams = Grams.of(pa.array(["The cat, the HAT!", None, "that 1 chat"]), 3)
    model = CharacterModel.estimate(ngrams.distinct, np.bincount(ngrams.ids))
    counts = Counter(
        text[i : i + 3]
        for text in ["  the cat the hat ", "  that chat "]
        for i in range(len(text) - 2)
    )
    query_ngrams = ["the", "hat", "cha", " ha", "eat", "xyz", "  t", "at "]
    bits = model.bits(
        np.array([list(map(ord, ngram)) for ngram in query_ngrams], np.uint32)
    )
    assert bits == pytest.approx(
        [
            -math.log2(compute_expected_kneser_ney(counts, ngram))
            for ngram in query_ngrams
        ],
        abs=1e-5,
    )
    for context in ["th", "zt", "zz"]:
        continuations = np.array(
            [[*map(ord, context), code] for code in range(1, 4097)], np.uint32
        )
        assert np.exp2(-model.bits(continuations)).sum() == pytest.approx(1, abs=1e-5)


def test_identifies_language_of_unseen_texts(spark, models):
    rows = identify_languages(
        frame(spark, make_labelled_documents(300, first=1000)), models
    ).collect()
    assert all(
        row.lang_pred == row.lang and not row.rejected and 0.9 < row.score <= 1
        for row in rows
    )


def test_unknown_languages_are_rejected_but_still_get_a_prediction(spark, models):
    texts = [
        "Это совсем другой язык, которого модель никогда не видела.",
        "wyx jyv xywy dvjx wyjd xxvy " * 5,
    ]
    rows = identify_languages(
        frame(spark, [make_document(1, text) for text in texts]), models
    ).collect()
    assert all(
        row.rejected and row.lang_pred in SYLLABLES and row.score < 0.01 for row in rows
    )


def test_prediction_uses_full_text_and_ignores_other_rows_in_batch(models):
    text = generate_text(1, 300, "aa") + " " + generate_text(2, 3000, "bb")
    single = models.predict(pa.array([text]))
    batched = models.predict(pa.array(["ka", text, None, "é"]))
    assert single[0].as_py()["lang_pred"] == "bb" and single[0] == batched[1]


def test_multi_megabyte_text_has_same_cross_entropy_as_its_chunks(models):
    chunk = generate_text(1, 2000, "cc") + "\n"
    (chunk_entropies, full_entropies), lengths = models.cross_entropies(
        pa.array([chunk, chunk * 200])
    )
    assert (
        full_entropies == pytest.approx(chunk_entropies, rel=1e-3)
        and 0 <= lengths[1] - 200 * lengths[0] <= 3
    )


def test_training_and_identification_handle_edge_case_rows(spark):
    docs_df = with_conflicting_columns(frame(spark, EDGE_CASE_ROWS))
    rows = identify_languages(docs_df, train_language_models(docs_df)).collect()
    assert Counter(row[:5] for row in rows) == Counter(EDGE_CASE_ROWS) and all(
        row.found == "own found" for row in rows
    )
    for row in rows:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in ("aa", "bb")
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


@pytest.mark.parametrize(
    "rows", [[], [make_document(1, "some text", lang=None)], [make_document(1, "123")]]
)
def test_language_is_undetermined_without_usable_training_data(spark, rows):
    predictions_df = identify_languages(
        frame(spark, rows), train_language_models(frame(spark, rows))
    )
    assert predictions_df.select("lang_pred", "score").collect() == [
        ("und", 0.0)
    ] * len(rows)


def test_training_sample_is_bounded_and_includes_rare_languages(spark, models):
    rows = [
        *(make_document(i, generate_text(i, 50)) for i in range(500)),
        make_document(900, generate_text(0, 900, "cc"), "cc"),
    ]
    sampled_models, repartitioned_models = (
        train_language_models(frame(spark, rows, partitions), sample_bytes=800)
        for partitions in (2, 9)
    )
    assert sampled_models.languages == ["aa", "cc"]
    assert (
        len(sampled_models.models[0].levels[-1][0].hashes)
        < len(models.models[0].levels[-1][0].hashes) / 1.5
    )
    assert sampled_models.predict(
        pa.array(["kata eau"])
    ) == repartitioned_models.predict(pa.array(["kata eau"]))


def test_language_report_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        queries.document_languages(spark, data_dir)
        .join(queries.read_documents(spark, data_dir), "doc_id")
        .toPandas()
    )
    holdout = rows[rows.held_out]
    assert (
        150 < len(holdout) < 250
        and (holdout.lang == holdout.lang_pred).mean() > 0.97
        and holdout.rejected.mean() < 0.03
    )
