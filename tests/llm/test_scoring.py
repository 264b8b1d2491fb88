import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from storymill.llm import queries
from storymill.llm.arrays import lengths_to_offsets
from storymill.llm.gru import END, Network
from storymill.llm.scoring import score_documents
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_document,
    frame,
    split_words,
    with_conflicting_columns,
)

SYMBOLS = 12


@pytest.fixture
def network():
    """Return a small GRU network with random double-precision weights."""
    network = Network.initial(1 / np.arange(1, SYMBOLS + 1), hidden=3)
    network.weights = np.random.default_rng(0).normal(0, 0.7, len(network.weights))
    return network


def log_likelihoods(network, docs, **options):
    return network.log_likelihoods(
        np.concatenate(docs),
        lengths_to_offsets(np.array([len(doc) for doc in docs])),
        **options,
    )


def test_gradient_matches_finite_differences(network):
    docs = [[3, 7, END], [11, 3, END], [5, 5, 1, 9, 2, END]]
    targets = np.concatenate(docs).reshape(2, 6).T
    gradient, _ = network.gradient(
        np.roll(targets, 1, axis=0), targets, np.zeros((3, 2))
    )
    initial_weights = network.weights
    numerical_gradient = []
    for step in np.eye(len(initial_weights)) * 1e-6:
        losses = []
        for network.weights in (initial_weights + step, initial_weights - step):
            losses.append(-log_likelihoods(network, docs).sum())
        numerical_gradient.append((losses[0] - losses[1]) / 2e-6)
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_factored_output_probabilities_sum_to_one(network):
    prefix_log_prob, *extended_log_probs = log_likelihoods(
        network, [[4, 9], *([4, 9, symbol] for symbol in range(SYMBOLS))]
    )
    assert len(network.class_offsets) > 2 and np.exp(
        np.array(extended_log_probs) - prefix_log_prob
    ).sum() == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_between_documents(network):
    docs = [
        [*np.random.default_rng(n).integers(1, SYMBOLS, n), END]
        for n in (0, 5, 200, 33)
    ]
    single_window_scores = [
        log_likelihoods(network, [doc], window=256)[0] for doc in docs
    ]
    assert log_likelihoods(network, docs, window=4) == pytest.approx(
        single_window_scores
    )


def compute_expected_counts(rows, is_held_out):
    tokenized_docs = [[*split_words(ascii_lower(text)), None] for _, text, *_ in rows]
    counts = Counter(
        token
        for (doc_id, *_), doc_tokens in zip(rows, tokenized_docs)
        if not is_held_out(doc_id)
        for token in doc_tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            sum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in doc_tokens
            ),
        )
        for (doc_id, *_), doc_tokens in zip(rows, tokenized_docs)
    ]


@pytest.mark.parametrize(
    "rows, listed",
    [
        (EDGE_CASE_ROWS, 1 << 18),
        (EDGE_CASE_ROWS, 50),
        (EDGE_CASE_ROWS[-3:-1], 50),
        ([], 50),
    ],
)
def test_base_scores_match_reference_on_edge_cases(spark, rows, listed):
    docs = with_conflicting_columns(frame(spark, rows))
    scored_rows = score_documents(
        docs, col("doc_id") % 3 == 0, listed_words=listed
    ).collect()
    expected = compute_expected_counts(
        rows, lambda doc_id: doc_id is None or doc_id % 3 == 0
    )
    assert_same_rows([row[:6] for row in scored_rows], expected)
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_model_learns_word_order(spark):
    rng = random.Random(0)
    ordered_docs = [
        [f"w{(start + offset) % 40}" for offset in range(80)] for start in range(400)
    ]
    texts = [
        " ".join(words) for words in [*ordered_docs, rng.sample(ordered_docs[-1], 80)]
    ]
    scored_df = score_documents(
        frame(spark, [make_document(i, text) for i, text in enumerate(texts)]),
        col("doc_id") >= 399,
    )
    ordered, shuffled = scored_df.where("held_out").orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.perplexity < 2 and shuffled.score < shuffled.base_score


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    held_out = (
        queries.document_scores(spark, str(data_root / "sf0.01"))
        .where("held_out")
        .toPandas()
    )
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.15
    assert (held_out.score > held_out.base_score).mean() > 0.85
