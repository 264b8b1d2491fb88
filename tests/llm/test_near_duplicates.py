import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from storymill.llm.arrays import lengths_to_offsets
from storymill.llm.hyperminhash import (
    ShingleSets,
    compute_band_keys,
    estimate_collisions,
    estimate_jaccard,
    may_reach_threshold,
)
from storymill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    make_document,
    frame,
    generate_text,
    split_words,
    with_conflicting_columns,
)


def compute_expected_groups(rows, shingle_size):
    shingles = {}
    for doc_id, text, *_ in rows:
        words = split_words(ascii_lower(text))
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            shingles[a]
            and component_ids[a] != component_ids[b]
            and 100 * len(shingles[a] & shingles[b])
            >= 80 * len(shingles[a] | shingles[b])
        ):
            low, high = sorted([component_ids[a], component_ids[b]])
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in component_ids.items()
    )


def make_pair_sketches(n_pairs, n_shared, n_unique):
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (n_pairs, n_shared + 2 * n_unique), np.uint64
    )
    sizes = np.full(n_pairs, n_shared + n_unique)
    sides = hashes[:, : n_shared + n_unique], hashes[:, n_unique:]
    return (
        *(
            ShingleSets(np.sort(side).ravel(), lengths_to_offsets(sizes)).sketches()
            for side in sides
        ),
        sizes,
        sizes,
    )


@pytest.mark.parametrize("shared, own", [(8, 1), (80, 10), (1600, 200)])
def test_pairs_at_threshold_have_unbiased_estimates_and_pass_filters(shared, own):
    a, b, *sizes = make_pair_sketches(2000, shared, own)
    estimate, buckets = estimate_jaccard(a, b, *sizes)
    assert (
        estimate.mean() == pytest.approx(0.8, abs=0.005)
        and may_reach_threshold(0.8, estimate, buckets).all()
    )
    assert (compute_band_keys(a, 0.8) == compute_band_keys(b, 0.8)).any(
        axis=1
    ).mean() >= 0.999


def test_collision_estimate_matches_observed_collisions_for_disjoint_sets():
    a, b, *sizes = make_pair_sketches(6000, 0, 700)
    assert ((a == b) & (a < 2**15)).sum() == pytest.approx(
        estimate_collisions(*sizes).sum(), rel=0.15
    )
    assert not may_reach_threshold(0.8, *estimate_jaccard(a, b, *sizes)).any()


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"x{rng.random()}"
    return " ".join(words)


def make_near_duplicate_rows():
    rng, texts = random.Random(1), [
        None,
        "",
        "a",
        "A",
        "a b",
        "b a",
        "É b",
        "é b",
        "a b c d",
        "A  B\nC D",
    ]
    for seed in range(40):
        texts += [
            generate_text(seed, 120),
            apply_random_edits(generate_text(seed, 120), rng, seed % 6),
        ]
    # Pairs with a Jaccard similarity of exactly 0.8 and just below it.
    numbers = [str(n) for n in range(400)]
    texts += [
        " ".join(numbers[a:b]) for a, b in [(0, 83), (0, 103), (200, 282), (200, 303)]
    ]
    # A chain where only adjacent texts are similar, a dense cluster of near-duplicates, and shared boilerplate.
    texts += [
        " ".join(f"c{n}" for n in range(8 * step, 8 * step + 100)) for step in range(25)
    ]
    texts += [
        apply_random_edits(generate_text("crowd", 150), rng, 1 + n % 4)
        for n in range(120)
    ] + [generate_text("crowd", 150)] * 30
    texts += [
        generate_text("passage", 80) + " " + generate_text(f"own{n}", 4 + n % 40)
        for n in range(120)
    ]
    return [
        make_document(doc_id, text)
        for doc_id, text in zip(rng.sample(range(10**6), len(texts)), texts)
    ]


@pytest.mark.parametrize("width, slice_docs", [(4, 256), (5, 256), (4, 4)])
def test_groups_match_brute_force(spark, width, slice_docs):
    groups_df = group_near_duplicates(
        frame(spark, make_near_duplicate_rows()), SimilarityConfig(width), slice_docs
    )
    assert sorted(groups_df.collect()) == compute_expected_groups(
        make_near_duplicate_rows(), width
    )


def test_deduplication_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        make_document(10, LONG_TEXT + " more"),
        make_document(11, generate_text(3, 70)),
    ]
    docs_df = with_conflicting_columns(frame(spark, rows))
    groups = group_near_duplicates(docs_df).collect()
    assert Counter(row.doc_id for row in groups) == Counter(
        doc_id for doc_id, *_ in rows
    )
    assert {(row.doc_id, row.component_id) for row in groups if not row.kept} == {
        (7, -5),
        (11, 9),
        (2**62, 10),
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [None, None, -5, 1, 2, 3, 4, 5, 6, 8, 9, 10]
    )


@pytest.mark.parametrize("rows", [[], [make_document(1, None), make_document(2, None)]])
def test_empty_corpus_produces_no_links(spark, rows):
    assert sorted(
        group_near_duplicates(frame(spark, rows)).collect()
    ) == compute_expected_groups(rows, 5)
