import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.types import StructType

from storymill.llm import embedding_duplicates
from storymill.llm.arrays import label_components
from storymill.llm.clusters import Clusters
from storymill.llm.embedding_duplicates import IndexSettings, group_similar_vectors
from storymill.llm.pruned_graph import (
    NO_NODE,
    GraphConfig,
    build_graph,
    find_medoids,
    range_search,
    robust_prune,
)
from storymill.session import create_report_df
from tests.llm.corpora import with_conflicting_columns


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosines(vectors, cosines, rng):
    """Generate vectors with exactly the given cosine similarities to the given unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def make_embeddings_df(spark, rows, element_type="float"):
    return create_report_df(
        spark, rows, StructType.fromDDL(f"vec_id long, embedding array<{element_type}>")
    ).repartition(3)


def synthetic_vectors():
    """Generate unrelated vectors, pairs on both sides of the threshold, a chain, a dense cluster and exact duplicates."""
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(size=(1500, 32)))
    chain = [base[-1:]]
    for _ in range(20):
        chain.append(make_vectors_at_cosines(chain[-1], np.array([0.96]), rng))
    dense_cluster = make_vectors_at_cosines(
        np.repeat(base[-2:-1], 700, axis=0), rng.uniform(0.96, 0.999, 700), rng
    )
    pairs = make_vectors_at_cosines(base[:300], rng.uniform(0.93, 0.99, 300), rng) * 7
    vectors = np.vstack(
        [base, pairs, *chain, dense_cluster, np.repeat(base[:1], 200, axis=0)]
    )
    return rng.permutation(vectors).astype(np.float32)


def compute_expected_adjacency(vectors):
    unit_vectors = normalize_vectors(vectors.astype(np.float64))
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_pruning_keeps_one_neighbour_per_direction():
    angles = np.radians([0, 10, 12, 20, -30])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = robust_prune(
        points,
        np.array([0]),
        np.array([[4, 3, 2, 1, 0, NO_NODE]]),
        GraphConfig(degree=4),
    )
    assert neighbours.tolist() == [[1, 4, NO_NODE, NO_NODE]]


def test_range_search_from_medoids_is_not_limited_by_beam_width():
    rng = np.random.default_rng(1)
    points = normalize_vectors(synthetic_vectors()[:1500])
    queries = make_vectors_at_cosines(
        points[:400].astype(np.float64), np.full(400, 0.99), rng
    ).astype(np.float32)
    graph = build_graph(points, GraphConfig())
    matches = range_search(
        points, graph, queries, np.tile(find_medoids(points), (400, 1)), 24, 0.95
    )
    similarities = queries @ points.T
    assert matches.sum(axis=1).max() > 200 and similarities[matches].min() > 0.9499
    assert (matches.sum(axis=1) / (similarities >= 0.95).sum(axis=1)).mean() > 0.97


def test_stacked_codebooks_assign_near_duplicates_to_a_shared_cluster():
    rng = np.random.default_rng(2)
    vectors = normalize_vectors(rng.normal(size=(4000, 32)))
    clusters = Clusters.fit(vectors, 400, max_codebook=20)
    original_labels = clusters.nearest(vectors, 4)
    duplicate_labels = clusters.nearest(
        make_vectors_at_cosines(vectors, np.full(4000, 0.96), rng), 4
    )
    assert len(clusters.codebooks) == 2 and len(np.unique(original_labels)) > 350
    assert (original_labels[:, :, None] == duplicate_labels[:, None, :]).any(
        axis=(1, 2)
    ).mean() > 0.95


@pytest.mark.parametrize("shard_vectors", [1024, 128])
def test_groups_match_brute_force(spark, shard_vectors):
    vectors = synthetic_vectors()
    adjacency = compute_expected_adjacency(vectors)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    settings = IndexSettings(shard_vectors=shard_vectors)
    result = (
        group_similar_vectors(embeddings_df, 0.95, settings)
        .orderBy("vec_id")
        .toPandas()
    )
    expected_counts = adjacency.sum(axis=1)
    expected_groups = label_components(len(adjacency), *np.nonzero(adjacency))
    assert (result.n_links <= expected_counts).all() and (
        expected_groups[result.component_id] == expected_groups
    ).all()
    assert (
        (result.n_links / expected_counts)[expected_counts > 0].mean()
        > 0.99
        < result.audit_recall[0]
    )
    assert (
        result.component_id == expected_groups
    ).mean() > 0.995 and result.kept.equals(result.vec_id == result.component_id)


def test_dense_clusters_get_exact_link_counts_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    base = normalize_vectors(rng.normal(size=(300, 32)))
    dense_clusters = make_vectors_at_cosines(
        np.repeat(base[:2], 1200, axis=0), rng.uniform(0.99, 0.999, 2400), rng
    )
    border_points = make_vectors_at_cosines(
        np.repeat(base[:2], 15, axis=0), rng.uniform(0.94, 0.98, 30), rng
    )
    vectors = np.vstack(
        [base, dense_clusters, border_points, dense_clusters[:5]]
    ).astype(np.float32)

    row_counts = []
    original_grouped = embedding_duplicates._grouped
    monkeypatch.setattr(
        embedding_duplicates,
        "_grouped",
        lambda *args: row_counts.append(args[0].count()) or original_grouped(*args),
    )
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result = (
        group_similar_vectors(embeddings_df, 0.95, IndexSettings(shard_vectors=64))
        .orderBy("vec_id")
        .toPandas()
    )
    assert (
        result.n_links.tolist()
        == compute_expected_adjacency(vectors).sum(axis=1).tolist()
        and result.kept.sum() <= 310
    )
    assert max(row_counts) < 1.5 * 4 * len(vectors)


def test_failed_recall_audit_expands_index_then_warns(spark):
    rng = np.random.default_rng(3)
    base = normalize_vectors(rng.normal(size=(300, 48)))
    rows = enumerate(
        np.vstack(
            [base, make_vectors_at_cosines(base, np.full(300, 0.62), rng)]
        ).tolist()
    )
    settings = IndexSettings(
        overlap=1, shard_vectors=24, sample_vectors=100, min_recall=1.0
    )
    with pytest.warns(UserWarning, match="audited links"):
        recall = (
            group_similar_vectors(make_embeddings_df(spark, rows), 0.6, settings)
            .first()
            .audit_recall
        )
    assert 0.6 < recall < 1


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1.0, 0.0]),
        (11, [1e300, 1e298]),
        (12, [1e-300, 0.0]),
        (13, [1.0, 0.0, 0.0]),
    ]
    rows += [
        (14, [0.0, 1.0]),
        (14, [0.0, 1.0]),
        (15, [0.0, 1.0]),
        (16, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    result = group_similar_vectors(
        with_conflicting_columns(make_embeddings_df(spark, rows, "double"))
    ).collect()
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(7), 13, 16, None]]
    linked = [
        (10, 2, 10, True),
        (11, 2, 10, False),
        (12, 2, 10, False),
        *[(14, 1, 14, True)] * 2,
        (15, 1, 14, False),
    ]
    assert Counter(row[:4] for row in result) == Counter(singletons + linked)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_fewer_than_two_vectors_produce_no_links(spark, rows):
    assert group_similar_vectors(make_embeddings_df(spark, rows)).collect() == [
        (1, 0, 1, True, 1.0)
    ] * len(rows)
