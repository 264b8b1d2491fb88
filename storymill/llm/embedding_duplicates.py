"""Group near-duplicate embeddings by cosine similarity, using a robust-pruned graph index.

1. Identical vectors are deduplicated. Each distinct vector is assigned to its few nearest k-means clusters, and a
   cluster too large for one task is split into slices. Each slice is a shard.
2. A robust-pruned graph is built per shard (see ``pruned_graph``). A vector's adjacency lists are merged across
   its shards, so an edge found in one shard is available in every other shard that contains both endpoints.
3. Each vector is queried with a range search, starting from the medoids, in every shard of its clusters.
   Candidates are verified in double precision. A pair is counted only in its lowest-numbered shared cluster, so a
   task returns counts and a spanning forest instead of pairs.
4. Recall is audited by comparing a fixed number of vectors with all others by brute force. If it is too low, the
   index is rebuilt with more overlap and a wider beam.

A clique of near-duplicates larger than a shard (a ``crowd``) is indexed as usual, but pairs within it are not
searched: the members' verified similarity to its centre guarantees those links (see ``clusters.Crowds``).
"""

import math
import warnings
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    explode_outer,
    first,
    flatten,
    forall,
    greatest,
    inline,
    least,
    lit,
    md5,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from storymill.llm.arrays import (
    label_components,
    lengths_to_offsets,
    segment_ids,
    to_lists,
)
from storymill.llm.clusters import Clusters, Crowds, deduplicate_sample
from storymill.llm.frames import (
    limit_arrow_batch_size,
    map_each_batch,
    materialize_to_storage,
)
from storymill.llm.pruned_graph import (
    NO_NODE,
    GraphConfig,
    group_into_matrix,
    build_graph,
    find_medoids,
    paired_dots,
    range_search,
)
from storymill.operators.components import connected_components
from storymill.operators.skew import HotKeys
from storymill.session import get_shuffle_partitions
from storymill.sources.scratch import delete_materialized

# The search also expands nodes up to this far below the threshold, so that those just above it stay reachable.
_SEARCH_MARGIN = 0.03
_MAX_REBUILDS = 2
_AUDIT_ROWS_PER_BLOCK = 1024
# Columns for a node's shard, its cluster's slice count, and the range of slices reserved for the node's clique.
_SHARD = ("cluster", "slice", "slices", "first_slice", "crowd_slices")


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and auditing the index. Only centroid fitting and the audit use a bounded sample."""

    overlap: int = 4
    # Target number of vectors per cluster; a cluster with more than twice as many is split into slices.
    shard_vectors: int = 1024
    graph: GraphConfig = GraphConfig()
    sample_vectors: int = 16_384
    audit_vectors: int = 2048
    min_recall: float = 0.95

    def widened(self) -> "IndexSettings":
        return replace(
            self,
            overlap=2 * self.overlap,
            graph=replace(self.graph, beam=2 * self.graph.beam),
        )


def group_similar_vectors(
    embeddings_df: DataFrame,
    min_cosine: float = 0.95,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``min_cosine`` into connected components.

    Returns, for each row, ``vec_id``, ``n_links`` (the number of other vectors directly linked), ``component_id``
    (the smallest id in its component), ``kept`` (whether that id is its own) and ``audit_recall``, the fraction of
    true links found for the audited vectors. Pairs below the threshold are never linked. Warns if recall is still
    below ``min_recall`` after rebuilding.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked; nor are
    vectors of different dimensions. A row with a null id has no links and a null component, and is kept. Rows
    sharing an id count as one vector, the smallest valid one. Other columns are ignored. Empty input gives an
    empty result.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    limit_arrow_batch_size(embeddings_df.sparkSession)
    input_df = embeddings_df.select(col("vec_id").cast("long"), "embedding")
    valid_df = input_df.where(
        col("vec_id").isNotNull() & _is_valid_vector(col("embedding"))
    )
    vectors = valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    vectors = materialize_to_storage(
        vectors.withColumn("digest", unhex(md5(to_json("embedding"))))
    )
    agg_exprs = [
        F.min("vec_id").alias("node"),
        count("*").alias("copies"),
        first("embedding").alias("embedding"),
    ]
    nodes = materialize_to_storage(vectors.groupBy("digest").agg(*agg_exprs))

    search_results, recall = _search_with_recall(
        nodes.drop("digest"), min_cosine, settings
    )
    components = connected_components(
        search_results.select(col("lowest").alias("a"), col("node").alias("b"))
    )
    linked_nodes = nodes.join(_sum_link_counts(search_results), "node", "left").join(
        components, "node", "left"
    )
    results_by_digest = linked_nodes.select(
        "digest",
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("lowest", "node").alias("component_id"),
    )
    hot_keys = HotKeys.from_counts(nodes.select("digest", "copies"), vectors.count())
    results_by_id = hot_keys.join(
        vectors.select("vec_id", "digest"), results_by_digest, "digest"
    )
    component_id = coalesce("component_id", "vec_id")
    return input_df.join(results_by_id, "vec_id", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        lit(recall).alias("audit_recall"),
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _sum_link_counts(search_results: DataFrame) -> DataFrame:
    return search_results.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _search_with_recall(
    nodes: DataFrame, min_cosine: float, settings: IndexSettings
) -> tuple[DataFrame, float]:
    """Return the search results (``node``, partial ``n_links``, locally ``lowest`` reachable node) and the recall."""
    num_nodes, max_dim = nodes.agg(count("*"), F.max(size("embedding"))).first()
    if not num_nodes:
        return (
            nodes.select(
                "node", col("copies").alias("n_links"), col("node").alias("lowest")
            ),
            1.0,
        )
    sampled_nodes = _sample_nodes(
        nodes, num_nodes, max(settings.sample_vectors, settings.audit_vectors)
    )
    sample = _normalize_embeddings(sampled_nodes[: settings.sample_vectors], max_dim)[
        0
    ].astype(np.float32)
    true_links = materialize_to_storage(
        _count_exact_links(
            nodes, sampled_nodes[: settings.audit_vectors], max_dim, min_cosine
        )
    )

    for attempt in range(_MAX_REBUILDS + 1):
        index = _build_index(nodes, sample, num_nodes, min_cosine, settings)
        search_results = materialize_to_storage(
            _search_index(index, min_cosine, settings).union(_get_clique_links(index))
        )
        delete_materialized(index)
        recall = _compute_recall(true_links, search_results)
        if recall >= settings.min_recall or attempt == _MAX_REBUILDS:
            break
        delete_materialized(search_results)
        settings = settings.widened()
    delete_materialized(true_links)
    if recall < settings.min_recall:
        warnings.warn(
            f"the index found only {recall:.1%} of the audited links; raise its overlap",
            stacklevel=3,
        )
    return search_results, recall


def _sample_nodes(nodes: DataFrame, num_nodes: int, sample_size: int) -> pa.Table:
    """Sample up to ``sample_size`` nodes in hash order. A prefilter limits the sort to about twice that many."""
    hash_fraction = xxhash64("node") / 2.0**64 + 0.5
    return (
        nodes.where(hash_fraction <= 2 * max(sample_size, 32) / num_nodes)
        .orderBy(hash_fraction)
        .limit(sample_size)
        .toArrow()
    )


def _build_index(
    nodes: DataFrame,
    sample: np.ndarray,
    num_nodes: int,
    min_cosine: float,
    settings: IndexSettings,
) -> DataFrame:
    """Return each node with its clique id (``crowd``, 0 for none), its ``shards`` and its merged ``neighbours``."""
    clusters = Clusters.fit(
        deduplicate_sample(sample, min_cosine),
        math.ceil(num_nodes * settings.overlap / settings.shard_vectors),
    )
    cliques = Crowds.find(sample, min_cosine, settings.shard_vectors / num_nodes)
    max_dim = sample.shape[1]

    @arrow_udf("clusters array<long>, crowd long")
    def assign_clusters(vectors: pa.Array) -> pa.Array:
        unit_vectors, lengths = _normalize_embeddings(
            pa.table({"embedding": vectors}), max_dim
        )
        cluster_ids = clusters.nearest(
            unit_vectors.astype(np.float32), settings.overlap
        )
        cluster_lists = to_lists(
            cluster_ids.ravel(), np.arange(len(cluster_ids) + 1) * cluster_ids.shape[1]
        )
        clique_ids = pa.array(cliques.holding(unit_vectors) * (lengths == max_dim))
        return pa.StructArray.from_arrays(
            [cluster_lists, clique_ids], ["clusters", "crowd"]
        )

    assignments = nodes.select("node", assign_clusters("embedding").alias("place"))
    memberships = materialize_to_storage(
        assignments.select(
            "node", "place.crowd", explode_outer("place.clusters").alias("cluster")
        )
    )
    members = _assign_slices(memberships, 2 * settings.shard_vectors).join(
        nodes, "node"
    )

    def build_shard(shard: pa.Table) -> pa.Table:
        return _build_shard_graph(shard, settings.graph)

    schema = (
        ", ".join(f"{name} long" for name in ("node", "crowd", *_SHARD))
        + ", neighbours array<long>"
    )
    shard_graphs = _grouped(members.drop("copies"), "cluster", "slice").applyInArrow(
        build_shard, schema
    )
    merged_graph = shard_graphs.groupBy("node").agg(
        F.max("crowd").alias("crowd"),
        collect_list(struct(*_SHARD)).alias("shards"),
        array_distinct(sort_array(flatten(collect_list("neighbours")))).alias(
            "neighbours"
        ),
    )
    index = materialize_to_storage(nodes.join(merged_graph, "node"))
    delete_materialized(memberships)
    return index


def _assign_slices(memberships: DataFrame, slice_size: int) -> DataFrame:
    """Hash-partition each cluster's members into slices. Each clique gets its own contiguous range of slices."""
    group_sizes = memberships.groupBy("cluster", "crowd").count()
    num_slices = ceil(col("count") / slice_size)
    cluster_window = Window.partitionBy("cluster")
    slice_ranges = group_sizes.select(
        "cluster",
        "crowd",
        num_slices.alias("own_slices"),
        (F.sum(num_slices).over(cluster_window.orderBy("crowd")) - num_slices).alias(
            "first_slice"
        ),
        F.sum(num_slices).over(cluster_window).alias("slices"),
        when(col("crowd") > 0, num_slices).otherwise(0).alias("crowd_slices"),
    )
    slice_offset = pmod(xxhash64("cluster", "node"), "own_slices")
    joined_df = HotKeys.of(memberships, "cluster").join(
        memberships, slice_ranges, "cluster", "crowd"
    )
    return joined_df.withColumn("slice", col("first_slice") + slice_offset).drop(
        "own_slices"
    )


def _get_clique_links(index: DataFrame) -> DataFrame:
    members = index.where(col("crowd") > 0)
    cliques = members.groupBy("crowd").agg(
        F.sum("copies").alias("size"), F.min("node").alias("lowest")
    )
    # There are fewer cliques than sampled vectors, so they are safe to broadcast.
    n_links = (col("size") - col("copies")).alias("n_links")
    return members.join(broadcast(cliques), "crowd").select("node", n_links, "lowest")


def _search_index(
    index: DataFrame, min_cosine: float, settings: IndexSettings
) -> DataFrame:
    """Query each shard with its own members and those of its cluster's later slices, skipping same-clique pairs."""
    members = index.select(
        "*", col("shards.cluster").alias("clusters"), inline("shards")
    ).drop("shards")
    num_partners = col("slices") - col("crowd_slices")
    partner_idx = col("nth")
    paired_df = members.where(num_partners > 0).withColumn(
        "nth", explode(sequence(lit(0), num_partners - 1))
    )
    paired_df = paired_df.withColumn(
        "partner",
        partner_idx
        + when(partner_idx >= col("first_slice"), col("crowd_slices")).otherwise(0),
    )
    shard_pairs = paired_df.withColumns(
        {"host": least("slice", "partner"), "guest": greatest("slice", "partner")}
    )

    def search(shard_pair: pa.Table) -> pa.Table:
        return _search_shard(shard_pair, min_cosine, settings.graph.beam)

    return _grouped(shard_pairs, "cluster", "host", "guest").applyInArrow(
        search, "node long, n_links long, lowest long"
    )


def _grouped(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` with a fixed partition count, so AQE does not coalesce small but compute-heavy partitions."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys).groupBy(
        *keys
    )


def _count_exact_links(
    nodes: DataFrame, audit_sample: pa.Table, max_dim: int, min_cosine: float
) -> DataFrame:
    """Return ``node`` and its brute-force link count ``n_true`` for each audited node that has links."""
    ids, (queries, lengths) = audit_sample["node"].to_numpy(), _normalize_embeddings(
        audit_sample, max_dim
    )
    search_batch = partial(
        _brute_force_search,
        ids=ids,
        queries=queries,
        lengths=lengths,
        min_cosine=min_cosine,
    )
    return (
        map_each_batch(nodes, search_batch, "node long, n long")
        .groupBy("node")
        .agg(F.sum("n").alias("n_true"))
    )


def _compute_recall(true_links: DataFrame, search_results: DataFrame) -> float:
    """Return the lower of the micro-averaged (per link) and macro-averaged (per audited node) recall."""
    n_found = coalesce("n_links", lit(0))
    joined_df = true_links.join(_sum_link_counts(search_results), "node", "left")
    recall = least(
        F.sum(n_found) / F.sum("n_true"), avg(n_found / col("n_true")), lit(1.0)
    )
    return joined_df.agg(recall).first()[0]


def _normalize_embeddings(
    rows: pa.Table | pa.RecordBatch, max_dim: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized, zero-padded embeddings in double precision, and their original dimensions."""
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    vectors = np.zeros((len(lengths), max_dim or lengths.max()))
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = pc.list_flatten(
        rows["embedding"]
    ).to_numpy()
    # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True), lengths


def _brute_force_search(
    nodes: pa.RecordBatch,
    ids: np.ndarray,
    queries: np.ndarray,
    lengths: np.ndarray,
    min_cosine: float,
) -> dict:
    counts = np.zeros(len(ids), np.int64)
    for start in range(0, nodes.num_rows, _AUDIT_ROWS_PER_BLOCK):
        block = nodes.slice(start, _AUDIT_ROWS_PER_BLOCK)
        unit_vectors, block_lengths = _normalize_embeddings(block, queries.shape[1])
        query_idx, row_idx = np.nonzero(queries @ unit_vectors.T >= min_cosine)
        is_link = (ids[query_idx] != block["node"].to_numpy()[row_idx]) & (
            lengths[query_idx] == block_lengths[row_idx]
        )
        np.add.at(
            counts, query_idx[is_link], block["copies"].to_numpy()[row_idx[is_link]]
        )
    return {"node": ids[counts > 0], "n": counts[counts > 0]}


def _build_shard_graph(shard: pa.Table, config: GraphConfig) -> pa.Table:
    shard = shard.sort_by("node")
    graph = build_graph(_normalize_embeddings(shard)[0].astype(np.float32), config)
    neighbours = to_lists(
        shard["node"].to_numpy()[graph[graph != NO_NODE]],
        lengths_to_offsets((graph != NO_NODE).sum(axis=1)),
    )
    return shard.select(["node", "crowd", *_SHARD]).append_column(
        "neighbours", neighbours
    )


def _search_shard(shard_pair: pa.Table, min_cosine: float, beam: int) -> pa.Table:
    shard_pair = shard_pair.sort_by("node")
    ids, copies, slice_ids = (
        shard_pair[name].to_numpy() for name in ("node", "copies", "slice")
    )
    index_rows, query_rows = (
        np.flatnonzero(slice_ids == shard_pair[side].to_numpy())
        for side in ("host", "guest")
    )
    unit_vectors, lengths = _normalize_embeddings(shard_pair)
    a, b = _find_candidate_pairs(
        shard_pair,
        unit_vectors.astype(np.float32),
        index_rows,
        query_rows,
        min_cosine - _SEARCH_MARGIN,
        beam,
    )

    is_link = (lengths[a] == lengths[b]) & ~_shares_earlier_cluster(shard_pair, a, b)
    is_link[is_link] = (
        paired_dots(unit_vectors, a[is_link], unit_vectors, b[is_link]) >= min_cosine
    )
    a, b = a[is_link], b[is_link]
    n_links = (
        np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    ).astype(np.int64)
    component_ids = ids[label_components(len(ids), a, b)]
    return pa.table({"node": ids, "n_links": n_links, "lowest": component_ids}).filter(
        n_links > 0
    )


def _find_candidate_pairs(
    shard_pair: pa.Table,
    points: np.ndarray,
    index_rows: np.ndarray,
    query_rows: np.ndarray,
    min_dot: float,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Search the merged graph, restricted to ``index_rows``, for ``query_rows`` and return the distinct row pairs."""
    if not len(index_rows) or not len(query_rows):
        return index_rows[:0], query_rows[:0]
    adjacency_lists = shard_pair["neighbours"].take(index_rows)
    targets = (
        pc.index_in(
            pc.list_flatten(adjacency_lists),
            shard_pair["node"].take(index_rows).combine_chunks(),
        )
        .fill_null(NO_NODE)
        .to_numpy()
    )
    sources = segment_ids(pc.list_value_length(adjacency_lists).to_numpy())
    graph = group_into_matrix(
        len(index_rows), sources[targets != NO_NODE], targets[targets != NO_NODE]
    )

    medoids = find_medoids(points[index_rows])
    is_same_shard = index_rows[0] == query_rows[0]
    entry_points = np.tile(medoids, (len(query_rows), 1))
    if is_same_shard:
        entry_points = np.column_stack(
            [entry_points, np.where(np.isin(index_rows, medoids), NO_NODE, index_rows)]
        )
    in_range = range_search(
        points[index_rows], graph, points[query_rows], entry_points, beam, min_dot
    )
    query_idx, match_idx = np.nonzero(
        np.triu(in_range | in_range.T, 1) if is_same_shard else in_range
    )
    return query_rows[query_idx], index_rows[match_idx]


def _shares_earlier_cluster(
    shard_pair: pa.Table, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return whether each pair of rows also shares a cluster with a lower id than the current one."""
    clusters = (
        pc.list_flatten(shard_pair["clusters"])
        .to_numpy()
        .reshape(shard_pair.num_rows, -1)
    )
    row, slot = np.nonzero(clusters < shard_pair["cluster"][0].as_py())
    earlier_clusters, column = np.unique(clusters[row, slot], return_inverse=True)
    membership = np.zeros((shard_pair.num_rows, len(earlier_clusters)), np.float32)
    membership[row, column] = 1
    return (membership @ membership.T > 0)[a, b]
