"""Group near-duplicate texts by the Jaccard similarity of their word shingles.

Texts with identical shingle sets are deduplicated first. The rest are assigned to LSH buckets, one per band of
their HyperMinHash registers. All comparisons run within tiles, which are groups of bounded size. Collision-corrected
sketch estimates select candidates, the full shingle sets verify them, and each tile emits only enough edges to
connect its matches. The list of pairs is never materialized.

A bucket too large for one tile is split into slices that each include its lowest document id, which connects a
large near-duplicate group in linear time. Members that remain disconnected are then compared across slice pairs.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from storymill.llm.arrays import (
    from_binary,
    label_components,
    run_offsets,
    segment_ids,
    to_binary,
)
from storymill.llm.frames import (
    select_id_and_text,
    map_each_batch,
    map_grouped_batches,
    get_unused_column_names,
    materialize_to_storage,
)
from storymill.llm.hyperminhash import (
    REGISTERS,
    ShingleSets,
    compute_band_keys,
    estimate_jaccard,
    may_reach_threshold,
)
from storymill.operators.components import connected_components
from storymill.operators.prefilter import bloom_might_contain
from storymill.operators.skew import HotKeys
from storymill.session import create_report_df
from storymill.sources.scratch import delete_materialized

# A document uses one slot in a slice per this many shingles, which bounds the memory used by a tile.
_SHINGLES_PER_SLOT = 2048
_LINKS_SCHEMA = "a long, b long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and min_percent from 1 to 100"
            )

    @property
    def threshold(self) -> float:
        return self.min_percent / 100


def group_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    slice_docs: int = 256,
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Every match is
    verified on the full shingle sets; about 1 in 20,000 pairs exactly at the threshold is missed.
    ``slice_docs`` controls tile size and does not affect the result.

    Null or blank texts have no shingles and never match. Rows with a null id also never match; they are kept
    with a null component. Rows sharing an id are treated as one document that can match on any of its texts.
    Other columns are ignored. Empty input produces empty output.
    """
    texts = select_id_and_text(docs)
    schema = "doc_id long, n_shingles long, digest binary, sketch binary"
    sketches = materialize_to_storage(
        map_each_batch(texts, partial(_compute_sketches, likeness=likeness), schema)
    )
    valid_sketches = sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    sketch_aggs = [first(name).alias(name) for name in ("n_shingles", "sketch")]
    distinct_sets = materialize_to_storage(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *sketch_aggs
        )
    )
    matcher = _DocumentMatcher(texts, distinct_sets, likeness, slice_docs)

    members = matcher.bucket_members()
    edges = matcher.links(_slices(members))
    components = connected_components(
        edges.unionByName(_link_exact_duplicates(valid_sketches, distinct_sets))
    )
    cross_slice_edges = matcher.links_across_slices(members, components)
    if not cross_slice_edges.isEmpty():
        component_edges = components.select(
            col("lowest").alias("a"), col("node").alias("b")
        )
        components = connected_components(
            cross_slice_edges.unionByName(component_edges)
        )
    delete_materialized(distinct_sets, members, edges, cross_slice_edges)

    labelled = _with_component_labels(
        sketches.select("doc_id", "n_shingles"), components
    ).withColumnRenamed("label", "component_id")
    return labelled.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, with all their columns.

    Rows sharing an id are deduplicated to the one whose text sorts first. All rows with a null id are kept.
    """
    duplicate_ids = (
        group_near_duplicates(docs, likeness).where(~col("kept")).select("doc_id")
    )
    (row_number_col,) = get_unused_column_names(docs, "place")
    retained = docs.where(col("doc_id").isNotNull()).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    window = Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    ranked = retained.withColumn(row_number_col, row_number().over(window))
    return docs.where(col("doc_id").isNull()).unionByName(
        ranked.where(col(row_number_col) == 1).drop(row_number_col)
    )


@dataclass(frozen=True)
class _DocumentMatcher:
    """Finds near-duplicate edges among ``texts``. ``sets`` has one document and sketch per distinct shingle set."""

    texts: DataFrame
    sets: DataFrame
    likeness: SimilarityConfig
    slice_docs: int

    def bucket_members(self) -> DataFrame:
        """Return the members of each non-singleton bucket, with the bucket's lowest document id and slice count."""
        schema = "doc_id long, places long, band int, bucket long"
        sketches = self.sets.select("doc_id", "n_shingles", "sketch")
        bands = map_each_batch(
            sketches, partial(_explode_lsh_bands, likeness=self.likeness), schema
        )
        buckets = bands.groupBy("bucket").agg(
            count("*").alias("size"),
            F.min("doc_id").alias("pivot"),
            self._slices_for(F.sum("places")).alias("slices"),
        )
        buckets = materialize_to_storage(buckets.where(col("size") > 1))
        filtered_bands = _prefilter_by_key(bands, buckets, "bucket")
        members = materialize_to_storage(
            _find_hot_keys(buckets, "bucket", "size").join(
                filtered_bands, buckets.drop("size"), "bucket"
            )
        )
        delete_materialized(buckets)
        return members

    def links(self, tiles: DataFrame) -> DataFrame:
        """Return edges ``(a, b)`` connecting similar documents with different ``label`` values within each tile."""
        find_candidates, verify_candidates = (
            partial(step, likeness=self.likeness)
            for step in (_find_candidates, _verify_candidates)
        )
        hot_doc_ids = HotKeys.of(tiles, "doc_id")

        def join_on_doc_id(members: DataFrame, details: DataFrame) -> DataFrame:
            return hot_doc_ids.join(
                members, _prefilter_by_key(details, members, "doc_id"), "doc_id"
            )

        with_sketches = join_on_doc_id(
            tiles, self.sets.select("doc_id", "n_shingles", "sketch")
        )
        candidates = materialize_to_storage(
            map_grouped_batches(
                with_sketches, "tile", find_candidates, "tile long, doc_id long"
            )
        )
        edges = materialize_to_storage(
            map_grouped_batches(
                join_on_doc_id(candidates, self.texts),
                "tile",
                verify_candidates,
                _LINKS_SCHEMA,
            )
        )
        delete_materialized(candidates)
        return edges

    def links_across_slices(
        self, members: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Return the edges missed by slicing that the existing components do not already imply."""
        empty_edges = create_report_df(
            members.sparkSession, [], StructType.fromDDL(_LINKS_SCHEMA)
        )
        sliced = members.where(col("slices") > 1).drop("pivot", "slices")
        if sliced.isEmpty():
            return empty_edges
        candidates = materialize_to_storage(
            _with_component_labels(
                sliced.join(self._loners(sliced), "doc_id", "left_anti"), components
            )
        )
        component_sizes = candidates.groupBy("bucket", "label").agg(
            F.sum("places").alias("places")
        )
        buckets = component_sizes.groupBy("bucket").agg(
            F.sum("places").alias("size"),
            F.max(struct("places", "label"))["label"].alias("main_label"),
            self._slices_for(F.max("places")).alias("main_slices"),
            self._slices_for(F.sum("places") - F.max("places")).alias("other_slices"),
        )
        unresolved_buckets = materialize_to_storage(
            buckets.where(col("other_slices") > 0)
        )
        tiles = _build_slice_pairs(
            _find_hot_keys(unresolved_buckets, "bucket", "size").join(
                candidates, unresolved_buckets, "bucket"
            )
        )
        edges = empty_edges if unresolved_buckets.isEmpty() else self.links(tiles)
        delete_materialized(candidates, unresolved_buckets)
        return edges

    def _loners(self, members: DataFrame) -> DataFrame:
        """Return the ids of members that have too many unshared shingles to reach the similarity threshold.

        Boilerplate text can put unrelated documents in one bucket; this prunes them without pairwise comparisons.
        """
        texts = _prefilter_by_key(self.texts, members, "doc_id").join(
            members.select("doc_id"), "doc_id", "left_semi"
        )
        schema = "doc_id long, n_shingles long, shingle long"
        shingles = map_each_batch(
            texts, partial(_explode_shingles, likeness=self.likeness), schema
        )
        doc_aggs = [F.min(name).alias(name) for name in ("doc_id", "n_shingles")]
        unshared_shingles = (
            shingles.groupBy("shingle")
            .agg(count("*").alias("holders"), *doc_aggs)
            .where(col("holders") == 1)
        )
        exceeds_unshared_limit = 100 * col("count") > (
            100 - self.likeness.min_percent
        ) * col("n_shingles")
        unmatchable_docs = (
            unshared_shingles.groupBy("doc_id", "n_shingles")
            .count()
            .where(exceeds_unshared_limit)
        )
        single_text_docs = texts.groupBy("doc_id").count().where(col("count") == 1)
        return unmatchable_docs.join(single_text_docs, "doc_id", "left_semi").select(
            "doc_id"
        )

    def _slices_for(self, n_slots: Column) -> Column:
        return ceil(n_slots / self.slice_docs)


def _slices(members: DataFrame) -> DataFrame:
    """Build one tile per bucket slice, replicating the bucket's pivot document to every slice."""
    slice_id = pmod(xxhash64("bucket", "doc_id"), "slices")
    all_slice_ids = sequence(lit(0), col("slices") - 1)
    slice_ids = when(col("doc_id") == col("pivot"), all_slice_ids).otherwise(
        array(slice_id)
    )
    sliced = members.withColumn("slice", explode(slice_ids))
    return sliced.select(
        xxhash64("bucket", "slice").alias("tile"),
        "band",
        "doc_id",
        col("doc_id").alias("label"),
    )


def _build_slice_pairs(members: DataFrame) -> DataFrame:
    """Build one tile per pair of slices in a bucket, skipping pairs within the bucket's largest component."""
    member_hash = xxhash64("bucket", "doc_id")
    other_slices = col("other_slices")
    main_slices = col("main_slices")
    is_main = col("label") == col("main_label")
    slice_id = when(is_main, other_slices + pmod(member_hash, main_slices)).otherwise(
        pmod(member_hash, other_slices)
    )
    n_pairs = when(is_main, other_slices).otherwise(other_slices + main_slices)
    paired = members.withColumn("partner", explode(sequence(lit(0), n_pairs - 1)))
    tile_id = xxhash64(
        "bucket", least(slice_id, "partner"), greatest(slice_id, "partner")
    )
    return paired.select(tile_id.alias("tile"), "band", "doc_id", "label")


def _link_exact_duplicates(sketches: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    duplicated_sets = distinct_sets.where(col("copies") > 1)
    representatives = duplicated_sets.select("digest", col("doc_id").alias("a"))
    doc_digests = sketches.select("digest", col("doc_id").alias("b"))
    return (
        _find_hot_keys(duplicated_sets, "digest", "copies")
        .join(doc_digests, representatives, "digest")
        .select("a", "b")
    )


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    labels = components.select(col("node").alias("doc_id"), "lowest")
    return (
        df.join(labels, "doc_id", "left")
        .withColumn("label", coalesce("lowest", "doc_id"))
        .drop("lowest")
    )


def _prefilter_by_key(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Apply a Bloom filter on the join key. Most rows have no match, so this avoids shuffling them."""
    return df.where(
        bloom_might_contain(col(join_key), keys_df.select(join_key), keys_df.count())
    )


def _find_hot_keys(key_counts: DataFrame, key_col: str, count_col: str) -> HotKeys:
    return HotKeys.from_counts(
        key_counts.select(key_col, count_col),
        key_counts.agg(F.sum(count_col)).first()[0] or 0,
    )


def _compute_sketches(docs: pa.RecordBatch, likeness: SimilarityConfig) -> dict:
    shingle_sets = ShingleSets.of(docs["text"], likeness.shingle_words)
    return {
        "doc_id": docs["doc_id"],
        "n_shingles": shingle_sets.sizes,
        "digest": pa.array(shingle_sets.digests(), pa.binary()),
        "sketch": to_binary(
            shingle_sets.sketches().ravel(), np.arange(docs.num_rows + 1) * REGISTERS
        ),
    }


def _explode_shingles(docs: pa.RecordBatch, likeness: SimilarityConfig) -> dict:
    shingle_sets = ShingleSets.of(docs["text"], likeness.shingle_words)
    doc_idx = segment_ids(shingle_sets.sizes)
    return {
        "doc_id": docs["doc_id"].take(doc_idx),
        "n_shingles": shingle_sets.sizes[doc_idx],
        "shingle": shingle_sets.hashes.view(np.int64),
    }


def _decode_registers(docs: pa.RecordBatch) -> np.ndarray:
    return from_binary(docs["sketch"], np.uint16)[0].reshape(-1, REGISTERS)


def _explode_lsh_bands(docs: pa.RecordBatch, likeness: SimilarityConfig) -> dict:
    band_keys = compute_band_keys(_decode_registers(docs), likeness.threshold)
    n_docs, n_bands = band_keys.shape
    return {
        "doc_id": np.repeat(docs["doc_id"].to_numpy(), n_bands),
        "places": np.repeat(
            docs["n_shingles"].to_numpy() // _SHINGLES_PER_SLOT + 1, n_bands
        ),
        "band": np.tile(np.arange(n_bands, dtype=np.int32), n_docs),
        "bucket": band_keys.ravel(),
    }


def _find_candidates(tiles: pa.RecordBatch, likeness: SimilarityConfig) -> dict:
    """Return members whose sketch is similar to another in the tile. Pairs count only in their first shared band."""
    registers = _decode_registers(tiles)
    band_keys = compute_band_keys(registers, likeness.threshold)
    tile, band, label, sizes = (
        tiles[name].to_numpy() for name in ("tile", "band", "label", "n_shingles")
    )
    tile_offsets = run_offsets(tile)
    tile_end = np.repeat(tile_offsets[1:], np.diff(tile_offsets))

    is_candidate = np.zeros(len(tile), bool)
    rows = np.arange(len(tile))
    for distance in range(1, np.diff(tile_offsets).max()):
        rows = rows[rows + distance < tile_end[rows]]
        a = rows[
            (label[rows] != label[rows + distance])
            & ~(is_candidate[rows] & is_candidate[rows + distance])
        ]
        a = a[(band_keys[a] == band_keys[a + distance]).argmax(axis=1) == band[a]]
        b = a + distance
        may_match = may_reach_threshold(
            likeness.threshold,
            *estimate_jaccard(registers[a], registers[b], sizes[a], sizes[b])
        )
        is_candidate[a[may_match]] = is_candidate[b[may_match]] = True
    return {"tile": tile[is_candidate], "doc_id": tiles["doc_id"].filter(is_candidate)}


def _verify_candidates(tiles: pa.RecordBatch, likeness: SimilarityConfig) -> dict:
    """Check exact Jaccard similarity and link each member to the lowest id in its component within the tile."""
    tiles = tiles.sort_by([("tile", "ascending"), ("doc_id", "ascending")])
    shingle_sets = ShingleSets.of(tiles["text"], likeness.shingle_words)
    sizes = shingle_sets.sizes
    tile_offsets = run_offsets(tiles["tile"].to_numpy())
    root_idx = np.arange(tiles.num_rows)
    for start, stop in zip(tile_offsets, tile_offsets[1:]):
        intersection = shingle_sets.intersections(start, stop)
        union = sizes[start:stop, None] + sizes[start:stop] - intersection
        is_match = (intersection > 0) & (
            100 * intersection >= likeness.min_percent * union
        )
        root_idx[start:stop] = start + label_components(
            stop - start, *np.nonzero(is_match)
        )
    doc_ids = tiles["doc_id"].to_numpy()
    has_edge = doc_ids[root_idx] != doc_ids
    return {"a": doc_ids[root_idx][has_edge], "b": doc_ids[has_edge]}
