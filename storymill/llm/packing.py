"""Pack documents into training sequences that each follow the target source mix.

Each source's documents form a queue in seeded hash order. Deficit round-robin (see ``round_robin``) fills
successive windows from the queues. The queues are concatenated and split into equal partitions, so a large
source is distributed across many tasks. The result does not depend on the partition boundaries.
"""

import math
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from storymill.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
    to_binary,
    to_lists,
)
from storymill.llm.frames import (
    Batches,
    select_id_and_text,
    map_batches,
    map_grouped_batches,
    sum_by_source,
    compute_partition_offsets,
    materialize_to_storage,
)
from storymill.llm.round_robin import RoundRobin
from storymill.llm.tokenizing import ID_TYPE, PART_BYTES, Vocabulary, sort_and_tokenize

SEQUENCE_LENGTH = 1024

_PIECES_SCHEMA = "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, input_ids array<int>, "
    "doc_ids array<long>, starts array<long>, lengths array<long>"
)


def pack_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = SEQUENCE_LENGTH,
    weights: Mapping[str | None, float] | None = None,
    window_sequences: int = 1,
    seed: int = 0,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Split documents into pieces and assign each piece a position in a sequence of ``length`` tokens.

    Returns ``doc_id``, ``source``, ``start`` and ``length`` within the document, ``doc_tokens``, ``sequence_id``,
    ``offset`` within the sequence, and ``ids`` as little-endian 32-bit integers. Every token is in exactly one
    piece, and every sequence except the last is full.

    ``weights`` are the target source proportions and default to each source's share of all tokens. When a source
    is exhausted, its share is redistributed to the others. Sources without a weight come last. Each window of
    ``window_sequences`` sequences matches the proportions to within a few tokens; set it to the training batch
    size to split documents less often.

    Each row is a document, even with a null or duplicate ``doc_id``. A null or empty text yields only the end token.
    Null is treated as a separate source. Other columns are ignored. Empty input produces empty output.
    """
    if length < 1 or window_sequences < 1:
        raise ValueError("length and window_sequences must be positive")
    if not all(0 <= weight < math.inf for weight in (weights or {}).values()):
        raise ValueError("weights must be finite and not negative")
    sort_keys = [
        col("source").asc_nulls_last(),
        xxhash64(lit(seed), "doc_id", "text"),
        "doc_id",
    ]
    texts = select_id_and_text(docs, col("source").cast("string"))
    tokenized = materialize_to_storage(
        sort_and_tokenize(
            texts, sort_keys, vocabulary, as_bytes=True, part_bytes=part_bytes
        )
    )

    token_counts = sum_by_source(tokenized, "n_tokens")
    sources = pa.array(list(token_counts), pa.string())
    sizes = list(token_counts.values())
    queue_weights = (
        sizes
        if weights is None
        else [weights.get(source, 0) for source in token_counts]
    )
    schedule = RoundRobin.plan(sizes, queue_weights, length * window_sequences)
    queue_starts = lengths_to_offsets(np.array(sizes, np.int64))
    part_starts = compute_partition_offsets(
        tokenized.groupBy("part").agg(F.sum("n_tokens")).collect()
    )

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            queue_indices = pc.index_in(batch["source"], sources).to_numpy()
            part_ids = batch["part"].to_numpy()
            part_offsets = batch["part_offset"].to_numpy()
            offset_deltas = (
                part_offsets - lengths_to_offsets(batch["n_tokens"].to_numpy())[:-1]
            )
            run_bounds = run_offsets(queue_indices, part_ids, offset_deltas)
            for start, stop in zip(run_bounds, run_bounds[1:]):
                queue_idx = queue_indices[start]
                queue_offset = (
                    part_starts[part_ids[start]]
                    + part_offsets[start]
                    - queue_starts[queue_idx]
                )
                yield _split_into_pieces(
                    batch.slice(start, stop - start),
                    queue_idx,
                    queue_offset,
                    schedule,
                    length,
                )

    return map_batches(tokenized, split_batches, _PIECES_SCHEMA)


def _split_into_pieces(
    docs: pa.RecordBatch,
    queue_idx: int,
    queue_offset: int,
    schedule: RoundRobin,
    length: int,
) -> pa.RecordBatch:
    """Split one queue's consecutive documents, starting at ``queue_offset``, at turn and sequence boundaries."""
    token_ids, doc_offsets = from_binary(docs["tokens"], ID_TYPE)
    turn_starts, turn_positions, turn_lengths = schedule.turns(
        queue_idx, queue_offset, queue_offset + len(token_ids)
    )

    # A round-robin turn that crosses a sequence boundary produces one span per sequence.
    n_spans = (
        (turn_positions + turn_lengths - 1) // length - turn_positions // length + 1
    )
    span_positions = np.maximum(
        np.repeat(turn_positions, n_spans),
        concat_ranges(turn_positions // length, n_spans) * length,
    )
    span_starts = span_positions + np.repeat(
        turn_starts - queue_offset - turn_positions, n_spans
    )

    piece_offsets = np.union1d(doc_offsets, np.clip(span_starts, 0, len(token_ids)))
    starts = piece_offsets[:-1]
    doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
    span_idx = np.searchsorted(span_starts, starts, "right") - 1
    output_positions = span_positions[span_idx] + starts - span_starts[span_idx]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "source": docs["source"].take(doc_idx),
            "start": starts - doc_offsets[doc_idx],
            "length": np.diff(piece_offsets),
            "doc_tokens": docs["n_tokens"].take(doc_idx),
            "sequence_id": output_positions // length,
            "offset": output_positions % length,
            "ids": to_binary(token_ids, piece_offsets),
        }
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate the pieces into one row per training sequence.

    Returns ``sequence_id``, ``n_tokens`` (excluding padding), ``input_ids`` and the per-piece arrays ``doc_ids``,
    ``starts`` and ``lengths``. A short sequence is padded to ``length`` unless its token count is a power of two.
    """
    projected = pieces.select("sequence_id", "offset", "doc_id", "start", "ids")
    return map_grouped_batches(
        projected,
        "sequence_id",
        partial(_assemble_sequence_batch, pad_id=pad_id, length=length),
        _SEQUENCES_SCHEMA,
    )


def _assemble_sequence_batch(pieces: pa.RecordBatch, pad_id: int, length: int) -> dict:
    pieces = pieces.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
    token_ids, piece_offsets = from_binary(pieces["ids"], ID_TYPE)
    sequence_offsets = run_offsets(pieces["sequence_id"].to_numpy())
    n_tokens = segment_sums(np.diff(piece_offsets), sequence_offsets)
    pad_lengths = np.where(n_tokens & (n_tokens - 1), length - n_tokens, 0)
    padded_ids = np.insert(
        token_ids, np.repeat(piece_offsets[sequence_offsets[1:]], pad_lengths), pad_id
    )
    return {
        "sequence_id": pieces["sequence_id"].take(sequence_offsets[:-1]),
        "n_tokens": n_tokens,
        "input_ids": to_lists(padded_ids, lengths_to_offsets(n_tokens + pad_lengths)),
        "doc_ids": to_lists(pieces["doc_id"], sequence_offsets),
        "starts": to_lists(pieces["start"], sequence_offsets),
        "lengths": to_lists(np.diff(piece_offsets), sequence_offsets),
    }
