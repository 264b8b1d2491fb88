"""Shingle sets and their HyperMinHash sketches.

Based on Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017). The leading bits of a shingle's hash select
a bucket. Each bucket's minimum hash is stored in a 16-bit register as its leading-zero count and the next few bits,
like a small floating-point number. To support LSH banding of short texts, an empty bucket copies the register of
another, as in Shrivastava, "Optimal densification for fast and accurate minwise hashing" (2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from storymill.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    hash_rows,
    run_offsets,
    segment_ids,
    rolling_hashes,
)
from storymill.llm.words import Words

_BUCKET_BITS = 7
REGISTERS = 1 << _BUCKET_BITS

# Register layout, from the high bit down: densified flag, 5-bit rank (leading zeros plus one), mantissa.
_DENSIFIED_FLAG = 1 << 15
_MAX_RANK = 31
_MANTISSA_BITS = 10

# Allowed fraction of pairs exactly at the threshold that match in no band; it drops steeply for more similar pairs.
_MAX_FALSE_NEGATIVE_RATE = 1e-4
# A candidate pair is verified unless its estimate is this many standard errors below the threshold.
_MARGIN_STD_ERRORS = 5
_COLUMNS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class ShingleSets:
    """The sorted 64-bit hashes of each text's distinct word shingles, after ASCII lowercasing.

    A text shorter than the shingle size yields one shingle of all its words. A text without words yields none.
    """

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        words = Words.of(texts, lower=True)
        word_hashes = words.hashes()
        lengths = words.counts
        hashes_by_start = np.zeros(len(word_hashes), np.uint64)
        window_hashes = rolling_hashes(word_hashes, shingle_size)
        hashes_by_start[: len(window_hashes)] = window_hashes
        for length in range(1, shingle_size):
            starts = words.offsets[:-1][lengths == length]
            hashes_by_start[starts] = mix64(
                hash_rows(word_hashes[starts[:, None] + np.arange(length)])
            )

        shingle_counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
        hashes = hashes_by_start[concat_ranges(words.offsets[:-1], shingle_counts)]
        offsets = lengths_to_offsets(shingle_counts)
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:stop].sort()
        distinct_indices = run_offsets(segment_ids(shingle_counts), hashes)[:-1]
        return cls(hashes[distinct_indices], np.searchsorted(distinct_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:stop])
            for start, stop in zip(self.offsets, self.offsets[1:])
        ]

    def intersections(self, start: int, stop: int) -> np.ndarray:
        """Return the matrix of intersection sizes for sets ``start:stop``. Only off-diagonal entries are valid."""
        offsets = self.offsets[start : stop + 1]
        hashes = self.hashes[offsets[0] : offsets[-1]]
        sort_order = np.argsort(hashes)
        doc_freqs = np.diff(run_offsets(hashes[sort_order]))
        rows = segment_ids(np.diff(offsets))[
            sort_order[np.repeat(doc_freqs > 1, doc_freqs)]
        ]
        columns = segment_ids(doc_freqs[doc_freqs > 1])

        intersection_sizes = np.zeros((stop - start, stop - start), np.int64)
        block_offsets = run_offsets(columns // _COLUMNS_PER_PRODUCT)
        for lo, hi in zip(block_offsets, block_offsets[1:]):
            membership = np.zeros(
                (stop - start, columns[hi - 1] - columns[lo] + 1), np.float32
            )
            membership[rows[lo:hi], columns[lo:hi] - columns[lo]] = 1
            intersection_sizes += (membership @ membership.T).astype(np.int64)
        return intersection_sizes

    def sketches(self) -> np.ndarray:
        """Return one row of registers per set, all zeros for an empty set."""
        set_ids = segment_ids(self.sizes)
        bucket_ids = (self.hashes >> (64 - _BUCKET_BITS)).astype(np.int64)
        min_indices = run_offsets(set_ids, bucket_ids)[:-1]
        fraction = np.maximum(
            (self.hashes[min_indices] << _BUCKET_BITS >> 11) / 2.0**53, 2.0**-_MAX_RANK
        )
        significand, exponent = np.frexp(fraction)
        mantissa = ((2 * significand - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
        sparse_registers = np.zeros((len(self.sizes), REGISTERS), np.uint16)
        sparse_registers[set_ids[min_indices], bucket_ids[min_indices]] = (
            1 - exponent
        ) << _MANTISSA_BITS | mantissa
        return _densify(sparse_registers)


def _densify(sparse_registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own fixed probe sequence."""
    probe_order = (
        mix64(np.arange(1, REGISTERS**2 + 1, dtype=np.uint64))
        .reshape(REGISTERS, REGISTERS)
        .argsort(axis=0)
    )
    registers = sparse_registers.copy()
    row, bucket = np.nonzero(
        (sparse_registers == 0) & sparse_registers.any(axis=1, keepdims=True)
    )
    for source_buckets in probe_order:
        source_values = sparse_registers[row, source_buckets[bucket]]
        registers[row, bucket] = source_values | _DENSIFIED_FLAG
        row = row[source_values == 0]
        bucket = bucket[source_values == 0]
    return registers


def registers_per_band(threshold: float) -> int:
    """Return the largest band size within the false negative limit at ``threshold``, e.g. 5 (25 bands) at 0.8."""
    band_sizes = range(1, REGISTERS + 1)
    return max(
        (
            n
            for n in band_sizes
            if (1 - threshold**n) ** (REGISTERS // n) <= _MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def compute_band_keys(sketches: np.ndarray, threshold: float) -> np.ndarray:
    """Return a signed 64-bit key for each LSH band of each sketch."""
    band_size = registers_per_band(threshold)
    num_bands = REGISTERS // band_size
    hashes = hash_rows(
        sketches[:, : num_bands * band_size].reshape(-1, num_bands, band_size)
    )
    return mix64(hashes + np.arange(num_bands, dtype=np.uint64)).view(np.int64)


def estimate_collisions(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed. Two minima collide if they fall into the same
    mantissa step, and the step width halves with each additional leading zero.
    """
    rate_a = size_a[:, None] / REGISTERS
    rate_b = size_b[:, None] / REGISTERS
    lower_bounds = 2.0 ** -np.arange(1, _MAX_RANK + 1)
    survival_probs = np.exp(-(rate_a + rate_b) * lower_bounds)
    joint_density = (
        rate_a * rate_b / (rate_a + rate_b) * (survival_probs - survival_probs**2)
    )
    return (
        REGISTERS * (joint_density * lower_bounds).sum(axis=1) / (1 << _MANTISSA_BITS)
    )


def estimate_jaccard(
    a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's collision-corrected Jaccard estimate and the number of buckets it is based on."""
    filled_buckets = np.count_nonzero((a & b) < _DENSIFIED_FLAG, axis=1)
    matches = np.count_nonzero((a == b) & (a < _DENSIFIED_FLAG), axis=1)
    return (
        matches - estimate_collisions(size_a, size_b)
    ) / filled_buckets, filled_buckets


def may_reach_threshold(
    threshold: float, estimate: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    """Return whether the true similarity could reach ``threshold``, given the margin of error for ``buckets``."""
    variance = max(threshold * (1 - threshold), 1 / REGISTERS)
    return estimate >= threshold - _MARGIN_STD_ERRORS * np.sqrt(variance / buckets)
