"""Overlapping k-means clustering that scales to any number of clusters with a bounded model size.

Up to ``_MAX_CODEBOOK`` clusters this is plain k-means. Beyond that, each additional codebook is fitted to the
residuals of the previous ones, and a centroid is the sum of one entry per codebook (residual quantisation). Three
codebooks can represent a billion clusters.
"""

import math
from dataclasses import dataclass

import numpy as np

_MAX_CODEBOOK = 1024
_KMEANS_ITERATIONS = 8
_ROWS_PER_BLOCK = 512
_CLIQUE_SEEDS = 2048
_MIN_CLIQUE_SAMPLE = 16
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class Clusters:
    """A residual k-means model, with codebooks ordered from coarsest to finest."""

    codebooks: list[np.ndarray]

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_clusters: int, max_codebook: int = _MAX_CODEBOOK
    ) -> "Clusters":
        """Fit approximately ``num_clusters`` clusters to the sample, which must be in random order."""
        num_levels = max(1, math.ceil(math.log(num_clusters, max_codebook)))
        codebook_size = min(math.ceil(num_clusters ** (1 / num_levels)), len(sample))
        codebooks = []
        for _ in range(num_levels):
            centroids = sample[:codebook_size].copy()
            for _ in range(_KMEANS_ITERATIONS):
                assignments = cls([centroids]).nearest(sample, 1)[:, 0]
                sums = np.stack(
                    [
                        np.bincount(assignments, column, codebook_size)
                        for column in sample.T
                    ],
                    axis=1,
                )
                cluster_sizes = np.bincount(assignments, minlength=codebook_size)[
                    :, None
                ]
                np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
            codebooks.append(centroids)
            sample = np.roll(sample - centroids[assignments], codebook_size, axis=0)
        return cls(codebooks)

    def nearest(self, vectors: np.ndarray, top_k: int) -> np.ndarray:
        """Return the ids of each vector's ``top_k`` nearest clusters, or of all clusters if there are fewer."""
        starts = range(0, len(vectors), _ROWS_PER_BLOCK)
        return np.vstack(
            [
                self._nearest(vectors[start : start + _ROWS_PER_BLOCK], top_k)
                for start in starts
            ]
        )

    def _nearest(self, vectors: np.ndarray, top_k: int) -> np.ndarray:
        rows = np.arange(len(vectors))[:, None]
        ids = np.zeros((len(vectors), 1), np.int64)
        residuals = vectors[:, None, :]
        for codebook in self.codebooks:
            flat = residuals.reshape(-1, vectors.shape[1])
            distances = (
                np.square(flat).sum(axis=1)[:, None]
                - 2 * flat @ codebook.T
                + np.square(codebook).sum(axis=1)
            )
            distances = distances.reshape(len(vectors), -1)
            beam_width = min(top_k, distances.shape[1])
            parent, entry = np.divmod(
                np.argpartition(distances, beam_width - 1, axis=1)[:, :beam_width],
                len(codebook),
            )
            ids = ids[rows, parent] * len(codebook) + entry
            residuals = residuals[rows, parent] - codebook[entry]
        return ids


def deduplicate_sample(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Drop unit vectors whose cosine similarity to any earlier vector is at least ``min_cosine``.

    Otherwise k-means would place many centroids in a large near-duplicate group and split its pairs across clusters.
    """
    is_first = np.ones(len(sample), bool)
    for start in range(0, len(sample), _ROWS_PER_BLOCK):
        stop = start + _ROWS_PER_BLOCK
        is_similar = sample[start:stop] @ sample[:stop].T >= min_cosine
        is_first[start:stop] = ~np.tril(is_similar, start - 1).any(axis=1)
    return sample[is_first]


@dataclass(frozen=True)
class Crowds:
    """Large cliques of near-duplicate vectors, which clustering cannot split without separating similar pairs.

    Each clique is a ball whose radius is half the angular similarity threshold, so by the triangle inequality
    every pair of its members meets the threshold.
    """

    centres: np.ndarray
    min_dot: float

    @classmethod
    def find(
        cls, sample: np.ndarray, min_cosine: float, min_fraction: float
    ) -> "Crowds":
        """Find cliques covering over ``min_fraction`` of a sample of unit vectors, which must be in random order."""
        centroids = []
        is_unassigned = np.ones(len(sample), bool)
        size_threshold = max(min_fraction * len(sample), _MIN_CLIQUE_SAMPLE)
        for start in range(0, min(len(sample), _CLIQUE_SEEDS), _ROWS_PER_BLOCK):
            is_similar = (
                sample[start : start + _ROWS_PER_BLOCK] @ sample.T >= min_cosine
            )
            for is_member in is_similar[is_similar.sum(axis=1) > size_threshold]:
                if np.count_nonzero(is_member & is_unassigned) > size_threshold:
                    vector_sum = sample[is_member & is_unassigned].sum(
                        axis=0, dtype=np.float64
                    )
                    centroids.append(vector_sum / np.linalg.norm(vector_sum))
                    is_unassigned &= ~is_member
        half_angle = math.acos(min_cosine) / 2
        return cls(
            np.reshape(centroids, (-1, sample.shape[1])),
            math.cos(half_angle) + _ROUNDING_MARGIN,
        )

    def holding(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 1-based index of the first clique containing each float64 unit vector, or 0 if there is none."""
        return np.column_stack(
            [np.zeros(len(vectors), bool), vectors @ self.centres.T >= self.min_dot]
        ).argmax(axis=1)
