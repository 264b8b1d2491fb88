"""Deficit round-robin scheduling of token queues, in a closed form that can start at any window.

Each queue gets one turn per window. A queue is credited its weighted share of the capacity left by earlier
queues, sends the integer part of that credit, and carries the fractional part to the next window as its
deficit. Let ``w`` be a queue's weight, ``R`` the total capacity offered to it so far, and ``W`` the combined weight
of this and all later queues. It has then sent ``R * w // W`` tokens and carries a deficit of ``R * w % W / W``.
Each partition can therefore compute the exact deficits at the start of its first window without simulating
earlier windows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from storymill.llm.arrays import lengths_to_offsets


@dataclass(frozen=True)
class RoundRobin:
    """A deficit round-robin schedule.

    ``phases[p, q]`` is the number of tokens queue ``q`` sends in phase ``p``. A phase ends when a queue is exhausted.
    """

    phases: np.ndarray
    window: int

    @classmethod
    def plan(
        cls, sizes: Sequence[int], weights: Sequence[float], window: int
    ) -> "RoundRobin":
        """Build a schedule that drains all queues. Zero-weight queues are served last, in proportion to size."""
        remaining, phases = list(sizes), []
        while any(remaining):
            shares = [
                Fraction(weight) if size else 0
                for size, weight in zip(remaining, weights)
            ]
            shares = shares if any(shares) else remaining
            phase_duration = min(
                Fraction(size) / share
                for size, share in zip(remaining, shares)
                if share
            )
            phases.append([int(phase_duration * share) for share in shares])
            remaining = [size - sent for size, sent in zip(remaining, phases[-1])]
        return cls(np.array(phases, np.int64).reshape(len(phases), len(sizes)), window)

    def turns(
        self, queue: int, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the turns in which a queue sends its tokens in the range ``[start, stop)``.

        Returns each turn's offset in the queue, offset in the packed stream, and length.
        """
        first_window, last_window = self._window_of(queue, np.array([start, stop - 1]))
        if last_window - first_window < stop - start:
            windows = np.arange(first_window, last_window + 1)
        else:
            # A low-weight queue skips most windows while its deficit accumulates.
            windows = np.unique(self._window_of(queue, np.arange(start, stop)))
        earlier_before, queue_starts = self._sent(queue, windows * self.window)
        earlier_after, queue_ends = self._sent(queue, (windows + 1) * self.window)
        stream_offsets = windows * self.window + earlier_after - earlier_before
        lengths = queue_ends - queue_starts
        return (
            queue_starts[lengths > 0],
            stream_offsets[lengths > 0],
            lengths[lengths > 0],
        )

    def _sent(
        self, queue: int, prefix_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the tokens sent by earlier queues and by this queue in each prefix of the packed stream."""
        earlier_sent = np.zeros_like(prefix_lengths)
        queue_sent = np.zeros_like(prefix_lengths)
        for weights, phase_start in zip(
            self.phases, lengths_to_offsets(self.phases.sum(axis=1))
        ):
            suffix_weights = _suffix_sums(weights)
            total_capacity = capacity = np.clip(
                prefix_lengths - phase_start, 0, suffix_weights[0]
            )
            for earlier_queue in np.flatnonzero(weights[:queue]):
                capacity = capacity - _exact_mul_div(
                    capacity, weights[earlier_queue], suffix_weights[earlier_queue]
                )
            earlier_sent += total_capacity - capacity
            queue_sent += _exact_mul_div(
                capacity, weights[queue], max(suffix_weights[queue], 1)
            )
        return earlier_sent, queue_sent

    def _window_of(self, queue: int, token_offsets: np.ndarray) -> np.ndarray:
        """Return the index of the window in which the queue sends each token. This is the inverse of ``_sent``."""
        phase_starts = lengths_to_offsets(self.phases.sum(axis=1))
        sent_before = lengths_to_offsets(self.phases[:, queue])
        phase_ids = np.searchsorted(sent_before, token_offsets, "right") - 1
        prefix_lengths = np.zeros_like(token_offsets)
        for phase in np.unique(phase_ids):
            weights = self.phases[phase]
            in_phase = phase_ids == phase
            suffix_weights = _suffix_sums(weights)
            capacity = -_exact_mul_div(
                sent_before[phase] - token_offsets[in_phase] - 1,
                suffix_weights[queue],
                weights[queue],
            )
            for earlier_queue in np.flatnonzero(weights[:queue])[::-1]:
                capacity = (
                    _exact_mul_div(
                        capacity - 1,
                        suffix_weights[earlier_queue],
                        suffix_weights[earlier_queue + 1],
                    )
                    + 1
                )
            prefix_lengths[in_phase] = phase_starts[phase] + capacity
        return (prefix_lengths - 1) // self.window


def _suffix_sums(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values[::-1])[::-1]


def _exact_mul_div(values: np.ndarray, numerator: int, denominator: int) -> np.ndarray:
    """Compute ``values * numerator // denominator`` exactly, even if the product overflows 64 bits.

    The residual of the floating-point estimate is small, so wraparound integer arithmetic computes it correctly.
    """
    estimate = (values * (numerator / denominator)).astype(np.int64)
    return estimate + (values * numerator - estimate * denominator) // denominator
