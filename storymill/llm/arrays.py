"""NumPy helpers for ragged arrays, stored as a flat array of values plus segment offsets."""

import numpy as np
import pyarrow as pa

# An odd 64-bit multiplier (the golden ratio), and the two multipliers of the SplitMix64 finaliser.
ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the unsigned integers along the last axis."""
    hashes = np.zeros(rows.shape[:-1], np.uint64)
    for column in np.moveaxis(rows, -1, 0):
        hashes += column
        hashes *= ODD_MULTIPLIER
    return hashes


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial rolling hash of each window of 64-bit hashes. Cost is independent of ``window_size``."""
    num_windows = len(values) - window_size + 1
    if num_windows <= 0:
        return np.zeros(0, np.uint64)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), ODD_MULTIPLIER, np.uint64)),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(
        np.full(num_windows, pow(ODD_MULTIPLIER, -1, 1 << 64), np.uint64)
    )
    return mix64(
        (prefix_sums[window_size:] - prefix_sums[:num_windows]) * inverse_powers
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal on all keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component, given undirected edges ``(src, dst)``."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((next_labels := labels[labels]) != labels).any():
            labels = next_labels
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def from_binary(
    array: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow binary or string array to flat ``dtype`` values and row offsets. Nulls become empty rows."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one row of bytes per segment."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one row per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)
