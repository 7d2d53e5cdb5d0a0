"""Helpers for ragged arrays within a task.

Lists are stored as flat `values` plus `offsets`: list i is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


def offsets_from_counts(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Compute the offsets of consecutive lists from their lengths."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + count - 1`."""
    offsets = offsets_from_counts(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than `np.unique` for hashes."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight at most `limit`. Oversized elements get their own."""
    offsets, start = offsets_from_counts(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flat values of an Arrow list array, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return offsets_from_counts(lengths), lists.flatten().to_numpy(zero_copy_only=False)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Align batches sorted by `keys` to group boundaries, yielding each with its group offsets.

    Unlike a grouped map, this lets one numpy call process thousands of small groups.
    """
    pending = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        offsets = run_offsets(*(rows[key].to_numpy() for key in keys))[:-1]
        if len(offsets) > 1:
            yield rows[: offsets[-1]], offsets
        pending = rows[offsets[-1] :]
    if pending is not None:
        yield pending, np.array([0, pending.num_rows])


def split_by_offsets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Split a flat array into one view per list."""
    return [values[start:stop] for start, stop in pairwise(offsets.tolist())]


class HashIndex:
    """A static set of hashes, optimized for lookups that mostly miss."""

    SLOTS = 1 << 20

    def __init__(self, keys: np.ndarray):
        self.keys = distinct(keys)
        self._occupied = np.zeros(self.SLOTS, bool)
        self._occupied[self._slots(self.keys)] = True

    def __len__(self) -> int:
        return len(self.keys)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (self.SLOTS - 1)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matches in `hashes` and their indices in `self.keys`."""
        positions = np.flatnonzero(self._occupied[self._slots(hashes)])
        key_indices = np.searchsorted(self.keys, hashes[positions]).clip(
            max=len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == hashes[positions]
        return positions[is_match], key_indices[is_match]
