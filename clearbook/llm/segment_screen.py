"""Prefilter any number of lines down to the candidate near-duplicates of one block of lines.

An edit changes at most one of a line's disjoint segments and shifts the others by at most one
position. A line within k edits therefore contains all but at most k segments, close to their
original positions. The filter has no false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clearbook.llm.arrays import (
    offsets_from_counts,
    parent_indices,
    concat_ranges,
    run_offsets,
    slices_by_weight,
)
from clearbook.llm.segment_index import segments_needed

_SLICE_BYTES = 1 << 18
# Segments that occur more often than this in a block are not indexed per line.
_COMMON_THRESHOLD = 32


def _iter_line_slices(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[slice, pa.LargeStringArray]]:
    """Yield the line number range and the texts of each batch of lines."""
    offset = 0
    for chunk in pa.chunked_array(texts).cast(pa.large_string()).chunks:
        for batch in slices_by_weight(pc.binary_length(chunk).to_numpy(), _SLICE_BYTES):
            yield slice(offset + batch.start, offset + batch.stop), chunk[batch]
        offset += len(chunk)


def _rolling_hashes(texts: pa.LargeStringArray, size: int) -> np.ndarray:
    """Hash the `size`-character window at each position, using each character's last UTF-8 byte."""
    _, offsets, data = texts.buffers()
    start, stop = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)[
        [0, -1]
    ]
    encoded = np.zeros(stop - start + size + 4, np.uint8)
    encoded[: stop - start] = np.frombuffer(data, np.uint8)[start:stop]
    last_bytes = encoded[:-1][encoded[1:] & 0xC0 != 0x80]
    four_grams = np.ndarray(len(last_bytes) - 3, "<u4", last_bytes, strides=(1,)).copy()
    if size < 4:
        four_grams &= (1 << 8 * size) - 1
    hashes = np.zeros(len(four_grams) - size, np.uint32)
    for offset in (*range(0, size - 4, 4), max(size - 4, 0)):
        hashes += four_grams[offset : offset + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
    return hashes


def _bit_mask(values: np.ndarray) -> np.ndarray:
    return np.uint32(1) << (values & 31)


def _char_lengths(texts: pa.Array) -> np.ndarray:
    return pc.utf8_length(texts).to_numpy().astype(np.int64)


class SegmentPrefilter:
    """Segment index over a block of distinct lines. `suspects` flags lines that may have a match."""

    def __init__(self, texts: pa.Array, chars_per_edit: int):
        self._lengths = _char_lengths(texts)
        self._chars_per_edit = chars_per_edit
        n_required, self._size = segments_needed(self._lengths, chars_per_edit)
        self._most_edits = int(n_required.max()) - 1
        hashes, lines, positions = self._sorted_segments(texts)
        freqs = np.diff(run_offsets(hashes)).astype(np.int32)
        is_rare = np.repeat(freqs <= _COMMON_THRESHOLD, freqs)
        is_shared = np.repeat(freqs > 1, freqs)
        counts = self._lengths // self._size
        self._first = offsets_from_counts(counts + 1)
        self._is_shared = np.zeros(self._first[-1], bool)
        self._is_shared[
            self._first[lines[is_shared]] + positions[is_shared] // self._size
        ] = True
        self._rare = counts - np.bincount(lines[~is_rare], minlength=len(texts))
        # Common segments are only needed for lines with too few rare ones; store them at position -1.
        self.suspects = self._rare < n_required
        common = np.flatnonzero(~is_rare & self.suspects[lines])
        positions[common[run_offsets(hashes[common])[:-1]]] = -1
        is_indexed = is_rare | (positions < 0)
        self._hashes = hashes[is_indexed]
        self._lines = lines[is_indexed]
        self._places = positions[is_indexed]
        del hashes, lines, positions, freqs
        bits = len(self._hashes).bit_length()
        self._shift = 32 - bits
        buckets = self._hashes >> self._shift
        self._starts = np.zeros((1 << bits) + 1, np.int32)
        np.add.at(self._starts[1:], buckets, np.int32(1))
        np.cumsum(self._starts, dtype=np.int32, out=self._starts)
        self._bloom = np.zeros(1 << bits, np.uint32)
        bloom_masks = np.where(
            self._places < 0, ~np.uint32(0), _bit_mask(self._hashes >> 5)
        )
        for shift in (-self._most_edits, self._most_edits):
            bloom_masks |= self._zone_bit(self._hashes, self._places + shift)
        np.bitwise_or.at(self._bloom, buckets, bloom_masks)
        self.suspects |= self._screen(texts, are_own=True)

    def _sorted_segments(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, line number and position of every segment, sorted by hash."""
        counts = self._lengths // self._size
        offsets = offsets_from_counts(counts)
        lines = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        positions = np.empty_like(lines)
        entries = np.arange(len(lines), dtype="<u8")
        for batch, batch_texts in _iter_line_slices(texts):
            segment_slice = slice(offsets[batch.start], offsets[batch.stop])
            positions[segment_slice] = self._size * concat_ranges(0, counts[batch])
            starts = (
                np.repeat(offsets_from_counts(self._lengths[batch])[:-1], counts[batch])
                + positions[segment_slice]
            )
            hashes = _rolling_hashes(batch_texts, self._size)[starts]
            entries[segment_slice] |= hashes.astype(np.uint64) << 32
        entries.sort()
        order, hashes = entries.view("<u4").reshape(-1, 2).T
        return hashes.copy(), lines[order], positions[order]

    def _zone_bit(self, hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the Bloom filter bit for each hash and zone (a fixed-width range of positions).

        The possible positions of a shifted segment span at most two zones.
        """
        return _bit_mask(
            hashes + (positions // (2 * self._most_edits + 1)).astype(np.uint32)
        )

    def _probes(
        self, hashes: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, line number and position of each window that passes the Bloom filter."""
        bloom_words = self._bloom.take(hashes >> self._shift, mode="wrap")
        offsets = offsets_from_counts(lengths)
        idx = np.flatnonzero(bloom_words & _bit_mask(hashes >> 5) != 0)
        hashes = hashes[idx]
        lines = parent_indices(np.searchsorted(idx, offsets))
        positions = idx - offsets[lines]
        in_zone = np.flatnonzero(
            bloom_words[idx] & self._zone_bit(hashes, positions) != 0
        )
        return hashes[in_zone], lines[in_zone], positions[in_zone]

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up `hashes` and return the input index and segment index of every match."""
        buckets = (hashes >> self._shift).astype(np.int64)
        starts = self._starts.take(buckets)
        counts = self._starts.take(buckets + 1) - starts
        probe_idx = parent_indices(offsets_from_counts(counts))
        segments = concat_ranges(starts, counts)
        matches = np.flatnonzero(self._hashes.take(segments) == hashes[probe_idx])
        return probe_idx[matches], segments[matches]

    def _screen(self, texts: pa.Array, are_own: bool) -> np.ndarray:
        lengths = _char_lengths(texts)
        is_candidate = np.zeros(len(texts), bool)

        def get_max_edits(lines: np.ndarray, targets: np.ndarray) -> np.ndarray:
            return (
                np.maximum(lengths[lines], self._lengths[targets])
                // self._chars_per_edit
            )

        for batch, batch_texts in _iter_line_slices(texts):
            hashes = _rolling_hashes(batch_texts, self._size)
            hashes, lines, probe_positions = self._probes(hashes, lengths[batch])
            lines += batch.start
            if are_own:
                # Skip segments that occur only once, as they would only match themselves.
                segment_idx, remainder = np.divmod(probe_positions, self._size)
                to_probe = np.flatnonzero(
                    (remainder > 0) | self._is_shared[self._first[lines] + segment_idx]
                )
                hashes, lines, probe_positions = (
                    hashes[to_probe],
                    lines[to_probe],
                    probe_positions[to_probe],
                )
            probe_idx, segments = self._find(hashes)
            lines, positions = lines[probe_idx], self._places.take(segments)
            shift = probe_positions[probe_idx] - positions
            is_candidate[lines[positions < 0]] = True
            in_range = np.flatnonzero(
                (np.abs(shift) <= self._most_edits) & (positions >= 0)
            )
            lines, targets, shift = (
                lines[in_range],
                self._lines[segments[in_range]],
                shift[in_range],
            )
            length_diff = lengths[lines] - self._lengths[targets]
            is_feasible = np.abs(shift) + np.abs(length_diff - shift) <= get_max_edits(
                lines, targets
            )
            if are_own:
                is_feasible &= lines != targets
            pairs, n_shared = np.unique(
                lines[is_feasible] << 32 | targets[is_feasible], return_counts=True
            )
            lines, targets = pairs >> 32, pairs & 0xFFFFFFFF
            has_min_overlap = n_shared >= self._rare[targets] - get_max_edits(
                lines, targets
            )
            is_candidate[lines[has_min_overlap]] = self.suspects[
                targets[has_min_overlap]
            ] = True
        return is_candidate

    def may_be_near(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the external `texts` that may match a line in this block.

        Also flags the corresponding lines of this block in `suspects`.
        """
        return self._screen(texts, are_own=False)
