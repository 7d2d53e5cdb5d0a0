"""Exact edit-distance self-join within a task, with a threshold proportional to line length.

A line that allows k edits has k + 1 disjoint segments indexed, so every near-duplicate contains at
least one of them. The index is probed at every position of every line. Lines that share a segment
are filtered by length, character counts and a vectorised byte comparison before being verified
with the banded edit distance.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clearbook.llm.arrays import (
    offsets_from_counts,
    distinct,
    parent_indices,
    concat_ranges,
    run_offsets,
    slices_by_weight,
)
from clearbook.llm.edit_distance import code_points, is_within_edit_distance
from clearbook.llm.words import SLICE_BYTES

# Two 64-bit words, at one byte per character.
_MAX_SEGMENT = 16
_SLICE_CHARS = 1 << 16
# Below this many pairs, verifying each one is faster than running the vectorised filter.
_BULK_PAIRS = 24
# Cache limit for non-matching pairs, cached to avoid rechecking them for each shared segment.
_MAX_CACHED_PAIRS = 1 << 19


def segments_needed(lengths: np.ndarray, chars_per_edit: int) -> tuple[np.ndarray, int]:
    """Return per-line segment counts that guarantee one intact segment, and a size that fits all."""
    # The longest possible match allows one edit per `chars_per_edit - 1` characters of this line.
    n_required = lengths // (chars_per_edit - 1) + 1
    return n_required, min(int((lengths // n_required).min()), _MAX_SEGMENT)


def _bin_counts(bins: np.ndarray, lengths: np.ndarray, n_bins: int) -> np.ndarray:
    """Return a histogram of `bins` for each consecutive line, with counts modulo 256."""
    flat_idx = np.repeat(np.arange(len(lengths)) * n_bins, lengths) + bins
    return (
        np.bincount(flat_idx, minlength=len(lengths) * n_bins)
        .astype(np.int8)
        .reshape(-1, n_bins)
    )


def _l1_lower_bound(
    counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the L1 distance between the histograms of each pair of lines."""
    return (
        np.abs(counts[left] - counts[right]).view(np.uint8).sum(axis=1, dtype=np.int64)
    )


class _LineIndex:
    """Segment index over lines of similar length.

    Each entry is a segment hash with the line number packed into its low bits.
    """

    def __init__(self, texts: pa.Array, chars_per_edit: int):
        self._texts = texts
        self._chars_per_edit = chars_per_edit
        self._lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self._bounds = offsets_from_counts(self._lengths)
        self._needed, self._size = segments_needed(self._lengths, chars_per_edit)
        self._line_mask = np.uint64((1 << len(texts).bit_length()) - 1)
        self._bytes = np.zeros(self._bounds[-1] + _MAX_SEGMENT, np.uint8)
        self._eight_at = np.ndarray(
            len(self._bytes) - 7, "<u8", self._bytes, strides=(1,)
        )
        self._distant: set[int] = set()
        bits = min(max(int(self._lengths.min()).bit_length() - 2, 6), 12)
        self._singles = np.empty((len(texts), 64), np.int8)
        self._pairs = np.empty((len(texts), 1 << bits), np.int8)
        self._fits_bytes = np.empty(len(texts), bool)
        for batch in slices_by_weight(self._lengths, _SLICE_CHARS):
            offsets, chars = code_points(texts[batch].to_pylist())
            self._fits_bytes[batch] = np.maximum.reduceat(chars, offsets[:-1]) < 256
            self._bytes[self._bounds[batch.start] : self._bounds[batch.stop]] = chars
            prev_chars = np.roll(chars, 1)
            prev_chars[offsets[:-1]] = 0
            bigrams = chars * np.uint32(0x9E3779B1) + prev_chars * np.uint32(0x85EBCA6B)
            self._singles[batch] = _bin_counts(chars & 63, self._lengths[batch], 64)
            self._pairs[batch] = _bin_counts(
                bigrams >> 32 - bits, self._lengths[batch], 1 << bits
            )
        self.repeats = np.zeros(len(texts), bool)

    def _hashes(self, positions: np.ndarray | slice) -> np.ndarray:
        """Hash the segments starting at `positions`, using the low byte of each character."""
        hashes = self._eight_at[positions] * np.uint64(0x9E3779B97F4A7C15)
        if self._size <= 8:
            return hashes << np.uint64(64 - 8 * self._size)
        hashes += self._eight_at[self._size - 8 :][positions] * np.uint64(
            0xBF58476D1CE4E5B9
        )
        return hashes

    def _entries(self, hashes: np.ndarray, lines: np.ndarray) -> np.ndarray:
        return hashes & ~self._line_mask | lines.view(np.uint64)

    def _line_of(self, entries: np.ndarray) -> np.ndarray:
        return (entries & self._line_mask).view(np.int64)

    def segments(self, is_indexed: np.ndarray) -> np.ndarray:
        """Return sorted entries for the required number of rarest segments of each indexed line."""
        counts = self._lengths // self._size * is_indexed
        offsets = offsets_from_counts(counts)
        entries = np.empty(offsets[-1], np.uint64)
        for batch in slices_by_weight(counts, _SLICE_CHARS):
            lines = batch.start + parent_indices(offsets_from_counts(counts[batch]))
            hashes = self._hashes(
                self._bounds[lines] + self._size * concat_ranges(0, counts[batch])
            )
            entries[offsets[batch.start] : offsets[batch.stop]] = self._entries(
                hashes, lines
            )
        entries.sort()
        freqs = np.diff(run_offsets(entries & ~self._line_mask)).astype(np.int32)
        entries = entries[
            np.argsort(self._line_of(entries) << 32 | np.repeat(freqs, freqs))
        ]
        return distinct(entries[concat_ranges(offsets[:-1], self._needed * is_indexed)])

    def probes(self, segments: np.ndarray) -> np.ndarray:
        """Return sorted entries for every position that matches one of another line's `segments`."""
        bits = len(segments).bit_length() + 4
        occupied = np.zeros(1 << bits, bool)
        shift = np.uint64(64 - bits)
        matches = []
        occupied[(segments >> shift).view(np.int64)] = True
        for batch in slices_by_weight(self._lengths, _SLICE_CHARS):
            offsets = self._bounds[batch.start : batch.stop + 1]
            hashes = self._hashes(slice(offsets[0], offsets[-1]))
            positions = np.flatnonzero(occupied.take((hashes >> shift).view(np.int64)))
            lines = batch.start + parent_indices(
                np.searchsorted(positions, offsets - offsets[0])
            )
            entries = distinct(self._entries(hashes[positions], lines))
            first = np.searchsorted(segments, entries & ~self._line_mask)
            # At most one of the first two segments with this hash can belong to the line itself.
            diff_bits = segments.take([first, first + 1], mode="clip") ^ entries
            matches.append(
                entries[((diff_bits > 0) & (diff_bits <= self._line_mask)).any(axis=0)]
            )
        return distinct(np.concatenate(matches))

    def among(self, entries: np.ndarray, is_selected: np.ndarray) -> np.ndarray:
        """Filter `entries` to those of the selected lines."""
        return entries[is_selected[self._line_of(entries)]]

    def _candidates(
        self, queries: np.ndarray, targets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield pairs of lines that share a hash, packed as `later << 32 | earlier`.

        A later line is skipped once it has been flagged as a duplicate.
        """
        start = np.searchsorted(targets, queries & ~self._line_mask)
        remaining = np.searchsorted(targets, queries) - start
        lines = self._line_of(queries)
        pending, step = np.flatnonzero(remaining), 1
        pending = pending[np.argsort(lines[pending])]
        while len(
            pending := pending[(remaining[pending] > 0) & ~self.repeats[lines[pending]]]
        ):
            counts = np.minimum(remaining[pending], step)
            for batch in slices_by_weight(counts, SLICE_BYTES):
                earlier = self._line_of(
                    targets[concat_ranges(start[pending[batch]], counts[batch])]
                )
                yield distinct(
                    np.repeat(lines[pending[batch]], counts[batch]) << 32 | earlier
                )
            start[pending] += counts
            remaining[pending] -= counts
            step *= 8

    def _bytes_within(
        self, left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Check whether each pair's low bytes are within `max_edits`, as any true match must be.

        Uses Ukkonen's furthest-reaching diagonal algorithm, vectorised over all pairs.
        """
        n_rows = self._lengths[left]
        length_diff = self._lengths[right] - self._lengths[left]
        left_starts = self._bounds[left]
        right_starts = self._bounds[right]
        frontier = np.zeros((len(left), 1), np.int64)
        is_match = np.zeros(len(left), bool)
        for n_edits in range(max_edits.max() + 1):
            diag_offset = np.arange(-n_edits, n_edits + 1) - length_diff[:, None]
            cells = np.flatnonzero(
                np.abs(diag_offset)
                <= np.where(is_match, -1, max_edits - n_edits)[:, None]
            )
            pair = cells // frontier.shape[1]
            diag_offset = diag_offset.take(cells)
            end = n_rows[pair] - np.maximum(diag_offset, 0)
            row = np.minimum(frontier.take(cells), end)
            left_base = left_starts[pair]
            right_base = (right_starts + length_diff)[pair] + diag_offset
            active = np.flatnonzero(row < end)
            while len(active):
                pos = row[active]
                diff_bits = (
                    self._eight_at[left_base[active] + pos]
                    ^ self._eight_at[right_base[active] + pos]
                )
                row[active] = pos = pos + (
                    np.bitwise_count(diff_bits - np.uint64(1) & ~diff_bits) >> 3
                )
                active = active[(diff_bits == 0) & (pos < end[active])]
            is_match[pair[(diag_offset == 0) & (row >= end)]] = True
            frontier.put(cells, np.minimum(row, end))
            padded = np.pad(frontier, ((0, 0), (2, 2)), constant_values=-1)
            frontier = np.maximum(
                padded[:, :-2], np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1
            )
        return is_match

    def _verify(self, later: np.ndarray, earlier: np.ndarray) -> None:
        """Verify candidate pairs and flag the later line of each match as a duplicate.

        The filters rely on one edit changing the bigram counts by at most 4, and the character
        counts and length by at most 2 in total.
        """
        max_edits = (
            np.maximum(self._lengths[later], self._lengths[earlier])
            // self._chars_per_edit
        )
        length_diff = np.abs(self._lengths[later] - self._lengths[earlier])
        idx = np.flatnonzero((length_diff <= max_edits) & ~self.repeats[later])
        idx = idx[
            _l1_lower_bound(self._singles, later[idx], earlier[idx]) + length_diff[idx]
            <= 2 * max_edits[idx]
        ]
        bigram_dist = _l1_lower_bound(self._pairs, later[idx], earlier[idx])
        is_candidate = bigram_dist <= 4 * max_edits[idx]
        idx = idx[is_candidate][np.argsort(bigram_dist[is_candidate])]
        pairs = later << 32 | earlier
        idx = idx[
            np.array([pair not in self._distant for pair in pairs[idx].tolist()], bool)
        ]
        if len(self._distant) > _MAX_CACHED_PAIRS:
            self._distant.clear()
        # Safe to cache now: either a pair does not match, or its later line needs no other match.
        self._distant.update(pairs[idx].tolist())
        if len(idx) >= _BULK_PAIRS:
            batches = (
                idx[batch] for batch in slices_by_weight(max_edits[idx], _SLICE_CHARS)
            )
            byte_matches = [
                self._bytes_within(
                    later[batch_idx], earlier[batch_idx], max_edits[batch_idx]
                )
                for batch_idx in batches
            ]
            idx = idx[np.concatenate(byte_matches)]
            # The byte comparison is exact when every character of both lines fits in one byte.
            confirmed = idx[
                self._fits_bytes[later[idx]] & self._fits_bytes[earlier[idx]]
            ]
            self.repeats[later[confirmed]] = True
        for line, other, threshold in zip(
            later[idx].tolist(), earlier[idx].tolist(), max_edits[idx].tolist()
        ):
            if not self.repeats[line]:
                pair = self._texts[line].as_py(), self._texts[other].as_py()
                self.repeats[line] = is_within_edit_distance(*pair, threshold)

    def mark(self, queries: np.ndarray, targets: np.ndarray) -> None:
        """Flag the lines in `queries` that are near-duplicates of an earlier line in `targets`."""
        batch_size = 8 * SLICE_BYTES // self._pairs.shape[1]
        for pairs in self._candidates(queries, targets):
            for batch in np.split(pairs, range(batch_size, len(pairs), batch_size)):
                self._verify(batch >> 32, batch & 0xFFFFFFFF)


def flag_near_duplicates(
    texts: pa.Array, is_indexed: np.ndarray, chars_per_edit: int
) -> np.ndarray:
    """Return a mask of the lines that are near-duplicates of an earlier line.

    `texts` must be distinct, and a pair is only compared if at least one of its lines is indexed.
    Near-duplicates differ by at most one edit per `chars_per_edit` characters of the longer line.
    """
    if not is_indexed.any():
        return np.zeros(len(texts), bool)
    index = _LineIndex(texts, chars_per_edit)
    segments = index.segments(is_indexed)
    probes = index.probes(segments)
    index.mark(probes, segments)
    index.mark(segments, index.among(probes, ~is_indexed))
    return index.repeats
