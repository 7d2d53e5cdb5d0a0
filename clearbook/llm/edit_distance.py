"""Executor-side helpers for edit-distance joins: segment keys, prefiltering and verification."""

from collections.abc import Sequence

import numpy as np

from clearbook.llm.arrays import offsets_from_counts, mix64

_HASH_BASE = 0x9E3779B97F4A7C15


def code_points(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the string offsets and a flat array of the strings' Unicode code points."""
    points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return offsets_from_counts([len(string) for string in strings]), points


def build_probe_plan(max_edits: int) -> list[tuple[int, int, int]]:
    """Return the substring probes needed to find all matches of equal or shorter length.

    Each probe is (length difference, candidate's segment index, shift relative to that segment).
    Every match has an unchanged segment i with at most i edits before it and `max_edits - i` after
    it, which bounds the shift from both sides (Li et al., 2011). The first `max_edits + 1`
    entries are the string's own segments.
    """
    plan = [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    return sorted(plan, key=lambda probe: (probe[0], abs(probe[2])))


def segment_keys(strings: Sequence[str], max_edits: int) -> np.ndarray:
    """Return one row of join keys per string, with a key for each probe in `build_probe_plan`.

    Each key hashes the substring, the segment index and the candidate length. The strings must be
    longer than `2 * max_edits`.
    """
    offsets, points = code_points(strings)
    length_diff, segment, shift = np.array(build_probe_plan(max_edits)).T
    length = np.diff(offsets)[:, None] - length_diff
    num_segments = max_edits + 1
    start = offsets[:-1, None] + length * segment // num_segments + shift
    stop = offsets[:-1, None] + length * (segment + 1) // num_segments + shift
    powers = np.full(len(points) + 1, _HASH_BASE, np.uint64).cumprod()
    inverse_powers = np.full(
        len(points) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64
    ).cumprod()
    prefix_sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(points * powers[:-1], out=prefix_sums[1:])
    hashes = (prefix_sums[stop] - prefix_sums[start]) * inverse_powers[start]
    return mix64(
        hashes + mix64((length * num_segments + segment).view(np.uint64))
    ).view(np.int64)


class ParityFilter:
    """Cheap prefilter that rejects most dissimilar string pairs. Strings must be non-empty.

    Two 64-bit signatures hold the parities of a string's hashed character unigrams and bigrams. One
    edit flips at most two bits of the first and four of the second.
    """

    def __init__(self, strings: Sequence[str]):
        offsets, points = code_points(strings)
        prev_points = np.roll(points, 1)
        prev_points[offsets[:-1]] = 0

        def compute_parities(ngrams: np.ndarray) -> np.ndarray:
            bits = np.uint64(1) << (ngrams * np.uint32(0x9E3779B1) >> 26)
            return np.bitwise_xor.reduceat(bits, offsets[:-1])

        self._singles = compute_parities(points)
        self._pairs = compute_parities(points + prev_points * np.uint32(0x85EBCA6B))

    def may_be_within(
        self, left: np.ndarray, right: np.ndarray, max_edits: int
    ) -> np.ndarray:
        """Return a mask over pairs of string indices; false guarantees distance > `max_edits`."""
        unigram_diff = np.bitwise_count(self._singles[left] ^ self._singles[right])
        bigram_diff = np.bitwise_count(self._pairs[left] ^ self._pairs[right])
        return (unigram_diff <= 2 * max_edits) & (bigram_diff <= 4 * max_edits)


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most `max_edits`.

    The common prefix and suffix are stripped first. Narrow bands are tried before the full band, so
    the runtime for a long near-duplicate depends on its actual distance rather than on the limit.
    """
    if abs(len(left) - len(right)) > max_edits:
        return False
    for _ in range(2):
        prefix_length = _common_prefix_length(left, right)
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    shorter, longer = sorted((left, right), key=len)
    band_radius = max(len(longer) - len(shorter), 64)
    while 4 * band_radius <= max_edits:
        if _is_within_banded_distance(shorter, longer, band_radius):
            return True
        band_radius *= 4
    return len(longer) <= max_edits or _is_within_banded_distance(
        shorter, longer, max_edits
    )


def _is_within_banded_distance(shorter: str, longer: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most `max_edits`, using a banded search.

    `longer` (the matrix rows) must have 0 to `max_edits` more characters than `shorter` (the
    columns). Runs Myers's bit-parallel algorithm over a band of `2 * max_edits + 1` diagonals
    (Hyyrö, 2003) and exits early once the distance on the final cell's diagonal exceeds the limit.
    """
    distance = len(longer) - len(shorter)
    band_mask = (2 << 2 * max_edits) - 1
    diagonal_bit = 1 << max_edits + distance
    # Bit b represents row `column - max_edits + b`. Rows above the first mirror those below it.
    v_neg = (1 << max_edits) - 1
    v_pos = band_mask ^ v_neg
    # Map each character to the column where it last entered the band and its bitmask at that point.
    char_masks = {}
    bottom_row_bit = 1 << 2 * max_edits
    default_entry = (-max_edits, 0)
    for column in range(-max_edits, len(shorter)):
        if column + max_edits < len(longer):
            last_column, bits = char_masks.get(
                char := longer[column + max_edits], default_entry
            )
            char_masks[char] = column, bits >> column - last_column | bottom_row_bit
        if column < 0:
            continue
        last_column, bits = char_masks.get(shorter[column], default_entry)
        match_mask = bits >> column - last_column
        d_zero = ((match_mask & v_pos) + v_pos ^ v_pos | match_mask | v_neg) & band_mask
        h_pos = v_neg | ~(d_zero | v_pos)
        h_neg = d_zero & v_pos
        distance += not d_zero & diagonal_bit
        if distance > max_edits:
            return False
        v_pos = (h_neg | ~(d_zero >> 1 | h_pos)) & band_mask
        v_neg = d_zero >> 1 & h_pos
    return True
