"""Task-local word shingling: shingle sets, min-max hash signatures and exact intersection sizes."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa

from clearbook.llm.arrays import (
    offsets_from_counts,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
    split_by_offsets,
)
from clearbook.llm.words import NON_WHITESPACE, Words, text_slices

BAND_ROWS = 6
_MATRIX_CELLS = 1 << 22


def _odd_multipliers(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def _shingle_slice(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts, NON_WHITESPACE)
    word_counts = np.diff(words.bounds)
    counts = np.where(word_counts >= width, word_counts - width + 1, word_counts > 0)
    # Zero-pad each text so that one with fewer than `width` words still yields a single shingle.
    starts = offsets_from_counts(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = words.hashes()
    windows = sum(
        padded[i : i - width] * multiplier
        for i, multiplier in enumerate(_odd_multipliers(width))
    )
    shingles = mix64(windows[concat_ranges(starts[:-1], counts)])
    offsets = offsets_from_counts(counts)
    for text_shingles in split_by_offsets(shingles, offsets):
        text_shingles.sort()
    run_starts = run_offsets(shingles, parent_indices(offsets))[:-1]
    return np.diff(np.searchsorted(run_starts, offsets)), shingles[run_starts]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets and 64-bit hashes of the distinct `width`-word shingles of one or more texts."""
    sizes, shingles = zip(
        *(_shingle_slice(texts[part], width) for part in text_slices(texts))
    )
    return offsets_from_counts(np.concatenate(sizes)), np.concatenate(shingles)


def band_count(similarity: float, max_miss_rate: float) -> int:
    """Return the even LSH band count that misses pairs at `similarity` at most at `max_miss_rate`."""
    band_miss_rate = 1 - similarity**BAND_ROWS
    return (
        2 * math.ceil(math.log(max_miss_rate, band_miss_rate) / 2)
        if band_miss_rate
        else 2
    )


def min_max_signatures(
    starts: np.ndarray, shingles: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return each set's minima under all permutations, then its maxima. Sets must be non-empty.

    The minima or maxima of two sets collide with probability equal to their Jaccard similarity, so
    evaluating one permutation yields two unbiased values. The two are negatively correlated, which
    lowers the variance of the estimate (Ji et al., 2013).
    """
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    permuted = np.empty_like(values)
    extrema = np.empty((2, num_permutations, len(starts)), np.uint32)
    for i, multiplier in enumerate(
        _odd_multipliers(num_permutations).astype(np.uint32)
    ):
        np.multiply(values, multiplier, out=permuted)
        np.minimum.reduceat(permuted, starts, out=extrema[0, i])
        np.maximum.reduceat(permuted, starts, out=extrema[1, i])
    return extrema.reshape(2 * num_permutations, len(starts)).T


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """Hash each band of `BAND_ROWS` signature values to a 64-bit key."""
    num_sets, num_hashes = signatures.shape
    salted_hashes = mix64(
        signatures + (np.arange(num_hashes, dtype=np.uint64) << np.uint64(32))
    )
    return (
        salted_hashes.reshape(num_sets, num_hashes // BAND_ROWS, BAND_ROWS)
        .sum(axis=2)
        .view(np.int64)
    )


def _intersection_sizes(offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Compute intersection sizes between different sets using an incidence matrix product."""
    num_sets = len(offsets) - 1
    order = shingles.argsort()
    doc_freqs = np.diff(run_offsets(shingles[order]))
    rows = parent_indices(offsets)[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    shared_offsets = offsets_from_counts(doc_freqs[doc_freqs > 1])
    intersections = np.zeros((num_sets, num_sets), np.int32)
    block_size = max(1, _MATRIX_CELLS // num_sets)
    for start in range(0, len(shared_offsets) - 1, block_size):
        block_offsets = shared_offsets[start : start + block_size + 1]
        incidence = np.zeros((num_sets, len(block_offsets) - 1), np.float32)
        incidence[
            rows[block_offsets[0] : block_offsets[-1]], parent_indices(block_offsets)
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections


def similarity_roots(texts: pa.Array, width: int, threshold: Fraction) -> np.ndarray:
    """Label each text with the lowest index in its connected component (Jaccard >= `threshold`)."""
    offsets, shingles = shingle_sets(texts, width)
    sizes = np.diff(offsets)
    intersections = _intersection_sizes(offsets, shingles)
    roots = np.full(len(texts), -1)
    for root in range(len(texts)):
        if roots[root] >= 0:
            continue
        roots[root], queue = root, [root]
        for node in queue:
            intersection = intersections[node].astype(np.int64)
            union = sizes + sizes[node] - intersection
            is_similar = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            neighbours = np.flatnonzero(is_similar & (intersection > 0) & (roots < 0))
            roots[neighbours] = root
            queue += neighbours.tolist()
    return roots
