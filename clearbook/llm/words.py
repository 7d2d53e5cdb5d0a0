"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clearbook.llm.arrays import (
    offsets_from_counts,
    mix64,
    concat_ranges,
    slices_by_weight,
)

# Bytes of text that NumPy processes at once, sized to keep its working arrays cache-friendly.
SLICE_BYTES = 1 << 19
# Fixed per-row overhead, which bounds the number of empty rows in a slice.
ROW_BYTES = 64

_WHITESPACE = b" \t\n\x0b\x0c\r"
_ALPHANUMERIC = [byte > 127 or chr(byte).isalnum() for byte in range(256)]

# Byte class lookup tables. A word is a run of bytes with the same non-zero class.
NON_WHITESPACE = bytes(byte not in _WHITESPACE for byte in range(256))
LETTERS_AND_DIGITS = bytes(_ALPHANUMERIC)
LETTERS_OR_SYMBOLS = bytes(a + b for a, b in zip(NON_WHITESPACE, LETTERS_AND_DIGITS))

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about `target_bytes` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return slices_by_weight(sizes + ROW_BYTES, target_bytes)


def text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each `text` column holds about `target_bytes`."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], target_bytes):
            yield batch[row_slice]
            if target_bytes > SLICE_BYTES:
                # Arrow's pool retains freed memory, and workers are reused across tasks.
                pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with A-Z lowercased. `bounds` holds each text's word offsets."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_classes: bytes) -> "Words":
        """Tokenize `texts` using a byte class lookup table. Null texts produce no words."""
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        data = b" ".join([b"", *encoded, b" " * 8]).lower()
        classes = np.frombuffer(data.translate(byte_classes), np.uint8)
        edges = np.flatnonzero(classes[1:] != classes[:-1]) + 1
        runs = np.flatnonzero(classes[edges] != 0)
        starts = edges[runs]
        text_starts = offsets_from_counts([len(text) + 1 for text in encoded])
        return cls(
            data, starts, edges[runs + 1] - starts, np.searchsorted(starts, text_starts)
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_bytes` bytes."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(uint64_view[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64) * _GOLDEN_RATIO
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            num_blocks = (lengths[long_words] - 1) >> 3
            word_idx = np.repeat(long_words, num_blocks)
            offset = 8 * concat_ranges(1, num_blocks)
            tail_blocks = uint64_view[self.starts[word_idx] + offset]
            tail_blocks &= _LOW_BYTES[np.minimum(lengths[word_idx] - offset, 8)]
            tail_blocks = mix64(
                mix64(tail_blocks) + offset.view(np.uint64) * _GOLDEN_RATIO
            )
            hashes[long_words] += np.add.reduceat(
                tail_blocks, offsets_from_counts(num_blocks)[:-1]
            )
        return hashes
