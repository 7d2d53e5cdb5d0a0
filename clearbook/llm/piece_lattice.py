"""SentencePiece segmentation as a best-path search in the max-plus semiring.

Each occurrence of a piece in a text is a lattice edge. In a unigram model, the edge weight is the
piece's log probability. In a BPE model, every edge has weight -1 and may follow another only if
encoding their concatenated text returns the same pair. Exactly one path satisfies this constraint
at every step: the BPE segmentation itself (Berglund and van der Merwe, 2023). A single Viterbi pass
therefore handles both model types.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from clearbook.llm.arrays import (
    offsets_from_counts,
    from_list_array,
    mix64,
    concat_ranges,
    run_offsets,
    slices_by_weight,
    to_list_array,
)
from clearbook.llm.edit_distance import code_points
from clearbook.llm.words import text_slices

SPACE = "▁"
# A private-use character that appears in no vocabulary, so no piece can span it.
_BOUNDARY_SENTINEL = "\U0010fffd"
_PAIR_SLOTS = 1 << 21
_LATTICE_BYTES = 1 << 20
# Viterbi takes one step per character, so words longer than this are scanned for more split points.
_LONG_WORD_BYTES = 48
# Edges are generated in batches because each position in a run of spaces has one of every length.
_POSITIONS_PER_BATCH = 1 << 16
# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10


class BoundaryState(NamedTuple):
    """The piece covering the last character before a split, and its character count per side."""

    piece: int
    before: int
    after: int


def _is_unigram(model: SentencePieceProcessor) -> bool:
    try:
        model.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


class PieceLattice:
    """Batched Viterbi decoder for normalised texts."""

    def __init__(self, model_bytes: bytes):
        self.model = model = SentencePieceProcessor(model_proto=model_bytes)
        ids = list(range(model.get_piece_size()))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        self._is_text = ~np.any([check(ids) for check in special_checks], axis=0)
        self._unknown = model.unk_id()
        self._pieces = [
            model.id_to_piece(idx) if self._is_text[idx] else "" for idx in ids
        ]
        self._ids = {
            piece: piece_id for piece_id, piece in enumerate(self._pieces) if piece
        }
        self._lengths = np.array([len(piece) or 1 for piece in self._pieces])
        self.longest = int(self._lengths.max())
        self._has_words = not any(
            SPACE in piece.lstrip(SPACE) for piece in self._pieces
        )
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if _is_unigram(model):
            self._weights = np.array(model.get_score(ids))
            self._pair_answers = None
            self._weights[self._unknown] = (
                self._weights[self._is_text].min() - _UNKNOWN_PENALTY
            )
        else:
            self._weights = np.full(len(ids), -1.0)
            self._pair_answers = np.full(_PAIR_SLOTS, -1)
        # Build a trie. The nth key packs a parent node and a character, and leads to node n + 1.
        nodes: dict[int, int] = {}
        self._node_pieces = np.full(self._lengths.sum() + 1, -1, np.int32)
        for piece, piece_id in self._ids.items():
            node = 0
            for character in piece:
                node = nodes.setdefault(node << 21 | ord(character), len(nodes) + 1)
            self._node_pieces[node] = piece_id
        self._trie = pd.Index(np.fromiter(nodes, np.int64))
        bigrams = {
            ord(a) << 21 | ord(b) for piece in self._ids for a, b in pairwise(piece)
        }
        self._joined = pd.Index(np.fromiter(bigrams, np.int64))

    def _edges(
        self, char_codes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the outgoing edges of `starts` as (indices into `starts`, piece ids)."""
        edges = []
        start_idx = np.arange(len(starts))
        nodes = np.zeros(len(starts), np.int64)
        for depth in range(self.longest):
            nodes = (
                self._trie.get_indexer(
                    nodes << 21 | char_codes[starts[start_idx] + depth]
                )
                + 1
            )
            pieces = self._node_pieces[nodes]
            if depth == 0:
                pieces[pieces < 0] = self._unknown
            matched = np.flatnonzero(pieces >= 0)
            active = np.flatnonzero(nodes > 0)
            edges.append((start_idx[matched], pieces[matched]))
            start_idx = start_idx[active]
            nodes = nodes[active]
        return tuple(np.concatenate(column) for column in zip(*edges))

    def _steps(
        self, offsets: np.ndarray, char_codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (edge starts, piece ids) across all texts, one character position at a time."""
        sizes, cursor = np.diff(offsets) - 1, 0
        while len(active := np.flatnonzero(sizes > cursor)):
            width = max(1, _POSITIONS_PER_BATCH // len(active))
            counts = np.minimum(sizes[active] - cursor, width)
            positions = concat_ranges(offsets[active] + cursor, counts)
            start_idx, pieces = self._edges(char_codes, positions)
            steps = concat_ranges(0, counts).astype(np.uint16)[start_idx]
            order = steps.argsort(kind="stable")
            starts = positions[start_idx[order]]
            pieces = pieces[order]
            for first, stop in pairwise(run_offsets(steps[order]).tolist()):
                yield starts[first:stop], pieces[first:stop]
            cursor += width

    def _survives_merging(self, pairs: np.ndarray) -> np.ndarray:
        """Check which pairs round-trip through BPE. An unknown first piece means no predecessor."""
        first, second = pairs >> 31, pairs & (1 << 31) - 1
        texts = [
            self._pieces[a] + self._pieces[b]
            for a, b in zip(first.tolist(), second.tolist())
        ]
        ids = np.array(self.model.encode(_BOUNDARY_SENTINEL.join(["", *texts, ""])))
        boundaries = np.flatnonzero(np.diff(self._is_text[ids]))[-2 * len(texts) :]
        piece_counts = boundaries[1::2] - boundaries[::2]
        last_ids = ids[boundaries[1::2]]
        return (last_ids == second) & (piece_counts == 1 + (first != self._unknown))

    def _step_weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return each piece's weight given its predecessor, or -inf for an invalid transition."""
        if self._pair_answers is None:
            return self._weights[pieces]
        pairs = prev_pieces.astype(np.int64) << 31 | pieces
        slots = mix64(pairs.view(np.uint64)).view(np.int64) & _PAIR_SLOTS - 1
        cache_entries = np.where(
            pieces == self._unknown, pairs << 1 | 1, self._pair_answers[slots]
        )
        misses = np.flatnonzero(cache_entries >> 1 != pairs)
        if len(misses):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            cache_entries[misses] = (
                new_pairs << 1 | self._survives_merging(new_pairs)
            )[inverse]
            self._pair_answers[slots[misses]] = cache_entries[misses]
        return np.where(cache_entries & 1, self._weights[pieces], -np.inf)

    def _forward(
        self,
        offsets: np.ndarray,
        char_codes: np.ndarray,
        entry_pieces: Sequence[int] | int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best score and last piece at each position of sentinel-terminated texts."""
        scores = np.full(len(char_codes), -np.inf)
        last_pieces = np.full(len(char_codes), self._unknown, np.int32)
        scores[offsets[:-1]], last_pieces[offsets[:-1]] = 0, entry_pieces
        for start, piece in self._steps(offsets, char_codes):
            score = scores[start] + self._step_weights(last_pieces[start], piece)
            end = start + self._lengths[piece]
            improved = np.flatnonzero(score > scores[end])
            scores[end[improved]], last_pieces[end[improved]] = (
                score[improved],
                piece[improved],
            )
        return scores, last_pieces

    def _fallback(self, char_code: int) -> list[int]:
        if self._byte_ids[0] == self._unknown:
            return [self._unknown]
        return [self._byte_ids[byte] for byte in chr(char_code).encode()]

    def _trace(self, texts: list[str]) -> pa.ListArray:
        offsets, char_codes = code_points([text + _BOUNDARY_SENTINEL for text in texts])
        last_pieces = self._forward(offsets, char_codes, self._unknown)[1]
        on_path = np.zeros(len(char_codes), bool)
        positions = offsets[1:] - 1
        starts = offsets[:-1]
        while (active := positions > starts).any():
            positions = positions[active]
            starts = starts[active]
            on_path[positions] = True
            positions = positions - self._lengths[last_pieces[positions]]
        ends = np.flatnonzero(on_path)
        is_unknown = last_pieces[ends] == self._unknown
        unknown_chars, inverse = np.unique(
            char_codes[ends[is_unknown] - 1], return_inverse=True
        )
        fallbacks = pa.array(
            map(self._fallback, unknown_chars.tolist()), pa.list_(pa.int32())
        )
        fallback_offsets, fallback_ids = from_list_array(fallbacks.take(inverse))
        counts = np.ones(len(ends), np.int64)
        counts[is_unknown] = np.diff(fallback_offsets)
        ids = np.repeat(last_pieces[ends], counts)
        ids[np.repeat(is_unknown, counts)] = fallback_ids
        return to_list_array(
            offsets_from_counts(counts)[np.searchsorted(ends, offsets)], ids
        )

    def best_paths(self, texts: pa.Array) -> pa.ListArray:
        """Return the ids on each text's best path, using byte fallback for unknown characters."""
        chunks = text_slices(texts, _LATTICE_BYTES)
        return pa.concat_arrays(
            [self._trace(texts[chunk].to_pylist()) for chunk in chunks]
        )

    def _seams(self, utf8: np.ndarray, splits: np.ndarray) -> Iterator[np.ndarray]:
        """Yield byte offsets in long words between characters whose bigram occurs in no piece."""
        sizes = np.diff(splits)
        long_words = np.flatnonzero(sizes > _LONG_WORD_BYTES)
        for chunk in slices_by_weight(sizes[long_words], _LATTICE_BYTES):
            positions = concat_ranges(
                splits[long_words[chunk]], sizes[long_words[chunk]]
            )
            char_codes = code_points([utf8[positions].tobytes().decode()])[1].astype(
                np.int64
            )
            char_starts = positions[utf8[positions] & 0xC0 != 0x80]
            yield char_starts[1:][
                self._joined.get_indexer(char_codes[:-1] << 21 | char_codes[1:]) < 0
            ]

    def words(self, texts: Sequence[str]) -> pa.ListArray:
        """Split each text at boundaries shared by all paths: before space runs and at `_seams`."""
        encoded = [text.encode() for text in texts]
        data = b"".join(encoded)
        offsets = offsets_from_counts([len(text) for text in encoded])
        utf8 = np.frombuffer(data, np.uint8)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[offsets] = True
        if self._has_words:
            marker = SPACE.encode()
            spaces = np.flatnonzero(utf8 == marker[0])
            spaces = spaces[
                (utf8[spaces + 1] == marker[1]) & (utf8[spaces + 2] == marker[2])
            ]
            is_split[
                spaces[np.diff(spaces, prepend=-len(marker) - 1) > len(marker)]
            ] = True
        for inner_splits in self._seams(utf8, np.flatnonzero(is_split)):
            is_split[inner_splits] = True
        splits = np.flatnonzero(is_split).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        )
        return to_list_array(np.searchsorted(splits, offsets), words)

    def states(self, before: str, after: str) -> list[BoundaryState]:
        """Return the possible boundary states at a split, given the text on either side."""
        if not before:
            return [BoundaryState(self._unknown, 0, 0)]
        states = [
            BoundaryState(self._ids[piece], left, right)
            for left in range(1, min(len(before), self.longest) + 1)
            for right in range(min(len(after), self.longest - left) + 1)
            if (piece := before[-left:] + after[:right]) in self._ids
        ]
        return (
            states
            if before[-1] in self._ids
            else [BoundaryState(self._unknown, 1, 0), *states]
        )

    def transfer_matrix(self, before: str, text: str, after: str) -> np.ndarray:
        """Return the best score through a chunk from each entry state to each exit state.

        Interior words add the same constant to every score, so they are skipped.
        """
        entry_states = self.states(before, text)
        exit_states = self.states(text, after)
        inner_words = self.words([text[self.longest : -self.longest]])[0].values
        if len(inner_words) > 2:
            outer_words = (
                inner_words[0].as_py() + _BOUNDARY_SENTINEL + inner_words[-1].as_py()
            )
            text = text[: self.longest] + outer_words + text[-self.longest :]
        offsets, char_codes = code_points(
            [text[state.after :] + _BOUNDARY_SENTINEL for state in entry_states]
        )
        scores, last_pieces = self._forward(
            offsets, char_codes, [state.piece for state in entry_states]
        )
        pieces, chars_before, _ = np.array(exit_states).T
        starts = offsets[1:, None] - 1 - chars_before
        weights = self._step_weights(
            last_pieces[starts].ravel(), np.tile(pieces, len(entry_states))
        )
        return scores[starts] + weights.reshape(starts.shape)
