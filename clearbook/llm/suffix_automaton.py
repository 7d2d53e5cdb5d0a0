"""A generalised suffix automaton over token sequences, for matching statistics.

The matching statistic of a position in a text is the length of the longest substring that ends
there and occurs in any of the sequences. Tokens are non-negative integers.
"""

from collections.abc import Sequence

import numpy as np


class SuffixAutomaton:
    """Recognises every substring of the given sequences (Blumer et al., 1985)."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._longest = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for sequence_idx, sequence in enumerate(sequences):
            state = 0
            for position, token in enumerate(sequence):
                suffix = state = self._moves[state][token]
                while suffix > 0:
                    self._ends[suffix].append((sequence_idx, position))
                    suffix = self._links[suffix]
        edges = [
            (state << 32 | token, target)
            for state, transitions in enumerate(self._moves)
            for token, target in transitions.items()
        ]
        self._edge_keys, self._edge_targets = np.array(
            [*sorted(edges), (1 << 62, 0)]
        ).T.copy()
        self._link_array, self._longest_array = np.array(self._links), np.array(
            self._longest
        )

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _tight_target(self, state: int, token: int) -> int:
        """Return a transition's target, cloning it first if it also represents longer substrings."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            self._longest[state] + 1, self._links[target], dict(self._moves[target])
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _extend(self, state: int, token: int) -> int:
        if token in self._moves[state]:
            return self._tight_target(state, token)
        new_state = self._add_state(self._longest[state] + 1, 0, {})
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._tight_target(state, token)
        return new_state

    def _step(
        self, states: np.ndarray, lengths: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Advance each match by one token in place, following suffix links on a mismatch."""
        pending = np.arange(len(tokens))
        while len(pending):
            keys = states[pending] << 32 | tokens[pending]
            edges = np.searchsorted(self._edge_keys, keys)
            found = self._edge_keys[edges] == keys
            matched, pending = pending[found], pending[~found]
            states[matched] = self._edge_targets[edges[found]]
            lengths[matched] += 1
            states[pending] = self._link_array[states[pending]]
            lengths[pending] = self._longest_array[states[pending]]

    def matching_statistics(
        self, tokens: np.ndarray, is_continuation: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and match length after each token. Tokens must occur in the sequences.

        A new run starts wherever `is_continuation` is false. All runs are processed in lockstep.
        """
        states, lengths = np.zeros((2, len(tokens)), np.int64)
        has_next = np.append(is_continuation[1:], False)
        positions = np.flatnonzero(~is_continuation)
        state, length = np.zeros((2, len(positions)), np.int64)
        while len(positions):
            self._step(state, length, tokens[positions])
            states[positions], lengths[positions] = state, length
            active = has_next[positions]
            positions = positions[active] + 1
            state = state[active]
            length = length[active]
        return states, lengths

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Find where a match's suffixes of at least `min_length` tokens end in the sequences.

        Returns a mapping from each (sequence index, end position) to the match length there.
        """
        match_lengths: dict[tuple[int, int], int] = {}
        while length >= min_length:
            for end in self._ends[state]:
                match_lengths.setdefault(end, length)
            state = self._links[state]
            length = self._longest[state]
        return match_lengths
