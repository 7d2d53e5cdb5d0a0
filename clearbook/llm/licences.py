"""Detect licence notices in documents, including reflowed, truncated or edited notices.

All templates are compiled into one word-level generalised suffix automaton. A single pass over each
document gives the longest template match ending at every word. Phrases are detected directly from
these matching statistics. Sufficiently long matches that occur in the same order in the document
and a template are chained into a span, whose coverage is the fraction of template words matched.
No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from clearbook.llm.arrays import HashIndex, split_by_offsets
from clearbook.llm.frames import select_id_and_text, require
from clearbook.llm.licence_texts import TEMPLATES, Template
from clearbook.llm.suffix_automaton import SuffixAutomaton
from clearbook.llm.words import LETTERS_AND_DIGITS, Words, text_batches

_SPAN_TYPE = pa.struct(
    {
        "label": pa.string(),
        "is_phrase": pa.bool_(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "coverage": pa.float64(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "spans": pa.list_(_SPAN_TYPE)}
)


class _Match(NamedTuple):
    """A run of words common to a document and a template, with its end position in each."""

    last_word: int
    template_end: int
    length: int


class _Chain(NamedTuple):
    """Matches that occur in the same order in a document and a template; `tip` is the last match."""

    covered: int
    first_word: int
    tip: _Match


def _chain_matches(matches: Sequence[_Match], max_gap: int) -> list[_Chain]:
    """Return the best chain per starting word, given one template's matches in document order."""
    chains: list[_Chain] = []
    for match in matches:
        best = _Chain(match.length, match.last_word - match.length + 1, match)
        max_distance = match.length + max_gap
        for prev_chain in reversed(chains):
            doc_distance = match.last_word - prev_chain.tip.last_word
            template_distance = match.template_end - prev_chain.tip.template_end
            if doc_distance > max_distance:
                break
            if doc_distance > 0 and 0 < template_distance <= max_distance:
                covered = prev_chain.covered + min(
                    match.length, doc_distance, template_distance
                )
                best = max(best, _Chain(covered, prev_chain.first_word, match))
        chains.append(best)
    return list({chain.first_word: chain for chain in sorted(chains)}.values())


class _LicenceScanner:
    """Matches documents against templates using a suffix automaton and builds labelled spans."""

    def __init__(
        self,
        templates: Sequence[Template],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        self._templates = templates
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        words = Words.of(
            pa.array([t.text for t in templates], pa.string()), LETTERS_AND_DIGITS
        )
        self._sizes = np.diff(words.bounds).tolist()
        require(
            min(self._sizes, default=0) > 0, "templates must be given, each with a word"
        )
        self._vocabulary = HashIndex(words.hashes())
        tokens = self._vocabulary.find(words.hashes())[1]
        sequences = [
            sequence.tolist() for sequence in split_by_offsets(tokens, words.bounds)
        ]
        self._automaton = SuffixAutomaton(sequences)
        bigrams = [
            self._pair(*bigram)
            for sequence in sequences
            for bigram in pairwise(sequence)
        ]
        self._pairs = HashIndex(np.array(bigrams, np.int64))
        self._least = [
            size if template.is_phrase else min(size, min_match)
            for template, size in zip(templates, self._sizes)
        ]

    def _pair(
        self, first: np.ndarray | int, second: np.ndarray | int
    ) -> np.ndarray | int:
        return first * len(self._vocabulary) + second

    def _matches(self, words: Words) -> dict[int, dict[int, list[_Match]]]:
        """Return maximal matches that meet the minimum length, keyed by document and template."""
        positions, tokens = self._vocabulary.find(words.hashes())
        doc_indices = np.searchsorted(words.bounds, positions, "right") - 1
        # No match spans a bigram absent from all templates, so the automaton can restart there.
        can_extend = np.zeros(len(positions), bool)
        can_extend[self._pairs.find(self._pair(tokens[:-1], tokens[1:]))[0] + 1] = True
        can_extend[1:] &= (np.diff(positions) == 1) & (np.diff(doc_indices) == 0)
        states, lengths = self._automaton.matching_statistics(tokens, can_extend)
        meets_min_length = lengths >= min(self._least)
        hits = np.column_stack(
            [doc_indices, positions - words.bounds[doc_indices], states, lengths]
        )[meets_min_length]
        matches = defaultdict(lambda: defaultdict(dict))
        for doc_idx, word_idx, state, length in hits.tolist():
            for (template_idx, end), match_length in self._automaton.occurrences(
                state, length, min(self._least)
            ).items():
                if match_length >= self._least[template_idx]:
                    by_end = matches[doc_idx][template_idx]
                    by_end.pop((word_idx - 1, end - 1), None)
                    by_end[word_idx, end] = _Match(word_idx, end, match_length)
        return {
            doc_idx: {
                template_idx: list(by_end.values())
                for template_idx, by_end in by_template.items()
            }
            for doc_idx, by_template in matches.items()
        }

    def _spans(self, matches: dict[int, list[_Match]]) -> list[tuple]:
        """Return spans for all phrase occurrences and the best non-overlapping notices."""
        spans, notices = [], []
        for template_idx, template_matches in matches.items():
            (label, _, is_phrase), size = (
                self._templates[template_idx],
                self._sizes[template_idx],
            )
            if is_phrase:
                spans += [
                    (label, True, last - size + 1, last, 1.0)
                    for last, _, _ in template_matches
                ]
                continue
            notices += [
                (covered, covered / size, label, first, last_match.last_word)
                for covered, first, last_match in _chain_matches(
                    template_matches, self._max_gap
                )
                if covered / size >= self._min_coverage
            ]
        used_positions: set[int] = set()
        for _, coverage, label, first, last in sorted(notices, reverse=True):
            if used_positions.isdisjoint(range(first, last + 1)):
                used_positions.update(range(first, last + 1))
                spans.append((label, False, first, last, coverage))
        return sorted(spans, key=lambda span: (span[2], span))

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with the word count and licence spans of each input row."""
        for batch in text_batches(batches):
            words = Words.of(batch["text"], LETTERS_AND_DIGITS)
            spans = [[] for _ in range(batch.num_rows)]
            for doc_idx, matches in self._matches(words).items():
                spans[doc_idx] = self._spans(matches)
            columns = [
                batch["doc_id"],
                np.diff(words.bounds),
                pa.array(spans, pa.list_(_SPAN_TYPE)),
            ]
            yield pa.record_batch(columns, schema=_RESULT_SCHEMA)


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_match: int = 4,
    max_gap: int = 12,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Scan `docs` (doc_id, text) for licences and return `doc_id`, `n_words` and `spans` per row.

    A word is a run of digits, letters and non-ASCII characters, with A-Z lower-cased. Each span has
    `label`, `is_phrase`, zero-based `first_word` and `last_word`, and `coverage`. Every occurrence
    of a phrase produces a span. A notice produces a span when matches of at least `min_match`
    words, at most `max_gap` words apart, cover at least `min_coverage` of its template. When
    notices overlap, the one with the most matched words is kept.

    Null and empty texts have no words and no spans. Duplicate rows and rows with null IDs are
    scanned normally. Other columns are ignored.
    """
    require(
        min_match > 0 and max_gap >= 0,
        "min_match must be positive and max_gap not negative",
    )
    scanner = _LicenceScanner(tuple(templates), min_match, max_gap, min_coverage)
    return select_id_and_text(docs).mapInArrow(
        scanner.scan, from_arrow_schema(_RESULT_SCHEMA)
    )
