"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

The model is a logistic regression on binary features: which words a text contains, and which stems
occur in one, two or three distinct words. This separates an isolated word from persistent abuse,
while repeating a passage adds no features. Weights are non-negative, so benign words cannot offset
an insult. Long texts match some features by chance, so a learned length correction is subtracted
that grows only logarithmically with their length.

Abusive text often mentions a group, so a naive model learns to associate identity terms with
toxicity. Here every labelled sentence with an identity term is paired with counterfactuals in which
the term is swapped, and the squared logit difference within each pair is added to the loss.

Spark counts and selects the features and scores the corpus. The weights are fitted on the driver,
on at most `max_examples` labelled documents reduced to at most `max_features` features.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, log, when

from clearbook.llm.arrays import (
    HashIndex,
    distinct,
    from_list_array,
    parent_indices,
    concat_ranges,
    run_offsets,
    to_list_array,
)
from clearbook.llm.frames import require, store
from clearbook.llm.supervision import (
    Adam,
    collect_examples,
    sample_labelled_documents,
    map_text_batches,
    sigmoid,
)
from clearbook.llm.words import LETTERS_AND_DIGITS, Words, text_batches

# Identity terms covering gender and sexuality, religion, origin, and age and disability.
IDENTITY_TERMS = tuple("""
    woman women man men gay lesbian bisexual transgender queer nonbinary heterosexual
    muslim muslims christian christians jewish jews hindu buddhist sikh catholic atheist
    black white asian african european latino hispanic arab indian chinese mexican
    immigrant immigrants refugee refugees
    elderly teenager blind deaf disabled autistic
    """.split())
# Terms are also swapped for this word, which anchors every group to a neutral baseline.
NEUTRAL_TERM = "someone"

TOXICITY_THRESHOLD = 0.5
STEM_BYTES = 5
# Each additional distinct word with the same stem in a text adds a feature, up to this limit.
STEM_FORMS = 3
# A feature hash and its text's index within a slice are packed into one 64-bit sort key.
_TEXT_BITS = 20
_TEXT_MASK = (1 << _TEXT_BITS) - 1
_COUNT_BATCH_BYTES = 1 << 22
_SENTENCES_PER_BATCH = 256
# Evidence is the log-likelihood ratio of a feature's toxic rate against the base rate.
_MIN_EVIDENCE = 4.0
# Even weak associations are significant in a large sample, so also require a minimum odds ratio.
_MIN_ODDS_RATIO = 4.0
# A feature with this evidence has an L1 coefficient of 1; stronger evidence lowers the penalty.
_UNIT_EVIDENCE = 4.0
# Texts up to this size, about a sentence or two, get no length correction.
_SHORT_TEXT_BYTES = 256
_TRAINING_STEPS = 400


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature hash of each distinct (text, feature) pair."""
    words = Words.of(texts, LETTERS_AND_DIGITS)
    text_indices = parent_indices(words.bounds)
    keys = words.hashes().view(np.int64) & ~_TEXT_MASK | text_indices
    order = keys.argsort()
    unique_indices = order[run_offsets(keys[order])[:-1]]
    stems = ~words.hashes(STEM_BYTES).view(np.int64) & ~_TEXT_MASK | text_indices
    stems = np.sort(stems[unique_indices[words.lengths[unique_indices] >= STEM_BYTES]])
    runs = run_offsets(stems)
    form_counts = np.minimum(np.diff(runs), STEM_FORMS)
    stems = (
        np.repeat(stems[runs[:-1]], form_counts)
        ^ concat_ranges(0, form_counts) << _TEXT_BITS
    )
    keys = np.concatenate([keys[unique_indices], stems])
    return keys & _TEXT_MASK, keys >> _TEXT_BITS


def _lookup_feature_indices(vocabulary: HashIndex, texts: pa.Array) -> pa.ListArray:
    """Return the indices of the in-vocabulary features in each text."""
    text_indices, hashes = _extract_features(texts)
    positions, feature_indices = vocabulary.find(hashes)
    pairs = distinct(text_indices[positions] << 32 | feature_indices)
    offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    return to_list_array(offsets, pairs.astype(np.int32))


def _excess_length(text_bytes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.log(np.maximum(text_bytes.fill_null(0).to_numpy() / _SHORT_TEXT_BYTES, 1))


class _IncidenceMatrix:
    """A sparse binary matrix recording which features each row contains."""

    def __init__(self, feature_lists: pa.Array | pa.ChunkedArray, num_features: int):
        offsets, columns = from_list_array(feature_lists)
        self._rows = parent_indices(offsets)
        self._columns = columns.astype(np.int64)
        self._height = len(feature_lists)
        self._width = num_features

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, weights[self._columns], self._height)

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._columns, weights[self._rows], self._width)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Its size is bounded by `max_features`."""

    vocabulary: HashIndex
    weights: np.ndarray
    bias: float
    length_allowance: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Predict the toxicity probability of each text in a small batch."""
        features = _IncidenceMatrix(
            _lookup_feature_indices(self.vocabulary, texts), len(self.vocabulary)
        )
        length_correction = self.length_allowance * _excess_length(
            pc.binary_length(texts)
        )
        return pa.array(
            sigmoid(self.bias + features.row_sums(self.weights) - length_correction)
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return a toxicity probability column. Null and empty texts score as having no features."""
        return map_text_batches(self.probabilities, "double", text)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the total and toxic texts containing each feature, per batch."""
    for batch in text_batches(batches, _COUNT_BATCH_BYTES):
        text_indices, hashes = _extract_features(batch["text"])
        pairs = distinct(hashes << _TEXT_BITS | text_indices)
        runs = run_offsets(pairs >> _TEXT_BITS)
        labels = batch["label"].to_numpy()[pairs & _TEXT_MASK].astype(np.int64)
        yield pa.record_batch(
            [
                pairs[runs[:-1]] >> _TEXT_BITS,
                np.diff(runs),
                np.add.reduceat(labels, runs[:-1]),
            ],
            ["feature", "texts", "toxic"],
        )


def _select_features(
    sample: DataFrame, max_features: int
) -> tuple[HashIndex, np.ndarray]:
    """Return the features most significantly over-represented in toxic texts, and their evidence."""
    num_examples, num_positives = sample.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    base_rate = (num_positives + 0.5) / (num_examples + 1)
    total, toxic = col("texts"), col("toxic")

    def llr_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    evidence = llr_term(toxic, total * base_rate) + llr_term(
        total - toxic, total * (1 - base_rate)
    )
    selected = (
        sample.mapInArrow(_count_features, "feature long, texts long, toxic long")
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter(toxic * (1 - base_rate) > _MIN_ODDS_RATIO * (total - toxic) * base_rate)
        .select("feature", evidence.alias("evidence"))
        .filter(col("evidence") >= _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
        .sort_by("feature")
    )
    return HashIndex(selected["feature"].to_numpy()), selected["evidence"].to_numpy()


def _term_pattern(terms: Sequence[str]) -> re.Pattern:
    return re.compile(rf"\b(?:{'|'.join(map(re.escape, terms))})\b", re.IGNORECASE)


def _extract_identity_sentences(
    terms: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[str]:
    """Yield sentences containing an identity term, using word hashes to prefilter the texts.

    Matches from the same text are also yielded concatenated; otherwise, mentioning a group in
    several word forms could be mistaken for abuse.
    """
    term_index = HashIndex(Words.of(pa.array(terms), LETTERS_AND_DIGITS).hashes())
    pattern = _term_pattern(terms)
    for batch in text_batches(batches):
        words = Words.of(batch["text"], LETTERS_AND_DIGITS)
        candidates = distinct(
            parent_indices(words.bounds)[term_index.find(words.hashes())[0]]
        )
        for text in batch["text"].take(candidates).to_pylist():
            sentences = list(filter(pattern.search, re.split(r"[.!?\n]+", text)))
            yield from sentences
            if len(sentences) > 1:
                yield " ".join(sentences)


def generate_counterfactuals(
    sentence: str, terms: Sequence[str] = IDENTITY_TERMS
) -> list[str]:
    """Return two variants: one with another identity term, chosen by hash, and one neutral."""
    pattern = _term_pattern(terms)
    mentioned = {term.lower() for term in pattern.findall(sentence)}
    candidates = [term for term in terms if term.lower() not in mentioned] or [
        NEUTRAL_TERM
    ]
    replacement = candidates[zlib.crc32(sentence.encode()) % len(candidates)]
    return [term.join(pattern.split(sentence)) for term in (replacement, NEUTRAL_TERM)]


def _counterfactual_feature_diffs(
    vocabulary: HashIndex, terms: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the features lost and gained between each sentence and each of its counterfactuals."""
    schema = pa.schema({"lost": pa.list_(pa.int32()), "gained": pa.list_(pa.int32())})
    for sentences in batched(
        _extract_identity_sentences(terms, batches), _SENTENCES_PER_BATCH
    ):
        pairs = [
            (sentence, variant)
            for sentence in sentences
            for variant in generate_counterfactuals(sentence, terms)
        ]
        before, after = (
            map(set, _lookup_feature_indices(vocabulary, pa.array(texts)).to_pylist())
            for texts in zip(*pairs)
        )
        diffs = [
            {"lost": sorted(old - new), "gained": sorted(new - old)}
            for old, new in zip(before, after)
            if old != new
        ]
        yield pa.RecordBatch.from_pylist(diffs, schema)


def _aggregate_feature_diffs(
    sample: DataFrame, vocabulary: HashIndex, terms: Sequence[str], max_diffs: int
) -> pa.Table:
    """Collect the most frequent counterfactual feature diffs with their sentence pair counts."""
    compute_diffs = partial(_counterfactual_feature_diffs, vocabulary, terms)
    return (
        sample.mapInArrow(compute_diffs, "lost array<int>, gained array<int>")
        .groupBy("lost", "gained")
        .agg(count("*").alias("pairs"))
        .orderBy(desc("pairs"), "lost", "gained")
        .limit(max_diffs)
        .toArrow()
    )


def _fit_weights(
    examples: pa.Table, diffs: pa.Table, evidence: np.ndarray, fairness: float
) -> tuple[np.ndarray, float, float]:
    """Minimise log loss + an adaptive L1 penalty + `fairness` * squared logit gaps of the pairs."""
    num_features = len(evidence)
    features = _IncidenceMatrix(examples["features"], num_features)
    labels = examples["label"].to_numpy()
    lost = _IncidenceMatrix(diffs["lost"], num_features)
    gained = _IncidenceMatrix(diffs["gained"], num_features)
    pair_weights = 2 * fairness * diffs["pairs"].to_numpy()
    l1_penalty = (_UNIT_EVIDENCE / evidence) ** 3
    excess_length = _excess_length(examples["text_bytes"])
    weights = np.zeros(num_features)
    bias = np.zeros(1)
    length_coef = np.zeros(1)
    optimiser = Adam([weights, bias, length_coef], rate=0.3, steps=_TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        errors = (
            sigmoid(bias + features.row_sums(weights) - length_coef * excess_length)
            - labels
        )
        weighted_gaps = pair_weights * (
            lost.row_sums(weights) - gained.row_sums(weights)
        )
        pairing_gradient = lost.column_sums(weighted_gaps) - gained.column_sums(
            weighted_gaps
        )
        optimiser.step(
            [
                features.column_sums(errors) + pairing_gradient + l1_penalty,
                # One empty, non-toxic pseudo-example determines the bias when there are no labels.
                errors.sum() + sigmoid(bias),
                length_coef - errors @ excess_length,
            ]
        )
        for parameter in (weights, length_coef):
            np.maximum(parameter, 0, out=parameter)
    return weights, bias.item(), length_coef.item()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    fairness: float = 1.0,
    max_examples: int = 50_000,
    max_features: int = 8192,
) -> ToxicityModel:
    """Fit a toxicity classifier on `docs` (doc_id, text) and a 0/1 column of `labels` (doc_id, ...).

    `fairness` weights the counterfactual penalty; 0 gives a plain logistic regression. Training
    uses at most `max_examples` documents and as many distinct feature diffs. Null texts count as
    empty, rows without an id or label are skipped, duplicate ids count as one example, and extra
    columns are ignored. With no examples, the model classifies every text as non-toxic.
    """
    require(fairness >= 0, "fairness must not be negative")
    require(len(identity_terms) > 0, "identity_terms must not be empty")
    sample = store(
        sample_labelled_documents(docs, labels, label_col, max_examples).hint(
            "rebalance"
        ),
        "sample",
    )
    vocabulary, evidence = _select_features(sample, max_features)
    features = map_text_batches(
        partial(_lookup_feature_indices, vocabulary), "array<int>", "text"
    )
    examples = collect_examples(sample, features)
    diffs = _aggregate_feature_diffs(
        sample, vocabulary, tuple(identity_terms), max_examples
    )
    return ToxicityModel(vocabulary, *_fit_weights(examples, diffs, evidence, fairness))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores below `threshold`, preserving all columns. Needs no shuffle."""
    return docs.filter(model.score("text") < threshold)
