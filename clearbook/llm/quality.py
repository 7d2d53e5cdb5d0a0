"""Document quality classifier using random-indexing word vectors (Kanerva et al., 2000).

1. Each word is assigned a sparse random index vector. A single pass over the corpus sums the index
   vectors in each word's context window. Runs of symbols count as words, and words are hashed into
   a fixed number of buckets, so the table size is independent of the vocabulary.
2. A document's features are the mean and standard deviation of its word vectors, plus its word
   repetition rates.
3. A two-layer network is trained on at most `max_examples` labelled documents. A fifth of them
   are held out to calibrate the output probability by temperature scaling.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from clearbook.llm.arrays import (
    from_list_array,
    parent_indices,
    run_offsets,
    split_by_offsets,
    to_list_array,
)
from clearbook.llm.frames import select_id_and_text
from clearbook.llm.supervision import (
    Adam,
    collect_examples,
    sample_labelled_documents,
    map_text_batches,
    sigmoid,
)
from clearbook.llm.words import LETTERS_OR_SYMBOLS, Words, text_batches

QUALITY_THRESHOLD = 0.3
WORD_HASH_BUCKETS = 1 << 14
DIMENSIONS = 64
CONTEXT_WINDOW = 2
# Lookback windows, in words, for the repetition features.
LAGS = (1, 2, 4, 8)
# Mean and std per dimension, repetition rate per lag, norm of the mean, and log word count.
POOLED_DIMENSIONS = 2 * DIMENSIONS + len(LAGS) + 2

# The non-zero entries of an index vector.
_SIGNS = (1, 1, -1, -1)
_HIDDEN_UNITS = 32
_TRAINING_STEPS = 3000
_MINIBATCH_SIZE = 128
_WEIGHT_DECAY = 1e-3


def _hash_words_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each word."""
    words = Words.of(texts, LETTERS_OR_SYMBOLS)
    return parent_indices(words.bounds), words.hashes().view(np.int64) & (
        WORD_HASH_BUCKETS - 1
    )


def _sum_contexts(
    index: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the index vectors in each word's context window over one partition."""
    sums = np.zeros(WORD_HASH_BUCKETS * DIMENSIONS, np.int64)
    for batch in text_batches(batches):
        text_idx, buckets = _hash_words_to_buckets(batch["text"])
        for distance in range(1, CONTEXT_WINDOW + 1):
            same_text = text_idx[distance:] == text_idx[:-distance]
            left = buckets[:-distance][same_text]
            right = buckets[distance:][same_text]
            for word, neighbour in ((left, right), (right, left)):
                row_offset = word * DIMENSIONS
                for dimension, sign in zip(index, _SIGNS):
                    np.add.at(sums, row_offset + dimension[neighbour], sign)
    sums = sums.reshape(WORD_HASH_BUCKETS, DIMENSIONS)
    nonzero_rows = np.flatnonzero(sums.any(axis=1))
    contexts = to_list_array(
        np.arange(len(nonzero_rows) + 1) * DIMENSIONS, sums[nonzero_rows].ravel()
    )
    yield pa.record_batch([nonzero_rows, contexts], ["row", "context"])


def fit_word_vectors(docs: DataFrame, seed: int = 0) -> np.ndarray:
    """Fit a unit vector per hash bucket, combining its context in `docs` with its index vector.

    The sums are integers, so the result does not depend on row order or partitioning.
    """
    shuffled_dims = (
        np.random.default_rng(seed)
        .random((WORD_HASH_BUCKETS, DIMENSIONS))
        .argsort(axis=1)
    )
    index = np.ascontiguousarray(shuffled_dims[:, : len(_SIGNS)].T, np.int8)
    sum_exprs = [F.sum(col("context")[dimension]) for dimension in range(DIMENSIONS)]
    sums = (
        select_id_and_text(docs)
        .mapInArrow(partial(_sum_contexts, index), "row long, context array<long>")
        .groupBy("row")
        .agg(array(*sum_exprs).alias("context"))
        .toArrow()
    )
    index_vectors, context = np.zeros((2, WORD_HASH_BUCKETS, DIMENSIONS))
    index_vectors[np.arange(WORD_HASH_BUCKETS), index] = np.array(_SIGNS)[:, None]
    context[sums["row"].to_numpy()] = from_list_array(sums["context"])[1].reshape(
        -1, DIMENSIONS
    )
    return _l2_normalize(_l2_normalize(index_vectors) + _l2_normalize(context)).astype(
        np.float32
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-12)


def _count_repeats_by_lag(
    text_idx: np.ndarray, buckets: np.ndarray, texts: int
) -> Iterator[np.ndarray]:
    """For each lag, yield per-text counts of words whose bucket occurs in the prior `lag` words."""
    keys = text_idx * WORD_HASH_BUCKETS + buckets
    is_repeat = np.zeros(len(buckets), bool)
    for lag in range(1, max(LAGS) + 1):
        is_repeat[lag:] |= keys[lag:] == keys[:-lag]
        if lag in LAGS:
            yield np.bincount(text_idx[is_repeat], minlength=texts)


def pool(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return `POOLED_DIMENSIONS` features per text, all zero for a text without words."""
    text_idx, buckets = _hash_words_to_buckets(texts)
    pairs = np.sort(text_idx * WORD_HASH_BUCKETS + buckets)
    runs = run_offsets(pairs)
    pair_text, pair_bucket = np.divmod(pairs[runs[:-1]], WORD_HASH_BUCKETS)
    word_counts = np.bincount(text_idx, minlength=len(texts))
    term_freqs = (np.diff(runs) / word_counts[pair_text]).astype(np.float32)
    offsets = np.searchsorted(pair_text, np.arange(len(texts) + 1))
    mean, mean_square = np.zeros((2, len(texts), DIMENSIONS), np.float32)
    for i, (text_buckets, weights) in enumerate(
        zip(
            split_by_offsets(pair_bucket, offsets),
            split_by_offsets(term_freqs, offsets),
        )
    ):
        word_vectors = vectors[text_buckets]
        mean[i], mean_square[i] = weights @ word_vectors, weights @ (
            word_vectors * word_vectors
        )
    std = np.sqrt((mean_square - mean**2).clip(min=0))
    repeat_rates = (
        count / word_counts.clip(min=1)
        for count in _count_repeats_by_lag(text_idx, buckets, len(texts))
    )
    columns = [
        mean,
        std,
        *repeat_rates,
        np.linalg.norm(mean, axis=1),
        np.log1p(word_counts),
    ]
    return np.column_stack(columns).astype(np.float32)


def _pooled_features(vectors: np.ndarray, texts: pa.Array) -> pa.ListArray:
    return to_list_array(
        np.arange(len(texts) + 1) * POOLED_DIMENSIONS, pool(vectors, texts).ravel()
    )


@dataclass(frozen=True)
class Network:
    """MLP with standardised inputs, one hidden ReLU layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the logit for each row of pooled features."""
        return self._layers(features)[-1]

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, seed: int) -> "Network":
        """Minimise log loss with minibatch Adam. With no examples, every logit is 0."""
        rng = np.random.default_rng(seed)
        hidden_weights = rng.normal(
            0, POOLED_DIMENSIONS**-0.5, (POOLED_DIMENSIONS, _HIDDEN_UNITS)
        )
        output_weights = np.zeros(_HIDDEN_UNITS)
        parameters = [
            hidden_weights,
            np.zeros(_HIDDEN_UNITS),
            output_weights,
            np.zeros(1),
        ]
        if not len(labels):
            return cls(
                np.zeros(POOLED_DIMENSIONS), np.ones(POOLED_DIMENSIONS), *parameters
            )
        network = cls(features.mean(axis=0), features.std(axis=0) + 0.01, *parameters)
        optimiser = Adam(parameters, rate=0.01, steps=_TRAINING_STEPS)
        for batch_idx in rng.integers(
            len(labels), size=(_TRAINING_STEPS, _MINIBATCH_SIZE)
        ):
            inputs, hidden, logits = network._layers(features[batch_idx])
            logit_grad = (sigmoid(logits) - labels[batch_idx]) / _MINIBATCH_SIZE
            hidden_grad = np.outer(logit_grad, output_weights) * (hidden > 0)
            optimiser.step(
                [
                    inputs.T @ hidden_grad + _WEIGHT_DECAY * hidden_weights,
                    hidden_grad.sum(axis=0),
                    hidden.T @ logit_grad + _WEIGHT_DECAY * output_weights,
                    logit_grad.sum(keepdims=True),
                ]
            )
        return network


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no examples.

    Targets are smoothed as in Platt scaling, so that a few well-separated examples do not make
    the model overconfident.
    """
    if not len(labels):
        return 1.0
    n_pos = labels.sum()
    targets = np.where(
        labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return float(np.sum(np.logaddexp(0, scaled) - targets * scaled))

    return float(min(np.geomspace(0.1, 10, 201), key=log_loss))


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier, about 4 MB regardless of corpus size."""

    vectors: np.ndarray
    network: Network
    temperature: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text in a small batch is high quality."""
        pooled = pool(self.vectors, texts)
        has_words = pooled[:, -1] > 0
        return pa.array(
            has_words * sigmoid(self.network.logits(pooled) / self.temperature)
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the quality probability as a column. Null, empty and blank texts score 0."""
        return map_text_batches(self.probabilities, "double", text)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 40_000,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on `docs` (doc_id, text) and a 0/1 column of `labels` (doc_id, ...).

    Word vectors are fitted on all rows; the network uses at most `max_examples` documents. Null
    texts are treated as empty, rows without an id or label are excluded from network training,
    examples are deduplicated by id, and other columns are ignored. With no examples, every text
    that contains words scores 0.5.
    """
    sample = sample_labelled_documents(docs, labels, label_col, max_examples)
    vectors = fit_word_vectors(docs, seed)
    features_col = map_text_batches(
        partial(_pooled_features, vectors), "array<float>", "text"
    )
    examples = collect_examples(sample, features_col)
    features = from_list_array(examples["features"])[1].reshape(-1, POOLED_DIMENSIONS)
    targets = examples["label"].to_numpy()
    is_calibration = np.random.default_rng(seed).permutation(len(targets)) % 5 == 4
    network = Network.fit(features[~is_calibration], targets[~is_calibration], seed)
    temperature = fit_temperature(
        network.logits(features[is_calibration]), targets[is_calibration]
    )
    return QualityModel(vectors, network, temperature)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores at least `threshold`. Preserves all columns; needs no shuffle."""
    return docs.filter(model.score("text") >= threshold)
