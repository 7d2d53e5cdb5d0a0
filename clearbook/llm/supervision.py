"""Utilities shared by both classifiers: holdout split, training sample and text column scoring."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    octet_length,
    struct,
    xxhash64,
)

from clearbook.llm.frames import select_id_and_text, require, store
from clearbook.llm.words import text_slices

FOLDS = 5


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% of the corpus held out for evaluation."""
    return crc32(col(id_col).cast("string").cast("binary")) % FOLDS == 0


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled documents by hash, as `doc_id`, `text` and `label`.

    Labels other than 0 and 1, and labels with no matching document, are ignored. A document with
    both labels counts as 1. Only the sampled ids are broadcast; no text is shuffled.
    """
    require(max_examples > 0, "max_examples must be positive")
    texts = select_id_and_text(docs)
    sampled_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return texts.join(broadcast(store(sampled_labels, "labelled-ids")), "doc_id")


def collect_examples(sample: DataFrame, features: Column) -> pa.Table:
    """Collect `label`, `features` and `text_bytes`, deduplicated and sorted by `doc_id`."""
    example = struct(
        features.alias("features"), octet_length("text").alias("text_bytes")
    )
    return (
        sample.select("doc_id", "label", example.alias("example"))
        .groupBy("doc_id", "label")
        .agg(F.max("example").alias("example"))
        .select("doc_id", "label", "example.*")
        .toArrow()
        .sort_by("doc_id")
    )


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply `func` to size-limited batches of whole texts, as an Arrow UDF of `return_type`."""

    def apply(texts: pa.Array) -> pa.Array:
        slices = list(text_slices(texts)) or [slice(0, 0)]
        return pa.concat_arrays([func(texts[part]) for part in slices])

    return arrow_udf(apply, return_type)(text)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with linear learning rate decay to zero over `steps`."""

    def __init__(self, parameters: list[np.ndarray], rate: float, steps: int):
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._taken = 0
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        """Run one optimisation step, updating the parameters in place."""
        rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        rate *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for parameter, first_moment, second_moment, gradient in zip(
            self._parameters, self._means, self._squares, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)
