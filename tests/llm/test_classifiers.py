"""Tests for the toxicity and quality classifiers, including held-out accuracy.

The toxic and low-quality examples are synthetic.
"""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from clearbook.llm import queries
from clearbook.llm.frames import read_corpus_table
from clearbook.llm.quality import (
    DIMENSIONS,
    fit_quality,
    fit_temperature,
    filter_by_quality,
    pool,
    fit_word_vectors,
)
from clearbook.llm.supervision import is_held_out, sample_labelled_documents, sigmoid
from clearbook.llm.toxicity import generate_counterfactuals, drop_toxic, fit_toxicity
from clearbook.sources.tables import table_path
from tests.llm.support import (
    make_documents,
    generate_text,
    read_table_rows,
    with_extra_columns,
)
from tests.support import assert_same_rows, get_data_dir, make_df, collect_rows

CLASSIFIERS = [
    (queries.toxicity_scores, "toxic", 0.5),
    (queries.quality_scores, "quality", 0.3),
]


def make_labelled_documents(spark, examples):
    """Build the documents and labels DataFrames from (text, label) pairs."""
    labels = [(doc_id, label, label) for doc_id, (_, label) in enumerate(examples)]
    docs = make_documents(spark, enumerate(text for text, _ in examples))
    return docs, make_df(spark, "doc_id long, toxic int, quality int", labels)


def predict_scores(model, *texts):
    return model.probabilities(pa.array(texts, pa.string())).to_pylist()


@pytest.mark.parametrize(("query", "label", "threshold"), CLASSIFIERS)
def test_held_out_recall_is_high_for_both_classes(spark, query, label, threshold):
    true_labels = dict(
        read_table_rows(get_data_dir("sf0.1"), "labels", "doc_id", label)
    )
    rows = query(spark, get_data_dir("sf0.1")).collect()
    assert len(rows) == len(
        read_table_rows(get_data_dir("sf0.1"), "documents", "doc_id")
    )
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    held_out = [
        (true_labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    ]
    minority, majority = sorted(
        (0, 1), key=lambda value: sum(actual == value for actual, _ in held_out)
    )
    assert (
        np.mean(
            [
                predicted == minority
                for actual, predicted in held_out
                if actual == minority
            ]
        )
        > 0.88
    )
    assert (
        np.mean(
            [
                predicted == majority
                for actual, predicted in held_out
                if actual == majority
            ]
        )
        > 0.99
    )


@pytest.mark.parametrize(("query", "label", "threshold"), CLASSIFIERS)
def test_scores_are_independent_of_held_out_labels_and_metadata(
    spark, corpus, tmp_path, query, label, threshold
):
    docs, labels = (
        read_corpus_table(spark, corpus, name) for name in ("documents", "labels")
    )
    flipped = when(is_held_out(), 1 - col(label)).otherwise(col(label))
    labels.withColumn(label, flipped).write.parquet(table_path(tmp_path, "labels"))
    docs.select("doc_id", "text").repartition(3).write.parquet(
        table_path(tmp_path, "documents")
    )
    assert_same_rows(query(spark, str(tmp_path)), query(spark, corpus))


def test_counterfactual_pairing_reduces_identity_term_bias(spark):
    examples = [
        (f"{generate_text(5, n)}. Those gay people {generate_text(3, -n)}", 1)
        for n in range(1, 40)
    ]
    examples += [(f"{generate_text(5, n)}, you dolt", 1) for n in range(40, 80)]
    examples += [
        (f"{generate_text(5, n)}. Those other people, you know", 0)
        for n in range(80, 400)
    ]
    mentions = [f"My neighbour is {group}." for group in ("gay", "muslim", "tall")]
    baseline_model = fit_toxicity(*make_labelled_documents(spark, examples), fairness=0)
    paired_model = fit_toxicity(*make_labelled_documents(spark, examples))
    assert predict_scores(baseline_model, mentions[0])[0] > 0.5
    assert (
        max(predict_scores(paired_model, *mentions)) < 0.2
        and np.ptp(predict_scores(paired_model, *mentions)) < 0.05
    )
    assert min(predict_scores(paired_model, "you dolt", "you gay dolt")) > 0.5


@pytest.mark.parametrize(("one", "many"), [("gay", "gay"), ("muslim", "muslims")])
def test_counterfactual_pairing_handles_identity_terms_in_multiple_sentences(
    spark, one, many
):
    examples = [
        (generate_text(5, n) + f". Those {one} people. Those {many}" * 3, 1)
        for n in range(40)
    ]
    examples += [
        (generate_text(5, n) + ". Those other people" * 3, 0) for n in range(40, 400)
    ]
    mentions = f"The {one} choir sang. Its members are {many}. A {one} film was shown."
    assert (
        predict_scores(
            fit_toxicity(*make_labelled_documents(spark, examples), fairness=0),
            mentions,
        )[0]
        > 0.5
    )
    assert (
        predict_scores(
            fit_toxicity(*make_labelled_documents(spark, examples)), mentions
        )[0]
        < 0.2
    )


def test_non_toxic_stem_can_score_as_toxic_when_repeated_in_distinct_words(spark):
    examples = [
        (f"{generate_text(9, n)} dullard {generate_text(9, -n)} dullards", 1)
        for n in range(1, 40)
    ]
    examples += [
        (f"{generate_text(9, n)} dullard {generate_text(10, -n)}", 0)
        for n in range(40, 80)
    ]
    examples += [
        (f"{generate_text(9, n)} dullards {generate_text(10, -n)}", 0)
        for n in range(80, 120)
    ]
    examples += [(generate_text(20, n), 0) for n in range(120, 400)]
    model = fit_toxicity(*make_labelled_documents(spark, examples))
    single_score, repeated_score, variants_score = predict_scores(
        model, "dullard", "dullard " * 9, "dullard, dullardly"
    )
    assert single_score == repeated_score < 0.5 < variants_score


def test_counterfactuals_replace_whole_words_only():
    assert generate_counterfactuals("A Man, a mango", ["man", "woman"]) == [
        "A woman, a mango",
        "A someone, a mango",
    ]


def test_words_with_same_context_have_similar_vectors(spark):
    texts = [f"we feed the {pet} every day" for pet in ("cat", "dog")] + ["a b tax c d"]
    vectors = fit_word_vectors(make_documents(spark, enumerate(texts)))
    cat, dog, tax = pool(vectors, pa.array(["cat", "dog", "tax"]))[:, :DIMENSIONS]
    assert cat @ dog > cat @ tax + 0.25


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_sampling_respects_limit_and_ignores_invalid_labels(spark):
    docs = make_documents(spark, [(doc_id, "text") for doc_id in range(100)])
    label_rows = [(1, None), (2, 7), (None, 1), (500, 1), (3, 0), (3, 1)]
    labels = make_df(spark, "doc_id long, toxic int", label_rows)
    assert collect_rows(sample_labelled_documents(docs, labels, "toxic", 10)) == [
        (3, "text", 1)
    ]
    assert (
        sample_labelled_documents(
            docs, docs.withColumn("toxic", lit(0)), "toxic", 10
        ).count()
        == 10
    )


def test_toxicity_filter_handles_edge_case_rows(spark):
    examples = [
        (f"{generate_text(20, n)} {'dolt' * (n % 5 == 0)}", int(n % 5 == 0))
        for n in range(200)
    ]
    docs, labels = make_labelled_documents(spark, [*examples, (None, 0), ("", None)])
    model = fit_toxicity(
        with_extra_columns(docs.union(docs), "label", "features"), labels
    )
    long_text = generate_text(300_000, seed=0)
    non_toxic_rows = [
        (1, None),
        (2, ""),
        (3, "ba"),
        (3, "ba"),
        (None, "de"),
        (4, long_text),
    ]
    edge_case_docs = with_extra_columns(
        make_documents(spark, [*non_toxic_rows, (5, f"{long_text} DOLT!")]), "score"
    )
    assert_same_rows(
        drop_toxic(edge_case_docs, model), [(*row, "extra") for row in non_toxic_rows]
    )


def test_quality_filter_handles_edge_case_rows(spark):
    texts = [generate_text(random.Random(n).randint(20, 400), n) for n in range(300)]
    examples = [
        (text, 1) if n % 3 else (text.replace(" ", " ## "), 0)
        for n, text in enumerate(texts)
    ]
    docs, labels = make_labelled_documents(spark, [*examples, (None, 0), ("", None)])
    model = fit_quality(
        with_extra_columns(docs.union(docs), "label", "features"), labels
    )
    high_quality_rows = [
        (1, generate_text(50, -1)),
        (1, generate_text(50, -1)),
        (None, generate_text(50, -2)),
        (2, generate_text(300_000, -3)),
    ]
    low_quality_rows = [
        (3, None),
        (4, ""),
        (5, " \n"),
        (6, generate_text(500, -4) + " ba ##" * 100_000),
    ]
    edge_case_docs = with_extra_columns(
        make_documents(spark, high_quality_rows + low_quality_rows), "score"
    )
    assert_same_rows(
        filter_by_quality(edge_case_docs, model),
        [(*row, "extra") for row in high_quality_rows],
    )


def test_models_fitted_on_empty_data_accept_non_blank_text(spark):
    docs, labels = make_labelled_documents(spark, [])
    toxicity_model = fit_toxicity(docs, labels)
    quality_model = fit_quality(docs, labels)
    assert (
        collect_rows(filter_by_quality(drop_toxic(docs, toxicity_model), quality_model))
        == []
    )
    assert predict_scores(toxicity_model, "any text")[0] < 0.5
    assert predict_scores(quality_model, "any text", None) == [0.5, 0]
