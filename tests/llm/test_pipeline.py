"""Tests for each pipeline stage, and end-to-end runs on executors without the library installed."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import corpus_pipeline
from clearbook.llm.frames import read_corpus_table, store
from clearbook.sources import filesystem
from tests.llm.support import (
    make_documents,
    generate_text,
    read_table_rows,
    with_extra_columns,
)
from tests.support import assert_same_rows, get_data_dir, collect_rows

SUBPROCESS_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
import corpus_pipeline
from clearbook.llm import queries
from clearbook.session import build_session

spark = build_session(master="local[2]", settings={"spark.checkpoint.dir": sys.argv[3]})
for job in (
    corpus_pipeline.run,
    queries.licence_findings,
    queries.sentence_piece_round_trip,
    queries.nearest_embeddings,
    queries.highest_inner_products,
):
    assert job(spark, sys.argv[2]).collect()
"""


def run_stages(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, data_dir), name)
        yield docs


def test_each_stage_transforms_previous_stage_output(spark, corpus):
    docs = read_corpus_table(spark, corpus, "documents")
    *stage_dfs, pieces = run_stages(spark, docs, corpus)
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    non_toxic, high_quality, line_deduped, doc_deduped = (
        {row.doc_id: row for row in df.collect()} for df in stage_dfs
    )
    assert docs.count() > len(non_toxic)
    assert set(non_toxic) > set(high_quality) > set(line_deduped) >= set(doc_deduped)

    labels = read_table_rows(corpus, "labels", "doc_id", "quality", "toxic")
    clean_retained = [
        doc_id in high_quality
        for doc_id, quality, toxic in labels
        if quality and not toxic
    ]
    unwanted_retained = [
        doc_id in high_quality
        for doc_id, quality, toxic in labels
        if toxic or not quality
    ]
    assert sum(clean_retained) > 0.98 * len(clean_retained) and sum(
        unwanted_retained
    ) < 0.2 * len(unwanted_retained)

    lines = [
        line
        for row in line_deduped.values()
        for line in row.text.split("\n")
        if line.strip()
    ]
    assert len(lines) == len(set(lines))
    assert all(row.n_chars == len(row.text) for row in line_deduped.values())
    assert {row.doc_id for row in pieces.collect()} == set(doc_deduped)
    assert_same_rows(corpus_pipeline.run(spark, corpus), pieces)


def test_keeps_only_latest_intermediate_output_on_disk(spark, corpus, monkeypatch):
    input_files, files_exist_by_stage = [], []

    def spy_stage(spark, docs, data_dir):
        input_files.append(docs.inputFiles()[0])
        files_exist_by_stage.append(
            [filesystem.exists(spark, path) for path in input_files[1:]]
        )
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, spy_stage) for name in "abcd"]
    )
    result = corpus_pipeline.run(spark, corpus)
    assert files_exist_by_stage == [[], [True], [False, True], [False, False, True]]
    assert [filesystem.exists(spark, path) for path in input_files] == [
        True,
        False,
        False,
        False,
    ]
    assert_same_rows(result, read_corpus_table(spark, corpus, "documents"))


def test_line_dedup_removes_near_duplicate_paragraph(spark, corpus):
    text = generate_text(100, seed=0)
    docs = make_documents(
        spark, [(1, text), (2, text), (3, text.replace(" ", "\n", 1) + " the end")]
    )
    line_deduped_df = corpus_pipeline.deduplicate_lines(spark, docs, corpus)
    assert_same_rows(line_deduped_df, [(1, text), (3, text.split()[0])])


def test_document_dedup_removes_reflowed_copy_missed_by_line_dedup(spark, corpus):
    text = generate_text(100, seed=0)
    reflowed = text[:200] + text[200:].replace(" ", "\n", 1) + " the end"
    docs = make_documents(spark, [(1, text), (2, text), (3, reflowed)])
    line_deduped_df = store(
        corpus_pipeline.deduplicate_lines(spark, docs, corpus), "by-line"
    )
    assert sorted(row.doc_id for row in line_deduped_df.collect()) == [1, 3]
    assert collect_rows(
        corpus_pipeline.deduplicate_documents(spark, line_deduped_df, corpus)
    ) == [(1, text)]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, corpus, name, stage):
    texts = dict(read_table_rows(corpus, "documents", "doc_id", "text"))
    labels = read_table_rows(corpus, "labels", "doc_id", "quality", "toxic")
    clean_texts = [
        texts[doc_id].replace("\n", " ")
        for doc_id, quality, toxic in labels
        if quality and not toxic
    ]
    blank_rows = [(1, None), (2, "")]
    rows = [
        (3, clean_texts[0]),
        (3, clean_texts[0]),
        (None, clean_texts[1]),
        (4, " ".join(clean_texts[2:30] * 10)),
    ]
    conflicting_columns = (
        "row",
        "original",
        "n_lines",
        "exact_repeats",
        "kept",
        "score",
        "pool",
    )
    docs = with_extra_columns(
        make_documents(spark, blank_rows + rows), *conflicting_columns
    )

    result = stage(spark, docs, corpus)
    if name == "packing":
        assert_same_rows(
            result.filter("start = 0").select("doc_id"), docs.select("doc_id")
        )
    else:
        assert_same_rows(
            result, docs.filter("text != ''") if name == "quality" else docs
        )
    assert collect_rows(stage(spark, docs.limit(0), corpus)) == []


def test_jobs_ship_library_code_to_executors(tmp_path):
    root = Path(corpus_pipeline.__file__).parent
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        SUBPROCESS_SCRIPT,
        root,
        get_data_dir("sf0.001"),
        tmp_path / "shared",
    ]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=600)
