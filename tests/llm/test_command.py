"""Tests for the corpus operators' command-line interface."""

from clearbook.llm import queries
from clearbook.llm.__main__ import main
from tests.support import assert_same_rows


def test_cli_writes_job_output(spark, corpus, tmp_path):
    main(["licences", "--data-dir", corpus, "--output", f"{tmp_path}/out"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), queries.licence_findings(spark, corpus)
    )
