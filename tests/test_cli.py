"""Tests for the CLI commands, from sample data generation to streaming sinks."""

from datetime import date

import pytest
from pyspark.sql.functions import col, isnotnull

from clearbook.catalog import parse_job_arguments, discover_table_jobs
from clearbook.cli import main
from clearbook.plans import audits, exports, streams, transactions
from tests.support import assert_matches_sql, assert_same_rows, list_data_files, utc
from tests.test_jobs_against_sql import JOBS


def run(command: str) -> int:
    return main(command.split())


@pytest.fixture(scope="module")
def sample(spark, tmp_path_factory):
    sample_dir = tmp_path_factory.mktemp("sample")
    assert run(f"sample --output {sample_dir} --transactions 300") == 0
    return sample_dir


def test_batch_commands_run_on_sample_data(spark, sample, tmp_path):
    input_args = f"--transactions {sample}/transactions --customers {sample}/customers"
    assert run(f"etl {input_args} --output {tmp_path}") == 0
    assert run(f"reconcile-orders {input_args} --output {tmp_path}") == 0
    row_counts = {
        path.name: spark.read.parquet(str(path)).count() for path in tmp_path.iterdir()
    }
    assert len(row_counts) == 7 and all(row_counts.values())
    assert row_counts["top_customers"] == 15


@pytest.mark.parametrize(("command", "steps"), [("etl", 3), ("reconcile-orders", 2)])
def test_explain_flag_prints_physical_plans(sample, capsys, command, steps):
    input_args = f"--transactions {sample}/transactions --customers {sample}/customers"
    assert run(f"{command} {input_args} --explain") == 0
    assert capsys.readouterr().out.count("== Physical Plan ==") == steps


def test_redelivering_files_only_appends_error_records(spark, sample, tmp_path):
    input_args = f"--transactions {sample}/transactions --customers {sample}/customers"
    row_counts = []
    for name_arg in ("", "--name again"):
        assert run(f"deliver {input_args} --output {tmp_path} {name_arg}") == 0
        outputs = ("valid_transactions", "error_records")
        row_counts.append(
            [spark.read.parquet(f"{tmp_path}/{output}").count() for output in outputs]
        )
    assert row_counts[1] == [row_counts[0][0], 2 * row_counts[0][1]]


def test_stream_files_detects_lost_messages(sample, tmp_path):
    path_args = f"--topic-folder {tmp_path}/topics --checkpoint {tmp_path}/c --output {tmp_path}/out"
    assert run(f"stream-files --csv {sample}/transactions {path_args}") == 0
    for file in list_data_files(tmp_path / "out" / "messages" / "dead_letters"):
        file.unlink()
    assert run(f"stream-files --csv {sample}/transactions {path_args}") == 1


def test_load_test_reports_uniform_and_skewed_keys(capsys):
    assert run("load-test --rows 2000 --customers 50") == 0
    assert {"EVEN", "SKEWED"} <= set(capsys.readouterr().out.replace("|", " ").split())


def test_published_records_reach_both_stream_sinks(spark, sample, tmp_path):
    topic_args = f"--topic-folder {tmp_path}/topics"
    assert (
        run(
            f"publish {topic_args} --csv {sample}/transactions --rejects {tmp_path}/rejects"
        )
        == 0
    )
    ingest_args = (
        f"--sink parquet --checkpoint {tmp_path}/ingest --output {tmp_path}/rows"
    )
    assert run(f"ingest {topic_args} --trigger available-now {ingest_args}") == 0
    totals_args = (
        f"--mode complete --checkpoint {tmp_path}/status --output {tmp_path}/totals"
    )
    assert run(f"status-totals {topic_args} --trigger available-now {totals_args}") == 0

    source_df = spark.read.csv(f"{sample}/transactions", header=True)
    valid_df = source_df.filter(isnotnull("customer_id") & (col("amount") > 0.0))
    expected_df = valid_df.groupBy("status").count()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rows").groupBy("status").count(), expected_df
    )
    snapshot_df = spark.read.parquet(f"{tmp_path}/totals/snapshot=0")
    assert_same_rows(snapshot_df.select("status", "transaction_count"), expected_df)


@pytest.mark.parametrize(
    ("name", "folders"),
    [("hourly-totals", ["totals", "off_time"]), ("enrich", ["mapped", "unmapped"])],
)
def test_stream_command_starts_stream_by_name(given, tmp_path, name, folders):
    topic_args = f"--topic-folder {given.path} --topic topic_messages.parquet --trigger available-now"
    command = (
        f"stream {name} {topic_args} --checkpoint {tmp_path}/c --output {tmp_path}/out"
    )
    command_with_customers = (
        f"{command} --customers {given.path}/customer_master.parquet"
    )
    assert [run(command), run(command_with_customers)] == (
        [1, 0] if name == "enrich" else [0, 1]
    )
    assert all(list_data_files(tmp_path / "out" / folder) for folder in folders)


def test_stop_after_terminates_interval_triggered_stream(tmp_path):
    (tmp_path / "transactions").mkdir()
    assert (
        run(
            f"ingest --topic-folder {tmp_path} --checkpoint {tmp_path}/c --stop-after 2"
        )
        == 0
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        ("error_records", transactions.ERROR_RECORDS_SQL),
        ("distinct_customer_ids", transactions.DISTINCT_CUSTOMER_IDS_SQL),
    ],
    ids=["job that writes", "report"],
)
def test_table_job_writes_to_output_path(spark, odd, tmp_path, job, statement):
    assert run(f"run {job} --data-dir {odd.path} --output {tmp_path}/out") == 0
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/out"), odd.db, statement)


def test_all_table_jobs_are_discoverable():
    assert {job for job, _ in JOBS} <= set(discover_table_jobs().values())


@pytest.mark.parametrize(
    ("job", "name", "text", "value"),
    [
        (exports.write_capped_province_files, "row_cap", "500", 500),
        (exports.date_range_report, "last_day", "2025-06-01", date(2025, 6, 1)),
        (streams.stream_from_latest, "started_at", "2025-06-01", utc("2025-06-01")),
        (audits.validation_rule_report, "rules", "A,B", ("A", "B")),
    ],
)
def test_job_arguments_are_parsed_to_parameter_types(job, name, text, value):
    assert parse_job_arguments(job, {name: text}) == {name: value}


@pytest.mark.parametrize("setting", ["shard=2", "shards=two", "shards="])
def test_invalid_parameter_exits_with_code_one(odd, setting):
    assert run(f"run rebalanced_export --data-dir {odd.path} --set {setting}") == 1


def test_missing_input_logs_error_and_exits_with_code_one(tmp_path, caplog):
    assert run(f"run error_records --data-dir {tmp_path}") == 1
    assert "Input not found" in caplog.text
