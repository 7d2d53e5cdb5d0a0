"""Tests for output file layouts, verified against the files on disk."""

import math
from collections import Counter
from datetime import date
from functools import partial
from itertools import chain, groupby

import pytest
from pyspark.sql.functions import asc, spark_partition_id

from clearbook.plans import exports, sql, transactions
from clearbook.schemas import MESSAGE
from clearbook.scratch import get_checkpoint_dir
from clearbook.session import session_settings
from clearbook.sources import filesystem, layout
from tests.odd_tables import write_table
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_transaction,
    get_physical_plan,
    collect_rows,
    read_parquet_rows,
)


def rows_per_file(output_dir) -> dict[str, list[int]]:
    files_by_partition = groupby(
        list_data_files(output_dir), key=lambda file: file.parent.name
    )
    return {
        name: [len(read_parquet_rows(file)) for file in files]
        for name, files in files_by_partition
    }


def test_province_export_limits_rows_per_file_and_file_count(spark, data, tmp_path):
    report = exports.write_capped_province_files(
        spark, data.path, f"{tmp_path}/out"
    ).collect()
    max_rows = math.ceil(data.value("SELECT count(*) FROM raw_transactions") / 64)
    join_sql = "raw_transactions LEFT JOIN customer_master USING (customer_id)"
    expected = data.rows(
        f"SELECT nullif(province, ''), count(*), {max_rows} FROM {join_sql} GROUP BY 1"
    )
    assert_same_rows([row[:3] for row in report], expected)

    file_stats = [
        (sum(counts), max_rows, len(counts), max(counts))
        for counts in rows_per_file(tmp_path).values()
    ]
    assert_same_rows([row[1:] for row in report], file_stats)
    for row in report:
        min_files = math.ceil(row.row_count / max_rows)
        assert row.largest_file_rows <= max_rows
        assert min_files <= row.file_count <= (1 if min_files == 1 else 2 * min_files)


def test_files_per_partition_is_configurable(spark, odd, tmp_path):
    report = exports.write_by_order_date(
        spark, odd.path, f"{tmp_path}/out", files_per_folder=3
    )
    file_stats = [
        (len(counts), sum(counts)) for counts in rows_per_file(tmp_path).values()
    ]
    assert_same_rows(report.select("file_count", "row_count"), file_stats)
    assert {file_count for file_count, row_count in file_stats if row_count > 50} == {3}


def test_compaction_minimizes_file_count_and_preserves_rows(spark, odd, tmp_path):
    report = exports.compact_landed_messages(
        spark, odd.path, str(tmp_path), max_rows=40
    ).collect()
    for layout_name in ("landed", "compacted"):
        output_df = spark.read.parquet(f"{tmp_path}/{layout_name}").select(
            *MESSAGE.names
        )
        assert_same_rows(output_df, odd.rows("FROM topic_messages"))
    counts_by_partition = rows_per_file(tmp_path / "compacted")
    for row in report:
        row_counts = counts_by_partition[f"arrival_date={row.arrival_date}"]
        assert len(row_counts) == row.files_after == math.ceil(row.row_count / 40)
        assert max(row_counts) <= 40


def test_date_range_report_prunes_partitions(spark, odd, tmp_path):
    store_path = f"{tmp_path}/store"
    exports.date_range_report(spark, odd.path, store_path)
    for file in list_data_files(store_path):
        if file.parent.name != "order_date=2025-05-22":
            file.write_text("spoiled by the test")
    report = exports.report_date_range(
        spark, store_path, date(2025, 5, 20), date(2025, 5, 22)
    )
    single_day_sql = f"FROM raw_transactions WHERE {sql.VALID} AND order_date = '2025-05-22' GROUP BY ALL"
    assert_same_rows(
        report,
        odd.rows(f"SELECT order_date, status, count(*), {sql.TOTAL} {single_day_sql}"),
    )


def test_sorted_export_has_consecutive_positions_in_filename_order(
    spark, odd, tmp_path
):
    output_df = exports.amount_sorted_export(
        spark, odd.path, f"{tmp_path}/out", files=12
    )
    positions_per_file = [
        [n for (n,) in read_parquet_rows(file, "position")]
        for file in list_data_files(tmp_path)
    ]
    assert len(positions_per_file) == 12
    assert sum(positions_per_file, []) == list(range(1, output_df.count() + 1))
    assert max(map(len, positions_per_file)) < output_df.count() / 6


def test_small_export_file_count_ignores_shuffle_partitions(spark, odd, tmp_path):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        exports.amount_sorted_export(spark, odd.path, f"{tmp_path}/out")
    assert len(list_data_files(tmp_path)) == spark.sparkContext.defaultParallelism


def customer_runs(output_dir) -> list[tuple]:
    """Return (customer_id, shard) for each contiguous run of rows, asserting it is time-ordered."""
    runs = []
    for name, files in groupby(
        list_data_files(output_dir), key=lambda file: file.parent.name
    ):
        rows = chain(
            *(
                read_parquet_rows(file, "customer_id", "transaction_time")
                for file in files
            )
        )
        for customer_id, run in groupby(rows, key=lambda row: row[0]):
            timestamps = [time.timestamp() if time else -math.inf for _, time in run]
            assert timestamps == sorted(timestamps)
            runs.append((customer_id, int(name.removeprefix("shard="))))
    return runs


def test_customer_rows_are_clustered_in_one_shard_and_sorted_by_time(
    spark, data, tmp_path
):
    index_df = exports.customer_clustered_export(spark, data.path, f"{tmp_path}/out")
    select_list = (
        "customer_id, 1, count(*), min(transaction_time), max(transaction_time)"
    )
    expected = data.rows(
        f"SELECT {select_list} FROM raw_transactions GROUP BY customer_id"
    )
    assert_same_rows(index_df.drop("shard"), expected)

    runs = customer_runs(tmp_path)
    assert_same_rows(index_df.select("customer_id", "shard"), runs)
    assert all(0 <= shard < 8 for _, shard in runs)
    assert all(len(counts) == 1 for counts in rows_per_file(tmp_path).values())


def test_large_shard_is_range_sorted_into_single_file(spark, tmp_path, monkeypatch):
    input_df = spark.range(20_000).selectExpr(
        "id",
        "case when id % 2 = 0 then 'hot' when id % 7 > 0 then string(id % 101) end customer_id",
        "if(id % 9 = 0, NULL, timestamp_seconds(id * 7919 % 5000)) transaction_time",
    )
    original_write = layout.write_parquet
    sort_partition_sizes = []

    def spy_write_parquet(df, *args):
        if "Sort " in get_physical_plan(df):
            sort_partition_sizes.extend(
                n for _, n in collect_rows(df.groupBy(spark_partition_id()).count())
            )
        original_write(df, *args)

    monkeypatch.setattr(layout, "write_parquet", spy_write_parquet)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "parquet.block.size": "2048",
    }
    with session_settings(spark, small_split_conf):
        sort_order = [asc("transaction_time")]
        path = f"{tmp_path}/out"
        output_df = layout.write_clustered(
            input_df, path, "customer_id", sort_order, 12, sort_bytes=100_000
        )
    assert max(sort_partition_sizes) < 4_000
    assert_same_rows(output_df.drop("shard"), input_df)
    assert_same_rows(
        output_df.select("customer_id", "shard").distinct(), customer_runs(tmp_path)
    )
    assert [len(counts) for counts in rows_per_file(tmp_path).values()] == [1] * 12
    assert not filesystem.glob(
        spark, f"{get_checkpoint_dir(spark)}/clearbook/sorted-ranges-*"
    )


def test_rebalanced_shards_have_similar_row_counts(spark, data, tmp_path):
    report = sorted(
        collect_rows(exports.rebalanced_export(spark, data.path, f"{tmp_path}/out"))
    )
    totals = data.rows("SELECT count(*), sum(amount) FROM skewed_transactions")[0]
    assert_same_rows(
        [(row[0], *row[2:]) for row in report], [(n, *totals) for n in range(8)]
    )
    assert all(abs(row[1] - totals[0] / 8) <= 8 for row in report)

    non_empty_shards = {
        f"shard={shard}": [row_count] for shard, row_count, *_ in report if row_count
    }
    assert rows_per_file(tmp_path) == non_empty_shards
    output_rows = [
        row for file in list_data_files(tmp_path) for row in read_parquet_rows(file)
    ]
    assert_same_rows(output_rows, data.rows("FROM skewed_transactions"))


@pytest.mark.parametrize("data", ["given", "odd"], indirect=True)
def test_layout_affects_file_count_but_not_row_count(spark, data, tmp_path):
    report = exports.file_count_by_layout(spark, data.path, str(tmp_path)).collect()
    file_counts = {row.layout: row.file_count for row in report}
    assert file_counts == Counter(
        file.relative_to(tmp_path).parts[0] for file in list_data_files(tmp_path)
    )
    assert file_counts["coalesced"] < file_counts["repartitioned"] == 8
    assert file_counts["by_month_scattered"] > 5 * file_counts["by_month_grouped"]
    total_rows = data.value("SELECT count(*) FROM raw_transactions")
    assert [row.row_count for row in report] == [total_rows] * 4


def test_hot_key_is_split_across_write_tasks_and_stays_sorted(spark, odd, tmp_path):
    index_df = exports.customer_clustered_export(
        spark, odd.path, f"{tmp_path}/out", 2, 8
    )
    assert_same_rows(index_df.select("customer_id", "shard"), customer_runs(tmp_path))
    row_counts = sum(rows_per_file(tmp_path).values(), [])
    assert len(row_counts) in (16, 17)
    assert sum(row_counts) == odd.value("SELECT count(*) FROM raw_transactions")
    assert max(row_counts) < 0.6 * max(row.row_count for row in index_df.collect())


@pytest.mark.parametrize(
    ("write", "files"),
    [
        (partial(layout.write_files_per_folder, column="day"), 1),
        (partial(layout.write_files_per_folder, column="day", files=11), 11),
        (partial(layout.write_files_per_group, column="day", group=["source"]), 2),
        (
            partial(
                layout.write_files_per_group, column="day", group=["source"], files=5
            ),
            10,
        ),
        (partial(layout.write_capped, column="day", max_rows=10**12), 1),
        (partial(layout.write_balanced, shards=2), 1),
        (partial(layout.write_balanced, shards=2, files_per_shard=3), 3),
    ],
)
def test_files_per_partition_depends_only_on_writer_arguments(
    spark, tmp_path, write, files
):
    input_df = spark.range(2_000).selectExpr(
        "id", "if(id < 1800, 'hot', NULL) day", "id % 2 source"
    )
    assert_same_rows(
        write(input_df, f"{tmp_path}/out").select(*input_df.columns), input_df
    )
    row_counts = rows_per_file(tmp_path).values()
    assert list(map(len, row_counts)) == [files, files]
    assert max(map(max, row_counts)) < 1.3 * 1800 / files


def test_sorted_export_rejects_too_many_files_to_sort_by_name(spark, odd, tmp_path):
    with pytest.raises(ValueError, match="sort by name"):
        exports.amount_sorted_export(spark, odd.path, f"{tmp_path}/out", files=100_001)


def test_edge_case_partition_values_round_trip(spark, tmp_path):
    values = [
        "x" * 300,
        "x" * 301,
        "Đà" * 100,
        "/" * 81,
        "/" * 82,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    values += ["a\0b", "a._COPYING_", "..", "2025-05-23"]
    rows = [
        make_transaction(f"T{n}", f"C{n}", day=value) for n, value in enumerate(values)
    ]
    write_table(tmp_path, "raw_transactions", rows)
    write_table(tmp_path, "customer_master", [(row[1], None, row[-1]) for row in rows])
    for job, column in [
        (exports.write_by_order_date, "order_date"),
        (exports.write_capped_province_files, "province"),
        (transactions.valid_transactions_by_province, "province"),
    ]:
        output_dir = tmp_path / job.__name__
        assert_same_rows(
            job(spark, tmp_path, str(output_dir)).select(column), zip(values)
        )
        assert len(rows_per_file(output_dir)) == len(values)
    assert collect_rows(exports.date_range_report(spark, tmp_path)) == [
        (values[-1], "SUCCESS", 1, 10.0)
    ]


def test_write_balanced_rejects_zero_shards(spark, tmp_path):
    with pytest.raises(ValueError, match="shards must be at least 1"):
        layout.write_balanced(spark.range(1), f"{tmp_path}/out", 0)
