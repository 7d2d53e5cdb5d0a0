"""Test approximations against exact results, and ML models against brute force or holdout data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import lit

from clearbook.models import failure_risk
from clearbook.models.outliers import compute_amount_limits
from clearbook.models.segments import SegmentModel, fit_segments
from clearbook.plans import estimates, sql
from tests.odd_tables import write_table
from tests.support import (
    assert_same_rows,
    make_df,
    make_transaction,
    collect_rows,
    make_transactions_df,
)

VALID_AMOUNTS_FROM_CLAUSE = """raw_transactions JOIN customer_master USING (customer_id)
    WHERE amount > 0 AND isfinite(amount)"""


def amounts_by_province(data) -> dict[str | None, list[float]]:
    amounts = defaultdict(list)
    for province, amount in data.rows(
        f"SELECT province, amount FROM {VALID_AMOUNTS_FROM_CLAUSE} ORDER BY amount"
    ):
        amounts[province].append(amount)
    return amounts


def test_approx_distinct_counts_are_within_five_percent(spark, data):
    counts_sql = f"""count(*), count(DISTINCT customer_id), count(DISTINCT transaction_id)
        FROM raw_transactions WHERE {sql.VALID}"""
    query = f"SELECT 'DAY', order_date, {counts_sql} GROUP BY 2 UNION ALL SELECT 'ALL', NULL, {counts_sql}"
    exact = {row[:3]: row[3:] for row in data.rows(query)}
    estimated = collect_rows(estimates.approx_daily_distinct_counts(spark, data.path))
    assert_same_rows([row[:3] for row in estimated], exact)
    for row in estimated:
        assert row[3:] == pytest.approx(exact[row[:3]], rel=0.05, abs=2)


def test_duplicates_do_not_affect_approx_distinct_counts(spark, given, tmp_path):
    write_table(
        str(tmp_path), "raw_transactions", given.rows("FROM raw_transactions")[::-1] * 2
    )
    baseline_df, with_duplicates_df = (
        estimates.approx_daily_distinct_counts(spark, path).drop("row_count")
        for path in (given.path, str(tmp_path))
    )
    assert_same_rows(with_duplicates_df, baseline_df)


def test_all_hot_keys_are_detected_within_error_bounds(spark, data):
    hot_keys = estimates.approx_hot_keys(spark, data.path).collect()
    for column in ("customer_id", "transaction_id"):
        exact = Counter(
            value for (value,) in data.rows(f"SELECT {column} FROM raw_transactions")
        )
        total = exact.total()
        reported = {row.key_value: row for row in hot_keys if row.key_column == column}
        assert {
            value for value, count in exact.items() if count >= 0.002 * total
        } <= set(reported)
        for value, row in reported.items():
            assert exact[value] >= 0.001 * total >= abs(row.row_estimate - exact[value])
            assert row.total_rows == total


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data):
    amounts = amounts_by_province(data)
    quantile_rows = estimates.approx_amount_quantiles(spark, data.path).collect()
    expected_counts = [(province, len(values)) for province, values in amounts.items()]
    assert_same_rows([row[:2] for row in quantile_rows], expected_counts)
    for row in quantile_rows:
        sorted_amounts = amounts[row.province]
        tolerance = 0.001 * row.row_count + 1
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = bisect_left(sorted_amounts, row[column]) + 1
            max_rank = bisect_right(sorted_amounts, row[column])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * row.row_count <= max_rank + tolerance
            )


def sigma_clip(amounts, max_passes=20):
    """Compute reference outlier limits by sigma clipping the log amounts in NumPy."""
    log_amounts, passes = np.log(amounts), 0
    while passes < max_passes:
        inliers = log_amounts[
            abs(log_amounts - log_amounts.mean()) <= 3 * log_amounts.std() + 1e-9
        ]
        if len(inliers) == len(log_amounts):
            break
        log_amounts, passes = inliers, passes + 1
    limits = (
        math.exp(log_amounts.mean() + z_score * log_amounts.std())
        for z_score in (-3, 3)
    )
    return len(amounts), len(log_amounts), passes, *limits


def test_outlier_limits_match_reference_sigma_clipping(spark, data):
    expected = [
        (key, *sigma_clip(amounts))
        for key, amounts in amounts_by_province(data).items()
    ]
    assert_same_rows(estimates.amount_outlier_limits(spark, data.path), expected)


@pytest.mark.parametrize("max_passes", [2, 20])
def test_sigma_clipping_stops_at_convergence_or_max_passes(spark, max_passes):
    groups = {
        None: [1.0] * 40 + [math.exp(5**n) for n in range(-1, 4)],
        "equal": [0.1] * 7,
    }
    rows = [(key, amount) for key, amounts in groups.items() for amount in amounts]
    limits_df = compute_amount_limits(
        make_df(spark, "key string, amount double", rows), "key", 3, max_passes
    )
    assert_same_rows(
        limits_df,
        [(key, *sigma_clip(amounts, max_passes)) for key, amounts in groups.items()],
    )


@pytest.mark.parametrize("data", ["given", "odd"], indirect=True)
def test_segments_are_compact_ordered_and_reproducible(spark, data, tmp_path):
    result_df = estimates.customer_segments(spark, data.path, str(tmp_path))
    rows = collect_rows(result_df)
    profiles = data.rows(
        f"SELECT customer_id, count(*), avg(amount) FROM {VALID_AMOUNTS_FROM_CLAUSE} GROUP BY 1"
    )
    assert_same_rows([row[:3] for row in rows], profiles)

    log_features = np.log([row[1:3] for row in rows])
    segments = np.array([row[3] for row in rows])
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    centroids = np.array(
        [scaled_features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert set(segments) == {0, 1, 2, 3}
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        squared_distances[range(len(rows)), segments].sum()
        <= 0.45 * (scaled_features**2).sum()
    )

    loaded_model = SegmentModel.load(spark, f"{tmp_path}/model")
    for model in (loaded_model, fit_segments(result_df.drop("segment").repartition(5))):
        assert_same_rows(result_df.withColumn("segment", model.segment()), rows)


@pytest.mark.parametrize(
    ("amounts", "segments"),
    [([], []), ([5.0, 5.0], [0, 0]), ([1.0, 1.01, 1.02, 1e9], [0, 1, 2, 3])],
)
def test_small_inputs_get_one_segment_per_distinct_profile(spark, amounts, segments):
    profiles_df = make_df(
        spark, "row_count long, avg_amount double", [(1, amount) for amount in amounts]
    )
    assignments_df = profiles_df.select(
        "avg_amount", fit_segments(profiles_df).segment()
    )
    assert_same_rows(assignments_df, zip(amounts, segments))


def test_every_holdout_transaction_gets_failure_probability(spark, data):
    scores = collect_rows(estimates.failure_risk_scores(spark, data.path))
    label_sql = "CASE status WHEN 'FAILED' THEN true WHEN 'SUCCESS' THEN false END"
    holdout_sql = f"{sql.CURRENT} WHERE transaction_time >= '2025-05-01 00:00:00+00'"
    expected = data.rows(f"SELECT transaction_id, {label_sql} FROM {holdout_sql}")
    assert_same_rows([row[:2] for row in scores], expected)
    assert all(0 <= row[2] <= 1 for row in scores)


def test_failure_model_meets_auc_and_calibration_thresholds_on_holdout(
    spark, given, tmp_path
):
    scores = estimates.failure_risk_scores(spark, given.path, str(tmp_path)).collect()
    failed_scores, successful_scores = (
        np.array([row.failure_probability for row in scores if row.failed is label])
        for label in (True, False)
    )
    labeled_scores = np.concatenate([failed_scores, successful_scores])
    auc = (np.sign(failed_scores[:, None] - successful_scores).mean() + 1) / 2
    failure_rate = len(failed_scores) / len(labeled_scores)
    assert auc >= 0.65
    assert abs(labeled_scores.mean() - failure_rate) <= 0.03
    metrics = spark.read.parquet(f"{tmp_path}/quality").first()
    assert metrics == pytest.approx(
        (len(labeled_scores), failure_rate, labeled_scores.mean(), auc)
    )

    unseen_df = make_transactions_df(
        spark,
        make_transaction("small", amount=1e4),
        make_transaction("large", amount=1e7),
    )
    model = PipelineModel.load(f"{tmp_path}/model")
    small, large = failure_risk.score(
        model, unseen_df.withColumn("province", lit("unseen"))
    ).collect()
    assert small.failure_probability < large.failure_probability


def test_scored_transactions_are_excluded_from_training(spark, tmp_path):
    holdout_rows = [make_transaction(f"T{n}", status="FAILED") for n in range(50)]
    write_table(str(tmp_path), "raw_transactions", holdout_rows)
    write_table(str(tmp_path), "customer_master", [])
    scores = estimates.failure_risk_scores(spark, str(tmp_path)).collect()
    assert [row.failure_probability for row in scores] == pytest.approx([0.5] * 50)
