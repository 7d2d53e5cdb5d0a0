"""Approximate monitoring metrics, plus outlier limits, customer segments and failure risk."""

import logging
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
    zeroifnull,
)

from clearbook.functions import money
from clearbook.models import failure_risk
from clearbook.models.outliers import compute_amount_limits
from clearbook.models.segments import fit_segments
from clearbook.operators.joins import lookup_join
from clearbook.operators.skew import find_frequent_values
from clearbook.operators.validation import valid_rows
from clearbook.operators.versions import current_versions
from clearbook.scratch import materialize, new_folder, materialize_small, reused
from clearbook.sizing import max_sketch_tasks
from clearbook.sources.parquet import read_parquet, write_parquet
from clearbook.sources.tables import read_table

log = logging.getLogger(__name__)

# 2**14 registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
SCORING_START_TIME = datetime(2025, 5, 1, tzinfo=timezone.utc)


def approx_daily_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and transactions among valid rows, per day and overall.

    Only fixed-size daily HyperLogLog sketches are shuffled. The overall estimate merges them.
    """
    output_names = {
        "customer_id": "customer_estimate",
        "transaction_id": "transaction_estimate",
    }

    def build_sketch(column: str) -> Column:
        # Hash first, because the sketch ignores empty strings.
        hashed = when(isnotnull(column), xxhash64(column))
        return hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS).alias(column)

    def estimate_distinct(column: str) -> Column:
        # An unmerged sketch's estimate depends on row order. Merging the sketch with itself
        # makes the estimate depend only on the set of values.
        return zeroifnull(hll_sketch_estimate(hll_union(column, column)))

    valid = valid_rows(read_table(spark, data_dir, "raw_transactions"))
    by_day = valid.coalesce(max_sketch_tasks(spark)).groupBy("order_date")
    daily = by_day.agg(
        lit("DAY").alias("scope"),
        count("*").alias("row_count"),
        *map(build_sketch, output_names),
    )
    overall = daily.agg(
        lit("ALL").alias("scope"),
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *(hll_union_agg(column).alias(column) for column in output_names),
    )
    estimates = (
        estimate_distinct(column).alias(name) for column, name in output_names.items()
    )
    sketches = daily.unionByName(overall, allowMissingColumns=True)
    return sketches.select("scope", "order_date", "row_count", *estimates)


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find hot values of the join and deduplication keys in a single scan, using sketches."""
    raw = read_table(spark, data_dir, "raw_transactions")
    return find_frequent_values(raw, ["customer_id", "transaction_id"], min_share)


def _read_valid_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "raw_transactions").select(
        "customer_id", "amount"
    )
    return raw.filter((col("amount") > 0) & money.is_finite("amount"))


def _read_customer_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_master").select(
        "customer_id", "province"
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts for each province."""
    amounts = lookup_join(
        _read_valid_amounts(spark, data_dir),
        _read_customer_provinces(spark, data_dir),
        "customer_id",
    )
    quantiles = percentile_approx("amount", list(QUANTILES.values()), QUANTILE_ACCURACY)
    by_province = amounts.coalesce(max_sketch_tasks(spark)).groupBy("province")
    return by_province.agg(
        count("*").alias("row_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def amount_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount outlier limits per province, for use in validation."""
    amounts = lookup_join(
        _read_valid_amounts(spark, data_dir),
        _read_customer_provinces(spark, data_dir),
        "customer_id",
    )
    return compute_amount_limits(amounts, "province").withColumnRenamed(
        "passes", "rounds"
    )


def customer_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster customers into four segments by payment frequency and amount, and save the model."""
    profiles = materialize(
        _read_valid_amounts(spark, data_dir)
        .groupBy("customer_id")
        .agg(count("*").alias("row_count"), money.mean().alias("avg_amount"))
        .join(
            read_table(spark, data_dir, "customer_master"), "customer_id", "left_semi"
        )
    )
    model = fit_segments(profiles)
    model.save(spark, f"{output or new_folder(spark, 'segments')}/model")
    return profiles.withColumn("segment", model.segment())


def failure_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scoring_start: datetime = SCORING_START_TIME,
) -> DataFrame:
    """Train on settled transactions before `scoring_start` and score all transactions from then on.

    Writes the model to `output/model`, the scores to `output/scores`, and the evaluation metrics
    to `output/quality` and the log.
    """
    output = output or new_folder(spark, "failure-risk")
    raw = read_table(spark, data_dir, "raw_transactions")
    columns = ["transaction_id", "customer_id", "amount", "status", "transaction_time"]
    current = current_versions(raw, columns)
    provinces = _read_customer_provinces(spark, data_dir)
    enriched = lookup_join(current, provinces, "customer_id", "left", keys_like=raw)
    is_holdout = col("transaction_time") >= lit(scoring_start)

    with reused(enriched.drop("customer_id")) as payments:
        model = failure_risk.fit_failure_model(
            payments.filter(~is_holdout), f"{output}/model"
        )
        scores = failure_risk.score(model, payments.filter(is_holdout)).select(
            "transaction_id",
            failure_risk.outcome().alias("failed"),
            "failure_probability",
        )
        write_parquet(scores, f"{output}/scores")

    stored_scores = read_parquet(spark, f"{output}/scores", scores.schema)
    metrics = materialize_small(failure_risk.evaluate_predictions(stored_scores))
    write_parquet(metrics, f"{output}/quality")
    log.info("Quality of the failure scores: %s", metrics.first().asDict())
    return stored_scores
