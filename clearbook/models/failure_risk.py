"""Predict payment failure probability from amount, hour of day and customer province.

The features are coarse, so one aggregation reduces any number of payments to a few thousand
weighted samples. The logistic regression trains on those instead of the individual payments.
"""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    rint,
    try_divide,
    when,
    zeroifnull,
)

from clearbook.functions.times import utc_hour
from clearbook.scratch import materialize_small
from clearbook.sources.filesystem import require_replaceable

# `amount_level` models the trend and `amount_band` the deviations from it, e.g. mistyped amounts.
NUMERIC_FEATURES = ("amount_level",)
CATEGORICAL_FEATURES = ("amount_band", "hour", "quarter_of_day", "province")
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

MAX_LOG_AMOUNT = 30.0
NUM_HASHED_FEATURES = 2**13
# The L2 penalty is divided by the payment count, so regularization weakens as the data grows.
PENALTY = 10.0
CASES_PER_TASK = 200_000


def outcome() -> Column:
    """Return the label: true for FAILED, false for SUCCESS and null for any other status."""
    return when(col("status").isin("FAILED", "SUCCESS"), col("status") == "FAILED")


def _with_features(payments: DataFrame) -> DataFrame:
    log_amount = greatest(lit(0.0), least(log("amount"), lit(MAX_LOG_AMOUNT)))
    hour = utc_hour("transaction_time")
    return payments.withColumns(
        {
            "amount_level": rint(log_amount * 2) / 2,
            "amount_band": floor(rint(log_amount * 2) / 2),
            "hour": hour,
            "quarter_of_day": floor(hour / 6),
        }
    )


def fit_failure_model(payments: DataFrame, path: str) -> PipelineModel:
    """Train on payments with a known outcome and save the model to `path`. Requires `province`.

    Returns the reloaded model, which avoids serializing the training summary into every task.
    """
    require_replaceable(payments.sparkSession, path, "metadata", "stages")
    labelled = _with_features(payments).withColumn("label", outcome().cast("double"))
    counts = (
        labelled.filter(isnotnull("label"))
        .groupBy(*FEATURES, "label")
        .agg(count("*").cast("double").alias("weight"))
    )
    # A small pseudo-count per class keeps the fit defined with no failures, or no payments.
    prior = payments.sparkSession.range(0, 2, 1, 1).select(
        col("id").cast("double").alias("label"), lit(0.01).alias("weight")
    )
    samples = materialize_small(
        counts.unionByName(prior, allowMissingColumns=True), CASES_PER_TASK
    )
    sample_count, total_weight = samples.agg(count("*"), F.sum("weight")).first()
    hasher = FeatureHasher(
        inputCols=list(FEATURES),
        categoricalCols=list(CATEGORICAL_FEATURES),
        numFeatures=NUM_HASHED_FEATURES,
        outputCol="features",
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=PENALTY / total_weight,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    train_df = samples.coalesce(math.ceil(sample_count / CASES_PER_TASK))
    Pipeline(stages=[hasher, regression]).fit(train_df).write().overwrite().save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, payments: DataFrame) -> DataFrame:
    """Add `failure_probability` to each payment. Unknown feature values are treated as average."""
    probability = vector_to_array(col("probability"))[1].alias("failure_probability")
    return model.transform(_with_features(payments)).select(
        *payments.columns, probability
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics comparing `failure_probability` with non-null `failed` labels.

    Identical features give identical scores, so the ROC curve uses one row per distinct score.
    """
    per_score = (
        predictions.filter(isnotnull("failed"))
        .groupBy(col("failure_probability").alias("score"))
        .agg(
            count_if("failed").cast("double").alias("bad"),
            count_if(~col("failed")).cast("double").alias("good"),
        )
    )
    n_pos, n_neg = col("bad"), col("good")
    n_neg_below = F.sum(n_neg).over(Window.orderBy("score")) - n_neg / 2
    n_total = F.sum(n_pos + n_neg)
    n_pairs = F.sum(n_pos) * F.sum(n_neg)
    return per_score.withColumn("good_below", n_neg_below).agg(
        zeroifnull(n_total).cast("bigint").alias("payments"),
        try_divide(F.sum(n_pos), n_total).alias("failed_share"),
        try_divide(F.sum(col("score") * (n_pos + n_neg)), n_total).alias(
            "mean_probability"
        ),
        try_divide(F.sum(n_pos * col("good_below")), n_pairs).alias("area_under_roc"),
    )
