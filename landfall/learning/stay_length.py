"""Predict the length of stay for entries without a valid departure."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from landfall.learning.convergence import MAX_ITERATIONS, report_if_unsettled
from landfall.learning.features import age_band, hashed, split_for_training
from landfall.model.entries import usable_stay
from landfall.session import materialize

FEATURES = ("i94visa", "visatype", "i94mode", "i94res", "age_band")

# Regularization strength, expressed as zero-effect pseudo-observations per category.
_PRIOR_ENTRIES = 5


def train(train_df: DataFrame, model_path: str) -> bool:
    """Fit and save the model. Return False without saving if the training set is empty.

    The model is a ridge regression on log length of stay. Stays are long-tailed, so the log
    transform targets the typical stay, whereas the raw mean would be inflated by outliers.
    """
    aggregated = materialize(
        train_df.groupBy(*FEATURES).agg(
            avg(log1p("answer")).alias("label"), count("*").alias("entries")
        )
    )
    num_entries, label_stddev = aggregated.agg(
        F.sum("entries"), stddev_pop("label")
    ).first()
    if not num_entries:
        return False
    regression = LinearRegression(
        weightCol="entries",
        regParam=_PRIOR_ENTRIES * label_stddev / num_entries,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    model = Pipeline(stages=[hashed(FEATURES), regression]).fit(aggregated)
    report_if_unsettled("stay length", model.stages[-1].summary.totalIterations)
    model.write().save(model_path)
    return True


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_stay`, in days, using a saved model."""
    predicted_days = greatest(expm1("prediction"), lit(0.0))
    return (
        PipelineModel.load(model_path)
        .transform(df)
        .withColumn("predicted_stay", predicted_days)
    )


def predict_stay_length(entries: DataFrame, model_path: str) -> DataFrame:
    """Train a model and score held-out and unlabelled entries. `model_path` must not exist."""
    train_df, scoring_df = split_for_training(
        entries.withColumn("age_band", age_band()), usable_stay(), FEATURES
    )
    if train(train_df, model_path):
        predictions = score(scoring_df, model_path)
    else:
        predictions = scoring_df.withColumn("predicted_stay", lit(None).cast("double"))
    return predictions.select(
        "src_pos", col("answer").alias("actual_stay"), "predicted_stay"
    )
