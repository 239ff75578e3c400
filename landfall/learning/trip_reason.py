"""Impute the trip reason for entries excluded from the trip-reason report."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from landfall.learning.convergence import MAX_ITERATIONS, report_if_unsettled
from landfall.learning.features import age_band, hashed, split_for_training, stay_band
from landfall.schemas import TRIP_REASONS
from landfall.session import materialize

FEATURES = ("age_band", "stay_band", "gender", "i94mode", "i94res")
PROBABILITIES = tuple(f"p{code}" for code in TRIP_REASONS)

_PRIOR_ENTRIES = 2
_MIN_PROBABILITY = 1e-9


def train(train_df: DataFrame, model_path: str) -> bool:
    """Fit and save a multinomial logistic regression. Return False if the training set is empty."""
    label = (col("answer") - 1).alias("label")
    aggregated = materialize(
        train_df.groupBy(*FEATURES, label).agg(count("*").alias("entries"))
    )
    num_entries = aggregated.agg(F.sum("entries")).first()[0]
    if not num_entries:
        return False

    # Add one featureless pseudo-observation per class so unseen classes get nonzero probability.
    pseudocounts = aggregated.sparkSession.range(
        len(TRIP_REASONS), numPartitions=1
    ).select(col("id").alias("label"), lit(1).alias("entries"))
    regression = LogisticRegression(
        family="multinomial",
        weightCol="entries",
        regParam=_PRIOR_ENTRIES / num_entries,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    smoothed = aggregated.unionByName(pseudocounts, allowMissingColumns=True)
    model = Pipeline(stages=[hashed(FEATURES), regression]).fit(smoothed)
    report_if_unsettled("trip reason", model.stages[-1].summary.totalIterations)
    model.write().save(model_path)
    return True


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Add trip reason probabilities using a saved model. They are positive and sum to 1."""
    predictions = PipelineModel.load(model_path).transform(df)
    scale = 1 - len(PROBABILITIES) * _MIN_PROBABILITY
    return predictions.withColumn(
        "chances", vector_to_array(col("probability"))
    ).withColumns(
        {
            name: col("chances")[index] * scale + _MIN_PROBABILITY
            for index, name in enumerate(PROBABILITIES)
        }
    )


def impute_trip_reason(entries: DataFrame, model_path: str) -> DataFrame:
    """Train a model and score held-out and unlabelled entries. `model_path` must not exist."""
    reason = when(col("i94visa").isin(*TRIP_REASONS), col("i94visa").cast("int"))
    features_df = entries.withColumns(
        {"age_band": age_band(), "stay_band": stay_band()}
    )
    train_df, scoring_df = split_for_training(features_df, reason, FEATURES)
    if train(train_df, model_path):
        predictions = score(scoring_df, model_path)
    else:
        predictions = scoring_df.withColumns(
            dict.fromkeys(PROBABILITIES, lit(None).cast("double"))
        )
    return predictions.select(
        "src_pos", col("answer").alias("actual_reason"), *PROBABILITIES
    )
