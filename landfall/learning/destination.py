"""Impute missing or invalid destination states.

The model is a lookup table of the most frequent destination per context (feature combination).
Scoring uses the most specific context with enough training support, backing off to broader ones.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    forall,
    get,
    isnotnull,
    lit,
    posexplode,
    to_json,
    when,
)

from landfall.learning.features import split_for_training
from landfall.model.labels import OTHER_STATES
from landfall.operators.joins import join_lookup
from landfall.operators.ranking import dedup_keep_first
from landfall.schemas import INT, LONG, TEXT, columns

FEATURES = ("i94port", "i94res")

# Backoff levels as (context columns, minimum entry count), from most to least specific.
CONTEXTS = (
    (("i94port", "i94res"), 30),
    (("i94port",), 1),
    (("i94res",), 1),
    ((), 1),
)

MODEL_SCHEMA = columns(level=INT, context=TEXT, state=TEXT, entries=LONG)


def train(train_df: DataFrame, model_path: str) -> None:
    """Save the most frequent state per context, breaking ties by overall state frequency."""
    context_keys = array(*(_context_key(feature_cols) for feature_cols, _ in CONTEXTS))
    min_support = get(lit([min_entries for _, min_entries in CONTEXTS]), "level")
    key_cols = ["level", "context"]
    counts = (
        train_df.groupBy(*FEATURES, col("answer").alias("state"))
        .count()
        .withColumn("overall", F.sum("count").over(Window.partitionBy("state")))
        .select("*", posexplode(context_keys).alias(*key_cols))
        .dropna(subset="context")
        .groupBy(*key_cols, "state", "overall")
        .agg(F.sum("count").alias("entries"))
        .withColumn("support", F.sum("entries").over(Window.partitionBy(*key_cols)))
        .filter(col("support") >= min_support)
    )
    top_states = dedup_keep_first(
        counts, key_cols, [desc("entries"), desc("overall"), "state"]
    )
    top_states.select(*MODEL_SCHEMA.names).write.parquet(model_path)


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_state` using a saved model. It is null only if the model is empty."""
    model = df.sparkSession.read.schema(MODEL_SCHEMA).parquet(model_path)
    pred_cols = [f"guess_{level}" for level in range(len(CONTEXTS))]
    for level, (feature_cols, _) in enumerate(CONTEXTS):
        lookup = model.filter(col("level") == level).select("context", "state")
        df = join_lookup(
            df.withColumn("context", _context_key(feature_cols)),
            lookup.toDF("context", pred_cols[level]),
            ["context"],
        )
    return df.withColumn("predicted_state", coalesce(*pred_cols)).drop(
        "context", *pred_cols
    )


def impute_destination_state(
    entries: DataFrame, states: DataFrame, model_path: str
) -> DataFrame:
    """Train a model and score held-out and unlabelled entries. `model_path` must not exist."""
    valid_states = states.filter(col("code") != OTHER_STATES).selectExpr(
        "code AS i94addr", "code"
    )
    train_df, scoring_df = split_for_training(
        join_lookup(entries, valid_states, ["i94addr"]), col("code"), FEATURES
    )
    train(train_df, model_path)
    predictions = score(scoring_df, model_path)
    return predictions.select(
        "src_pos", col("answer").alias("actual_state"), "predicted_state"
    )


def _context_key(feature_cols: tuple[str, ...]) -> Column:
    """Serialize the columns into a JSON join key, or null if any value is null."""
    values = array(*feature_cols).cast("array<string>")
    return when(forall(values, isnotnull), to_json(values))
