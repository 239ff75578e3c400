"""Exact-size stratified sampling without a full sort of each stratum."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright, struct, xxhash64

from landfall.operators.joins import join_lookup
from landfall.operators.percentiles import cumulative_histogram
from landfall.operators.ranking import with_row_number_and_lag
from landfall.session import materialize

_BUCKET_BITS = 7


def stratified_sample(
    df: DataFrame, strata_cols: Sequence[str], id_col: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample one in `one_in` rows per stratum, rounded up, and add a sampling `weight`.

    Rows with the lowest hash of their unique `id_col` and the seed are selected, so the sample
    is independent of partitioning. A histogram of the hashes identifies exactly which buckets
    contain the selected rows, and only those buckets are sorted.
    """
    row_hash = xxhash64(id_col, lit(seed))
    bucket = shiftright(row_hash, 64 - _BUCKET_BITS)
    hashed = materialize(df).withColumns(
        {"stratum": struct(*strata_cols), "draw": row_hash, "bucket": bucket}
    )
    sample_sizes = (
        cumulative_histogram(hashed, ["stratum"], "bucket")
        .withColumn("quota", expr(f"(known + {one_in - 1:d}) div {one_in:d}"))
        .filter("cumulative >= quota")
        .groupBy("stratum", "known", "quota")
        .agg(F.min("bucket").alias("last_bucket"))
    )
    candidates = join_lookup(hashed, materialize(sample_sizes), ["stratum"]).filter(
        "bucket <= last_bucket"
    )
    return (
        with_row_number_and_lag(candidates, "stratum", ["draw", id_col])
        .filter("position <= quota")
        .select(*df.columns, (col("known") / col("quota")).alias("weight"))
    )
