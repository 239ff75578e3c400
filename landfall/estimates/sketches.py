"""Bounded-size sketches, built map-side to avoid shuffling raw rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from landfall.functions.values import code_text
from landfall.model.entries import drop_invalid_keys
from landfall.schemas import TEXT, columns
from landfall.session import materialize
from landfall.sources.tables import IMMIGRATION
from landfall.sources.warehouse import Table

ADMISSION_SKETCHES = Table(
    IMMIGRATION,
    "admission_sketches",
    columns(extract_file=TEXT, i94res=TEXT, sketch=BinaryType()),
)
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
ROUTE = ["airline", "fltno", "i94port"]


def sketch_admissions(records: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build a HyperLogLog `sketch` of admission numbers per extract and residence.

    At 14 bits of precision, a sketch uses at most about 8 KB and has a standard error of 0.8%.
    """
    return (
        drop_invalid_keys(records)
        .groupBy("extract_file", code_text("i94res").alias("i94res"))
        .agg(hll_sketch_agg("admnum", precision_bits).alias("sketch"))
    )


def distinct_admissions(sketches: DataFrame) -> DataFrame:
    """Estimate distinct admission counts at each aggregation `level` by merging the sketches.

    Filter the sketches first to get totals for any range of extracts or set of countries.
    """
    levels = lit(["extract_country", "extract", "country", "total"])
    return (
        sketches.cube("extract_file", "i94res")
        .agg(
            get(levels, grouping_id().cast("int")).alias("level"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("admissions"),
        )
        .select("level", "extract_file", "i94res", "admissions")
    )


def temperature_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2000
) -> DataFrame:
    """Estimate temperature percentiles per country, with relative rank error <= 1 / `accuracy`."""
    estimates = percentile_approx(
        "temperature", [p / 100 for p in percentiles], accuracy
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        readings.dropna(subset=["country", "temperature"])
        .groupBy("country")
        .agg(count("*").alias("readings"), estimates.alias("estimates"))
        .select("*", explode(by_percentile).alias("percentile", "temperature"))
        .select("country", "percentile", "readings", "temperature")
    )


def busiest_routes(records: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the routes that account for at least one in `one_in` records, with their counts.

    A frequent-items sketch first produces a bounded candidate set with no false negatives.
    A second scan counts only those candidates, which avoids grouping the long tail of rare routes.
    """
    route_records = (
        records.select(*ROUTE).dropna().withColumn("route", xxhash64(*ROUTE))
    )
    candidates = route_records.freqItems(["route"], support=1 / (one_in + 1)).first()[0]

    # Group all other routes under a null key so that they still count towards the total.
    candidate_key = when(col("route").isin(candidates), struct(*ROUTE)).alias(
        "candidate"
    )
    counts = materialize(
        route_records.groupBy(candidate_key).agg(count("*").alias("records"))
    )
    return (
        counts.withColumn("total_records", counts.agg(F.sum("records")).scalar())
        .filter(
            isnotnull("candidate") & (col("records") * one_in >= col("total_records"))
        )
        .select("candidate.*", "records", "total_records")
    )
