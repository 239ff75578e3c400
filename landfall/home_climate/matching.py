"""Country name matching between the code list and the temperature history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    count,
    explode,
    greatest,
    left,
    length,
    levenshtein,
    lit,
    ltrim,
    sequence,
    substr,
    transform,
    try_divide,
    when,
    xxhash64,
)

from landfall.functions.text import (
    climate_name,
    plain_country_name,
    normalize_country_label,
)
from landfall.operators.ranking import dedup_keep_first


def mean_temperatures(readings: DataFrame, name_expr: Column, *by: str) -> DataFrame:
    """Compute `mean_temp` grouped by the normalized country `name_expr` and the `by` columns.

    Readings are pre-aggregated by raw name to avoid evaluating `name_expr` for every reading.
    """
    return (
        readings.dropna(subset=["country", *by])
        .groupBy("country", *by)
        .agg(
            F.sum("temperature").alias("total"), count("temperature").alias("readings")
        )
        .groupBy(name_expr.alias("name"), *by)
        .agg(try_divide(F.sum("total"), F.sum("readings")).alias("mean_temp"))
    )


def home_temperatures(readings: DataFrame, countries: DataFrame, *by: str) -> DataFrame:
    """Return the mean temperature, `home_temp`, for each residence code with matching readings."""
    codes = countries.select(
        F.col("code").alias("i94res"), normalize_country_label().alias("name")
    )
    means = mean_temperatures(readings, climate_name(), *by).dropna(subset="mean_temp")
    return means.join(codes, "name").select(
        "i94res", *by, F.col("mean_temp").alias("home_temp")
    )


def climate_match_audit(
    entries: DataFrame, countries: DataFrame, readings: DataFrame
) -> DataFrame:
    """Report the match status and per-source counts for every country name in either source.

    The climate report drops visitors whose country is `no_climate`, and can duplicate those whose
    country is `ambiguous`.
    """
    travel_counts = (
        _with_entry_counts(countries, entries)
        .groupBy(normalize_country_label().alias("name"))
        .agg(count("*").alias("codes"), F.sum("entries").alias("entries"))
    )
    climate_counts = (
        readings.dropna(subset="country")
        .groupBy("country")
        .count()
        .groupBy(climate_name().alias("name"))
        .agg(count("*").alias("spellings"), F.sum("count").alias("readings"))
    )
    status = (
        when(F.col("codes") == 0, "no_code")
        .when(F.col("spellings") == 0, "no_climate")
        .when(greatest("codes", "spellings") > 1, "ambiguous")
        .otherwise("matched")
    )
    return (
        travel_counts.join(climate_counts, "name", "full")
        .fillna(0)
        .withColumn("status", status)
    )


def country_name_crosswalk(
    entries: DataFrame, countries: DataFrame, readings: DataFrame
) -> DataFrame:
    """Fuzzy-match each label's base name to the closest climate name within edit distance 1."""
    labels = countries.select(
        "code", plain_country_name("country_name").alias("plain_name")
    )
    means = mean_temperatures(readings, ltrim(climate_name()))
    climates = means.withColumnRenamed("name", "climate_name")
    candidates = (
        labels.withColumn("variant", _deletion_variants("plain_name"))
        .join(
            climates.withColumn("variant", _deletion_variants("climate_name")),
            "variant",
        )
        .withColumn("edits", levenshtein("plain_name", "climate_name", threshold=1))
        .filter("edits >= 0")
    )
    best_matches = dedup_keep_first(candidates, ["code"], ["edits", "climate_name"])
    crosswalk = labels.join(best_matches.drop("plain_name"), "code", "left")
    return _with_entry_counts(crosswalk, entries).select(
        "code", "plain_name", "climate_name", "edits", "mean_temp", "entries"
    )


def _with_entry_counts(codes: DataFrame, entries: DataFrame) -> DataFrame:
    counts = entries.groupBy(F.col("i94res").alias("code")).agg(
        count("*").alias("entries")
    )
    return codes.join(counts, "code", "left").fillna(0, "entries")


def _deletion_variants(col: str) -> Column:
    """Explode a string into hashes of itself and each of its single-character deletions.

    Strings within edit distance 1 share a variant, so an equi-join finds all such pairs.
    """

    def hash_variant(index: Column) -> Column:
        return xxhash64(concat(left(col, index), substr(col, index + 2)))

    return explode(
        array_distinct(transform(sequence(lit(0), length(col)), hash_variant))
    )
