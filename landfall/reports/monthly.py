"""The four monthly reports, aggregated from the fact table.

Each also groups by arrival month, so a single pass handles one month or a full backfill.
Legacy code formats are supported: `1.0` is read as `1`, and `nan` as null.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr, rtrim

from landfall.functions.text import normalize_country_label
from landfall.functions.values import decode_code
from landfall.model.labels import with_label
from landfall.schemas import PERIOD_COLUMNS


def avg_age(fact: DataFrame) -> DataFrame:
    """Compute mean age by month, channel code and gender, excluding null channels and ages <= 0."""
    return (
        _with_decoded_code(fact, "i94mode")
        .filter("i94bir > 0 AND i94mode IS NOT NULL")
        .groupBy(*PERIOD_COLUMNS, "i94mode", "gender")
        .agg(avg("i94bir").alias("average_age"))
    )


def avg_stay(fact: DataFrame, exact: bool = False) -> DataFrame:
    """Compute mean stay by month and residence code, truncated to whole days unless `exact`.

    Filtering out negative stays also excludes the sentinel value for unknown stays.
    """
    truncated_avg = expr("sum(length_of_stay) div count(*)")
    return (
        _with_decoded_code(fact, "i94res")
        .filter("length_of_stay >= 0")
        .groupBy(*PERIOD_COLUMNS, "i94res")
        .agg((avg("length_of_stay") if exact else truncated_avg).alias("average_stay"))
    )


def count_by_state_reason(fact: DataFrame) -> DataFrame:
    """Count entries that have a trip reason, by month, destination code and reason code."""
    entries_with_reason = _with_decoded_code(fact, "i94visa").filter(
        "i94visa IS NOT NULL"
    )
    return entries_with_reason.groupBy(*PERIOD_COLUMNS, "i94addr", "i94visa").count()


def count_visitors(fact: DataFrame) -> DataFrame:
    """Count entries by month and residence code. This counts admissions, not distinct people."""
    by_residence = _with_decoded_code(fact, "i94res").groupBy(*PERIOD_COLUMNS, "i94res")
    return by_residence.agg(count("*").alias("visitor_count"))


def demographics_by_channel(fact: DataFrame, channels: DataFrame) -> DataFrame:
    """Compute the mean age of arrivals by entry channel and gender."""
    labelled_df = with_label(avg_age(fact), "i94mode", channels)
    return labelled_df.select(*PERIOD_COLUMNS, "entry_channel", "gender", "average_age")


def length_of_stay(
    fact: DataFrame, countries: DataFrame, exact: bool = False
) -> DataFrame:
    """Compute the mean length of stay in days by country of residence."""
    labelled_df = with_label(avg_stay(fact, exact), "i94res", countries)
    return labelled_df.select(*PERIOD_COLUMNS, "country_name", "average_stay")


def state_trip_reasons(
    fact: DataFrame, states: DataFrame, reasons: DataFrame
) -> DataFrame:
    """Count arrivals by destination state and trip reason."""
    state_counts = with_label(count_by_state_reason(fact), "i94addr", states)
    labelled_df = with_label(state_counts, "i94visa", reasons)
    return labelled_df.select(*PERIOD_COLUMNS, "state_name", "trip_reason", "count")


def freqs_and_mean_temps(
    fact: DataFrame, countries: DataFrame, summary: DataFrame
) -> DataFrame:
    """Count arrivals by country of residence and join each country's historical temperature.

    The join key is the country name, ignoring trailing spaces. A label with a suffix, such as
    `AVARIA, REP.`, has no match and is dropped. `climate_match_audit` reports these cases.
    """
    visitors = with_label(count_visitors(fact), "i94res", countries, "inner")
    climates = summary.select(
        rtrim("country_name").alias("name"), "mean_temp", "stddev_temp"
    )
    return (
        visitors.withColumn("name", normalize_country_label())
        .join(climates, "name")
        .select(
            *PERIOD_COLUMNS, "country_name", "visitor_count", "mean_temp", "stddev_temp"
        )
    )


def _with_decoded_code(fact: DataFrame, code_col: str) -> DataFrame:
    return fact.withColumn(code_col, decode_code(code_col).cast("string"))
