"""Per-traveller visit analyses, using the traveller number as a best-effort identifier."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, lit

from landfall.functions.dates import stay_days
from landfall.functions.stats import cumulative_window
from landfall.functions.values import null_invalid_traveller
from landfall.model.entries import filter_dated_entries
from landfall.operators.ranking import with_row_number_and_lag


def repeat_visit_gaps(entries: DataFrame) -> DataFrame:
    """Return each repeat visit with the days since the traveller's previous arrival and departure.

    `days_away` is negative if the two stays overlap, and null if the earlier one has no departure.
    """
    visits = _filter_valid_visits(entries).select(
        "insnum", "arrival_date", "src_pos", "departure_date", "admnum"
    )
    return (
        with_row_number_and_lag(visits, "insnum", ["arrival_date", "src_pos"])
        .filter("position > 1")
        .select(
            "insnum",
            col("position").cast("int").alias("visit_no"),
            "admnum",
            "arrival_date",
            stay_days("previous.arrival_date", "arrival_date").alias(
                "days_since_arrival"
            ),
            stay_days("previous.departure_date", "arrival_date").alias("days_away"),
        )
    )


def traveller_nights_present(entries: DataFrame, year: int) -> DataFrame:
    """Count each traveller's nights and continuous periods (spells) in the country during a year.

    Overlapping or adjacent stays are merged into one spell (gaps and islands). Stays are
    pre-aggregated by start date, which limits each window partition to 366 rows.
    """
    intervals = (
        _filter_valid_visits(entries)
        .dropna(subset="departure_date")
        .withColumn("begins", greatest("arrival_date", lit(date(year, 1, 1))))
        .withColumn("ends", least("departure_date", lit(date(year + 1, 1, 1))))
        .filter("begins < ends")
        .groupBy("insnum", "begins")
        .agg(F.max("ends").alias("ends"), count("*").alias("stays"))
    )
    running_window = cumulative_window(["insnum"], "begins")
    previous_max_end = F.max("ends").over(
        running_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("follows_gap", col("begins") > previous_max_end)
        .withColumn("spell", count_if("follows_gap").over(running_window))
        .groupBy("insnum", "spell")
        .agg(
            F.sum("stays").alias("stays"),
            stay_days(F.min("begins"), F.max("ends")).alias("nights"),
        )
        .groupBy("insnum")
        .agg(
            F.sum("stays").alias("stays"),
            F.sum("nights").alias("nights"),
            count("*").alias("spells"),
            F.max("nights").alias("longest_spell"),
        )
    )


def _filter_valid_visits(entries: DataFrame) -> DataFrame:
    return filter_dated_entries(entries).filter(
        null_invalid_traveller("insnum").isNotNull()
    )
