"""Individual reports over all entries in an input directory, published to a scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from landfall.climate.summary import temperature_summary
from landfall.model.entries import filter_dated_entries, read_entries, to_fact
from landfall.model.readings import read_readings
from landfall.operators.joins import union_all
from landfall.plans.arrivals import load_entries, stage_arrivals
from landfall.plans.dimensions import reload_code_lists
from landfall.plans.monthly import load_shared_tables
from landfall.reports import publishing
from landfall.reports.custom import publish_analysis, publish_for_every_month
from landfall.reports.export import LABELLED_ENTRIES, export_entries
from landfall.reports.statements import run_statement
from landfall.session import run_concurrently
from landfall.sources.inputs import read_code_lists, read_input
from landfall.sources.tables import TEMP_SUMMARY
from landfall.sources.warehouse import Warehouse

VISITORS_BY_ORIGIN = """
    SELECT i94cit, i94visa, count(*) AS arrivals
    FROM {entries}
    WHERE arrival_year = :year AND arrival_month = :month
    GROUP BY i94cit, i94visa
"""

GENDER_CODES = {"M": "Male", "F": "Female", "X": "Other; as stated", "U": "Unknown"}

HOME_CLIMATE_BY_STATE = """
    WITH visits AS (
        SELECT i94addr, gender, i94res, count(*) AS entries
        FROM {us_entries}
        WHERE arrival_year = :year AND arrival_month = :month
        GROUP BY i94addr, gender, i94res
    ),
    homes AS (
        SELECT code AS i94res, avg(mean_temp) AS home_temp
        FROM {country_codes} AS countries
        JOIN {temp_summary} AS climates
            ON rtrim(countries.country_name) = rtrim(climates.country_name)
        GROUP BY code
    )
    SELECT
        i94addr, state_name, gender_name,
        sum(entries) AS entries,
        sum(if(home_temp IS NULL, 0, entries)) AS with_climate,
        sum(entries * home_temp) / sum(if(home_temp IS NULL, NULL, entries)) AS home_temp
    FROM visits
    LEFT JOIN homes USING (i94res)
    JOIN {state_codes} AS states ON states.code = i94addr
    LEFT JOIN {gender_codes} AS genders ON genders.code = gender
    GROUP BY i94addr, state_name, gender, gender_name
"""


def demographics_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean age by month, entry channel and gender."""
    return _publish_and_read_report(spark, data_dir, publishing.DEMOGRAPHICS_BY_CHANNEL)


def length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean length of stay in days by month and country of residence."""
    return _publish_and_read_report(spark, data_dir, publishing.LENGTH_OF_STAY)


def state_trip_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals by month, destination state and trip reason."""
    return _publish_and_read_report(spark, data_dir, publishing.STATE_TRIP_REASONS)


def freqs_and_mean_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals by month and country of residence, and join each country's temperature."""
    return _publish_and_read_report(spark, data_dir, publishing.FREQS_AND_MEAN_TEMPS)


def run_custom_analysis(
    spark: SparkSession,
    data_dir: str,
    name: str = "visitors_by_origin",
    run_date: date = date(2016, 7, 15),
    statement: str = VISITORS_BY_ORIGIN,
) -> DataFrame:
    """Publish and return a custom SQL report for one month. Defaults to arrivals by origin."""
    entries = to_fact(filter_dated_entries(read_entries(spark, data_dir)))
    table = publish_analysis(
        Warehouse.scratch(spark), name, run_date, statement, entries
    )
    return _read_with_report_name(spark, table)


def analyze_stored_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reopen a warehouse, add a code list and report visitors' home climate by state and gender."""
    initial_warehouse = Warehouse.scratch(spark)
    records = read_input(spark, data_dir, "raw_arrivals")
    run_concurrently(
        spark,
        lambda: load_entries(
            initial_warehouse, stage_arrivals(initial_warehouse, records)
        ),
        lambda: load_shared_tables(initial_warehouse, data_dir),
    )
    # A new prefix simulates a fresh session, with none of the tables registered in the catalog.
    warehouse = Warehouse(
        spark, initial_warehouse.root, f"{initial_warehouse.prefix}reopened_"
    )
    reload_code_lists(warehouse, {"gender_codes": GENDER_CODES})
    tables = publish_for_every_month(
        warehouse, "home_climate_by_state", HOME_CLIMATE_BY_STATE
    )
    if not tables:
        empty_df = run_statement(
            warehouse, HOME_CLIMATE_BY_STATE, {"year": 0, "month": 0}
        )
        return empty_df.select(lit("").alias("report"), "*")
    return union_all(_read_with_report_name(spark, table) for table in tables)


def labelled_entries_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return all entries with their codes resolved to labels."""
    warehouse = Warehouse.scratch(spark)
    export_entries(
        warehouse, read_entries(spark, data_dir), read_code_lists(spark, data_dir)
    )
    return warehouse.read(LABELLED_ENTRIES).select(*LABELLED_ENTRIES.data_columns)


def _read_with_report_name(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(lit(table.rpartition(".")[2]).alias("report"), "*")


def _publish_and_read_report(
    spark: SparkSession, data_dir: str, report: publishing.Report
) -> DataFrame:
    def read_dependency(name: str) -> DataFrame:
        if name == TEMP_SUMMARY.name:
            return temperature_summary(read_readings(spark, data_dir))
        return read_input(spark, data_dir, name)

    warehouse = Warehouse.scratch(spark)
    fact = to_fact(filter_dated_entries(read_entries(spark, data_dir)))
    publishing.publish_report(
        warehouse, report, report.build(fact, *map(read_dependency, report.needs))
    )
    return warehouse.read(report.table)
