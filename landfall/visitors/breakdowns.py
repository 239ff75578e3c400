"""Arrival aggregations by dimension.

Entries are pre-aggregated to counts before any windows, joins or subtotals. The input size of those
steps therefore depends on dimension cardinality and the date range, not on the number of entries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    desc,
    greatest,
    grouping_id,
    isnotnull,
    least,
    lit,
    regexp_extract,
    trim,
    try_divide,
    when,
)

from landfall.functions.stats import share_of_group, sum_if
from landfall.functions.values import floor_to
from landfall.model.entries import filter_dated_entries, known_age, usable_stay
from landfall.model.labels import (
    OTHER_STATES,
    rename_code_column,
    with_label,
    with_state_code,
)
from landfall.operators.ranking import top_per_group
from landfall.periods import MONTH_NAMES
from landfall.schemas import PERIOD_COLUMNS


def arrivals_cube(entries: DataFrame) -> DataFrame:
    """Build a cube of entry count, mean age and mean stay by month, residence, channel and reason.

    `totalled` is the grouping ID, which distinguishes subtotal nulls from missing codes. A bit is
    set for each rolled-up dimension: 8 for month, 4 for residence, 2 for channel and 1 for reason.
    """
    dimensions = ["month", "i94res", "i94mode", "i94visa"]
    partial_aggregates = (
        filter_dated_entries(entries)
        .groupBy(*dimensions)
        .agg(
            count("*").alias("entries"),
            F.sum(known_age()).alias("years"),
            count(known_age()).alias("ages"),
            F.sum(usable_stay()).alias("days"),
            count(usable_stay()).alias("stays"),
        )
    )
    return (
        partial_aggregates.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("totalled"),
            F.sum("entries").alias("entries"),
            try_divide(F.sum("years"), F.sum("ages")).alias("average_age"),
            try_divide(F.sum("days"), F.sum("stays")).alias("average_stay"),
        )
        .select("totalled", *dimensions, "entries", "average_age", "average_stay")
    )


def top_countries_per_state(
    entries: DataFrame, states: DataFrame, countries: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` residence countries per month for each state in `states`.

    `concentration` is the Herfindahl-Hirschman index: the sum of the squared shares of all
    countries for that state and month, including those outside the top N.
    """
    group_cols = [*PERIOD_COLUMNS, "i94addr"]
    shares = (
        filter_dated_entries(entries)
        .dropna(subset="i94res")
        .groupBy(*group_cols, "i94res")
        .agg(count("*").alias("entries"))
        .join(rename_code_column(states, "i94addr"), "i94addr")
        .withColumn("share", share_of_group("entries", *group_cols))
        .withColumn(
            "concentration",
            F.sum(col("share") ** 2).over(Window.partitionBy(*group_cols)),
        )
    )
    top_countries = top_per_group(
        shares, group_cols, [desc("entries"), col("i94res").cast("int")], top_n
    )
    return with_label(top_countries, "i94res", countries).select(
        *group_cols,
        "position",
        "i94res",
        "country_name",
        "entries",
        "share",
        "concentration"
    )


def age_gender_pyramid(
    entries: DataFrame, band_years: int = 5, last_band_start: int = 85
) -> DataFrame:
    """Count entries by age band and gender, with shares within each residence and trip reason."""
    age_from = floor_to(least("i94bir", lit(last_band_start)), band_years)
    return (
        entries.dropna(subset="i94bir")
        .groupBy("i94res", "i94visa", age_from.alias("age_from"), "gender")
        .agg(count("*").alias("entries"))
        .withColumn("share", share_of_group("entries", "i94res", "i94visa"))
    )


def yearly_state_overview(
    entries: DataFrame, states: DataFrame, year: int
) -> DataFrame:
    """Pivot a year's arrivals by month for each state and trip reason, and add the peak month."""
    counts = (
        entries.filter(col("arrival_year") == year)
        .groupBy("i94addr", "i94visa", "arrival_month")
        .count()
    )
    month_cols = [
        sum_if(col("arrival_month") == month, "count").alias(name)
        for month, name in enumerate(MONTH_NAMES, 1)
    ]
    peak_month = array_position(array(*MONTH_NAMES), greatest(*MONTH_NAMES))
    return (
        with_state_code(counts, states)
        .groupBy("state_code", "i94visa")
        .agg(*month_cols, F.sum("count").alias("total"))
        .withColumn("peak_month", peak_month.cast("int"))
    )


def port_locations(ports: DataFrame, states: DataFrame) -> DataFrame:
    """Parse port names of the form "town, region" into `town` and `port_state`.

    Names without a comma are dropped. `port_state` is null if the region is not in `states`.
    """
    last_comma_pattern = r"(?s)\A(.*),([^,]*)\z"
    parsed_ports = ports.filter(col("port_name").contains(",")).select(
        col("code").alias("i94port"),
        trim(regexp_extract("port_name", last_comma_pattern, 1)).alias("town"),
        trim(regexp_extract("port_name", last_comma_pattern, 2)).alias("region"),
    )
    state_codes = states.select(col("code").alias("port_state"))
    return parsed_ports.join(
        state_codes, col("region") == col("port_state"), "left"
    ).drop("region")


def port_traffic(entries: DataFrame, ports: DataFrame, states: DataFrame) -> DataFrame:
    """Count monthly entries per port, and those whose destination state differs from the port's."""
    counts = (
        filter_dated_entries(entries)
        .groupBy(*PERIOD_COLUMNS, "i94port", "i94addr")
        .count()
    )
    is_onward = ~col("state_code").isin(OTHER_STATES, col("port_state"))
    onward_count = when(isnotnull("port_state"), sum_if(is_onward, "count"))
    return (
        with_state_code(counts, states)
        .join(port_locations(ports, states), "i94port", "left")
        .groupBy(*PERIOD_COLUMNS, "i94port", "town", "port_state")
        .agg(F.sum("count").alias("entries"), onward_count.alias("onward_entries"))
    )
