"""Top-down forecast of daily arrivals per state for the coming weeks.

State-level daily counts are too noisy to estimate the weekly and yearly seasonality that all
states share. The national total is therefore forecast first, then allocated by each state's
recent share. The full history is used, with exponentially decaying weights.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    floor,
    ifnull,
    least,
    lit,
    sequence,
    try_divide,
    weekday,
    zeroifnull,
)

from landfall.functions.dates import explode_date_range
from landfall.functions.stats import sum_if
from landfall.model.entries import filter_dated_entries
from landfall.session import materialize

# Exactly 52 weeks, so that year-over-year comparisons fall on the same weekday.
_YEAR_DAYS = 364
_RECENT_DAYS = 28
_SHARE_HALF_LIFE_DAYS = 90
_WEEKDAY_HALF_LIFE_DAYS = _YEAR_DAYS


def forecast_daily_arrivals(
    entries: DataFrame, states: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Compute a `forecast` per listed state and day, using only entries before `start_date`.

    `actual` holds the observed entry count, or 0 if no entries are recorded.
    """
    counts = materialize(
        filter_dated_entries(entries)
        .groupBy(col("i94addr").alias("state_code"), col("arrival_date").alias("day"))
        .agg(count("*").alias("actual"))
    )
    history = counts.withColumn("ago", datediff(lit(start_date), "day")).filter(
        "ago > 0"
    )
    horizon = explode_date_range(
        start_date, start_date + timedelta(horizon_days - 1)
    ).alias("day")
    forecast = col("level") * col("weekday_factor") * col("share")
    return (
        states.select(col("code").alias("state_code"), horizon)
        .withColumn("weekday", weekday("day"))
        .join(counts, ["state_code", "day"], "left")
        .join(_national_level(history, horizon), "day", "left")
        .join(_weekday_factors(history), "weekday", "left")
        .join(_state_shares(history), "state_code", "left")
        .select(
            "state_code",
            "day",
            zeroifnull("actual").alias("actual"),
            zeroifnull(F.round(forecast, 6)).alias("forecast"),
        )
    )


def _national_level(history: DataFrame, horizon: Column) -> DataFrame:
    """Forecast the national daily total as the recent mean times a prior-year seasonal factor.

    Weekday effects are excluded. Falls back to the recent mean without a comparable prior year.
    """
    lag = col("ago")
    recent_level = sum_if(lag <= _RECENT_DAYS, "actual") / least(
        F.max(lag), lit(_RECENT_DAYS)
    )
    prior_year_baselines = (
        history.filter((lag > _YEAR_DAYS) & ((lag - 1) % _YEAR_DAYS < _RECENT_DAYS))
        .groupBy(floor(lag / _YEAR_DAYS).alias("years"))
        .agg(
            (F.sum("actual") / _RECENT_DAYS).alias("start"),
            count_distinct(lag).alias("days_seen"),
        )
        .filter(col("days_seen") >= 0.75 * _RECENT_DAYS)
    )
    weight = _decay_weight(col("years") * _YEAR_DAYS, _WEEKDAY_HALF_LIFE_DAYS)
    shift_days = (col("years") * _YEAR_DAYS - col("offset")).cast("int")
    seasonal_factors = (
        history.withColumn("offset", explode(sequence(lit(-3), lit(3))))
        .withColumn("years", ceil((lag + col("offset")) / _YEAR_DAYS))
        .groupBy("years", date_add("day", shift_days).alias("day"))
        .agg((F.sum("actual") / 7).alias("then"))
        .join(prior_year_baselines, "years")
        .groupBy("day")
        .agg(
            try_divide(*(F.sum(weight * col(c)) for c in ("then", "start"))).alias(
                "season"
            )
        )
    )
    level = col("recent_level") * ifnull("season", lit(1.0))
    daily_levels = history.agg(recent_level.alias("recent_level")).select("*", horizon)
    daily_levels = daily_levels.join(seasonal_factors, "day", "left")
    return daily_levels.select("day", level.alias("level"))


def _weekday_factors(history: DataFrame) -> DataFrame:
    weighted_sum = F.sum(
        col("actual") * _decay_weight(col("ago"), _WEEKDAY_HALF_LIFE_DAYS)
    )
    factor = try_divide(7 * col("faded"), history.agg(weighted_sum).scalar())
    return (
        history.groupBy(weekday("day").alias("weekday"))
        .agg(weighted_sum.alias("faded"))
        .select("weekday", factor.alias("weekday_factor"))
    )


def _state_shares(history: DataFrame) -> DataFrame:
    weighted_sum = F.sum(
        col("actual") * _decay_weight(col("ago"), _SHARE_HALF_LIFE_DAYS)
    )
    share = try_divide("faded", history.agg(weighted_sum).scalar())
    return (
        history.groupBy("state_code")
        .agg(weighted_sum.alias("faded"))
        .select("state_code", share.alias("share"))
    )


def _decay_weight(age_days: Column, half_life: int) -> Column:
    return F.pow(0.5, age_days / half_life)
