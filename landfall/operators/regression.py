"""Least squares on an unbalanced panel, with unit and period fixed effects.

Spark removes the unit effects by demeaning each unit's rows, and aggregates the normal equations
for the slope and the period effects. These have one row per period, regardless of the number of
units and observations, and are solved exactly with NumPy (the Frisch-Waugh-Lovell theorem).
"""

from itertools import groupby

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    lit,
    size,
    transform,
)

from landfall.schemas import DOUBLE, LONG, columns, select_fields
from landfall.session import materialize

# Residual variation in x below these tolerances is treated as numerical noise. The first is
# relative to the sum of squares of the demeaned values, the second to that of the raw values.
_SOLVER_TOLERANCE = 1e-10
_CENTRING_TOLERANCE = 1e-24


def two_way_slope(
    panel: DataFrame, group: str, unit: str, period: str, x: str, y: str
) -> DataFrame:
    """Regress `y` on `x` within each `group` of a panel that has one row per unit and period.

    Returns the group, its `observations` and `units` counts, and the `slope`. The slope is null
    when `x` is collinear with the fixed effects.
    """
    panel = materialize(panel)
    periods = sorted(panel.agg(collect_set(period)).first()[0])
    equations = (
        _build_normal_equations(panel, group, unit, period, x, y, periods)
        if periods
        else []
    )

    fits = []
    for group_key, group_rows in groupby(equations, key=lambda row: row[group]):
        rows = list(group_rows)
        period_indexes = np.searchsorted(periods, [row[period] for row in rows])
        counts = sum(row.observations for row in rows), sum(
            row.new_units for row in rows
        )
        fits.append((group_key, *counts, _solve_slope(rows, period_indexes)))
    schema = columns(
        select_fields(panel.schema, group), observations=LONG, units=LONG, slope=DOUBLE
    )
    return panel.sparkSession.createDataFrame(fits, schema)


def _build_normal_equations(
    panel: DataFrame, group: str, unit: str, period: str, x: str, y: str, periods: list
) -> list[Row]:
    """Collect the normal equation terms, one row per group and period, sorted in that order.

    `unit_means` sums the unit-level mean of each period dummy over the period's observations.
    """
    unit_window = Window.partitionBy(group, unit)
    demeaned = panel.withColumns(
        {
            "dx": col(x) - avg(x).over(unit_window),
            "dy": col(y) - avg(y).over(unit_window),
            "seen": collect_list(period).over(unit_window),
        }
    )

    def dummy_mean(dummy_period: Column) -> Column:
        return array_contains("seen", dummy_period).cast("double") / size("seen")

    dummy_means = array_to_vector(transform(lit(periods), dummy_mean))
    sums = demeaned.groupBy(group, period).agg(
        count("*").alias("observations"),
        count_if(col(period) == array_min("seen")).alias("new_units"),
        Summarizer.sum(dummy_means).alias("unit_means"),
        F.sum("dx").alias("x"),
        F.sum("dy").alias("y"),
        F.sum(col("dx") * col("dx")).alias("xx"),
        F.sum(col("dx") * col("dy")).alias("xy"),
        F.sum(col(x) * col(x)).alias("raw_xx"),
    )
    return sorted(sums.collect(), key=lambda row: (row[group], row[period]))


def _solve_slope(rows: list[Row], period_indexes: np.ndarray) -> float | None:
    def column(name: str) -> np.ndarray:
        return np.array([row[name] for row in rows], dtype=float)

    gram_matrix = (
        np.diag(column("observations")) - column("unit_means")[:, period_indexes]
    )
    # The period dummies are collinear, so drop eigenvalues that are numerically zero.
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    nonzero = eigenvalues > _SOLVER_TOLERANCE * column("observations").max()
    period_coefs = eigenvectors[:, nonzero] @ (
        eigenvectors[:, nonzero].T @ column("x") / eigenvalues[nonzero]
    )

    xx = column("xx").sum() - period_coefs @ column("x")
    xy = column("xy").sum() - period_coefs @ column("y")
    noise_floor = (
        _SOLVER_TOLERANCE * column("xx").sum()
        + _CENTRING_TOLERANCE * column("raw_xx").sum()
    )
    return float(xy / xx) if xx > noise_floor else None
