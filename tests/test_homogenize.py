"""Test that level shifts injected into synthetic station data are detected, dated and corrected."""

import math
import random
from datetime import date
from itertools import cycle

import pytest

from landfall.climate import queries
from landfall.climate.homogenize import HOMOGENIZED_SERIES, LEVEL_SHIFTS, homogenize
from landfall.model.readings import to_readings
from landfall.periods import Month
from tests.building import create_input_df, make_temperature_reading
from tests.comparing import run_sql, assert_same_rows

INJECTED_BREAKPOINTS = [
    ("S0", date(2003, 7, 1), 2.5),
    ("S1", date(2003, 1, 1), -2.0),
    ("S5", date(1996, 1, 1), 3.0),
    ("S5", date(2004, 5, 1), -1.5),
]

# One very large shift, plus alternating shifts of decreasing size that are detectable only in turn.
HARD_BREAKPOINTS = [
    ("S2", date(2005, 1, 1), 15.0),
    *(
        ("S9", date(1992 + 2 * n, 1, 1), (-1) ** n * 1.5 * 1.5 ** (7 - n))
        for n in range(8)
    ),
]


@pytest.mark.parametrize(
    "planted", [INJECTED_BREAKPOINTS, HARD_BREAKPOINTS], ids=["common", "hard"]
)
def test_removes_injected_shifts_and_preserves_regional_warming(
    spark, warehouse, planted
):
    rng = random.Random(4)
    rows, true_temps = [], {}
    for month in Month(1990, 1).through(Month(2009, 12)):
        day = date(*month, 1)
        regional_temp = (
            rng.gauss(0, 1) + 10 * math.cos(month.month / 2) + 2 * (month.year >= 2000)
        )
        for station_id in range(12):
            city = f"S{station_id}"
            true_temps[city, day] = station_id + regional_temp + rng.gauss(0, 0.3)
            bias = sum(
                -shift for name, start, shift in planted if name == city and day < start
            )
            unit_error = 40 * ((station_id, *month) == (7, 2008, 1))
            value = true_temps[city, day] + bias + unit_error
            coords = (f"45.{station_id:02d}N", "2.00E")
            if rng.random() < 0.97:
                rows.append(
                    make_temperature_reading(day.isoformat(), value, city, at=coords)
                )
    homogenize(
        warehouse, to_readings(create_input_df(spark, "city_temperatures", rows))
    )

    detected = sorted(
        warehouse.read(LEVEL_SHIFTS).select("city", "month", "shift").collect()
    )
    assert [row.city for row in detected] == [city for city, _, _ in planted]
    for row, (_, start, shift) in zip(detected, planted):
        assert abs((row.month - start).days) <= 62
        assert row.shift == pytest.approx(shift, abs=0.2)

    series = warehouse.read(HOMOGENIZED_SERIES).collect()
    assert len(series) == len(rows)
    assert {row.city for row in series if row.adjustment} == {
        city for city, _, _ in planted
    }
    errors = [
        abs(row.corrected_temp - true_temps[row.city, row.month])
        for row in series
        if row.adjustment
    ]
    assert sum(errors) / len(errors) < 0.15


def test_freezes_station_with_oscillating_breakpoints(spark, warehouse, monkeypatch):
    break_months = cycle([24010, 24020])

    def oscillating_measure(differences, rules):
        breaks_expr = f"array(named_struct('month_no', {next(break_months)}, 'shift', 2D)) AS breaks"
        return differences.select("id").distinct().selectExpr("id", breaks_expr)

    monkeypatch.setattr("landfall.climate.homogenize._measure", oscillating_measure)
    rows = [
        make_temperature_reading(
            date(*month, 1).isoformat(),
            1.0,
            f"S{station_id}",
            at=(f"4{station_id}N", "2E"),
        )
        for month in Month(2000, 1).through(Month(2002, 12))
        for station_id in range(4)
    ]
    homogenize(
        warehouse, to_readings(create_input_df(spark, "city_temperatures", rows))
    )
    assert (
        warehouse.read(LEVEL_SHIFTS).select("month").collect()
        == [(date(2000, 11, 1),)] * 4
    )


def test_keeps_all_rows_for_stations_that_cannot_be_evaluated(spark, awkward_dir):
    series_df = queries.homogenize_station_series(spark, awkward_dir)
    assert_same_rows(
        series_df.drop("adjustment", "corrected_temp").collect(),
        run_sql(
            awkward_dir,
            "SELECT unnest(station), month, temperature FROM station_months",
        ),
    )
