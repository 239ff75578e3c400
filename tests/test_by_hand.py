"""Tie-breaking and boundary tests for selected queries, using synthetic rows and hand-computed results."""

from datetime import date

from landfall.catalog import all_queries
from landfall.periods import Month
from tests.building import (
    FEBRUARY,
    make_temperature_reading,
    make_arrival_record,
    to_sas_date,
    write_inputs,
)
from tests.comparing import assert_same_rows


def result(spark, input_dir, name, **tables):
    return all_queries()[name](spark, write_inputs(input_dir, **tables)).collect()


def test_censored_stay_is_at_risk_on_censoring_day(spark, tmp_path):
    last_month = Month(2017, 3)
    records = [
        make_arrival_record(1, depdate=to_sas_date(2016, 1, 10)),
        make_arrival_record(2, last_month, day=26),
        make_arrival_record(3, last_month, day=26, depdate=to_sas_date(2017, 4, 1)),
        make_arrival_record(4, last_month, day=31, depdate=None),
        make_arrival_record(5, depdate=to_sas_date(2016, 1, 17)),
        make_arrival_record(6, depdate=to_sas_date(2016, 1, 9)),
        make_arrival_record(7, Month(2017, 4), day=1),
    ]
    assert_same_rows(
        result(spark, tmp_path, "stay_survival_curve", raw_arrivals=records),
        [("2", 0, 5, 1, 4 / 5), ("2", 5, 3, 1, 4 / 5 * 2 / 3), ("2", 7, 1, 1, 0.0)],
    )


def test_mix_shift_breaks_ties_lexicographically_and_requires_consecutive_months(
    spark, tmp_path
):
    residences_by_month = {1: [9, 5, 5, 5, 5, None], 2: [9, 9, 10, 5, 5], 4: [9]}
    records = [
        make_arrival_record(
            n + 1, Month(2016, month), i94res=code, i94mode=None, i94visa=None
        )
        for month, codes in residences_by_month.items()
        for n, code in enumerate(codes)
    ]
    assert_same_rows(
        result(spark, tmp_path, "monthly_mix_shift", raw_arrivals=records),
        [("i94res", *FEBRUARY, 0.4, "10", 0.2), ("i94addr", *FEBRUARY, 0.0, "CA", 0.0)],
    )


def test_visitor_presence_includes_arrival_day_and_excludes_departure_day(
    spark, tmp_path
):
    records = [
        make_arrival_record(1, Month(2015, 12), day=28),
        make_arrival_record(2, day=1, depdate=to_sas_date(2016, 1, 1)),
        make_arrival_record(3, day=2, depdate=None, i94addr=None),
        make_arrival_record(4, day=2, depdate=to_sas_date(2016, 1, 1)),
    ]
    rows = sorted(
        result(spark, tmp_path, "daily_visitors_present", raw_arrivals=records)
    )
    assert len(rows) == 366
    assert [rows[0], rows[1], rows[-1]] == [
        ("99", date(2016, 1, 1), 1, 1, 1, 0),
        ("99", date(2016, 1, 2), 1, 1, 1, 1),
        ("99", date(2016, 12, 31), 0, 0, 1, 1),
    ]


def test_crosswalk_matches_within_edit_distance_one_and_breaks_ties_alphabetically(
    spark, tmp_path
):
    codes = [("111", "RETIRED: Mali (x), y"), ("2", "MALX"), ("3", "MAXX")]
    temps_by_country = {"Mali": 10, " MALI ": 20, "Mala": 7}
    tables = {
        "city_temperatures": [
            make_temperature_reading(None, t, country=name)
            for name, t in temps_by_country.items()
        ]
    }
    tables |= {"country_codes": codes, "raw_arrivals": [make_arrival_record(1)]}
    assert_same_rows(
        result(spark, tmp_path, "country_name_crosswalk", **tables),
        [
            ("111", "MALI", "MALI", 0, 15.0, 1),
            ("2", "MALX", "MALA", 1, 7.0, 0),
            ("3", "MAXX", None, None, None, 0),
        ],
    )
