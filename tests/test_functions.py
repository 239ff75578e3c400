from datetime import date

import pytest
from pyspark.sql.functions import lit

from landfall.functions import dates, geo, text, values
from landfall.periods import Month
from landfall.session import settings
from tests.building import INF, NAN

CASES = {
    "finite": (values.finite, {1.5: 1.5, NAN: None, INF: None, -INF: None}),
    "admission_number": (
        values.admission_number,
        {
            55000000001.9: 55000000001,
            -0.5: 0,
            2.0**63: None,
            -(2.0**63): -(2**63),
            NAN: None,
        },
    ),
    "code_text": (
        values.code_text,
        {582.0: "582", -1.9: "-1", 2.0**31: None, NAN: None},
    ),
    "decode_code": (
        values.decode_code,
        {"582.0": 582, "582": 582, "nan": None, "XX": None},
    ),
    "age": (
        values.null_invalid_age,
        {0.0: 0.0, 1812.0: 1812.0, -1.0: None, NAN: None, INF: None},
    ),
    "gender": (values.null_invalid_gender, {"X": "X", "m": None, "F ": None, "": None}),
    "traveller": (
        values.null_invalid_traveller,
        {"010": "010", " ": " ", "000": None, "": None},
    ),
    "floor_to": (
        lambda c: values.floor_to(c, 5),
        {-0.5: -5, 0.0: 0, 4.99: 0, 5.0: 5, 1e300: None},
    ),
    "sas_date": (
        dates.decode_sas_date,
        {
            20454.9: date(2016, 1, 1),
            -0.5: date(1960, 1, 1),
            -715509.0: date.min,
            2936549.0: date.max,
            -715510.0: None,
            2936550.0: None,
            NAN: None,
        },
    ),
    "iso_date": (
        dates.iso_date,
        {
            "2016-02-29": date(2016, 2, 29),
            **dict.fromkeys(
                ["2015-02-29", "0000-01-01", "2016-2-29", "2016-02-29\n", "2016"]
            ),
        },
    ),
    "compact_date": (
        lambda c: dates.compact_date(c, "MMDDYYYY"),
        {
            "02292016": date(2016, 2, 29),
            **dict.fromkeys(["OPEN", "022920160", "12 1 201"]),
        },
    ),
    "month_round_trip": (
        lambda c: dates.month_start(dates.month_index(c)),
        {date.min: date.min, date(2016, 12, 31): date(2016, 12, 1)},
    ),
    "named_month": (
        dates.named_month,
        {
            "i94_dec99_sub.parquet": date(2099, 12, 1),
            **dict.fromkeys(
                ["i94_Jan16_sub.parquet", "i94_jan16_sub.parquet\n", "i94_", ""]
            ),
        },
    ),
    "climate_name": (text.climate_name, {" Straße é  ": " STRASSE É", "a\t": "A\t"}),
    "plain_country_name": (
        text.plain_country_name,
        {"Retired: Avaria (N), Rep.": "AVARIA"},
    ),
    "plain_decimal": (
        text.plain_decimal,
        {"-07.50": -7.5, **dict.fromkeys(["1e3", "1.", "+1"])},
    ),
    "latitude": (
        geo.latitude_degrees,
        {"0.5S": -0.5, "90N": 90.0, "90.1N": None, "1E": None},
    ),
    "longitude": (geo.longitude_degrees, {"180W": -180.0, "-1E": None, "12": None}),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", CASES)
def test_column_function(spark, name, ansi):
    function, expected = CASES[name]
    input_df = spark.createDataFrame(
        [(value,) for value in (*expected, None)], ["value"]
    )
    conf = {
        "spark.sql.ansi.enabled": ansi,
        "spark.sql.session.timeZone": "Pacific/Apia",
    }
    with settings(spark, conf):
        results = [row[0] for row in input_df.select(function("value")).collect()]
    assert results == [*expected.values(), None]


@pytest.mark.parametrize(
    "points, metres",
    [
        ((0, 179.5, 0, -179.5), 111_195),
        ((90, 0, -90, 0), 20_015_087),
        ((10, 20, -10, -160), 20_015_087),
    ],
)
def test_great_circle_distance(spark, points, metres):
    distance = spark.range(1).select(geo.great_circle_m(*map(lit, points))).first()[0]
    assert round(distance) == metres


def test_month_names_and_ranges():
    month = Month.of(date(2016, 1, 15))
    assert (month.label, month.extract_file) == ("jan2016", "i94_jan16_sub.parquet")
    assert Month.parse("2015-11").through(month) == [(2015, 11), (2015, 12), (2016, 1)]
    with pytest.raises(ValueError):
        Month(1916, 1).extract_file
