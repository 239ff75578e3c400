"""Golden dataset of ten synthetic January records, small enough to verify every result by hand."""

from tests.building import NAN, make_temperature_reading, make_arrival_record

_FIELDS = (
    "i94res",
    "i94mode",
    "i94visa",
    "i94addr",
    "i94bir",
    "gender",
    "arrdate",
    "depdate",
)
_RECORDS = (
    (55000000001, 111, 1, 2, "CA", 30, "F", 20454, 20464),
    (55000000001, 209, 2, 1, "NY", 99, "M", 20455, 20456),
    (0, 111, 1, 2, "CA", 40, "F", 20454, 20455),
    (55000000002, 111, 1, 2, "CA", 41, "F", 20484, 20489),
    (55000000003, 209, 1, 1, "NY", 0, "M", 20460, 20460),
    (55000000004, 209, None, 3, "ZZ", 22, "M", 20461, None),
    (55000000005, 245, 3, 3, None, -1, "X", 20462, 20460),
    (55000000006, 687, 9, NAN, "TX", 50, "m", 20463, 20513),
    (55000000007, 998, 5, 1, "NY", 60, "U", 20464, 20467),
    (55000000008, 582, 2, 2, "FL", NAN, "F", 20465, 20469),
)
_TEMPERATURES = {
    "France": (10, 14, None),
    "Japan": (15,),
    "Argentina": (16, 20),
    "China": (5,),
    "Mexico": (21,),
}

SHARED_TABLES = {
    "country_codes": [
        ("111", "FRANCE"),
        ("209", "JAPAN"),
        ("245", "CHINA, PRC"),
        ("687", "ARGENTINA "),
        ("582", "MEXICO Air Sea"),
    ],
    "entry_channel_codes": [
        ("1", "Air"),
        ("2", "Sea"),
        ("3", "Land"),
        ("9", "Not reported"),
    ],
    "state_codes": [
        ("CA", "CALIFORNIA"),
        ("NY", "NEW YORK"),
        ("TX", "TEXAS"),
        ("FL", "FLORIDA"),
        ("99", "All Other Codes"),
    ],
    "trip_reason_codes": [("1", "Business"), ("2", "Pleasure"), ("3", "Student")],
    "port_codes": [("060", "PORT A, AK "), ("CP ", "PORT B")],
    "city_temperatures": [
        make_temperature_reading("2000-01-01", value, country=country)
        for country, values in _TEMPERATURES.items()
        for value in values
    ],
}

EXPECTED_SUMMARY = [
    ("FRANCE", 12.0, 2.0),
    ("JAPAN", 15.0, 0.0),
    ("ARGENTINA", 18.0, 2.0),
    ("CHINA", 5.0, 0.0),
    ("MEXICO", 21.0, 0.0),
]

EXPECTED_REPORTS = {
    "demographics_by_channel": [
        ("Air", "F", 35.5),
        ("Not reported", None, 50.0),
        (None, "U", 60.0),
    ],
    "length_of_stay": [
        ("FRANCE", 7),
        ("JAPAN", 0),
        ("ARGENTINA ", 50),
        ("MEXICO Air Sea", 4),
        (None, 3),
    ],
    "state_trip_reasons": [
        ("CALIFORNIA", "Pleasure", 2),
        ("NEW YORK", "Business", 2),
        ("FLORIDA", "Pleasure", 1),
        (None, "Student", 1),
        (None, "Student", 1),
    ],
    "freqs_and_mean_temps": [
        ("FRANCE", 2, 12.0, 2.0),
        ("JAPAN", 2, 15.0, 0.0),
        ("ARGENTINA ", 1, 18.0, 2.0),
    ],
}


def january(row_number: int | None = None, **overrides) -> list[dict]:
    """Return the ten January records, applying `overrides` to the 1-based `row_number` if given."""
    records = [
        make_arrival_record(admnum, **dict(zip(_FIELDS, values)))
        for admnum, *values in _RECORDS
    ]
    if row_number:
        records[row_number - 1].update(overrides)
    return records
