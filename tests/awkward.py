"""Small synthetic input tables, deliberately filled with edge cases and corrupt values."""

import math
import random
from datetime import date, datetime, timedelta

from landfall.periods import Month
from tests.building import INF, NAN, make_arrival_record, to_sas_date

MISSING_VALUES = [None, NAN, INF, -INF]
EDGE_CASE_FILE_NAMES = [
    "",
    "i94_Jan16_sub.parquet",
    "i94_jan16_sub.parquet\n",
    "a/b=c%20 {x}",
    "x" * 400,
]
EDGE_CASE_DATES = [
    None,
    "",
    "00000000",
    "20160230",
    "2016011",
    "201601100",
    " 2016011",
    "2016-1-1",
]

LOOKUP_TABLES = {
    "country_codes": [
        ("1", "AVARIA"),
        ("2", "AVARIA  "),
        ("3", "BÖRLAND"),
        ("4", "RETIRED: Bårland"),
        ("5", 'CORVIA, "FED."; REP.'),
        ("6", "DUNMARK"),
        ("7", " ELTHAM (ISLES)"),
        ("-8", "ELTHAM"),
        ("9", ""),
        ("010", "back\\slash\\"),
        ("11", "NOHEAT"),
        ("12", "DUNMARKS"),
        ("13", "UDNMARK"),
    ],
    "port_codes": [
        ("AAA", "OLD, TOWN ,  CA "),
        ("QX ", "HARBOUR, AVARIA"),
        ("047", "Merged (QX ) 10/13"),
        ("BBB", "Merged (047) 11/13 (again)"),
        ("CCC", "Merged (BBB)"),
        ("DDD", "Merged (DDD)"),
        ("EEE", "Merged (FFF)"),
        ("FFF", "Merged (EEE)"),
        ("GGG", "Merged (EEE)"),
        ("HHH", "Merged (QX)"),
        ("III", "Merged ()"),
        ("", "two\nlines,NY"),
        ("#1", "Merged (unclosed"),
        ("code", "name"),
        ("JJJ", ",99"),
    ],
    "entry_channel_codes": [("1", "air"), ("2", "sea"), ("3", "sea")],
    "state_codes": [
        ("CA", "Calla"),
        ("NY", " Nyland"),
        ("TX", "Calla"),
        ("99", "other"),
    ],
    "trip_reason_codes": [("1", "work"), ("2", "holiday"), ("3", "study")],
}

STATIONS = [
    ("Ash", "Avaria", "44.80N", "179.99E"),
    ("Ash", "AVARIA", "44.80N", "179.99E"),
    ("Birch, Old", "Avaria ", "44.8N", "179.99W"),
    ('Çedar "C"', "Börland", "0.5S", "0.00W"),
    (" Dale ", "Dunmark", "90N", "10E"),
    ("Elm", "Eltham", "90.00N", "180W"),
    ("", "", "5.00S", "180E"),
    ("Fir\r\nGrove", " Corvia", "90.01N", "1E"),
    ("Gum", "Corvia", "12.N", "1E"),
    ("Haw", "Dunmark", "12N", "unknown"),
    (None, "Dunmark", "1N", "1E"),
    ("Ivy", None, "1N", "1E"),
    ("Jay", "Eltham", None, "1E"),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    return {
        **LOOKUP_TABLES,
        "raw_arrivals": _generate_raw_arrivals(rng),
        "resent_arrivals": _generate_resent_arrivals(rng),
        "late_departures": _generate_late_departures(rng),
        "city_temperatures": _generate_temperatures(rng),
        "temperature_lines": _generate_text_lines(rng),
    }


def _generate_arrival_batch(
    rng: random.Random, month: Month, size: int, **overrides
) -> list[dict]:
    """Generate arrival records that pass period validation but otherwise contain edge cases."""

    def maybe_corrupt(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.2 else value

    def sample_code(*codes):
        return maybe_corrupt(rng.choice(codes), [*MISSING_VALUES, 1.9, -0.5, 10, 3e9])

    def generate_record() -> dict:
        day = rng.randint(1, 28)
        arrival_date = date(*month, day)
        arrdate = to_sas_date(*month, day)
        fields = dict(
            i94yr=month.year + maybe_corrupt(0, [0.5]),
            i94cit=sample_code(1, 2, 3, 6, 77),
            i94res=sample_code(1, 1, 2, 3, 4, 5, 6, -8, 9, 11),
            i94visa=sample_code(1, 2, 3),
            i94mode=sample_code(1, 2, 3, 9),
            i94addr=maybe_corrupt(
                rng.choice(["CA", "NY", "TX", "99"]), [None, "", "ca", "CA ", "é"]
            ),
            i94port=maybe_corrupt(
                rng.choice(LOOKUP_TABLES["port_codes"])[0], [None, "QX", "aaa"]
            ),
            i94bir=maybe_corrupt(
                rng.randint(0, 99), [*MISSING_VALUES, -1, -0.5, 0, 0.5, 84.9, 1e12]
            ),
            gender=maybe_corrupt(rng.choice("MFXU"), [None, "", "m", "F ", "MF"]),
            arrdate=arrdate + maybe_corrupt(0, [0.9]),
            depdate=maybe_corrupt(
                arrdate + rng.choice([-3, 0, 1, 2, 9, 31, 45, 400]),
                [*MISSING_VALUES, 3e6],
            ),
            dtadfile=maybe_corrupt(
                f"{arrival_date + timedelta(rng.randint(-1, 12)):%Y%m%d}",
                EDGE_CASE_DATES,
            ),
            dtaddto=maybe_corrupt(
                f"{arrival_date + timedelta(rng.choice([9, 90])):%m%d%Y}",
                EDGE_CASE_DATES,
            ),
            insnum=maybe_corrupt(
                f"0{rng.randint(1, 400)}", [None, "", "000", " ", "7"]
            ),
            visatype=rng.choice(["A", "a", "", None]),
            airline=rng.choice(["AA", "aa", "", None]),
            fltno=rng.choice(["01", "1", None]),
        )
        admnum = maybe_corrupt(rng.randint(1, 900), [0, 0.5, -4, 7, 7.5, 99999999999])
        return {**make_arrival_record(admnum, month, day), **fields, **overrides}

    return [generate_record() for _ in range(size)]


def _generate_raw_arrivals(rng: random.Random) -> list[dict]:
    rows = [
        row
        for month in Month(2015, 12).through(Month(2017, 1))
        for row in _generate_arrival_batch(rng, month, 45)
    ]
    rows += _generate_arrival_batch(rng, Month(2016, 1), 3, admnum=0, arrdate=None)
    rows += _generate_arrival_batch(rng, Month(2017, 5), 5)
    for index, value in enumerate([*MISSING_VALUES, 1e19]):
        for field in ("admnum", "i94yr", "i94mon", "arrdate"):
            rows += _generate_arrival_batch(
                rng, Month(2016, 2), 1, **{"admnum": 5000 + index, field: value}
            )
    rows += _generate_arrival_batch(
        rng, Month(2016, 4), 2, arrdate=to_sas_date(1959, 12, 31) - 0.5, depdate=3.0
    )
    rows += _generate_arrival_batch(rng, Month(2014, 1), 3, admnum=0)
    for file_name in EDGE_CASE_FILE_NAMES:
        rows += _generate_arrival_batch(rng, Month(2016, 7), 8, extract_file=file_name)
    rng.shuffle(rows)
    return rows


def _generate_resent_arrivals(rng: random.Random) -> list[dict]:
    january, february, march = (Month(2016, number) for number in (1, 2, 3))
    return [
        *_generate_arrival_batch(rng, march, 40, delivery_no=5),
        *_generate_arrival_batch(rng, march, 40, delivery_no=2),
        *_generate_arrival_batch(rng, february, 20, delivery_no=2),
        *_generate_arrival_batch(rng, january, 20, delivery_no=-1),
        *_generate_arrival_batch(rng, Month(2016, 5), 9, delivery_no=0),
        *_generate_arrival_batch(rng, Month(2018, 5), 9, delivery_no=3),
        *_generate_arrival_batch(rng, march, 4, delivery_no=6, arrdate=NAN),
        *_generate_arrival_batch(rng, march, 4, delivery_no=7, admnum=0),
        *_generate_arrival_batch(
            rng, march, 4, delivery_no=8, extract_file=january.extract_file
        ),
        *_generate_arrival_batch(rng, march, 4, delivery_no=9, extract_file=""),
    ]


def _generate_late_departures(rng: random.Random) -> list[tuple]:
    rows = [
        (
            notice_id,
            datetime(2017, 1, rng.randint(1, 3)),
            rng.choice(
                [
                    rng.randint(1, 900),
                    rng.randint(1, 30),
                    7.2,
                    0,
                    None,
                    NAN,
                    99999999999,
                ]
            ),
            rng.choice(
                [to_sas_date(2016, 1, 1) + rng.randint(-60, 500) + 0.5] * 8
                + [None, NAN, 1e9]
            ),
            "H",
            None,
        )
        for notice_id in range(400)
    ]
    return rows + rng.sample(rows, 60)


def _generate_temperatures(rng: random.Random) -> list[tuple]:
    rows = [("2000-01-01", None, None, "Cold", "Noheat", "10S", "10W")]
    for index, station in enumerate(STATIONS):
        for year, month in Month(1996 + index, 1).through(Month(2016, 9 - index % 5)):
            celsius = 3 * index + 8 * math.cos(month / 2 + index) + rng.gauss(0, 1)
            for _ in range(rng.choices([0, 1, 2], [3, 90, 7])[0]):
                dt = f"{year}-{month:02d}-{rng.choice([1, 1, 15]):02d}"
                invalid_dt = rng.choice(
                    [None, "", "0000-01-01", f"{year}-02-30", dt + " ", dt[:7]]
                )
                temperature = rng.choices(
                    [celsius, celsius * 1.8 + 32, rng.choice(MISSING_VALUES)],
                    [96, 1, 3],
                )
                uncertainty = rng.choice([0.1, 0.4, 2.0, 0.0, -1.0, *MISSING_VALUES])
                rows.append(
                    (
                        rng.choices([dt, invalid_dt], [99, 1])[0],
                        *temperature,
                        uncertainty,
                        *station,
                    )
                )
    return rows + rng.sample(rows, 40)


def _generate_text_lines(rng: random.Random) -> list[tuple]:
    def generate_line(numbers: list[str], stations: list[tuple]) -> str:
        dt = rng.choice(["2016-01-01", "2016-02-01", "2017-01-01", "2017-02-30", ""])
        station = [field or "" for field in rng.choice(stations)]
        return ",".join([dt, rng.choice(numbers), rng.choice(numbers), *station])

    header = "dt,averagetemperature,averagetemperatureuncertainty,city,country,latitude,longitude"
    valid = ["1", "-2.50", "007.1", ""]
    invalid = ["1e3", "+1", " 1", "1.", ".5", "NaN", "1\n", "١"]
    comma_free_stations = [
        station for station in STATIONS if "," not in (station[0] or "")
    ]
    files = {
        "clean.csv": [
            header,
            *(generate_line(valid, comma_free_stations) for _ in range(60)),
        ],
        "": [
            generate_line(["3"], comma_free_stations[:1]),
            *(generate_line(valid, comma_free_stations) for _ in range(30)),
        ],
        "header only.csv": [header],
        "dirty.csv": [
            header,
            "",
            header,
            *(generate_line(valid * 4 + invalid, STATIONS) for _ in range(120)),
        ],
    }
    file_lines = [
        (file_name, line) for file_name, lines in files.items() for line in lines
    ]
    return [
        (3 * index - 50, file_name, line)
        for index, (file_name, line) in enumerate(file_lines)
    ]
