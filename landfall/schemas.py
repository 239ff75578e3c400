"""Explicit schemas for the inputs and the fact table. Schemas are never inferred from files."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()


def columns(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `fields`."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields."""
    return StructType([schema[name] for name in names])


# The source extract fields used to build the fact table.
LOADED_FIELDS_SCHEMA = columns(
    admnum=DOUBLE,
    i94yr=DOUBLE,
    i94mon=DOUBLE,
    i94cit=DOUBLE,
    i94res=DOUBLE,
    i94visa=DOUBLE,
    i94mode=DOUBLE,
    i94addr=TEXT,
    i94bir=DOUBLE,
    gender=TEXT,
    arrdate=DOUBLE,
    depdate=DOUBLE,
)

EXTRACT_SCHEMA = columns(
    LOADED_FIELDS_SCHEMA,
    i94port=TEXT,
    rec_count=DOUBLE,
    dtadfile=TEXT,
    visapost=TEXT,
    occup=TEXT,
    entdepa=TEXT,
    entdepd=TEXT,
    entdepu=TEXT,
    matflag=TEXT,
    biryear=DOUBLE,
    dtaddto=TEXT,
    insnum=TEXT,
    airline=TEXT,
    fltno=TEXT,
    visatype=TEXT,
)

# Lineage columns: a record's position in file order and the name of its source extract.
RECORD_ORIGIN_SCHEMA = columns(src_pos=LONG, extract_file=TEXT)
RAW_ARRIVALS_SCHEMA = columns(RECORD_ORIGIN_SCHEMA, EXTRACT_SCHEMA)
RESENT_ARRIVALS_SCHEMA = columns(RAW_ARRIVALS_SCHEMA, delivery_no=INT)

LATE_DEPARTURES_SCHEMA = columns(
    notice_id=LONG,
    received_at=TimestampNTZType(),
    admnum=DOUBLE,
    depdate=DOUBLE,
    entdepd=TEXT,
    i94port=TEXT,
)

TEMPERATURES_SCHEMA = columns(
    dt=TEXT,
    averagetemperature=DOUBLE,
    averagetemperatureuncertainty=DOUBLE,
    city=TEXT,
    country=TEXT,
    latitude=TEXT,
    longitude=TEXT,
)

TEMPERATURE_LINES_SCHEMA = columns(line_pos=LONG, file_name=TEXT, line_text=TEXT)

CODE_LIST_SCHEMAS = {
    "country_codes": columns(code=TEXT, country_name=TEXT),
    "port_codes": columns(code=TEXT, port_name=TEXT),
    "entry_channel_codes": columns(code=TEXT, entry_channel=TEXT),
    "state_codes": columns(code=TEXT, state_name=TEXT),
    "trip_reason_codes": columns(code=TEXT, trip_reason=TEXT),
}

# The lookup table for each coded column.
CODE_LIST_BY_COLUMN = {
    "i94cit": "country_codes",
    "i94res": "country_codes",
    "i94port": "port_codes",
    "i94mode": "entry_channel_codes",
    "i94addr": "state_codes",
    "i94visa": "trip_reason_codes",
}

INPUT_SCHEMAS = {
    "raw_arrivals": RAW_ARRIVALS_SCHEMA,
    "resent_arrivals": RESENT_ARRIVALS_SCHEMA,
    "late_departures": LATE_DEPARTURES_SCHEMA,
    "city_temperatures": TEMPERATURES_SCHEMA,
    "temperature_lines": TEMPERATURE_LINES_SCHEMA,
    **CODE_LIST_SCHEMAS,
}

FACT_SCHEMA = columns(
    admnum=LONG,
    i94bir=DOUBLE,
    gender=TEXT,
    i94visa=TEXT,
    i94cit=TEXT,
    i94res=TEXT,
    i94addr=TEXT,
    i94mode=TEXT,
    arrival_day=LONG,
    arrival_month=LONG,
    arrival_year=LONG,
    departure_day=LONG,
    departure_month=LONG,
    departure_year=LONG,
    length_of_stay=LONG,
)

PERIOD_COLUMNS = ("arrival_year", "arrival_month")
STATION_COLUMNS = ("city", "country", "latitude", "longitude")
NUMERIC_CODE_COLUMNS = ("i94visa", "i94cit", "i94res", "i94mode")

# Trip reason codes: work, holiday and study.
TRIP_REASONS = ("1", "2", "3")
