"""Streaming jobs for temperatures: the country summary and the latest reading per station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, pmod, struct
from pyspark.sql.streaming import StreamingQuery

from landfall.climate.summary import country_statistics
from landfall.functions.dates import iso_date
from landfall.model.lines import WRONG_FIELD_COUNT, parse_lines
from landfall.model.readings import to_readings
from landfall.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    STATION_COLUMNS,
    TEMPERATURE_LINES_SCHEMA,
    TEMPERATURES_SCHEMA,
    TEXT,
    columns,
    select_fields,
)
from landfall.session import materialize
from landfall.sources.tables import TEMPERATURE
from landfall.sources.warehouse import Table, Warehouse
from landfall.streaming.runtime import (
    for_each_batch,
    start_upsert_stream,
    read_parquet_stream,
)

_STATUS_SHARDS = 8

RUNNING_SUMMARY = Table(
    TEMPERATURE,
    "running_summary",
    columns(
        country=TEXT,
        country_name=TEXT,
        readings=LONG,
        mean_temp=DOUBLE,
        stddev_temp=DOUBLE,
    ),
)

# Sharded by country, so a file from one weather service rewrites only one partition.
STATION_STATUS = Table(
    TEMPERATURE,
    "station_status",
    columns(
        select_fields(TEMPERATURES_SCHEMA, *STATION_COLUMNS),
        latest_date=DATE,
        latest_temp=DOUBLE,
        used_lines=LONG,
        shard=INT,
    ),
    partition_by=("shard",),
)


def start_running_summary(
    warehouse: Warehouse, landing: str, every: str | None = None
) -> list[StreamingQuery]:
    """Update `RUNNING_SUMMARY` from per-country statistical moments, reading each file once."""
    summary = country_statistics(
        to_readings(read_parquet_stream(warehouse.spark, landing, TEMPERATURES_SCHEMA))
    )

    def write_summary(batch_df: DataFrame) -> None:
        warehouse.overwrite(RUNNING_SUMMARY, materialize(batch_df))

    return [
        for_each_batch(
            warehouse, RUNNING_SUMMARY.name, summary, write_summary, every, "complete"
        )
    ]


def station_status(lines: DataFrame) -> DataFrame:
    """Return the latest reading for each station, breaking date ties by the highest `line_pos`.

    Lines without a station, date or temperature are dropped, which also removes header rows at any
    position.
    """
    latest_temp = max_by("averagetemperature", struct("date", "line_pos"))
    return (
        parse_lines(lines)
        .filter(~col("defect").eqNullSafe(WRONG_FIELD_COUNT))
        .withColumn("date", iso_date("dt"))
        .dropna(subset=[*STATION_COLUMNS, "date", "averagetemperature"])
        .groupBy(*STATION_COLUMNS)
        .agg(
            F.max("date").alias("latest_date"),
            latest_temp.alias("latest_temp"),
            count("*").alias("used_lines"),
        )
    )


def start_station_status(
    warehouse: Warehouse, landing: str, every: str | None = None
) -> list[StreamingQuery]:
    """Keep `STATION_STATUS` up to date. A stale `latest_date` indicates an inactive station."""
    status_df = station_status(
        read_parquet_stream(warehouse.spark, landing, TEMPERATURE_LINES_SCHEMA)
    )
    sharded_df = status_df.withColumn("shard", pmod(F.hash("country"), _STATUS_SHARDS))
    return [
        start_upsert_stream(
            warehouse, STATION_STATUS, sharded_df, STATION_COLUMNS, every
        )
    ]
