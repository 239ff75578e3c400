"""Join a stream of open arrivals to a stream of departure notices.

Either side can arrive arbitrarily late, so both are stored in tables instead of the state store.
Each micro-batch is joined to the stored rows, which lets the join measure skew per batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, floor, unix_date
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.dates import decode_sas_date, stay_days
from landfall.model.entries import drop_invalid_keys
from landfall.operators.joins import join_lookup, prefilter_by_keys
from landfall.schemas import (
    DATE,
    LATE_DEPARTURES_SCHEMA,
    LONG,
    RAW_ARRIVALS_SCHEMA,
    columns,
)
from landfall.session import materialize, run_concurrently
from landfall.sources.merge import insert_new_rows
from landfall.sources.tables import IMMIGRATION
from landfall.sources.warehouse import Table, Warehouse
from landfall.streaming.runtime import for_each_batch, read_parquet_stream

MAX_STAY_DAYS = 365

OPEN_ARRIVALS = Table(
    IMMIGRATION, "open_arrivals", columns(admnum=LONG, arrival_date=DATE)
)
NOTICED_DEPARTURES = Table(
    IMMIGRATION,
    "noticed_departures",
    columns(admnum=LONG, notice_id=LONG, departure_date=DATE),
)
MATCHED_DEPARTURES = Table(
    IMMIGRATION,
    "matched_departures",
    columns(
        OPEN_ARRIVALS.schema, notice_id=LONG, departure_date=DATE, length_of_stay=LONG
    ),
)


def match_departures(arrivals: DataFrame, departures: DataFrame) -> DataFrame:
    """Join each open arrival to all departures with its admission number in the following year.

    This range join uses time buckets of `MAX_STAY_DAYS`, so an arrival only needs to match its own
    bucket and the next. An admission number has at most one open arrival per day but any number of
    notices, so the notices are the side that is spread across partitions.
    """
    bucket = _time_bucket("arrival_date")
    bucketed_arrivals = arrivals.withColumn("span", explode(array(bucket, bucket + 1)))
    bucketed_departures = departures.withColumn("span", _time_bucket("departure_date"))
    return (
        join_lookup(bucketed_departures, bucketed_arrivals, ["admnum", "span"], "inner")
        .withColumn("length_of_stay", stay_days("arrival_date", "departure_date"))
        .filter(col("length_of_stay").between(0, MAX_STAY_DAYS))
        .select(*MATCHED_DEPARTURES.schema.names)
    )


def start_departure_matching(
    warehouse: Warehouse,
    arrivals_landing: str,
    notices_landing: str,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append each match to `MATCHED_DEPARTURES` exactly once, whichever side lands first."""
    arrivals = (
        drop_invalid_keys(
            read_parquet_stream(warehouse.spark, arrivals_landing, RAW_ARRIVALS_SCHEMA)
        )
        .filter(decode_sas_date("depdate").isNull())
        .select("admnum", decode_sas_date("arrdate").alias("arrival_date"))
    )
    departures = drop_invalid_keys(
        read_parquet_stream(warehouse.spark, notices_landing, LATE_DEPARTURES_SCHEMA)
    ).select("admnum", "notice_id", decode_sas_date("depdate").alias("departure_date"))
    events = arrivals.unionByName(departures, allowMissingColumns=True)

    def process_batch(batch_df: DataFrame) -> None:
        _match_batch(warehouse, materialize(batch_df.distinct()))

    return [
        for_each_batch(warehouse, MATCHED_DEPARTURES.name, events, process_batch, every)
    ]


def _match_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
    state_tables = (OPEN_ARRIVALS, NOTICED_DEPARTURES)
    arrivals, departures = (
        batch_df.select(table.schema.names).dropna() for table in state_tables
    )

    def insert_and_read_candidates(
        table: Table, new_df: DataFrame, other_df: DataFrame
    ) -> DataFrame:
        insert_new_rows(warehouse, table, new_df)
        return prefilter_by_keys(warehouse.read(table), other_df.select("admnum"))

    candidate_arrivals, candidate_departures = run_concurrently(
        warehouse.spark,
        lambda: insert_and_read_candidates(OPEN_ARRIVALS, arrivals, departures),
        lambda: insert_and_read_candidates(NOTICED_DEPARTURES, departures, arrivals),
    )
    matches = match_departures(arrivals, candidate_departures).union(
        match_departures(candidate_arrivals, departures)
    )
    insert_new_rows(warehouse, MATCHED_DEPARTURES, materialize(matches.distinct()))


def _time_bucket(date_col: str) -> Column:
    return floor(unix_date(date_col) / MAX_STAY_DAYS)
