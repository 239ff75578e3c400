"""Streaming jobs for arrival records: the incremental fact table and counts by channel and port.

Late records are never dropped, so previously seen admissions must be retained indefinitely. They
are stored in month-partitioned tables instead of the state store. Each micro-batch appends new rows
and recomputes the counts for the affected months, so reprocessing a batch is idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    isnull,
    lit,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, StructType

from landfall.functions.dates import compact_date, decode_sas_date, month_index
from landfall.functions.values import admission_number, code_text
from landfall.plans.incremental import RUNNING_ENTRIES, merge_records
from landfall.schemas import DATE, INT, LONG, RAW_ARRIVALS_SCHEMA, TEXT, columns
from landfall.session import materialize, run_concurrently
from landfall.sources.merge import insert_new_rows
from landfall.sources.tables import IMMIGRATION, OUTPUTS
from landfall.sources.warehouse import Partition, Table, Warehouse, cluster_for_write
from landfall.streaming.runtime import for_each_batch, read_parquet_stream

# A record is late if it is filed more than this many days after the arrival.
FILING_DEADLINE_DAYS = 7
WEEK_DAYS = 7


def _month_partitioned_table(
    namespace: str, name: str, *base_schemas: StructType, **fields: DataType
) -> Table:
    return Table(
        namespace, name, columns(*base_schemas, **fields, month_no=INT), ("month_no",)
    )


ON_TIME_ADMISSIONS = _month_partitioned_table(
    IMMIGRATION, "on_time_admissions", admnum=LONG, arrival_date=DATE, i94mode=TEXT
)
LATE_RECORDS = _month_partitioned_table(
    IMMIGRATION, "late_records", RAW_ARRIVALS_SCHEMA
)
DAILY_CHANNEL_COUNTS = _month_partitioned_table(
    OUTPUTS,
    "daily_channel_counts",
    arrival_date=DATE,
    i94mode=TEXT,
    admissions=LONG,
    late_rows=LONG,
)
PORT_ADMISSIONS = _month_partitioned_table(
    IMMIGRATION, "port_admissions", admnum=LONG, arrival_date=DATE, i94port=TEXT
)
WEEKLY_PORT_ARRIVALS = _month_partitioned_table(
    OUTPUTS,
    "weekly_port_arrivals",
    i94port=TEXT,
    week_start=DATE,
    week_end=DATE,
    admissions=LONG,
)


def start_running_entries(
    warehouse: Warehouse, landing: str, every: str | None = None
) -> list[StreamingQuery]:
    """Clean and deduplicate records from the landing directory into `RUNNING_ENTRIES`.

    The target table is the only state, and the merge is idempotent.
    """
    records = read_parquet_stream(warehouse.spark, landing, RAW_ARRIVALS_SCHEMA)

    def merge_batch(batch_df: DataFrame) -> None:
        merge_records(warehouse, batch_df)

    return [
        for_each_batch(warehouse, RUNNING_ENTRIES.name, records, merge_batch, every)
    ]


def start_daily_channel_counts(
    warehouse: Warehouse, landing: str, every: str | None = None
) -> list[StreamingQuery]:
    """Count distinct on-time admissions per day and channel; route late rows to `LATE_RECORDS`."""
    records = _read_valid_records(warehouse, landing)
    filing_delay_days = datediff(compact_date("dtadfile", "YYYYMMDD"), _arrival_date())
    is_late = coalesce(filing_delay_days > FILING_DEADLINE_DAYS, lit(False))
    group_cols = [
        _arrival_date().alias("arrival_date"),
        code_text("i94mode").alias("i94mode"),
    ]

    def update_counts(batch_df: DataFrame) -> None:
        on_time_df = batch_df.filter(~is_late).withColumn(
            "i94mode", code_text("i94mode")
        )
        late_df = materialize(batch_df.filter(is_late))
        affected_months = set().union(
            *run_concurrently(
                warehouse.spark,
                lambda: _insert_new_admissions(
                    warehouse, ON_TIME_ADMISSIONS, on_time_df
                ),
                lambda: insert_new_rows(warehouse, LATE_RECORDS, late_df, ["src_pos"]),
            )
        )
        admissions = _read_month_partitions(
            warehouse, ON_TIME_ADMISSIONS, affected_months
        )
        late_records = _read_month_partitions(
            warehouse, LATE_RECORDS, affected_months
        ).select("month_no", *group_cols)
        counts = (
            admissions.unionByName(late_records, allowMissingColumns=True)
            .groupBy("month_no", "arrival_date", "i94mode")
            .agg(
                count("admnum").alias("admissions"),
                count_if(isnull("admnum")).alias("late_rows"),
            )
        )
        warehouse.overwrite(
            DAILY_CHANNEL_COUNTS, cluster_for_write(counts, ["month_no"])
        )

    return [
        for_each_batch(
            warehouse, DAILY_CHANNEL_COUNTS.name, records, update_counts, every
        )
    ]


def start_weekly_port_arrivals(
    warehouse: Warehouse, landing: str, every: str | None = None
) -> list[StreamingQuery]:
    """Count distinct admissions per port over a sliding seven-day window.

    Windows are built with date arithmetic because Spark's time windows shift with the time zone.
    """
    records = _read_valid_records(warehouse, landing).dropna(subset="i94port")

    def update_counts(batch_df: DataFrame) -> None:
        affected_months = _insert_new_admissions(warehouse, PORT_ADMISSIONS, batch_df)
        # A window is stored in its start month's partition but can extend into the next month.
        start_months = affected_months | {(month - 1,) for (month,) in affected_months}
        counts = (
            _read_month_partitions(
                warehouse,
                PORT_ADMISSIONS,
                start_months | {(month + 1,) for (month,) in affected_months},
            )
            .groupBy("i94port", "arrival_date")
            .count()
            .withColumn("days_in", explode(lit(list(range(WEEK_DAYS)))))
            .groupBy("i94port", date_sub("arrival_date", "days_in").alias("week_start"))
            .agg(F.sum("count").alias("admissions"))
            .withColumn("week_end", date_add("week_start", WEEK_DAYS - 1))
            .withColumn("month_no", month_index("week_start"))
            .filter(WEEKLY_PORT_ARRIVALS.within(start_months))
        )
        warehouse.overwrite(
            WEEKLY_PORT_ARRIVALS, cluster_for_write(counts, ["month_no"])
        )

    return [
        for_each_batch(
            warehouse, WEEKLY_PORT_ARRIVALS.name, records, update_counts, every
        )
    ]


def _insert_new_admissions(
    warehouse: Warehouse, table: Table, records: DataFrame
) -> set[Partition]:
    decoded_df = records.withColumns(
        {"admnum": admission_number(), "arrival_date": _arrival_date()}
    )
    return insert_new_rows(
        warehouse, table, materialize(decoded_df.select(table.schema.names).distinct())
    )


def _read_month_partitions(
    warehouse: Warehouse, table: Table, months: set[Partition]
) -> DataFrame:
    return warehouse.read(table).filter(table.within(months))


def _read_valid_records(warehouse: Warehouse, landing: str) -> DataFrame:
    records = read_parquet_stream(warehouse.spark, landing, RAW_ARRIVALS_SCHEMA)
    valid_df = records.filter((admission_number() != 0) & _arrival_date().isNotNull())
    return valid_df.withColumn("month_no", month_index(_arrival_date()))


def _arrival_date() -> Column:
    return decode_sas_date("arrdate")
