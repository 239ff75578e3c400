"""Event-driven refresh of a month, triggered when its extract or a correction lands.

A large delivery spans many files and can only be validated once complete. Its files are therefore
written to a dedicated directory under `records/`, and a notification file naming that directory is
then written to `ready/`. The stream reads the notifications, so it never sees a partial delivery.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from landfall.model.entries import as_deliveries
from landfall.plans.deliveries import apply_deliveries
from landfall.reports.publishing import REPORTS, Report, publish_months
from landfall.schemas import RESENT_ARRIVALS_SCHEMA
from landfall.sources.warehouse import Warehouse
from landfall.streaming.runtime import for_each_batch

_NOTIFICATIONS_PER_BATCH = 100


def land_deliveries(records: DataFrame, landing: str) -> None:
    """Write complete extracts or deliveries to `landing`, followed by a notification file."""
    dir_name = uuid.uuid4().hex
    as_deliveries(records).write.parquet(f"{landing}/records/{dir_name}")
    notification = records.sparkSession.range(1, numPartitions=1).select(lit(dir_name))
    notification.write.mode("append").text(f"{landing}/ready")


def start_refresh_on_delivery(
    warehouse: Warehouse,
    landing: str,
    every: str | None = None,
    reports: Sequence[Report] = REPORTS,
) -> list[StreamingQuery]:
    """Validate deliveries marked ready and overwrite their months in the fact table and `reports`.

    The reports read labels and temperatures from the warehouse, so load those first.
    """
    spark = warehouse.spark
    notifications = spark.readStream.option(
        "maxFilesPerTrigger", _NOTIFICATIONS_PER_BATCH
    ).text(f"{landing}/ready")

    def refresh_months(batch_df: DataFrame) -> None:
        paths = {
            f"{landing}/records/{row.value}" for row in batch_df.collect() if row.value
        }
        if paths:
            records = spark.read.schema(RESENT_ARRIVALS_SCHEMA).parquet(*paths)
            publish_months(warehouse, apply_deliveries(warehouse, records), reports)

    return [
        for_each_batch(
            warehouse, "refresh_on_delivery", notifications, refresh_months, every
        )
    ]
