"""Replay stored tables through a streaming job for backfills or testing."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import StreamingQuery

from landfall.session import run_concurrently
from landfall.sources.warehouse import Warehouse


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    active = list(queries)
    try:
        while active:
            active = [
                query for query in active if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active:
            query.stop()


def replay(
    warehouse: Warehouse,
    start_job: Callable[..., list[StreamingQuery]],
    *source_dfs: DataFrame,
) -> None:
    """Write all rows of `source_dfs` in two splits, running the job to completion after each.

    `start_job` receives the warehouse and one landing directory per source. Rows are split by a
    hash of their first column, so they arrive out of order. The second run resumes from the first
    run's checkpoint.
    """
    spark = warehouse.spark
    paths = [warehouse.path("landing", f"source_{i}") for i in range(len(source_dfs))]

    def write_split(df: DataFrame, path: str, is_first: bool) -> None:
        df.filter((xxhash64(df.columns[0]) < 0) == is_first).write.parquet(
            path, mode="append"
        )

    for is_first in (True, False):
        run_concurrently(
            spark,
            *(
                partial(write_split, *source, is_first)
                for source in zip(source_dfs, paths)
            ),
        )
        await_all(start_job(warehouse, *paths))
