"""A warehouse of Parquet tables, registered in the Spark catalog and stored under one root."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from landfall.session import new_scratch_path
from landfall.sources.paths import exists, make_folder, qualify_path

Partition = tuple[int, ...]


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. Partition columns must be non-null integers.

    Partitioned tables use dynamic partition overwrite, unless `replaced_whole` is set, in which
    case an overwrite replaces the entire table.
    """

    namespace: str
    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    replaced_whole: bool = False

    @property
    def data_columns(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.partition_by]

    def within(self, partitions: Iterable[Partition]) -> Column:
        """Build a predicate that prunes a scan to `partitions` and supports metastore pushdown."""
        *parent_cols, leaf_col = self.partition_by
        predicates = []
        for parent_values, group in groupby(
            sorted(partitions), lambda partition: partition[:-1]
        ):
            conditions = [
                f"{name} = {value:d}" for name, value in zip(parent_cols, parent_values)
            ]
            conditions.append(
                f"{leaf_col} IN ({', '.join(f'{partition[-1]:d}' for partition in group)})"
            )
            predicates.append(" AND ".join(conditions))
        return expr(" OR ".join(predicates) or "false")

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in `df`."""
        return {
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        }


class Warehouse:
    """Creates, reads and writes declared tables under `root`.

    The files are the source of truth: a table missing from the session catalog is re-registered
    from its directory. `prefix` is prepended to every schema name, so warehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"A prefix has only letters, digits and underscores, not {prefix!r}."
            )
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.prefix = prefix
        self._registered: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch space."""
        return cls(
            spark, new_scratch_path(spark), prefix=f"scratch_{uuid.uuid4().hex[:12]}_"
        )

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def name_of(self, table: Table) -> str:
        """Return the schema-qualified table name for use in SQL."""
        return f"{self.prefix}{table.namespace}.{table.name}"

    def create_namespace(self, namespace: str) -> str:
        """Create a schema if it does not exist, and return its name in the catalog."""
        name = self.prefix + namespace
        location = self.path(namespace)
        if name not in self._registered:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_quote_sql_string(location)}"
            )
            actual_location = self.spark.catalog.getDatabase(name).locationUri
            if location not in (actual_location, unquote(actual_location)):
                raise ValueError(
                    f"Schema {name} is kept in {actual_location}. Choose another prefix."
                )
            self._registered.add(name)
        return name

    def create(self, table: Table) -> str:
        """Create a table if it does not exist, preserving any stored data, and return its name."""
        name = self.name_of(table)
        location = self.path(table.namespace, table.name)
        if name in self._registered:
            return name
        self.create_namespace(table.namespace)
        if not self.spark.catalog.tableExists(name):
            location_existed = exists(self.spark, location)
            make_folder(self.spark, location)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({table.schema.toDDL()}) USING parquet "
                f"{_partition_clause(table)} LOCATION {_quote_sql_string(location)}"
            )
            if table.partition_by and location_existed:
                self.spark.catalog.recoverPartitions(name)
        self._registered.add(name)
        return name

    def holds(self, table: Table) -> bool:
        """Return whether the table's directory exists in this warehouse."""
        return exists(self.spark, self.path(table.namespace, table.name))

    def read(self, table: Table) -> DataFrame:
        """Refresh and read the table, with columns in schema order."""
        name = self.create(table)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name).selectExpr(*table.schema.names)

    def partitions(self, table: Table) -> set[Partition]:
        """Return the table's partitions as registered in the catalog."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.create(table)}"
        ).collect()
        return {
            tuple(map(int, re.findall(r"=(-?\d+)", row[0]))) for row in partition_rows
        }

    def append(self, table: Table, df: DataFrame) -> None:
        self._insert(table, df, overwrite=False)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table or, with dynamic partition overwrite, only the partitions in `df`."""
        self._insert(table, df, overwrite=True)

    def clear(self, table: Table, partitions: Iterable[Partition]) -> None:
        """Truncate the given partitions, which a dynamic `overwrite` cannot do."""
        name = self.create(table)
        for partition in partitions:
            partition_spec = ", ".join(
                f"{c} = {v:d}" for c, v in zip(table.partition_by, partition)
            )
            null_values = ", ".join("NULL" for _ in table.data_columns)
            self.spark.sql(
                f"INSERT OVERWRITE {name} PARTITION ({partition_spec}) SELECT {null_values} LIMIT 0"
            )

    def _insert(self, table: Table, df: DataFrame, overwrite: bool) -> None:
        # `insertInto` resolves columns by position, and the catalog puts partition columns last.
        reordered = df.selectExpr(*table.data_columns, *table.partition_by)
        reordered.write.insertInto(self.create(table), overwrite=overwrite)


def cluster_for_write(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Cluster rows by `keys` to avoid writing many small files.

    Unlike `repartition`, rebalancing splits a skewed key across as many tasks as needed.
    """
    return df.hint("rebalance", *keys)


def _partition_clause(table: Table) -> str:
    if not table.partition_by:
        return ""
    mode = "static" if table.replaced_whole else "dynamic"
    partition_cols = ", ".join(table.partition_by)
    return (
        f"OPTIONS (partitionOverwriteMode '{mode}') PARTITIONED BY ({partition_cols})"
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
