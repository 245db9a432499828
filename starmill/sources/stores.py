"""Storage backends for star schema tables and published results."""

from collections.abc import Mapping
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.filesystem import FileSystem
from starmill.operators.cleaning import conform_to_schema
from starmill.schema import Star, Table, to_ddl
from starmill.session import run_concurrently


class StarStore(Star, Protocol):
    """A writable star schema. It is not transactional and assumes a single writer at a time."""

    spark: SparkSession

    def exists(self, table: Table) -> bool:
        """Return whether the table exists."""

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df``, which must have at least the table's columns."""

    def replace(self, table: Table, df: DataFrame) -> None:
        """Create or overwrite the table with ``df``."""


class ParquetStore:
    """Stores each table as a folder of Parquet files under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def exists(self, table: Table) -> bool:
        return FileSystem(self.spark, self.location).exists(self._path(table))

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the table. Rows appended later do not appear in the result."""
        return self._scan(table).drop("month")

    def read_month(self, table: Table, month: str) -> DataFrame:
        """Read one month (``yyyy-MM``), with partition pruning if the table is partitioned."""
        df = (
            self._scan(table)
            if self._is_by_month(table)
            else _with_month_partition(self.read(table), table)
        )
        return df.filter(F.col("month") == month).drop("month")

    def append(self, table: Table, df: DataFrame) -> None:
        self._write(table, df, "append", self._is_by_month(table))

    def replace(self, table: Table, df: DataFrame, by_month: bool = False) -> None:
        """Create or overwrite the table. Later appends preserve ``by_month`` partitioning."""
        FileSystem(self.spark, self.location).require_replaceable(self._path(table))
        self._write(table, df, "overwrite", by_month)

    def _scan(self, table: Table) -> DataFrame:
        return self.spark.read.schema(to_ddl(table.columns)).parquet(self._path(table))

    def _write(self, table: Table, df: DataFrame, mode: str, by_month: bool) -> None:
        df = conform_to_schema(df, table.columns)
        if by_month:
            # Rebalancing coalesces a small month into one file and splits a large one across tasks.
            df = _with_month_partition(df, table).hint("rebalance", "month")
            df = df.sortWithinPartitions("month", table.business_key)
        df.write.parquet(
            self._path(table), mode, partitionBy="month" if by_month else None
        )

    def _is_by_month(self, table: Table) -> bool:
        path = self._path(table)
        return bool(
            table.month_of and FileSystem(self.spark, path).matching(path, "month=*")
        )

    def _path(self, table: Table) -> str:
        return f"{self.location}/{table.name}"


def _with_month_partition(df: DataFrame, table: Table) -> DataFrame:
    return df.withColumn(
        "month", F.substring(F.col(table.month_of).cast("string"), 1, 7)
    )


def publish_results(
    results: Mapping[str, DataFrame], folder: str, replace: bool = True
) -> dict[str, DataFrame]:
    """Write each result to ``folder/<name>`` and return DataFrames that read the written data.

    An existing result with the same name is overwritten, or is an error if ``replace`` is false.
    """

    def write_result(name: str, df: DataFrame) -> DataFrame:
        path = f"{folder}/{name}"
        FileSystem(spark, path).require_replaceable(path)
        df.write.parquet(path, mode="overwrite" if replace else "error")
        return spark.read.schema(df.schema).parquet(path)

    spark = next(iter(results.values())).sparkSession
    published_dfs = run_concurrently(
        spark, (partial(write_result, *item) for item in results.items())
    )
    return dict(zip(results, published_dfs))
