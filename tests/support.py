"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmill.operators.joins import MAX_BROADCAST_SETTING
from starmill.operators.skew import MIN_HOT_ROWS_SETTING
from starmill.schema import to_ddl

# Force the large-table code paths on small inputs: disable broadcast joins and split hot keys.
LARGE_SCALE_SETTINGS = {
    MAX_BROADCAST_SETTING: "0",
    MIN_HOT_ROWS_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_df(
    spark: SparkSession, schema: str | Mapping[str, str], data: Sequence
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema if isinstance(schema, str) else to_ddl(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in data
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    return in_order(map(tuple, df.collect()))


def in_order(tuples) -> list[tuple]:
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_matches_sql(
    result: DataFrame, statement: str, data_dir: str, ordered=False
) -> None:
    """Assert that columns and rows match the DuckDB query, with a tolerance for doubles only."""
    cursor = connect_duckdb(data_dir).execute(statement)
    assert result.columns == [column[0] for column in cursor.description]
    normalize = list if ordered else in_order
    expected = normalize(cursor.fetchall())
    actual = normalize(map(tuple, result.collect()))
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, excluding the initial AQE plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return (plan.executedPlan() if "Adaptive" in plan.nodeName() else plan).toString()


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Run the query and count the rows written by shuffles whose schema includes ``column``."""

    def count_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_subtree(node.plan())
        shuffles_column = node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return rows_written + sum(
            count_subtree(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return count_subtree(df._jdf.queryExecution().executedPlan())


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
