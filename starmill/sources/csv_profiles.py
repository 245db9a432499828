"""Profile delivered CSV files: type inference and column coverage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.numbers import is_bigint, is_number
from starmill.functions.text import null_if_token, strip
from starmill.operators.cleaning import null_tokens
from starmill.sources.csv_files import CsvFiles


def infer_column_types(files: CsvFiles) -> DataFrame:
    """Return the row count, null count and narrowest matching type for each file and column.

    This shows where dirty data, such as a single decimal comma, keeps a column from being numeric.
    """
    keys = ["file_name", "column_name"]
    grouped_cells = _get_non_null_cells(files).groupBy(*keys)
    column_stats = grouped_cells.agg(
        F.count("*").alias("filled"), _inferred_type("cell").alias("type")
    )
    return (
        _explode_headers(files)
        .join(column_stats, keys, "left")
        .select(
            *keys,
            "data_rows",
            (F.col("data_rows") - F.zeroifnull("filled")).alias("null_cells"),
            F.coalesce("type", F.lit("string")).alias("inferred_type"),
        )
    )


def compute_column_coverage(files: CsvFiles) -> DataFrame:
    """Return the file count, overall null count and maximum length for each column in any header."""
    grouped_cells = _get_non_null_cells(files).groupBy("column_name")
    column_stats = grouped_cells.agg(
        F.count("*").alias("filled"), F.max(F.length("cell")).alias("longest")
    )
    total_rows = files.files().agg(F.sum("data_rows")).scalar()
    file_counts = (
        _explode_headers(files).groupBy("column_name").agg(F.count("*").alias("files"))
    )
    return file_counts.join(column_stats, "column_name", "left").select(
        "column_name",
        "files",
        total_rows.alias("total_rows"),
        (total_rows - F.zeroifnull("filled")).alias("null_cells"),
        "longest",
    )


def read_csv_inferred(files: CsvFiles, columns: Sequence[str]) -> DataFrame:
    """Return ``CsvFiles.rows`` with placeholders as null and columns cast to inferred types."""
    df = null_tokens(files.rows(columns), columns)
    inferred_types = df.agg(*(_inferred_type(name) for name in columns)).first()
    numeric_types = {
        name: dtype for name, dtype in zip(columns, inferred_types) if dtype != "string"
    }
    return df.withColumns(
        {name: strip(F.col(name)).cast(dtype) for name, dtype in numeric_types.items()}
    )


def _explode_headers(files: CsvFiles) -> DataFrame:
    return files.files().withColumn(
        "column_name", F.explode(F.array_distinct("header"))
    )


def _get_non_null_cells(files: CsvFiles) -> DataFrame:
    return files.cells().filter(F.isnotnull(null_if_token(F.col("cell"))))


def _inferred_type(column: str) -> Column:
    """Aggregate to ``bigint`` or ``double`` if all non-null cells parse as one, else ``string``."""
    cell = F.col(column)
    type_rank = (
        F.when(is_bigint(cell), 0).when(is_number(cell), 1).when(F.isnotnull(cell), 2)
    )
    max_rank = F.max(type_rank)
    return (
        F.when(max_rank == 0, "bigint")
        .when(max_rank == 1, "double")
        .otherwise("string")
    )
