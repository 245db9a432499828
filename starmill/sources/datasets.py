"""Read raw input datasets from a data folder with one ``<name>.parquet`` per table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.schema import to_ddl
from starmill.scratch import new_scratch_path
from starmill.sources.line_archive import restore_files

LINE_COLUMNS = {
    "folder": "string",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}


def read_dataset(
    spark: SparkSession, data_dir: str, name: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read one table with an explicit schema, which avoids a schema inference job."""
    return spark.read.schema(to_ddl(columns)).parquet(f"{data_dir}/{name}.parquet")


def read_line_archive(
    spark: SparkSession, data_dir: str, folders: Sequence[str]
) -> DataFrame:
    """Read the archived lines of the files delivered to ``folders``."""
    lines = read_dataset(spark, data_dir, "csv_lines", LINE_COLUMNS)
    return lines.filter(F.col("folder").isin(*folders))


def restore_deliveries(spark: SparkSession, data_dir: str, *folders: str) -> list[str]:
    """Restore archived delivery folders as real files in scratch space, and return their paths."""
    root = new_scratch_path(spark, "deliveries")
    restore_files(read_line_archive(spark, data_dir, folders), root)
    return [f"{root}/{folder}" for folder in folders]
