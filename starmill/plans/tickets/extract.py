"""Extract raw feed rows from a folder of ticket CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.plans.tickets.feed import FEED_COLUMNS, ROW_ORDER_COLUMN
from starmill.sources.csv_files import CsvFiles, read_csv_feed, require_columns


def read_ticket_files(
    spark: SparkSession, folder: str, error_report_path: str
) -> CsvFiles:
    """Read a folder's ticket files. If any are invalid, list them at ``error_report_path`` and raise."""
    files = read_csv_feed(spark, folder)
    require_columns(files, FEED_COLUMNS, error_report_path)
    return files


def to_feed_rows(files: CsvFiles) -> DataFrame:
    """Convert the files to feed rows, with a sort key of folder, file name and row number."""
    return files.rows(FEED_COLUMNS).select(
        F.struct("folder", "file_name", "row_no").alias(ROW_ORDER_COLUMN),
        F.col("file_name").alias("source_file"),
        *FEED_COLUMNS,
    )


def count_rows_per_file(files: CsvFiles) -> DataFrame:
    """Return ``rows_read`` per ``source_file``, including empty files, without rescanning them."""
    return (
        files.files().select("file_name", "data_rows").toDF("source_file", "rows_read")
    )
