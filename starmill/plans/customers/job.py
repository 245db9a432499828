"""End-to-end customer job: turn raw CSV files into a clean, sorted CSV and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.cleaning import coerce_numeric, null_tokens
from starmill.plans.customers import reports
from starmill.plans.customers.cleaning import (
    CUSTOMER_COLUMNS,
    TEXT_COLUMNS,
    dedup_customers,
    finalize_customers,
)
from starmill.scratch import materialize, materialize_with_metrics, scratch_scope
from starmill.sources.csv_files import (
    read_csv,
    read_csv_feed,
    require_columns,
    write_csv,
)
from starmill.sources.stores import publish_results

PREVIEW_ROWS = 10


def read_customer_files(
    spark: SparkSession, input_dir: str, error_report_path: str
) -> DataFrame:
    """Read raw customers, with the file name and row number as ``row_seq``.

    If any files are invalid, list them at ``error_report_path`` and raise.
    """
    feed = read_csv_feed(spark, input_dir)
    require_columns(feed, list(CUSTOMER_COLUMNS), error_report_path)
    return (
        feed.rows(list(CUSTOMER_COLUMNS))
        .select(F.struct("file_name", "row_no").alias("row_seq"), *CUSTOMER_COLUMNS)
        .transform(coerce_numeric, ["id_cliente"], "bigint", whole_only=True)
        .transform(null_tokens, TEXT_COLUMNS)
    )


def run_customer_cleaning(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Clean a directory of customer files and return a DataFrame that reads the output CSV.

    Overwrites ``output_dir/customers``, the clean CSV sorted by ID, and the Parquet tables under
    ``output_dir/reports``, which profile the data before and after cleaning. If any input files
    are invalid, lists them in ``output_dir/faulty_files`` and raises, leaving other output intact.
    """
    output_path = f"{output_dir}/customers"
    with scratch_scope(spark):
        raw_df = read_customer_files(spark, input_dir, f"{output_dir}/faulty_files")
        raw_df = materialize(raw_df, "raw")
        standardized_df = materialize(dedup_customers(raw_df), "standardized")
        clean_df, metrics = materialize_with_metrics(
            finalize_customers(standardized_df), "clean", rows=F.count("*")
        )
        write_csv(clean_df, output_path, ["id_cliente"])

        rows_dropped = F.col("rows_left") - metrics["rows"]
        report_dfs = {
            "profile": reports.stage_profile(
                raw=raw_df, standardized=standardized_df, clean=clean_df
            ),
            "first_raw_rows": raw_df.orderBy("row_seq").limit(PREVIEW_ROWS),
            "first_clean_rows": clean_df.orderBy("id_cliente").limit(PREVIEW_ROWS),
            "row_counts": reports.duplicate_summary(raw_df).withColumn(
                "rows_dropped", rows_dropped
            ),
            "raw_category_counts": reports.raw_category_counts(raw_df),
            "category_spend": reports.category_spend(clean_df),
            "city_by_gender": reports.city_by_gender(clean_df),
        }
        publish_results(report_dfs, f"{output_dir}/reports")
    return read_csv(spark, output_path, CUSTOMER_COLUMNS)
