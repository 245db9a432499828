"""Entry points that run the customer jobs on the tables in a data directory.

Each function takes a Spark session and the data directory and returns the job's result.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.dedup import dedup_exact
from starmill.plans.customers import reports
from starmill.plans.customers.cleaning import (
    CUSTOMER_COLUMNS,
    handle_missing_values,
    dedup_customers,
    finalize_customers,
    impute_spend,
    read_customers,
    standardize,
)
from starmill.plans.customers.job import run_customer_cleaning
from starmill.plans.customers.matching import find_duplicate_clusters
from starmill.schema import create_empty_df
from starmill.scratch import materialize, new_scratch_path
from starmill.sources.csv_files import ExtractionError, read_csv_feed
from starmill.sources.csv_profiles import infer_column_types, read_csv_inferred
from starmill.sources.datasets import restore_deliveries

log = logging.getLogger(__name__)

_SPEND_COLUMNS = ("row_seq", "id_cliente", "categoria", "gasto_q")


def customer_cleaning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end customer job on the delivered files and read back its output CSV.

    If a file is invalid, log the error and return an empty DataFrame.
    """
    (input_dir,) = restore_deliveries(spark, data_dir, "customers")
    try:
        return run_customer_cleaning(
            spark, input_dir, new_scratch_path(spark, "customers")
        )
    except ExtractionError as error:
        log.error("extraction failed: %s", error)
        return create_empty_df(spark, CUSTOMER_COLUMNS)


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and missing value count of each column in each customer file."""
    return infer_column_types(
        read_csv_feed(spark, restore_deliveries(spark, data_dir, "customers"))
    )


def customer_files_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of all customer files with inferred column types."""
    feed = read_csv_feed(spark, restore_deliveries(spark, data_dir, "customers"))
    return read_csv_inferred(feed, list(CUSTOMER_COLUMNS)).drop("folder")


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, standardized and imputed customers, sorted by ID."""
    return finalize_customers(
        materialize(_read_distinct_customers(spark, data_dir), "customers")
    ).orderBy("id_cliente")


def customer_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customer rows that are identical in every data column."""
    return dedup_exact(read_customers(spark, data_dir), "row_seq")


def customer_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicates, duplicate IDs and remaining rows in the raw data."""
    return reports.duplicate_summary(read_customers(spark, data_dir))


def customer_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize every raw row without dropping rows or imputing values."""
    return standardize(read_customers(spark, data_dir))


def customer_spend_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend and its source, imputing missing values with exact medians."""
    return impute_spend(
        materialize(
            _read_distinct_customers(spark, data_dir).select(*_SPEND_COLUMNS), "spend"
        )
    )


def approx_spend_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's original spend and, where missing, a single-pass median estimate."""
    spend_df = materialize(
        _read_distinct_customers(spark, data_dir).select(*_SPEND_COLUMNS), "spend"
    )
    is_original = F.col("source") == "given"
    amount = F.col("gasto_q")
    amount_cols = {
        "gasto_q": F.when(is_original, amount),
        "filled_q": F.when(~is_original, amount),
    }
    imputed_df = impute_spend(spend_df, exact=False).withColumns(amount_cols)
    return imputed_df.select(*_SPEND_COLUMNS, "filled_q", "source")


def customer_stage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's row count, type and null count before, during and after cleaning."""
    raw_df = read_customers(spark, data_dir)
    standardized_df = materialize(dedup_customers(raw_df), "customers")
    return reports.stage_profile(
        raw=raw_df,
        standardized=standardized_df,
        clean=finalize_customers(standardized_df),
    )


def customer_raw_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per raw category value, before cleaning."""
    return reports.raw_category_counts(read_customers(spark, data_dir))


def customer_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw gender, city and category value to its standardized value and row count."""
    return reports.spelling_map(read_customers(spark, data_dir))


def customer_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of clean customers and their mean spend per category."""
    return reports.category_spend(
        finalize_customers(_read_distinct_customers(spark, data_dir))
    )


def customer_city_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean customers by city and gender."""
    return reports.city_by_gender(
        handle_missing_values(_read_distinct_customers(spark, data_dir))
    )


def customer_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clean customers with the same city and sign-up date and near-identical names."""
    return find_duplicate_clusters(
        handle_missing_values(_read_distinct_customers(spark, data_dir))
    )


def _read_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_customers(read_customers(spark, data_dir))
