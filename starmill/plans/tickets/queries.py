"""Ticket job entry points that run on the tables in a data directory.

Each function takes a SparkSession and the data directory and returns the job's result. Jobs write
only to scratch storage; the data directory is read-only.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.cleaning import null_tokens
from starmill.operators.profiling import frequent_values, profile_text
from starmill.plans.tickets import audit, cleaning, jobs, swapped_dates
from starmill.plans.tickets.feed import (
    CATEGORY_COLUMNS,
    CODE_COLUMNS,
    FEED_COLUMNS,
    PRICE_COLUMNS,
    ROW_ORDER_COLUMN,
    TIME_COLUMNS,
    ZERO_FILL_COLUMNS,
    read_airline_catalog,
    read_feed,
)
from starmill.schema import create_empty_df
from starmill.scratch import new_scratch_path
from starmill.sources.csv_files import ExtractionError, read_csv_feed
from starmill.sources.csv_profiles import compute_column_coverage
from starmill.sources.datasets import restore_deliveries
from starmill.sources.stores import publish_results

log = logging.getLogger(__name__)


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file from the sales offices and agencies for missing columns and overlong rows."""
    files = read_csv_feed(
        spark, restore_deliveries(spark, data_dir, "tickets", "agencies")
    )
    return files.check(FEED_COLUMNS).drop("path", "fault")


def csv_union_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ticket files by column name and report each column's coverage."""
    return compute_column_coverage(
        read_csv_feed(spark, restore_deliveries(spark, data_dir, "tickets"))
    )


def flight_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ticket files into one raw table with lineage, keeping the first row per id.

    Per-file row and duplicate counts are published alongside it. If any file is invalid, the error
    is logged and an empty DataFrame is returned.
    """
    (source_dir,) = restore_deliveries(spark, data_dir, "tickets")
    try:
        return jobs.run_extraction(
            spark, source_dir, new_scratch_path(spark, "extraction")
        )
    except ExtractionError as error:
        log.error("extraction failed: %s", error)
        return create_empty_df(spark, jobs.EXTRACTED_SCHEMA)


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, standardized tickets, one per id. Log input, output and per-rule counts."""
    feed = read_feed(spark, data_dir).drop("received_at")
    tickets, _ = jobs.run_cleaning(feed, read_airline_catalog(spark, data_dir))
    return tickets


def ticket_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed row with missing-value placeholders replaced by null."""
    return null_tokens(read_feed(spark, data_dir), FEED_COLUMNS).select(
        ROW_ORDER_COLUMN, *FEED_COLUMNS
    )


def ticket_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by ticket id, returning the first row unchanged with the id's row count."""
    return cleaning.deduplicate_tickets(
        read_feed(spark, data_dir).drop("received_at"), count_copies=True
    )


def ticket_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed id, duration, delay, age and bag counts of every feed row."""
    parsed_df = cleaning.apply_value_rules(read_feed(spark, data_dir))
    return _select_feed_columns(
        parsed_df, "record_id", "duration_min", "passenger_age", *ZERO_FILL_COLUMNS
    )


def ticket_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed departure, arrival and booking timestamps of every feed row."""
    return _select_feed_columns(
        cleaning.apply_value_rules(read_feed(spark, data_dir)), *TIME_COLUMNS
    )


def ticket_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both prices of every feed row as decimals."""
    return _select_feed_columns(
        cleaning.read_prices(read_feed(spark, data_dir)), *PRICE_COLUMNS
    )


def ticket_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized codes, categories, passenger id and gender of every feed row."""
    parsed_df = cleaning.apply_value_rules(read_feed(spark, data_dir))
    return _select_feed_columns(
        parsed_df, *CODE_COLUMNS, *CATEGORY_COLUMNS, "passenger_id", "passenger_gender"
    )


def ticket_airline_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's airline code and catalog name, falling back to the feed's name."""
    parsed_df = cleaning.apply_value_rules(read_feed(spark, data_dir))
    resolved_df = cleaning.resolve_airline_names(
        parsed_df, read_airline_catalog(spark, data_dir)
    )
    return _select_feed_columns(resolved_df, "airline_code", "airline_name")


def ticket_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rows rejected by cleaning and return them with their rejection reasons."""
    outputs = {"rejects": audit.get_rejected_rows(read_feed(spark, data_dir))}
    rejects_df = publish_results(outputs, new_scratch_path(spark, "audit"))["rejects"]
    return rejects_df.select(ROW_ORDER_COLUMN, "source_file", "record_id", "reason")


def ticket_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that cleaning sets to null or to a default, by ticket and column."""
    return audit.get_repaired_values(read_feed(spark, data_dir))


def ticket_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read, kept and affected by each cleaning rule, per source file."""
    feed = read_feed(spark, data_dir)
    return audit.build_quality_audit(
        audit.count_rows(feed), cleaning.validate_tickets(feed)
    )


def ticket_time_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file's timestamp formats and count values with an ambiguous day and month."""
    return audit.profile_time_formats(read_feed(spark, data_dir))


def swapped_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean ticket timestamps, fixing day/month swaps that the duration confirms."""
    return swapped_dates.repair_swapped_dates(read_feed(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of ten raw rows per source file for manual review."""
    sample_df = audit.sample_rows_per_file(read_feed(spark, data_dir))
    return sample_df.select(ROW_ORDER_COLUMN, "source_file", "file_rows", *FEED_COLUMNS)


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column in one pass: null count, max length and approximate cardinality."""
    return profile_text(
        null_tokens(read_feed(spark, data_dir).select(*FEED_COLUMNS), FEED_COLUMNS)
    )


def approx_frequent_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passenger ids in at least 0.1% of feed rows: shared accounts that would skew reports."""
    parsed_df = cleaning.apply_value_rules(read_feed(spark, data_dir))
    return frequent_values(parsed_df, "passenger_id", one_in=1000).withColumnRenamed(
        "rows", "rows_est"
    )


def _select_feed_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select the row order column and the given columns, in feed schema order."""
    return df.select(
        ROW_ORDER_COLUMN, *(name for name in FEED_COLUMNS if name in columns)
    )
