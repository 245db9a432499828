"""Standalone extraction and cleaning jobs that report audit metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.cleaning import null_tokens
from starmill.plans.tickets import audit, cleaning, extract
from starmill.plans.tickets.feed import FEED_COLUMNS, ROW_ORDER_COLUMN
from starmill.scratch import materialize
from starmill.sources.stores import publish_results

log = logging.getLogger(__name__)

EXTRACTED_SCHEMA = {
    "source_file": "string",
    "row_no": "bigint",
    **dict.fromkeys(FEED_COLUMNS, "string"),
}


def run_extraction(spark: SparkSession, folder: str, report_folder: str) -> DataFrame:
    """Extract the first row per ticket id as strings, with its source file and row number.

    Per-file row and duplicate counts are written to ``report_folder/files``. If any files are
    invalid, they are listed in ``report_folder/faulty_files`` and ``ExtractionError`` is raised.
    """
    files = extract.read_ticket_files(spark, folder, f"{report_folder}/faulty_files")
    deduplicated = null_tokens(
        cleaning.deduplicate_tickets(extract.to_feed_rows(files)), FEED_COLUMNS
    )
    rows = materialize(
        deduplicated.select("source_file", f"{ROW_ORDER_COLUMN}.row_no", *FEED_COLUMNS),
        "raw",
    )
    report = {
        "files": audit.count_duplicates_per_file(
            extract.count_rows_per_file(files), rows
        )
    }
    log.info(
        "extraction: %s",
        audit.sum_audit_counts(publish_results(report, report_folder)["files"]),
    )
    return rows


def run_cleaning(
    feed: DataFrame, airline_catalog: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Return the clean tickets and the counts of rows read, kept and affected by each rule.

    The result is backed by a scratch table; call this inside a ``scratch_scope`` to release it.
    """
    validated = materialize(cleaning.validate_tickets(feed), "assessed")
    totals = audit.sum_audit_counts(
        audit.build_quality_audit(audit.count_rows(feed), validated)
    )
    log.info("cleaning: %s", totals)
    return (
        cleaning.resolve_airline_names(
            cleaning.filter_valid_tickets(validated), airline_catalog
        ),
        totals,
    )
