"""End-to-end ticket ETL, from a folder of raw CSV files to a loaded warehouse."""

import logging
import time
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame

from starmill.plans.tickets.audit import build_quality_audit
from starmill.plans.tickets.cleaning import validate_tickets
from starmill.plans.tickets.extract import (
    to_feed_rows,
    read_ticket_files,
    count_rows_per_file,
)
from starmill.plans.tickets.feed import Catalogs
from starmill.plans.warehouse.checks import ConstraintError, find_ticket_violations
from starmill.plans.warehouse.lifecycle import founding
from starmill.plans.warehouse.loading import Intake, load_star
from starmill.plans.warehouse.trail import RunAudit, audit_trail, with_raw_cells
from starmill.scratch import scratch_scope
from starmill.session import run_concurrently
from starmill.sources.csv_files import CsvFiles, ExtractionError
from starmill.sources.stores import StarStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """Result of an ETL run: rows inserted per table, plus the failed phase and error, if any."""

    audit: RunAudit
    inserted: dict[str, int] = field(default_factory=dict)
    failed_phase: str | None = None
    error: Exception | None = None

    @property
    def status(self) -> int:
        """The exit status for a scheduler: 0 on success, else 1."""
        return 0 if self.error is None else 1

    @property
    def refused(self) -> bool:
        """Whether the run failed on invalid input data and is therefore not retryable."""
        return isinstance(self.error, ExtractionError | ConstraintError)


def run_flight_etl(
    source_folder: str, warehouse: StarStore, catalogs: Catalogs, audit_folder: str
) -> RunResult:
    """Extract, clean and load a folder of ticket files. Rerunning it inserts no new rows.

    An invalid file or a constraint violation aborts the run before anything is loaded.
    The warehouse is created if it does not exist. Every run adds its own partition to the tables
    in ``audit_folder``:

    ``runs``          status, failed phase, elapsed time and rows inserted per table
    ``quality``       row counts per file and rule
    ``trail``         every dropped row, repaired value and excluded ticket, with file, row and id
    ``faulty_files``  invalid files that aborted the run
    ``violations``    constraint violations that aborted the run

    If only the audit fails, ``failed_phase`` is ``audit`` and the inserted counts are still set.
    """
    audit = RunAudit(warehouse.spark, audit_folder)
    start_time = time.monotonic()
    result = _run_phases(source_folder, warehouse, catalogs, audit)
    try:
        audit.close(
            {
                "status": result.status,
                "failed_phase": result.failed_phase,
                "error": result.error and str(result.error),
                "elapsed_seconds": round(time.monotonic() - start_time, 3),
                "inserted": result.inserted,
            }
        )
    except Exception as error:
        result = (
            result
            if result.error
            else replace(result, failed_phase="audit", error=error)
        )
    if result.error:
        exc_info = None if result.refused else result.error
        log.error(
            "failed in phase %s: %s",
            result.failed_phase,
            result.error,
            exc_info=exc_info,
        )
    return result


def _run_phases(
    source_folder: str, warehouse: StarStore, catalogs: Catalogs, audit: RunAudit
) -> RunResult:
    spark = warehouse.spark
    phase = "audit"
    inserted = {}

    def load_warehouse(intake: Intake) -> None:
        with founding(warehouse) as store:
            counts = load_star(intake, store)
        inserted.update(counts)

    try:
        audit.open()
        with scratch_scope(spark):
            phase = "extract"
            files = read_ticket_files(spark, source_folder, audit.path("faulty_files"))
            feed = to_feed_rows(files)

            phase = "transform"
            intake = Intake.of(validate_tickets(with_raw_cells(feed)), catalogs)
            log.info("cleaning: %s", intake.totals)
            write_reports = partial(_write_audit_reports, files, feed, intake, audit)

            phase = "validate"
            if intake.totals["quarantined"]:
                write_reports()
                _raise_on_violations(
                    find_ticket_violations(intake.quarantined()), audit
                )

            phase = "load"
            run_concurrently(spark, [partial(load_warehouse, intake), write_reports])
            return RunResult(audit, inserted)
    except Exception as error:
        return RunResult(audit, inserted, "audit" if inserted else phase, error)


def _write_audit_reports(
    files: CsvFiles, feed: DataFrame, intake: Intake, audit: RunAudit
) -> None:
    audit.write("quality", build_quality_audit(count_rows_per_file(files), intake.rows))
    audit.write("trail", audit_trail(feed, intake.rows))


def _raise_on_violations(violations: DataFrame, audit: RunAudit) -> None:
    audit.write("violations", violations)
    violation = violations.first()
    raise ConstraintError(
        f"{violation.column_name} of ticket {violation.record_id} breaks the rule '{violation.rule}'; "
        f"all breaches are listed in {audit.path('violations')}"
    )
