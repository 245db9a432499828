"""Command-line interface: ``python -m starmill <command>``. Exits 0 on success and 1 on failure."""

import argparse
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starmill.plans.customers.job import run_customer_cleaning
from starmill.plans.reports.publishing import publish_reports
from starmill.plans.tickets.feed import (
    AIRLINE_CATALOG_SCHEMA,
    AIRPORT_CATALOG_SCHEMA,
    FEED_COLUMNS,
    Catalogs,
)
from starmill.plans.warehouse.checks import (
    ConstraintError,
    find_airport_violations,
    constraint_check,
)
from starmill.plans.warehouse.etl import run_flight_etl
from starmill.plans.warehouse.lifecycle import (
    open_warehouse,
    reset_warehouse,
    sync_warehouse,
)
from starmill.plans.warehouse.maintenance import maintain_warehouse
from starmill.plans.warehouse.model import AIRPORTS
from starmill.schema import to_ddl, create_empty_df
from starmill.session import build_session
from starmill.sources.csv_exports import ingest_csv_exports
from starmill.sources.csv_files import ExtractionError, read_csv, read_csv_feed
from starmill.sources.stores import ParquetStore, StarStore, publish_results
from starmill.streaming.loads import load_arriving_files

log = logging.getLogger("starmill")

Command = Callable[[SparkSession, argparse.Namespace], int]

_WAREHOUSE_HELP = "a folder for Parquet tables, or a jdbc: URL"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return arguments.run(build_session(), arguments)
    except (ExtractionError, ConstraintError, FileExistsError) as error:
        log.error("%s", error)
        return 1


def _validate_files(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Check ticket files for missing columns and overlong rows."""
    file_checks = read_csv_feed(spark, arguments.source).check(FEED_COLUMNS)
    file_checks = publish_results({"file_check": file_checks}, arguments.output)[
        "file_check"
    ]
    return _report_violations(file_checks.filter("NOT usable").drop("path"))


def _load_tickets(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Extract, clean and load a folder of ticket files."""
    warehouse = _warehouse(spark, arguments)
    catalogs = _catalogs(spark, arguments)
    return run_flight_etl(arguments.source, warehouse, catalogs, arguments.audit).status


def _watch_tickets(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Load each ticket file that arrives in a folder, once."""
    warehouse = _warehouse(spark, arguments)
    catalogs = _catalogs(spark, arguments)
    job = load_arriving_files([arguments.source], warehouse, catalogs, arguments.state)
    trigger = (
        {"processingTime": arguments.every}
        if arguments.every
        else {"availableNow": True}
    )
    job.start(**trigger).awaitTermination()
    return 0


def _validate_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Verify the warehouse's unique keys, foreign keys, value checks and airport text."""
    warehouse = _warehouse(spark, arguments)
    violations = constraint_check(warehouse).filter("violations > 0")
    return _report_violations(violations) | _report_violations(
        find_airport_violations(warehouse.read(AIRPORTS))
    )


def _maintain_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Write a copy without unused members, with current catalog values and the fact by month."""
    source = _warehouse(spark, arguments)
    target = ParquetStore(spark, arguments.target)
    maintain_warehouse(source, target, _catalogs(spark, arguments), arguments.output)
    return 0


def _ingest_exports(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Read exported CSV files with quoted line breaks, refusing damaged ones."""
    result = ingest_csv_exports(spark, arguments.source, arguments.output)
    return _report_violations(result.files.filter("status != 'read'"))


def _publish_reports(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Validate the warehouse and write its nine standing reports."""
    publish_reports(_warehouse(spark, arguments), arguments.output)
    return 0


def _sync_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Add the warehouse's new rows to another one, such as a reporting database."""
    target = open_warehouse(spark, arguments.target, arguments.jdbc_options)
    sync_warehouse(_warehouse(spark, arguments), target)
    return 0


def _reset_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Erase the warehouse's ten tables and enter the starting members."""
    reset_warehouse(_warehouse(spark, arguments))
    return 0


def _clean_customers(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Clean a folder of customer files into one sorted CSV, with reports."""
    run_customer_cleaning(spark, arguments.source, arguments.output)
    return 0


def _report_violations(violations: DataFrame, max_rows: int = 100) -> int:
    rows = violations.take(max_rows)
    for row in rows:
        log.error("%s", row.asDict())
    return 1 if rows else 0


def _warehouse(spark: SparkSession, arguments: argparse.Namespace) -> StarStore:
    return open_warehouse(spark, arguments.warehouse, arguments.jdbc_options)


def _catalogs(spark: SparkSession, arguments: argparse.Namespace) -> Catalogs:
    def read_catalog(path: str | None, schema: Mapping[str, str]) -> DataFrame:
        if path is None:
            return create_empty_df(spark, schema)
        if path.endswith(".csv"):
            return read_csv(spark, path, schema)
        return spark.read.schema(to_ddl(schema)).parquet(path)

    return Catalogs(
        read_catalog(arguments.airlines, AIRLINE_CATALOG_SCHEMA),
        read_catalog(arguments.airports, AIRPORT_CATALOG_SCHEMA),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmill", description="Clean, load and report."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, **positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name, help_text in positional.items():
            subparser.add_argument(arg_name, help=help_text)
        if "warehouse" in positional:
            subparser.add_argument(
                "--jdbc-options",
                type=lambda path: json.loads(Path(path).read_text()),
                metavar="FILE",
                help="a JSON object of JDBC options, such as user and password",
            )
        return subparser

    source_help = "the folder of CSV files"
    output_help = "the folder that receives the results"
    add_command("check-files", _validate_files, source=source_help, output=output_help)
    add_command("take-in", _ingest_exports, source=source_help, output=output_help)
    load_parser = add_command(
        "load-tickets",
        _load_tickets,
        source=source_help,
        warehouse=_WAREHOUSE_HELP,
        audit="the folder that receives the run's audit tables",
    )
    watch_parser = add_command(
        "watch-tickets",
        _watch_tickets,
        source=source_help,
        warehouse=_WAREHOUSE_HELP,
        state="the folder for the checkpoint, the file log and the quarantine",
    )
    watch_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    maintain_parser = add_command(
        "maintain-warehouse",
        _maintain_warehouse,
        warehouse=_WAREHOUSE_HELP,
        target="a new folder for the tidied copy",
        output=output_help,
    )
    for subparser in (load_parser, watch_parser, maintain_parser):
        subparser.add_argument(
            "--airlines", help="the airline catalog, as Parquet or .csv"
        )
        subparser.add_argument(
            "--airports", help="the airport catalog, as Parquet or .csv"
        )
    add_command("check-warehouse", _validate_warehouse, warehouse=_WAREHOUSE_HELP)
    add_command(
        "publish-reports",
        _publish_reports,
        warehouse=_WAREHOUSE_HELP,
        output=output_help,
    )
    add_command(
        "sync-warehouse",
        _sync_warehouse,
        warehouse=_WAREHOUSE_HELP,
        target=_WAREHOUSE_HELP,
    )
    add_command("reset-warehouse", _reset_warehouse, warehouse=_WAREHOUSE_HELP)
    add_command(
        "clean-customers", _clean_customers, source=source_help, output=output_help
    )
    return parser
