"""Entry points for the warehouse jobs, which run on the tables in a data directory.

Each job takes a Spark session and that directory and returns its result. Jobs that modify a
warehouse work on a copy in scratch space; the data directory is treated as read-only.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.dimensions import find_new_facts, reject_unresolved
from starmill.operators.joins import union_by_name
from starmill.plans.tickets.cleaning import (
    validate_tickets,
    clean_tickets,
    resolve_airline_names,
)
from starmill.plans.tickets.feed import (
    read_airline_catalog,
    read_airport_catalog,
    read_catalogs,
    read_feed,
)
from starmill.plans.warehouse import (
    changes,
    checks,
    flights,
    maintenance,
    previews,
    staging,
    upkeep,
)
from starmill.plans.warehouse.etl import RunResult, run_flight_etl
from starmill.plans.warehouse.model import (
    AIRLINES,
    AIRPORTS,
    DATES,
    DIMENSIONS,
    FACTS,
    FOREIGN_KEYS,
    PASSENGERS,
    SEED_MEMBERS,
    VALUE_DIMENSIONS,
    VALUE_ROLES,
    StoredWarehouse,
)
from starmill.plans.warehouse.sandbox import (
    load_pending_feed,
    create_scratch_copy,
    read_inserted_tickets,
)
from starmill.schema import Snapshot, Table, create_empty_df
from starmill.scratch import materialize, new_scratch_path, scratch_scope
from starmill.sources.datasets import restore_deliveries
from starmill.sources.stores import ParquetStore, publish_results

log = logging.getLogger(__name__)

# Spark config keys for the default target JDBC URLs of the two database loads.
DATABASE_URL_SETTING = "spark.starmill.databaseUrl"
GENERATED_KEYS_URL_SETTING = "spark.starmill.generatedKeysUrl"


def build_flight_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine dimensions and the staged fact from the clean tickets; return row counts."""
    tickets = materialize(_read_tickets_with_airline_names(spark, data_dir), "tickets")
    staged = staging.build_star(tickets, read_airport_catalog(spark, data_dir))
    return checks.count_table_rows(
        Snapshot(publish_results(staged.tables, new_scratch_path(spark, "staged")))
    )


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a warehouse copy; return before, inserted and after counts per table."""
    warehouse = create_scratch_copy(spark, data_dir)
    counts_before = checks.count_table_rows(StoredWarehouse(spark, data_dir)).toDF(
        "tabla", "rows_before"
    )
    inserted_counts = load_pending_feed(data_dir, warehouse)
    counts_after = checks.count_table_rows(warehouse).toDF("tabla", "rows_after")
    inserted_map = F.create_map(
        *(F.lit(item) for pair in inserted_counts.items() for item in pair)
    )
    rows_inserted = inserted_map[F.col("tabla")].cast("bigint").alias("rows_inserted")
    return counts_before.join(counts_after, "tabla").select(
        "tabla", "rows_before", rows_inserted, "rows_after"
    )


def load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each warehouse table and the fact rows with a null foreign key."""
    return checks.load_validation(StoredWarehouse(spark, data_dir))


def warehouse_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each key and check constraint, reported under stored column names."""
    results = checks.constraint_check(StoredWarehouse(spark, data_dir))
    column = F.col("column_name")
    is_value_dimension = F.col("tabla").isin([table.name for table in VALUE_DIMENSIONS])
    stored_name = F.when(column.endswith("_key"), "valor_key").otherwise("nombre")
    return results.withColumn(
        "column_name", F.when(is_value_dimension, stored_name).otherwise(column)
    )


def airline_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airline dimension with one row and name per code in the clean tickets."""
    return _build_dimension(_read_tickets_with_airline_names(spark, data_dir), AIRLINES)


def airport_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airport dimension from the clean tickets' codes, enriched from the catalog."""
    return _build_dimension(
        _read_clean_tickets(spark, data_dir),
        AIRPORTS,
        read_airport_catalog(spark, data_dir),
    )


def passenger_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the passenger dimension, taking attributes from each id's first clean ticket."""
    return _build_dimension(_read_clean_tickets(spark, data_dir), PASSENGERS)


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the departure and booking dates of the clean tickets."""
    return _build_dimension(_read_clean_tickets(spark, data_dir), DATES)


def value_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean tickets' distinct aircraft, cabins, channels, payment methods and statuses."""
    return staging.extract_dimension_members(
        _read_clean_tickets(spark, data_dir), VALUE_ROLES
    ).toDF("tabla", "nombre")


def new_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of all nine dimensions that are in the feed but not in the warehouse."""
    return previews.unseen_members(
        _read_clean_tickets(spark, data_dir), StoredWarehouse(spark, data_dir)
    )


def fact_key_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve clean tickets' foreign keys, writing loadable and unresolved rows separately."""
    keyed_tickets = previews.resolve_foreign_keys(
        _read_clean_tickets(spark, data_dir), StoredWarehouse(spark, data_dir)
    )
    return union_by_name(reject_unresolved(keyed_tickets, FOREIGN_KEYS))


def new_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive keys to new clean tickets, starting after the highest fact key."""
    warehouse = StoredWarehouse(spark, data_dir)
    return previews.assign_new_fact_keys(
        _read_clean_tickets(spark, data_dir), warehouse
    )


def ticket_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean ticket values that violate the warehouse's constraints."""
    return checks.find_ticket_violations(
        _read_tickets_with_airline_names(spark, data_dir)
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the rows and USD per file that a load would insert, skip, quarantine or reject."""
    feed = read_feed(spark, data_dir)
    airlines = read_airline_catalog(spark, data_dir)
    return previews.reconcile_load(feed, airlines, StoredWarehouse(spark, data_dir))


def resent_ticket_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored tickets resent with changed values, which an insert-only load ignores."""
    states = changes.read_stored_states(StoredWarehouse(spark, data_dir))
    return changes.find_ignored_corrections(
        _read_clean_tickets(spark, data_dir), states
    )


def ticket_correction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's corrections into the latest ticket states and write the result."""
    states = changes.read_stored_states(
        StoredWarehouse(spark, data_dir), latest_only=True
    )
    merged = {
        "ticket_states": changes.merge_corrections(states, read_feed(spark, data_dir))
    }
    return publish_results(merged, new_scratch_path(spark, "states"))["ticket_states"]


def passenger_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each passenger's gender, age and nationality."""
    return changes.build_passenger_history(_read_clean_tickets(spark, data_dir))


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored airline and airport attributes since changed or populated in the catalogs."""
    return upkeep.detect_catalog_drift(
        StoredWarehouse(spark, data_dir), read_catalogs(spark, data_dir)
    )


def unused_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of all nine dimensions that no fact row references."""
    return upkeep.find_unused_members(StoredWarehouse(spark, data_dir))


def warehouse_maintenance_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run maintenance into a warehouse copy; count removed, updated and rejected rows per table."""
    target = ParquetStore(spark, new_scratch_path(spark, "warehouse"))
    source = StoredWarehouse(spark, data_dir)
    catalogs = read_catalogs(spark, data_dir)
    return maintenance.maintain_warehouse(
        source, target, catalogs, f"{target.location}/upkeep"
    )


def _run_ticket_job(
    spark: SparkSession, data_dir: str
) -> tuple[ParquetStore, RunResult]:
    """Load the delivered files into a new warehouse, raising any error except a rejected load."""
    warehouse = ParquetStore(spark, new_scratch_path(spark, "warehouse"))
    catalogs = read_catalogs(spark, data_dir)
    with scratch_scope(spark):
        (input_dir,) = restore_deliveries(spark, data_dir, "tickets")
        result = run_flight_etl(
            input_dir, warehouse, catalogs, f"{warehouse.location}/audit"
        )
    if result.error is not None and not result.refused:
        raise result.error
    return warehouse, result


def _build_dimension(
    tickets: DataFrame, table: Table, catalog: DataFrame | None = None
) -> DataFrame:
    members = staging.extract_dimension_members(
        tickets, staging.get_dimension_roles(table)
    )
    return staging.build_dimension(members, table, catalog)


def _read_clean_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_tickets(read_feed(spark, data_dir))


def _read_tickets_with_airline_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_airline_names(
        _read_clean_tickets(spark, data_dir), read_airline_catalog(spark, data_dir)
    )
