"""Read-only previews of the changes that loading a feed would make to a warehouse."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.dimensions import (
    get_min_keys,
    find_new_facts,
    find_new_members,
    resolve_keys,
    read_stored_members,
)
from starmill.operators.joins import fits_broadcast
from starmill.operators.keys import assign_keys, next_key
from starmill.plans.tickets.cleaning import validate_tickets, read_prices
from starmill.plans.tickets.feed import ROW_ORDER_COLUMN
from starmill.plans.warehouse.loading import screen
from starmill.plans.warehouse.model import (
    DIMENSIONS,
    FACTS,
    FOREIGN_KEYS,
    LOOKUP_ROLES,
    PASSENGER,
    ROLES,
)
from starmill.plans.warehouse.staging import stage_fact, extract_dimension_members
from starmill.schema import Star
from starmill.scratch import materialize


def unseen_members(tickets: DataFrame, star: Star) -> DataFrame:
    """Return the dimension (``tabla``) and ``business_key`` of each member not yet stored."""
    key_only_roles = [replace(role, attributes={}) for role in ROLES]
    new_members = find_new_members(
        extract_dimension_members(tickets, key_only_roles),
        read_stored_members(star, DIMENSIONS),
    )
    return new_members.toDF("tabla", "business_key")


def resolve_foreign_keys(tickets: DataFrame, star: Star) -> DataFrame:
    """Look up each ticket's eleven foreign keys in the warehouse; unmatched keys are null."""
    key_lookups = {
        role: get_min_keys(read_stored_members(star, [role.dimension]))
        for role in LOOKUP_ROLES
    }
    staged = stage_fact(tickets).select("record_id", *(role.source for role in ROLES))
    if not fits_broadcast(key_lookups[PASSENGER]):
        # The passenger join first scans for skewed keys; materialize to avoid cleaning twice.
        staged = materialize(staged, "staged")
    return resolve_keys(staged, key_lookups, "record_id").select(
        "record_id", *FOREIGN_KEYS
    )


def assign_new_fact_keys(tickets: DataFrame, star: Star) -> DataFrame:
    """Assign surrogate keys to new tickets in feed order, starting after the highest fact key."""
    stored_facts = star.read(FACTS)
    new_facts = find_new_facts(
        tickets.select("record_id", ROW_ORDER_COLUMN, "source_file"),
        stored_facts,
        "record_id",
    )
    keyed_facts, _ = assign_keys(
        new_facts, FACTS.key, next_key(stored_facts, FACTS.key), [ROW_ORDER_COLUMN]
    )
    return keyed_facts


def reconcile_load(
    feed: DataFrame, airline_catalog: DataFrame, star: Star
) -> DataFrame:
    """Return row counts and USD totals by source file and load outcome, covering every input row.

    Duplicate totals are derived by subtracting the deduplicated totals from each file's totals.
    """
    stored_ids = (
        star.read(FACTS).selectExpr("record_id", "true AS is_stored").distinct()
    )
    screened = screen(validate_tickets(feed), airline_catalog)
    # Salt null ids so they do not skew the join into a single task. Any placeholder value is safe
    # because the outcome of these rows is already determined.
    screened = screened.withColumn(
        "record_id", F.coalesce("record_id", F.xxhash64(ROW_ORDER_COLUMN))
    )
    outcome = F.expr(
        "coalesce(obstacle, if(is_stored, 'already_stored', 'inserted')) AS outcome"
    )

    aggregates = (F.count("*").alias("n"), F.sum("ticket_price_usd_est").alias("usd"))
    deduplicated_totals = (
        screened.join(stored_ids, "record_id", "left")
        .groupBy("source_file", outcome)
        .agg(*aggregates)
    )
    file_totals = read_prices(feed).groupBy("source_file").agg(*aggregates)
    signed_totals = deduplicated_totals.selectExpr(
        "source_file",
        "stack(2, outcome, n, usd, 'duplicate', -n, -usd) AS (outcome, n, usd)",
    )
    total_usd = F.zeroifnull(F.sum("usd")).cast("decimal(28,2)")
    return (
        signed_totals.unionByName(file_totals.withColumn("outcome", F.lit("duplicate")))
        .groupBy("source_file", "outcome")
        .agg(F.sum("n").alias("row_count"), total_usd.alias("usd"))
        .filter("row_count > 0")
    )
