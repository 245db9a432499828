"""Track changes an insert-only warehouse ignores: ticket corrections and passenger updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.cleaning import conform_to_schema
from starmill.operators.dedup import dedup_first
from starmill.operators.dimensions import star_join
from starmill.operators.sequences import collapse_runs
from starmill.plans.tickets.cleaning import standardize, filter_valid_tickets
from starmill.plans.tickets.feed import ROW_ORDER_COLUMN
from starmill.plans.warehouse.model import FACTS, PASSENGER, STATUS
from starmill.schema import Star
from starmill.scratch import materialize

# A ticket's state: the values that may change after it is sold.
STATE_VALUE_SCHEMA = {
    "status": "string",
    "seat": "string",
    "delay_min": "int",
    "usd": "decimal(18,2)",
}
STATE_SCHEMA = {"record_id": "bigint", **STATE_VALUE_SCHEMA}


def read_stored_states(star: Star, latest_only: bool = False) -> DataFrame:
    """Return the state of each fact row or, with ``latest_only``, the last loaded per ticket id.

    The status is null if its foreign key has no match in the dimension.
    """
    facts = star_join(
        star.read(FACTS), star, STATUS, "left", FACTS.key, status="nombre_estado"
    )
    if latest_only:
        facts = dedup_first(facts, ["record_id"], [F.desc(FACTS.key)])
    source_columns = {
        "seat": "asiento",
        "delay_min": "retraso_min",
        "usd": "precio_ticket_usd",
    }
    return conform_to_schema(facts, STATE_SCHEMA, source_columns)


def find_ignored_corrections(tickets: DataFrame, states: DataFrame) -> DataFrame:
    """Return stored tickets that were resent with a different state, showing both states."""
    joined_df = _pack_state_struct(states, "stored").join(
        _pack_state_struct(_to_incoming_states(tickets), "sent"), "record_id"
    )
    return joined_df.filter(~F.equal_null("stored", "sent")).select(
        "record_id",
        *(
            F.col(f"{side}.{field}").alias(f"{side}_{field.removesuffix('_min')}")
            for field in STATE_VALUE_SCHEMA
            for side in ("stored", "sent")
        ),
    )


def merge_corrections(states: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the latest valid row per id from a raw feed into the ticket states.

    ``action`` records whether a ticket was ``inserted``, ``updated`` or left ``unchanged``. The
    merge is idempotent: reapplying the same feed changes no state values.
    """
    latest_first = [F.desc("received_at"), F.desc(ROW_ORDER_COLUMN)]
    latest_df = dedup_first(
        filter_valid_tickets(standardize(feed)), ["record_id"], latest_first
    )
    incoming_df = _pack_state_struct(_to_incoming_states(latest_df), "sent")
    action = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.isnull("sent") | F.equal_null("stored", "sent"), "unchanged")
        .otherwise("updated")
    )
    return (
        _pack_state_struct(states, "stored")
        .join(incoming_df, "record_id", "full")
        .withColumn("merged", F.coalesce("sent", "stored"))
        .select("record_id", "merged.*", action.alias("action"))
    )


def build_passenger_history(tickets: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of passenger gender, age and nationality, in booking order.

    A version is valid from its first booking until the next version's first booking; the current
    version has a null ``valid_to``. Reverting to earlier values starts a new version.
    """
    attributes = F.struct(
        *(
            F.col(source).alias(target)
            for target, source in PASSENGER.attributes.items()
        )
    )
    order_by = ["booking_datetime", "record_id"]
    bookings = tickets.select("passenger_id", *order_by, attributes.alias("attributes"))
    bookings = materialize(bookings.filter(F.isnotnull("passenger_id")), "bookings")

    def has_same_attributes(previous: Column, current: Column) -> Column:
        return F.equal_null(previous["attributes"], current["attributes"])

    return collapse_runs(
        bookings, "passenger_id", order_by, has_same_attributes
    ).select(
        "passenger_id",
        F.col("run").alias("version"),
        "first.attributes.*",
        F.col("first.booking_datetime").alias("valid_from"),
        F.col("following.booking_datetime").alias("valid_to"),
        F.col("length").alias("tickets"),
    )


def _to_incoming_states(tickets: DataFrame) -> DataFrame:
    return conform_to_schema(tickets, STATE_SCHEMA, {"usd": "ticket_price_usd_est"})


def _pack_state_struct(states: DataFrame, struct_name: str) -> DataFrame:
    return states.select("record_id", F.struct(*STATE_VALUE_SCHEMA).alias(struct_name))
