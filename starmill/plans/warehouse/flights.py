"""Flight-level aggregate of tickets, with stable surrogate keys and running totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.cleaning import normalize_codes
from starmill.operators.dimensions import get_or_create, star_join
from starmill.plans.reports.measures import MONEY_TYPE
from starmill.plans.warehouse.model import AIRLINE, FACT_SOURCE_COLUMNS, FACTS
from starmill.schema import Star
from starmill.scratch import materialize, scratch_scope
from starmill.streaming.tables import KeyedTable

FLIGHT_KEY_COLUMNS = ("airline_code", "flight_number", "departure_day")

_FLIGHT_SCHEMA = {
    "airline_code": "string",
    "flight_number": "string",
    "departure_day": "date",
    "flight_key": "bigint",
    "first_batch": "int",
    "tickets": "bigint",
    "usd": MONEY_TYPE,
}


def get_flight_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the flight table at ``location``, keyed by airline, flight number and departure day."""
    return KeyedTable(spark, location, _FLIGHT_SCHEMA, FLIGHT_KEY_COLUMNS)


def load_flights(table: KeyedTable, tickets: DataFrame, batch_id: int) -> None:
    """Upsert flights: insert new ones and increment the totals of existing ones, keeping their keys.

    Batch ids must increase in load order. Reloading a batch is a no-op.
    """
    if table.has_batch(batch_id):
        return
    normalized_df = normalize_codes(tickets, ["airline_code", "flight_number"])
    flights = normalized_df.withColumn(
        "departure_day", F.col("departure_datetime").cast("date")
    )
    batch_totals_df = flights.groupBy(*FLIGHT_KEY_COLUMNS).agg(
        F.count("*").alias("new_tickets"),
        F.sum("ticket_price_usd_est").alias("new_usd"),
    )
    updated_columns = {
        "first_batch": F.coalesce("first_batch", F.lit(batch_id)),
        "tickets": F.zeroifnull("tickets") + F.col("new_tickets"),
        "usd": F.zeroifnull("usd") + F.col("new_usd"),
    }
    with scratch_scope(table.spark):
        existing_df = materialize(
            table.latest(table.changes(before=batch_id)), "flights"
        )
        keyed_df = get_or_create(
            batch_totals_df, existing_df, FLIGHT_KEY_COLUMNS, "flight_key"
        )
        table.write(keyed_df.withColumns(updated_columns), batch_id)


def read_stored_tickets(star: Star) -> DataFrame:
    """Return the fact rows that have a matching airline, renamed to the ticket column names."""
    facts = star_join(
        star.read(FACTS), star, AIRLINE, row_id=FACTS.key, airline_code="codigo_iata"
    )
    return facts.withColumnsRenamed(FACT_SOURCE_COLUMNS)
