"""Incremental sessionization of each passenger's bookings from a stream of facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import lookup_join
from starmill.operators.sequences import merge_spans
from starmill.plans.reports.measures import MONEY_TYPE
from starmill.plans.warehouse.model import PASSENGER
from starmill.scratch import materialize
from starmill.streaming.tables import KeyedTable, StreamJob

_SESSION_SCHEMA = {
    PASSENGER.foreign_key: "bigint",
    "first_booking": "timestamp_ntz",
    "last_booking": "timestamp_ntz",
    "tickets": "bigint",
    "usd": MONEY_TYPE,
}


def booking_sessions(
    facts: DataFrame, location: str, gap_minutes: int = 30
) -> StreamJob:
    """Build a job that sessionizes each passenger's bookings, allowing gaps up to ``gap_minutes``.

    A fact may arrive arbitrarily late and merge two sessions. Without a watermark, Spark's session
    windows would re-emit all sessions in every batch. Instead, each batch is merged only with the
    stored sessions of the passengers it contains, and only changed sessions are upserted. A session
    merged into an earlier one is written as a tombstone with null ``tickets``.
    """
    passenger_key = PASSENGER.foreign_key
    keys = [passenger_key, "first_booking"]
    table = KeyedTable(facts.sparkSession, f"{location}/table", _SESSION_SCHEMA, keys)

    def merge_sessions(spans: DataFrame) -> DataFrame:
        return merge_spans(
            spans, *keys, "last_booking", gap_minutes, ["tickets", "usd"]
        )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        new_bookings = materialize(batch, "bookings")
        passengers = new_bookings.select(passenger_key).distinct()
        candidates = table.changes(before=batch_id, near=new_bookings)
        matched = lookup_join(
            candidates, passengers, [passenger_key], "left_semi", row_id="first_booking"
        )
        existing = table.latest(matched).filter(F.isnotnull("tickets"))
        previous_counts = existing.select(
            *keys, F.col("tickets").alias("tickets_before")
        )
        merged = merge_sessions(existing.unionByName(new_bookings)).join(
            previous_counts, keys, "full"
        )
        table.write(merged.filter(~F.equal_null("tickets", "tickets_before")), batch_id)

    def read_sessions() -> DataFrame:
        return table.read().filter(F.isnotnull("tickets"))

    bookings = facts.select(
        passenger_key,
        F.col("fecha_hora_reserva").alias("first_booking"),
        F.col("fecha_hora_reserva").alias("last_booking"),
        F.lit(1).cast("bigint").alias("tickets"),
        F.col("precio_ticket_usd").cast(MONEY_TYPE).alias("usd"),
    )
    return StreamJob(bookings, upsert_batch, f"{location}/checkpoint", read_sessions)
