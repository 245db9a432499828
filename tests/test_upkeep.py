"""Tests for maintenance, the flight table and loads with generated keys, using synthetic tickets."""

from datetime import date
from decimal import Decimal

import pytest
from starmill.plans.tickets.cleaning import clean_tickets
from starmill.plans.tickets.feed import AIRPORT_CATALOG_SCHEMA
from starmill.plans.warehouse import flights
from starmill.plans.warehouse.maintenance import maintain_warehouse
from starmill.plans.warehouse.model import AIRLINES, AIRPORTS, FACTS, PASSENGERS
from tests.samples import make_catalogs, make_ticket_feed, ticket
from tests.support import create_df, rows


def make_catalogs_with_airports(spark, *airports):
    return make_catalogs(spark)._replace(
        airports=create_df(spark, AIRPORT_CATALOG_SCHEMA, airports)
    )


def test_flight_upsert_matches_on_composite_key_and_is_idempotent(spark, tmp_path):
    def make_batch(*flight_ids):
        raw_tickets = (
            ticket(n, airline_code=code, flight_number=number)
            for n, (code, number) in enumerate(flight_ids)
        )
        return clean_tickets(make_ticket_feed(spark, *raw_tickets))

    table = flights.get_flight_table(spark, str(tmp_path))
    batches = {1: make_batch(("AB", "1")), 2: make_batch(("a", "b1"), (" ab", "1"))}
    for batch_id in (1, 2, 2, 1):
        flights.load_flights(table, batches[batch_id], batch_id)
    assert rows(table.read()) == [
        ("A", "B1", date(2025, 3, 9), 2, 2, 1, Decimal("10.05")),
        ("AB", "1", date(2025, 3, 9), 1, 1, 2, Decimal("20.10")),
    ]
