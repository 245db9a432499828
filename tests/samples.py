"""Test data builders for tickets, CSV files and fact rows. All values are synthetic."""

import csv
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starmill.plans.tickets.feed import (
    AIRLINE_CATALOG_SCHEMA,
    AIRPORT_CATALOG_SCHEMA,
    FEED_COLUMNS,
    RAW_FEED_SCHEMA,
    Catalogs,
)
from starmill.plans.warehouse.model import FACTS, FOREIGN_KEYS, TABLES
from starmill.schema import Star
from tests.support import create_df, rows


def make_passenger_id(number: int) -> str:
    return f"00000000-0000-4000-a000-{number:012x}"


def ticket(record_id: object, **changes: object) -> dict:
    """Build a raw ticket from valid defaults, overriding the fields in ``changes``."""
    defaults = {
        "record_id": None if record_id is None else str(record_id),
        "airline_code": "zq",
        "airline_name": "zeta AIR",
        "flight_number": "zq101",
        "origin_airport": "aaa",
        "destination_airport": "BBB",
        "departure_datetime": "09/03/2025 02:30",
        "arrival_datetime": "03-09-2025 04:00 AM",
        "duration_min": "90",
        "status": "on_time",
        "delay_min": "0",
        "aircraft_type": "kv-70",
        "cabin_class": "ECONOMY",
        "seat": "1a",
        "passenger_id": make_passenger_id(10),
        "passenger_gender": "Femenino",
        "passenger_age": "30",
        "passenger_nationality": "gt",
        "booking_datetime": "01/03/2025 10:00",
        "sales_channel": "WEB",
        "payment_method": "TARJETA",
        "ticket_price": "77,60",
        "currency": "gtq",
        "ticket_price_usd_est": "10.05",
        "bags_total": "2",
        "bags_checked": "1",
    }
    return {**defaults, **changes}


def make_ticket_feed(spark: SparkSession, *tickets: dict) -> DataFrame:
    """Build a raw feed DataFrame, numbering the tickets in order unless they set ``row_seq``."""
    lineage = {"source_file": "a.csv", "received_at": datetime(2025, 4, 1)}
    records = [
        {"row_seq": n, **lineage, **row} for n, row in enumerate(tickets, start=1)
    ]
    return create_df(spark, RAW_FEED_SCHEMA, records)


def write_tickets(
    path: Path, *tickets: dict, columns: Sequence[str] = FEED_COLUMNS
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(tickets)


def make_catalogs(spark: SparkSession) -> Catalogs:
    return Catalogs(
        create_df(spark, AIRLINE_CATALOG_SCHEMA, [("ZQ", "ZetaQ Líneas")]),
        create_df(
            spark, AIRPORT_CATALOG_SCHEMA, [("AAA", "Alfa Central", "Alfa", "Norte")]
        ),
    )


def make_facts(spark: SparkSession, *changes: dict) -> DataFrame:
    """Build one fact row per dict in ``changes``, whose values override the defaults."""
    defaults = {
        **dict.fromkeys(FOREIGN_KEYS, 1),
        "numero_vuelo": "ZQ1",
        "fecha_hora_salida": datetime(2024, 1, 10, 8),
        "fecha_hora_llegada": datetime(2024, 1, 10, 9),
        "fecha_hora_reserva": datetime(2024, 1, 1, 8),
        "duracion_min": 60,
        "retraso_min": 0,
        "precio_ticket_original": Decimal("100.00"),
        "moneda_original": "USD",
        "precio_ticket_usd": Decimal("100.00"),
        "maletas_total": 1,
        "maletas_facturadas": 1,
    }
    records = [
        {**defaults, "vuelo_key": n, "record_id": n, **overrides}
        for n, overrides in enumerate(changes, 1)
    ]
    return create_df(spark, FACTS.columns, records)


def collect_tables(star: Star) -> dict[str, list[tuple]]:
    """Collect the sorted rows of every warehouse table, keyed by table name."""
    return {table.name: rows(star.read(table)) for table in TABLES}
