"""Schemas, conventions and readers for the ticket feed and the airline and airport catalogs."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starmill.sources.datasets import read_dataset

# Columns required in every ticket source file.
FEED_COLUMNS = (
    "record_id",
    "airline_code",
    "airline_name",
    "flight_number",
    "origin_airport",
    "destination_airport",
    "departure_datetime",
    "arrival_datetime",
    "duration_min",
    "status",
    "delay_min",
    "aircraft_type",
    "cabin_class",
    "seat",
    "passenger_id",
    "passenger_gender",
    "passenger_age",
    "passenger_nationality",
    "booking_datetime",
    "sales_channel",
    "payment_method",
    "ticket_price",
    "currency",
    "ticket_price_usd_est",
    "bags_total",
    "bags_checked",
)

# A row's position in the feed. Any orderable type works; the lowest value is the first occurrence.
ROW_ORDER_COLUMN = "row_seq"

RAW_FEED_SCHEMA = {
    ROW_ORDER_COLUMN: "bigint",
    "source_file": "string",
    "received_at": "timestamp_ntz",
    **dict.fromkeys(FEED_COLUMNS, "string"),
}
AIRLINE_CATALOG_SCHEMA = dict.fromkeys(("codigo_iata", "nombre"), "string")
AIRPORT_CATALOG_SCHEMA = dict.fromkeys(
    ("codigo_iata", "nombre", "ciudad", "pais"), "string"
)

TIME_COLUMNS = ("departure_datetime", "arrival_datetime", "booking_datetime")
PRICE_COLUMNS = ("ticket_price", "ticket_price_usd_est")
ZERO_FILL_COLUMNS = ("delay_min", "bags_total", "bags_checked")
CATEGORY_COLUMNS = (
    "aircraft_type",
    "cabin_class",
    "sales_channel",
    "payment_method",
    "status",
)
CODE_COLUMNS = (
    "airline_code",
    "flight_number",
    "origin_airport",
    "destination_airport",
    "seat",
    "passenger_nationality",
    "currency",
)

# Timestamp formats used by the sales offices, in priority order. Slash-separated dates are parsed
# day-first and hyphen-separated dates month-first, unless that yields an invalid date.
TIME_FORMATS = (
    "d/M/yyyy H:m",
    "M-d-yyyy h:m a",
    "M-d-yyyy H:m",
    "d-M-yyyy H:m",
    "M/d/yyyy H:m",
    "d/M/yyyy h:m a",
)

# Gender mapping, fallback gender code, placeholder for missing categories, and valid age range.
GENDER_MAPPING = {"M": "M", "MASCULINO": "M", "F": "F", "FEMENINO": "F"}
OTHER_GENDER = "X"
NO_DATA = "SIN_DATO"
AGE_RANGE = (0, 120)


class Catalogs(NamedTuple):
    """Clean airline and airport reference tables, keyed by a unique upper-case ``codigo_iata``."""

    airlines: DataFrame
    airports: DataFrame


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending raw ticket feed from ``data_dir``."""
    return read_dataset(spark, data_dir, "ticket_feed", RAW_FEED_SCHEMA)


def read_airline_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the airline catalog from ``data_dir``."""
    return read_dataset(spark, data_dir, "airline_catalog", AIRLINE_CATALOG_SCHEMA)


def read_airport_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the airport catalog from ``data_dir``."""
    return read_dataset(spark, data_dir, "airport_catalog", AIRPORT_CATALOG_SCHEMA)


def read_catalogs(spark: SparkSession, data_dir: str) -> Catalogs:
    """Read the airline and airport catalogs from ``data_dir``."""
    return Catalogs(
        read_airline_catalog(spark, data_dir), read_airport_catalog(spark, data_dir)
    )
