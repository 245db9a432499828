"""Additive measures and dimension joins shared by the reports.

Reports pre-aggregate the fact table by its narrow foreign keys, which happens mostly map-side,
and join only those totals to the dimensions. This reduces each hot key to a single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.numbers import ratio
from starmill.operators.dimensions import star_join
from starmill.plans.warehouse.model import (
    AIRLINE,
    CHANNEL,
    DESTINATION,
    ORIGIN,
    PASSENGERS,
    PAYMENT,
    STATUS,
)
from starmill.schema import DimensionRole, Star

MONEY_TYPE = "decimal(20,2)"


def aggregate_totals(
    facts: DataFrame, *keys: DimensionRole | Column, **more: Column
) -> DataFrame:
    """Group by ``keys`` and compute ``tickets``, ``usd`` and any extra aggregates in ``more``."""
    group_cols = (
        key.foreign_key if isinstance(key, DimensionRole) else key for key in keys
    )
    return facts.groupBy(*group_cols).agg(
        F.count("*").alias("tickets"),
        F.sum("precio_ticket_usd").alias("usd"),
        *(aggregate.alias(name) for name, aggregate in more.items()),
    )


def tickets(condition: Column | None = None) -> Column:
    """Sum pre-aggregated ticket counts, optionally only for rows matching ``condition``."""
    return F.sum(
        "tickets"
        if condition is None
        else F.when(condition, F.col("tickets")).otherwise(0)
    )


def revenue() -> Column:
    """Sum pre-aggregated USD revenue as an exact decimal."""
    return F.sum("usd").cast(MONEY_TYPE)


def mean_price() -> Column:
    """Compute the mean USD price from pre-aggregated totals, rounded to cents."""
    return ratio(F.sum("usd"), tickets(), "decimal(10,2)")


def route_label() -> Column:
    """Format the route as ``AAA -> BBB``. Requires the columns added by ``with_airports``."""
    return F.concat("origen", F.lit(" -> "), "destino")


def with_airports(df: DataFrame, star: Star) -> DataFrame:
    """Add the airport codes ``origen`` and ``destino``."""
    df = star_join(df, star, ORIGIN, origen="codigo_iata")
    return star_join(df, star, DESTINATION, destino="codigo_iata")


def with_status(df: DataFrame, star: Star) -> DataFrame:
    """Add the status name as ``status``."""
    return star_join(df, star, STATUS, status="nombre_estado")


def with_airline_and_status(df: DataFrame, star: Star) -> DataFrame:
    """Add ``status`` and the airline name ``aerolinea``, which several airline codes may share."""
    return with_status(star_join(df, star, AIRLINE, aerolinea="nombre"), star)


def with_channel_and_payment(df: DataFrame, star: Star) -> DataFrame:
    """Add the sales channel ``canal_venta`` and payment method ``metodo_pago``."""
    df = star_join(df, star, CHANNEL, canal_venta="nombre_canal")
    return star_join(df, star, PAYMENT, metodo_pago="nombre_metodo")


def with_passenger(totals: DataFrame, star: Star) -> DataFrame:
    """Join passenger attributes to per-passenger totals, which need no skew handling."""
    return totals.join(star.read(PASSENGERS), PASSENGERS.key)
