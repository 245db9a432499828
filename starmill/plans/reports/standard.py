"""Standard reports published after every load.

Fact rows with no match in a dimension that a report joins are excluded from that report. Unless
noted otherwise, cancelled tickets are included in both counts and revenue.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.numbers import percentage, ratio
from starmill.operators.dimensions import star_join
from starmill.operators.profiling import share_of_total
from starmill.operators.ranking import sort_rows, top_k
from starmill.plans.reports.measures import (
    mean_price,
    revenue,
    route_label,
    tickets,
    aggregate_totals,
    with_airline_and_status,
    with_airports,
    with_channel_and_payment,
    with_passenger,
)
from starmill.plans.warehouse.model import (
    AIRLINE,
    CANCELLED,
    CHANNEL,
    DELAYED,
    DEPARTURE_DAY,
    DESTINATION,
    FACTS,
    ORIGIN,
    PASSENGER,
    PAYMENT,
    STATUS,
)
from starmill.schema import Star


def top_destinations(star: Star, k: int = 5) -> DataFrame:
    """Return the top ``k`` destination airports by ticket count."""
    totals = aggregate_totals(star.read(FACTS), DESTINATION)
    airport_columns = {"destino": "codigo_iata", "ciudad": "ciudad", "pais": "pais"}
    by_airport = star_join(totals, star, DESTINATION, **airport_columns).groupBy(
        *airport_columns
    )
    return top_k(
        by_airport.agg(tickets().alias("total_vuelos")), "total_vuelos", ["destino"], k
    )


def gender_distribution(star: Star) -> DataFrame:
    """Return the count and percentage of tickets (not distinct passengers) per gender."""
    totals = with_passenger(aggregate_totals(star.read(FACTS), PASSENGER), star)
    gender_counts = totals.groupBy("genero").agg(tickets().alias("total_vuelos"))
    gender_shares = share_of_total(gender_counts, "total_vuelos", "porcentaje")
    return sort_rows(gender_shares, "total_vuelos", ["genero"])


def airline_delays(star: Star) -> DataFrame:
    """Return operated and delayed ticket counts and the mean and maximum delay per airline.

    Cancelled tickets are excluded.
    """
    delay = F.col("retraso_min")
    delay_aggs = {
        "minutes": F.sum(delay),
        "timed": F.count(delay),
        "longest": F.max(delay),
    }
    totals = with_airline_and_status(
        aggregate_totals(star.read(FACTS), AIRLINE, STATUS, **delay_aggs), star
    )
    airline_stats = (
        totals.filter(F.col("status") != CANCELLED)
        .groupBy("aerolinea")
        .agg(
            tickets().alias("vuelos_operados"),
            tickets(F.col("status") == DELAYED).alias("vuelos_retrasados"),
            ratio(F.sum("minutes"), F.sum("timed"), "decimal(6,1)").alias(
                "retraso_promedio_min"
            ),
            F.max("longest").alias("retraso_maximo_min"),
        )
    )
    return sort_rows(airline_stats, "retraso_promedio_min", ["aerolinea"])


def revenue_by_channel_payment(star: Star) -> DataFrame:
    """Return ticket count, revenue and mean price in USD per sales channel and payment method."""
    group_columns = ["canal_venta", "metodo_pago"]
    totals = with_channel_and_payment(
        aggregate_totals(star.read(FACTS), CHANNEL, PAYMENT), star
    )
    sales = totals.groupBy(*group_columns).agg(
        tickets().alias("total_transacciones"),
        revenue().alias("ingresos_totales_usd"),
        mean_price().alias("ticket_promedio_usd"),
    )
    return sort_rows(sales, "ingresos_totales_usd", group_columns)


def cancellation_rate(star: Star) -> DataFrame:
    """Return the percentage of each airline's sold tickets that were cancelled."""
    totals = with_airline_and_status(
        aggregate_totals(star.read(FACTS), AIRLINE, STATUS), star
    )
    cancelled_count = tickets(F.col("status") == CANCELLED)
    airline_stats = totals.groupBy("aerolinea").agg(
        tickets().alias("total_vuelos_vendidos"),
        cancelled_count.alias("vuelos_cancelados"),
        percentage(cancelled_count, tickets()).alias("tasa_cancelacion_pct"),
    )
    return sort_rows(airline_stats, "tasa_cancelacion_pct", ["aerolinea"])


def top_nationalities(star: Star, k: int = 5) -> DataFrame:
    """Return the top ``k`` nationalities by ticket count, with distinct passenger counts.

    A null nationality is ranked as its own group.
    """
    totals = with_passenger(aggregate_totals(star.read(FACTS), PASSENGER), star)
    nationality_counts = totals.groupBy("nacionalidad").agg(
        F.count("*").alias("pasajeros_unicos"),
        tickets().alias("total_vuelos_comprados"),
    )
    return top_k(nationality_counts, "total_vuelos_comprados", ["nacionalidad"], k)


def monthly_trend(star: Star) -> DataFrame:
    """Return ticket count and USD revenue per departure month, omitting months with no tickets."""
    month_columns = {name: name for name in ("anio", "mes", "nombre_mes")}
    daily_totals = star_join(
        aggregate_totals(star.read(FACTS), DEPARTURE_DAY),
        star,
        DEPARTURE_DAY,
        **month_columns
    )
    return (
        daily_totals.groupBy(*month_columns)
        .agg(tickets().alias("total_vuelos"), revenue().alias("ingresos_usd"))
        .orderBy(*month_columns)
    )


def top_routes(star: Star, k: int = 10) -> DataFrame:
    """Return the top ``k`` directed routes by USD revenue."""
    totals = with_airports(
        aggregate_totals(star.read(FACTS), ORIGIN, DESTINATION), star
    )
    route_totals = totals.groupBy(route_label().alias("ruta")).agg(
        tickets().alias("total_vuelos"),
        revenue().alias("ingresos_totales_usd"),
        mean_price().alias("ticket_promedio_usd"),
    )
    return top_k(route_totals, "ingresos_totales_usd", ["ruta"], k)
