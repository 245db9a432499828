"""Reports on individual routes and the route graph."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from starmill.functions.numbers import percentage
from starmill.functions.times import minutes_between
from starmill.operators.dimensions import star_join
from starmill.operators.graphs import pagerank, shortest_paths
from starmill.operators.medians import mean_and_median
from starmill.operators.ranking import top_per_group
from starmill.plans.reports.measures import (
    MONEY_TYPE,
    mean_price,
    revenue,
    route_label,
    tickets,
    aggregate_totals,
    with_airports,
)
from starmill.plans.warehouse.model import AIRLINE, DESTINATION, FACTS, ORIGIN
from starmill.schema import Star
from starmill.scratch import materialize

_ROUTE_COLUMNS = ["origen", "destino"]


def airline_top_routes(star: Star, k: int = 10) -> DataFrame:
    """Return each airline's top ``k`` routes by revenue, with their share of all its tickets."""
    totals = with_airports(
        aggregate_totals(star.read(FACTS), AIRLINE, ORIGIN, DESTINATION), star
    )
    route_totals = (
        star_join(totals, star, AIRLINE, aerolinea="nombre")
        .groupBy("aerolinea", route_label().alias("ruta"))
        .agg(tickets().alias("total_vuelos"), revenue().alias("ingresos_totales_usd"))
    )
    airline_ticket_count = F.sum("total_vuelos").over(Window.partitionBy("aerolinea"))
    route_shares = route_totals.withColumn(
        "porcentaje", percentage(F.col("total_vuelos"), airline_ticket_count)
    )
    order_by = [F.desc("ingresos_totales_usd"), "ruta"]
    top_routes = top_per_group(route_shares, ["aerolinea"], order_by, k, "posicion")
    return top_routes.select("aerolinea", "posicion", *route_shares.columns[1:])


def route_flight_times(star: Star) -> DataFrame:
    """Compute flight time per route from timestamps and count mismatches with ``duracion_min``."""
    elapsed_minutes = minutes_between(
        F.col("fecha_hora_salida"), F.col("fecha_hora_llegada")
    )
    facts_with_arrival = star.read(FACTS).filter(F.isnotnull("fecha_hora_llegada"))
    mismatch_count = F.count_if(F.col("duracion_min") != elapsed_minutes)
    durations = aggregate_totals(
        facts_with_arrival,
        ORIGIN,
        DESTINATION,
        elapsed_minutes.alias("elapsed"),
        mismatches=mismatch_count,
    )
    # decimal(10,0) fits the minutes between any two timestamps and keeps the median search short.
    durations = with_airports(durations, star).withColumn(
        "elapsed", F.col("elapsed").cast("decimal(10,0)")
    )
    summary = mean_and_median(
        durations, _ROUTE_COLUMNS, "elapsed", "tickets", sums=["mismatches"]
    )
    return summary.toDF(
        *_ROUTE_COLUMNS, "tickets", "mean_minutes", "median_minutes", "mismatches"
    )


def airport_importance(star: Star) -> DataFrame:
    """Return each airport's PageRank in the route graph, with edges weighted by ticket count."""
    edges = (
        _group_by_route(star.read(FACTS), star)
        .agg(tickets())
        .toDF("src", "dst", "weight")
    )
    return pagerank(edges).toDF("codigo_iata", "score")


def route_fewest_legs(star: Star) -> DataFrame:
    """Return the minimum number of legs from each airport to every other reachable airport."""
    edges = (
        _group_by_route(star.read(FACTS), star).agg(F.lit(1)).toDF("src", "dst", "cost")
    )
    return (
        shortest_paths(edges).select("src", "dst", "legs").toDF(*_ROUTE_COLUMNS, "legs")
    )


def cheapest_connections(star: Star) -> DataFrame:
    """Return the cheapest itinerary per airport pair at mean fares, alongside the direct fare."""
    paid_tickets = star.read(FACTS).filter("precio_ticket_usd > 0")
    fares = materialize(
        _group_by_route(paid_tickets, star).agg(mean_price().alias("direct_usd")),
        "fares",
    )
    edges = fares.selectExpr(
        "origen AS src", "destino AS dst", "direct_usd * 100 AS cost"
    )
    cheapest_usd = (F.col("cost").cast("decimal(20,0)") / 100).cast(MONEY_TYPE)
    paths = shortest_paths(edges).select("src", "dst", cheapest_usd, "legs")
    return paths.toDF(*_ROUTE_COLUMNS, "cheapest_usd", "legs").join(
        fares, _ROUTE_COLUMNS, "left"
    )


def _group_by_route(facts: DataFrame, star: Star) -> GroupedData:
    return with_airports(aggregate_totals(facts, ORIGIN, DESTINATION), star).groupBy(
        *_ROUTE_COLUMNS
    )
