"""Passenger cohort retention and journey reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.numbers import percentage
from starmill.functions.times import month_start
from starmill.operators.sequences import collapse_runs
from starmill.plans.reports.measures import revenue, aggregate_totals
from starmill.plans.warehouse.model import DESTINATION, FACTS, ORIGIN, PASSENGER


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Return monthly active passengers, USD revenue and retention per first-departure cohort."""
    monthly_totals = aggregate_totals(
        facts, PASSENGER, month_start(F.col("fecha_hora_salida")).alias("month")
    )
    cohort_month = F.min("month").over(Window.partitionBy(PASSENGER.foreign_key))
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_totals = (
        monthly_totals.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("passengers"), revenue().alias("ingresos_usd"))
    )
    # Every passenger is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("passengers").over(Window.partitionBy("cohort_month"))
    return cohort_totals.withColumn(
        "retention_pct", percentage(F.col("passengers"), cohort_size)
    )


def build_journeys(facts: DataFrame, max_layover_hours: int = 24) -> DataFrame:
    """Merge each passenger's connecting legs into journeys from first origin to final destination.

    A leg is a connection if it departs from the previous leg's destination within
    ``max_layover_hours`` of arrival.
    """
    origin_key = ORIGIN.foreign_key
    destination_key = DESTINATION.foreign_key
    order_cols = ["fecha_hora_salida", "record_id", FACTS.key]
    value_cols = [
        origin_key,
        destination_key,
        "fecha_hora_llegada",
        "precio_ticket_usd",
    ]
    legs = facts.select(PASSENGER.foreign_key, *order_cols, *value_cols)

    def is_connection(previous_leg: Column, leg: Column) -> Column:
        previous_arrival = previous_leg["fecha_hora_llegada"]
        latest_departure = previous_arrival + F.make_dt_interval(
            hours=F.lit(max_layover_hours)
        )
        within_layover = leg["fecha_hora_salida"].between(
            previous_arrival, latest_departure
        )
        return within_layover & (leg[origin_key] == previous_leg[destination_key])

    journeys = collapse_runs(
        legs, PASSENGER.foreign_key, order_cols, is_connection, ["precio_ticket_usd"]
    )
    return journeys.select(
        F.col("first.record_id").alias("first_record_id"),
        PASSENGER.foreign_key,
        f"first.{origin_key}",
        f"last.{destination_key}",
        F.col("first.fecha_hora_salida").alias("departs"),
        F.col("last.fecha_hora_llegada").alias("arrives"),
        F.col("length").alias("legs"),
        F.col("precio_ticket_usd").alias("usd"),
    )
