"""Reports built on sketches and histograms, whose size does not grow with the fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.times import month_start
from starmill.operators.profiling import SKETCH_BITS
from starmill.plans.reports.measures import (
    tickets,
    aggregate_totals,
    with_airline_and_status,
    with_passenger,
)
from starmill.plans.warehouse.model import AIRLINE, CANCELLED, FACTS, PASSENGER, STATUS
from starmill.schema import Star

_PERCENTILES = (50, 90, 99)


def build_monthly_passenger_sketches(star: Star) -> DataFrame:
    """Return the ticket count and a passenger HLL ``sketch`` per nationality and departure month.

    Sketches are mergeable, so stored ones can be rolled up to longer periods without rescanning
    the fact table.
    """
    month = month_start(F.col("fecha_hora_salida")).alias("month")
    totals = with_passenger(aggregate_totals(star.read(FACTS), PASSENGER, month), star)
    return totals.groupBy("nacionalidad", "month").agg(
        tickets().alias("tickets"),
        F.hll_sketch_agg(PASSENGER.foreign_key, SKETCH_BITS).alias("sketch"),
    )


def estimate_unique_passengers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct passengers per nationality for each month and overall (period ``all``)."""
    periods = F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("nacionalidad", "period")
        .agg(tickets().alias("tickets"), estimate.alias("passengers_est"))
    )


def delay_quantiles(star: Star) -> DataFrame:
    """Return each airline's median, 90th and 99th percentile delay, excluding cancelled tickets.

    Delays are stored as 16-bit minute counts, so a histogram is both exact and smaller than a
    quantile sketch.
    """
    facts = star.read(FACTS).filter(F.isnotnull("retraso_min"))
    histogram = aggregate_totals(
        facts, AIRLINE, STATUS, F.col("retraso_min").cast("int").alias("delay")
    )
    airline_window = Window.partitionBy("aerolinea")
    window_counts = {
        "through": tickets().over(airline_window.orderBy("delay")),
        "total": tickets().over(airline_window),
    }
    quantiles = (
        F.expr(
            f"min(delay) FILTER (WHERE 100 * through >= {percentile} * total) AS p{percentile}"
        )
        for percentile in _PERCENTILES
    )
    return (
        with_airline_and_status(histogram, star)
        .filter(F.col("status") != CANCELLED)
        .withColumns(window_counts)
        .groupBy("aerolinea")
        .agg(tickets().alias("tickets"), *quantiles)
    )
