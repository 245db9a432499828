"""Sales reports on booking lead time, revenue and exchange rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.times import days_between, month_start
from starmill.operators.dimensions import star_join
from starmill.operators.joins import lookup_join
from starmill.operators.medians import mean_and_median, middle_values
from starmill.plans.reports.measures import revenue, tickets, aggregate_totals
from starmill.plans.warehouse.model import (
    BOOKING_DAY,
    CABIN,
    CHANNEL,
    DEPARTURE_DAY,
    FACTS,
    PASSENGER,
)
from starmill.schema import Star
from starmill.scratch import materialize

_PERIOD_COLUMNS = ("anio", "trimestre", "mes")
_ROLLUP_LEVELS = ("total", "year", "quarter", "month")


def booking_lead_time(star: Star) -> DataFrame:
    """Return mean and exact median days from booking to departure per sales channel and cabin."""
    facts = star.read(FACTS)
    facts = star_join(facts, star, BOOKING_DAY, booked="fecha_completa")
    facts = star_join(facts, star, DEPARTURE_DAY, departs="fecha_completa")
    facts = star_join(facts, star, CHANNEL, canal_venta="nombre_canal")
    facts = star_join(facts, star, CABIN, clase_cabina="nombre_clase")
    group_columns = ["canal_venta", "clase_cabina"]
    lead_days = days_between(F.col("booked"), F.col("departs")).alias("lead")
    lead_time_counts = facts.groupBy(*group_columns, lead_days).agg(
        F.count("*").alias("tickets")
    )
    summary = mean_and_median(lead_time_counts, group_columns, "lead", "tickets")
    return summary.toDF(*group_columns, "tickets", "mean_lead_days", "median_lead_days")


def revenue_calendar_rollup(star: Star) -> DataFrame:
    """Roll up tickets, distinct passengers and revenue by month, quarter, year and grand total.

    Each passenger is flagged once per period, in their first active month. Summing the flags gives
    the distinct count and avoids shuffling every passenger once for each of the four levels.
    """
    facts = star_join(
        star.read(FACTS),
        star,
        DEPARTURE_DAY,
        **{name: name for name in _PERIOD_COLUMNS}
    )
    passenger_window = Window.partitionBy(PASSENGER.foreign_key).orderBy(
        *_PERIOD_COLUMNS
    )
    is_first = F.isnull(F.lag("tickets").over(passenger_window))
    first_month_flags = {"total": is_first}
    for level, period_column in zip(_ROLLUP_LEVELS[1:], _PERIOD_COLUMNS):
        is_first = is_first | ~F.equal_null(
            F.lag(period_column).over(passenger_window), F.col(period_column)
        )
        first_month_flags[level] = is_first

    monthly_totals = (
        aggregate_totals(facts, PASSENGER, *map(F.col, _PERIOD_COLUMNS))
        .withColumns(first_month_flags)
        .groupBy(*_PERIOD_COLUMNS)
        .agg(
            tickets().alias("tickets"),
            revenue().alias("usd"),
            F.array(*(F.count_if(level) for level in _ROLLUP_LEVELS)).alias("marks"),
        )
    )
    level_index = len(_PERIOD_COLUMNS) - F.bit_count(F.grouping_id())
    passenger_counts = F.array(
        *(F.sum(F.col("marks")[index]) for index in range(len(_ROLLUP_LEVELS)))
    )
    period_totals = monthly_totals.rollup(*_PERIOD_COLUMNS).agg(
        F.lit(list(_ROLLUP_LEVELS))[level_index].alias("level"),
        tickets().alias("total_vuelos"),
        passenger_counts[level_index].alias("pasajeros_unicos"),
        revenue().alias("ingresos_usd"),
    )
    return period_totals.select(
        "level", *_PERIOD_COLUMNS, "total_vuelos", "pasajeros_unicos", "ingresos_usd"
    )


def exchange_rate_outliers(facts: DataFrame, threshold_pct: int = 10) -> DataFrame:
    """Return tickets whose implied exchange rate is more than ``threshold_pct``% off the median.

    The median is the exact lower median per currency and booking month. Tickets are only
    considered if both the original and the USD price are positive.
    """
    original_price = F.col("precio_ticket_original")
    usd_price = F.col("precio_ticket_usd")
    group_columns = ["moneda_original", "booking_month"]
    rates = facts.filter((original_price > 0) & (usd_price > 0)).select(
        "record_id",
        "moneda_original",
        month_start(F.col("fecha_hora_reserva")).alias("booking_month"),
        F.try_divide(original_price, usd_price.cast("decimal(16,2)"))
        .cast("decimal(17,6)")
        .alias("rate"),
    )
    medians = middle_values(rates, group_columns, "rate").selectExpr(
        *group_columns, "lower AS median_rate"
    )
    rate, median = F.col("rate"), F.col("median_rate")
    return (
        lookup_join(
            rates,
            materialize(medians, "median-rates"),
            group_columns,
            "inner",
            row_id="record_id",
        )
        .filter(F.abs(rate - median) * 100 > median * threshold_pct)
        .select(
            "record_id",
            *group_columns,
            rate.cast("decimal(18,6)"),
            median.cast("decimal(18,6)")
        )
    )
