"""Daily ticket demand forecasting per airline."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.times import days_between
from starmill.plans.warehouse.model import AIRLINE
from starmill.scratch import materialize

# Windows are whole weeks so that every weekday has equal weight in each mean.
_YEAR_DAYS = 364
_SEASON_DAYS = 14

# Exponential decay per week, giving a half-life of nine weeks.
_WEEKLY_DECAY_FACTOR = 0.926

# An airline is considered active once its cumulative tickets exceed this fraction of its total.
_EARLY_OUTLIER_FRACTION = 0.01

# A seasonal factor based on this many tickets is shrunk halfway toward 1.
_SHRINKAGE_PRIOR_TICKETS = 50


def forecast_demand(facts: DataFrame, cutoff: date, days: int = 28) -> DataFrame:
    """Return daily ``actual`` and ``forecast`` tickets per airline for ``days`` from ``cutoff``.

    The forecast is the airline's exponentially weighted daily mean over its active period,
    multiplied by a weekday factor and a seasonal factor. The factors are pooled across airlines
    because a single airline's counts are too noisy. Only departures before ``cutoff`` are used.
    """
    airline_key = AIRLINE.foreign_key
    start_date = F.lit(cutoff.isoformat()).cast("date")
    day_offset = days_between(start_date, F.col("fecha_hora_salida")).alias("day")
    daily_counts = materialize(
        facts.groupBy(airline_key, day_offset).agg(F.count("*").alias("tickets")),
        "daily",
    )
    history = materialize(
        _filter_to_active_period(daily_counts.filter("day < 0")), "past"
    )

    forecast = _compute_baseline_levels(history, 0).withColumn(
        "day", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    for factors in (
        _compute_weekday_factors(history, days),
        _compute_seasonal_factors(history, days),
    ):
        forecast = forecast.join(factors, "day", "left")
        forecast = forecast.withColumn(
            "level", F.expr("level * coalesce(factor, 1)")
        ).drop("factor")
    return forecast.join(
        daily_counts.filter("day >= 0"), [airline_key, "day"], "left"
    ).select(
        airline_key,
        F.date_add(start_date, "day").alias("departure_day"),
        F.zeroifnull("tickets").alias("actual"),
        F.col("level").alias("forecast"),
    )


def _filter_to_active_period(history: DataFrame) -> DataFrame:
    """Keep each airline's rows from its ``first_day`` of activity, ignoring early outliers."""
    airline_window = Window.partitionBy(AIRLINE.foreign_key)
    cumulative_share = F.sum("tickets").over(airline_window.orderBy("day")) / F.sum(
        "tickets"
    ).over(airline_window)
    active = history.withColumn("share", cumulative_share).filter(
        F.col("share") > _EARLY_OUTLIER_FRACTION
    )
    return active.drop("share").withColumn(
        "first_day", F.min("day").over(airline_window)
    )


def _compute_baseline_levels(history: DataFrame, end_day: int) -> DataFrame:
    """Compute each airline's weighted daily mean and weighted ticket count before ``end_day``."""
    decay = F.lit(_WEEKLY_DECAY_FACTOR)
    active_days = end_day - F.min("first_day")
    weighted_tickets = F.sum(
        F.col("tickets") * decay ** F.floor((end_day - 1 - F.col("day")) / 7)
    )
    oldest_weight = decay ** F.floor(active_days / 7)
    weighted_days = (
        7 * (1 - oldest_weight) / (1 - decay) + active_days % 7 * oldest_weight
    )
    by_airline = history.filter(F.col("day") < end_day).groupBy(AIRLINE.foreign_key)
    return by_airline.agg(
        (weighted_tickets / weighted_days).alias("level"),
        weighted_tickets.alias("evidence"),
    )


def _compute_weekday_factors(history: DataFrame, days: int) -> DataFrame:
    """Compute each forecast day's ratio of weekday to average daily volume over the past year."""
    full_weeks = history.filter(f"-day <= least(-first_day, {_YEAR_DAYS}) div 7 * 7")
    factor = 7 * F.sum("tickets") / full_weeks.agg(F.sum("tickets")).scalar()
    weekday_factors = full_weeks.groupBy(F.pmod("day", 7).alias("weekday")).agg(
        factor.alias("factor")
    )
    forecast_days = F.sequence("weekday", F.col("weekday") + days, F.lit(7))
    return weekday_factors.select(F.explode(forecast_days).alias("day"), "factor")


def _compute_seasonal_factors(history: DataFrame, days: int) -> DataFrame:
    """Compute the ratio of actual to baseline volume around each forecast day one year earlier.

    Factors based on fewer tickets are shrunk more strongly toward 1.
    """
    prior_year_levels = _compute_baseline_levels(history, -_YEAR_DAYS)
    expected_tickets = prior_year_levels.agg(F.sum("level") * _SEASON_DAYS).scalar()
    sample_size = F.least(
        expected_tickets, prior_year_levels.agg(F.sum("evidence")).scalar()
    )
    shifted_day = F.col("day") + _YEAR_DAYS
    window_days = F.sequence(
        shifted_day - _SEASON_DAYS // 2 + 1, shifted_day + _SEASON_DAYS // 2
    )
    eligible_history = history.join(prior_year_levels, AIRLINE.foreign_key, "left_semi")
    exploded = eligible_history.select(F.explode(window_days).alias("day"), "tickets")
    window_totals = (
        exploded.filter(F.col("day").between(0, days - 1)).groupBy("day").sum("tickets")
    )
    weighted_deviation = (
        F.try_divide("sum(tickets)", expected_tickets) - 1
    ) * sample_size
    return window_totals.select(
        "day",
        (1 + weighted_deviation / (sample_size + _SHRINKAGE_PRIOR_TICKETS)).alias(
            "factor"
        ),
    )
