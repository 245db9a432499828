"""Report entry points that run against the warehouse in a data directory.

Each function takes a SparkSession and the data directory and returns the report as a DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from starmill.plans.reports import (
    conflicts,
    estimates,
    passengers,
    routes,
    sales,
    standard,
)
from starmill.plans.reports.publishing import publish_reports
from starmill.plans.warehouse.model import FACTS, StoredWarehouse
from starmill.plans.warehouse.sandbox import load_pending_feed, create_scratch_copy
from starmill.scratch import new_scratch_path
from starmill.sources.stores import publish_results


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five destination airports by ticket count."""
    return standard.top_destinations(StoredWarehouse(spark, data_dir))


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket count and percentage of total per passenger gender."""
    return standard.gender_distribution(StoredWarehouse(spark, data_dir))


def airline_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operated and delayed ticket counts and the mean and maximum delay per airline."""
    return standard.airline_delays(StoredWarehouse(spark, data_dir))


def revenue_by_channel_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket count, revenue and mean price per sales channel and payment method."""
    return standard.revenue_by_channel_payment(StoredWarehouse(spark, data_dir))


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of cancelled tickets per airline."""
    return standard.cancellation_rate(StoredWarehouse(spark, data_dir))


def top_nationalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five nationalities by ticket count, with distinct passenger counts."""
    return standard.top_nationalities(StoredWarehouse(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket count and revenue per departure month."""
    return standard.monthly_trend(StoredWarehouse(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten directed routes by revenue."""
    return standard.top_routes(StoredWarehouse(spark, data_dir))


def load_and_publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a warehouse copy, publish all reports and return the monthly trend."""
    warehouse = create_scratch_copy(spark, data_dir)
    load_pending_feed(data_dir, warehouse)
    return publish_reports(warehouse, new_scratch_path(spark, "reports"))[
        "monthly_trend"
    ]


def booking_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booking lead time in days per sales channel and cabin class."""
    return sales.booking_lead_time(StoredWarehouse(spark, data_dir))


def revenue_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up tickets, distinct passengers and revenue over the date hierarchy for drill-down."""
    return sales.revenue_calendar_rollup(StoredWarehouse(spark, data_dir))


def exchange_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets whose USD exchange rate deviates from the monthly median by more than 10%."""
    return sales.exchange_rate_outliers(StoredWarehouse(spark, data_dir).read(FACTS))


def airline_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's top ten routes by revenue, with their share of its tickets."""
    return routes.airline_top_routes(StoredWarehouse(spark, data_dir))


def route_flight_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median flight time and the duration mismatch count per route."""
    return routes.route_flight_times(StoredWarehouse(spark, data_dir))


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's PageRank in the route graph, weighted by ticket count."""
    return routes.airport_importance(StoredWarehouse(spark, data_dir))


def route_fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of legs from each airport to every other reachable airport."""
    return routes.route_fewest_legs(StoredWarehouse(spark, data_dir))


def cheapest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest itinerary for each airport pair, alongside the direct fare."""
    return routes.cheapest_connections(StoredWarehouse(spark, data_dir))


def passenger_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly passenger retention, with cohorts defined by the month of first flight."""
    return passengers.cohort_retention(StoredWarehouse(spark, data_dir).read(FACTS))


def passenger_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group connecting tickets into journeys to show the final destinations of hub traffic."""
    return passengers.build_journeys(StoredWarehouse(spark, data_dir).read(FACTS))


def booking_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets with a double-booked seat or a passenger on overlapping flights."""
    return conflicts.find_booking_conflicts(StoredWarehouse(spark, data_dir))


def approx_unique_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct passengers per nationality and period from persisted monthly sketches."""
    sketches = {
        "monthly": estimates.build_monthly_passenger_sketches(
            StoredWarehouse(spark, data_dir)
        )
    }
    return estimates.estimate_unique_passengers(
        publish_results(sketches, new_scratch_path(spark, "sketches"))["monthly"]
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airline's p50, p90 and p99 delay from a bounded-size summary."""
    return estimates.delay_quantiles(StoredWarehouse(spark, data_dir))
