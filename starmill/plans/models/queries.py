"""Entry points that train and apply the models on the tables in a data directory.

Each function takes a Spark session and that directory. The ticket models train on departures
before ``cutoff`` and score the rest, so their results reflect out-of-sample performance.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmill.plans.customers.cleaning import (
    handle_missing_values,
    dedup_customers,
    read_customers,
)
from starmill.plans.models import (
    anomalies,
    demand,
    prices,
    recommendations,
    risk,
    segments,
)
from starmill.plans.models.holdout import split_by_cutoff
from starmill.plans.warehouse.model import FACTS, StoredWarehouse

CUTOFF = date(2024, 7, 1)


def delay_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the delay probability of each non-cancelled ticket in the test period."""
    return risk.predict_delay_risk(StoredWarehouse(spark, data_dir), cutoff)


def cancellation_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict cancellation probability and revenue at risk for each ticket in the test period."""
    return risk.predict_cancellation_risk(StoredWarehouse(spark, data_dir), cutoff)


def fare_model(spark: SparkSession, data_dir: str, cutoff: date = CUTOFF) -> DataFrame:
    """Predict the USD fare of each ticket in the test period, to compare with the price paid."""
    return prices.predict_fares(_read_facts(spark, data_dir), cutoff)


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each airline's forecast and actual daily tickets for four weeks from ``cutoff``."""
    return demand.forecast_demand(_read_facts(spark, data_dir), cutoff)


def destination_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend up to five new destinations per passenger, by popularity at their home airport."""
    train_df, _ = split_by_cutoff(_read_facts(spark, data_dir), cutoff)
    return recommendations.recommend_destinations(train_df)


def passenger_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster passengers into five segments by frequency, price, bags and booking lead time."""
    return segments.segment_passengers(_read_facts(spark, data_dir))


def ticket_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored tickets by how far they deviate from their peer groups."""
    return anomalies.score_anomalies(_read_facts(spark, data_dir))


def spend_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict spend for each cleaned customer, holding out a fifth for evaluation."""
    customers = handle_missing_values(dedup_customers(read_customers(spark, data_dir)))
    return prices.predict_spend(customers)


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return StoredWarehouse(spark, data_dir).read(FACTS)
