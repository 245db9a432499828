"""Regression models for ticket fares and customer spend.

Both targets vary multiplicatively, so they are modelled on a log scale.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.times import days_between
from starmill.operators.medians import mean_and_median
from starmill.plans.models.holdout import split_by_cutoff
from starmill.plans.models.linear import predict_value
from starmill.plans.warehouse.model import AIRCRAFT, AIRLINE, CABIN, DESTINATION, ORIGIN
from starmill.scratch import materialize


def predict_fares(facts: DataFrame, cutoff: date) -> DataFrame:
    """Train on paid tickets before ``cutoff`` and return actual and predicted fares from it on."""
    airports = F.array(ORIGIN.foreign_key, DESTINATION.foreign_key)
    departure = F.col("fecha_hora_salida")
    features = {
        "airport_pair": F.sort_array(airports),
        "duration": _log_bucket(F.col("duracion_min"), per_doubling=4),
        "aircraft": F.col(AIRCRAFT.foreign_key),
        "airline": F.col(AIRLINE.foreign_key),
        "cabin": F.col(CABIN.foreign_key),
        "month": F.month(departure),
        "lead": _log_bucket(
            days_between(F.col("fecha_hora_reserva"), departure), per_doubling=2
        ),
    }
    train_df, test_df = split_by_cutoff(facts.filter("precio_ticket_usd > 0"), cutoff)
    scored = predict_value(
        train_df, test_df, features, F.log("precio_ticket_usd"), penalty=3.0
    )
    predicted_usd = F.exp("prediction").alias("predicted_usd")
    return scored.select("record_id", "precio_ticket_usd", predicted_usd)


def predict_spend(customers: DataFrame, test_every: int = 5) -> DataFrame:
    """Return each customer's ``role``, actual spend and spend predicted from category and city.

    The role is ``missing`` if spend is null, ``test`` (held out) if the id is divisible by
    ``test_every``, and ``train`` otherwise. The model is fitted to the median per category and
    city, which makes it robust to negative amounts and outliers.
    """
    role = (
        F.when(F.isnull("gasto_q"), "missing")
        .when(F.col("id_cliente") % test_every == 0, "test")
        .otherwise("train")
    )
    feature_cols = ["categoria", "ciudad"]
    spend_df = customers.select(
        "id_cliente", role.alias("role"), "gasto_q", *feature_cols
    )
    spend_df = materialize(spend_df, "spend")
    amount_counts = (
        spend_df.filter("role = 'train'").groupBy(*feature_cols, "gasto_q").count()
    )
    group_stats = mean_and_median(amount_counts, feature_cols, "gasto_q", "count")
    features = {name: F.col(name) for name in feature_cols}
    scored = predict_value(
        group_stats, spend_df, features, F.asinh("median"), 1.0, F.col("count")
    )
    return scored.select(
        "id_cliente", "role", "gasto_q", F.sinh("prediction").alias("predicted_q")
    )


def _log_bucket(value: Column, per_doubling: int) -> Column:
    """Return a signed log-scale bucket index, with narrower buckets near zero."""
    return F.signum(value) * F.floor(
        per_doubling * F.log2(F.abs(value.cast("double")) + 1)
    )
