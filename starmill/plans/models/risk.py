"""Flight delay and cancellation risk models, using only features known at booking time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.plans.models.holdout import split_by_cutoff
from starmill.plans.models.linear import predict_probability
from starmill.plans.reports.measures import with_status
from starmill.plans.tickets.feed import NO_DATA
from starmill.plans.warehouse.model import AIRLINE, CANCELLED, DELAYED, FACTS, ORIGIN
from starmill.schema import Star


def predict_delay_risk(star: Star, cutoff: date) -> DataFrame:
    """Return the delay label and probability for each non-cancelled ticket from ``cutoff`` on."""
    operated = _read_facts_with_known_status(star).filter(F.col("status") != CANCELLED)
    scored = _predict_outcome(
        operated.withColumn("delayed", F.col("status") == DELAYED), "delayed", cutoff
    )
    return scored.select("record_id", "delayed", "probability")


def predict_cancellation_risk(star: Star, cutoff: date) -> DataFrame:
    """Return the cancellation label, probability and USD at risk per ticket from ``cutoff`` on."""
    tickets = _read_facts_with_known_status(star).withColumn(
        "cancelled", F.col("status") == CANCELLED
    )
    usd_at_risk = (F.col("probability") * F.col("precio_ticket_usd")).alias(
        "usd_at_risk"
    )
    scored = _predict_outcome(tickets, "cancelled", cutoff)
    return scored.select("record_id", "cancelled", "probability", usd_at_risk)


def _read_facts_with_known_status(star: Star) -> DataFrame:
    return with_status(star.read(FACTS), star).filter(
        ~F.col("status").isin(NO_DATA, "")
    )


def _predict_outcome(tickets: DataFrame, label_col: str, cutoff: date) -> DataFrame:
    departure = F.col("fecha_hora_salida")
    features = {
        "airline": F.col(AIRLINE.foreign_key),
        "origin": F.col(ORIGIN.foreign_key),
        "month": F.month(departure),
        "hour": F.hour(departure),
        "part_of_day": F.floor(F.hour(departure) / 4),
    }
    train_df, test_df = split_by_cutoff(tickets, cutoff)
    return predict_probability(
        train_df, test_df, features, F.col(label_col), penalty=6.0
    )
