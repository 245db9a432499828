"""Anomaly scoring for stored tickets, to catch data quality issues the cleaning rules miss."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.times import minutes_between
from starmill.operators.joins import lookup_join
from starmill.operators.keys import assign_keys
from starmill.plans.warehouse.model import (
    AIRCRAFT,
    CABIN,
    CHANNEL,
    DESTINATION,
    FACTS,
    ORIGIN,
)
from starmill.scratch import materialize

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Signals are log-scaled, so this resolution yields at most a few thousand histogram bins.
_BINS_PER_UNIT = 100


@dataclass(frozen=True, eq=False)
class _AnomalySignal:
    """A metric compared within the peer group defined by the ``peers`` columns.

    ``min_spread`` is a floor on the estimated standard deviation, so deviations up to that size
    are never treated as anomalous.
    """

    value: Column
    peers: tuple[str, ...]
    min_spread: float


def _build_signals() -> dict[str, _AnomalySignal]:
    route_keys = (ORIGIN.foreign_key, DESTINATION.foreign_key)
    cabin_key = CABIN.foreign_key
    departure = F.col("fecha_hora_salida")
    log_price = F.asinh("precio_ticket_usd")
    elapsed_minutes = minutes_between(departure, F.col("fecha_hora_llegada"))
    duration_error = F.col("duracion_min") - elapsed_minutes
    lead_days = minutes_between(F.col("fecha_hora_reserva"), departure) / (24 * 60)
    excess_checked_bags = F.greatest(
        F.expr("int(maletas_facturadas) - maletas_total"), F.lit(0)
    )
    log_exchange_rate = F.asinh("precio_ticket_original") - log_price
    return {
        "price_for_route": _AnomalySignal(log_price, (*route_keys, cabin_key), 0.3),
        "price_for_cabin": _AnomalySignal(
            log_price, (AIRCRAFT.foreign_key, cabin_key), 0.3
        ),
        "exchange_rate": _AnomalySignal(log_exchange_rate, ("moneda_original",), 0.1),
        "flying_time": _AnomalySignal(F.asinh(elapsed_minutes), route_keys, 0.1),
        "stated_duration": _AnomalySignal(
            F.asinh(duration_error / 10), (AIRCRAFT.foreign_key,), 0.5
        ),
        "booking_lead": _AnomalySignal(F.asinh(lead_days), (CHANNEL.foreign_key,), 0.5),
        "bags": _AnomalySignal(F.asinh(F.col("maletas_total") / 4), (cabin_key,), 0.25),
        "checked_bags": _AnomalySignal(
            F.asinh(excess_checked_bags), (cabin_key,), 0.25
        ),
    }


def score_anomalies(facts: DataFrame) -> DataFrame:
    """Return each ticket's anomaly ``rank`` (1 is most anomalous), ``score`` and main ``reason``.

    Each signal is converted to a robust z-score using the median and IQR of the ticket's peer
    group, and the score is the L2 norm of those z-scores. Quartiles are robust to the outliers
    being detected, and are computed for all signals in a single pass over the facts.
    """
    signals = _build_signals()
    signal_structs = (
        F.struct(
            F.lit(name),
            F.xxhash64(*signal.peers),
            F.rint(signal.value * _BINS_PER_UNIT),
        )
        for name, signal in signals.items()
    )
    binned = facts.select(F.inline(F.array(*signal_structs))).toDF(
        "signal", "peers", "step"
    )
    histograms = (
        binned.groupBy("signal", "peers", "step").count().groupBy("signal", "peers")
    )
    quartiles = F.percentile(
        F.col("step") / _BINS_PER_UNIT, [0.25, 0.5, 0.75], F.col("count")
    )
    peer_stats = materialize(histograms.agg(quartiles.alias("quartiles")), "quartiles")

    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    for name, signal in signals.items():
        robust_stddev = F.greatest(
            (q3 - q1) / _IQR_PER_STDDEV, F.lit(signal.min_spread)
        )
        signal_stats = peer_stats.filter(F.col("signal") == name).drop("signal")
        facts = facts.withColumn("peers", F.xxhash64(*signal.peers))
        facts = lookup_join(facts, signal_stats, ["peers"], row_id=FACTS.key)
        facts = facts.withColumn(
            name, F.zeroifnull(F.abs(signal.value - median) / robust_stddev)
        )
        facts = facts.drop("peers", "quartiles")

    z_scores = (F.expr(f"struct({name} AS size, '{name}' AS name)") for name in signals)
    scored = facts.select(
        FACTS.key,
        "record_id",
        F.sqrt(sum(F.pow(name, 2) for name in signals)).alias("score"),
        F.greatest(*z_scores)["name"].alias("reason"),
    )
    ranked, _ = assign_keys(scored, "rank", order=[F.desc("score"), FACTS.key])
    return ranked.select("record_id", "rank", "score", "reason")
