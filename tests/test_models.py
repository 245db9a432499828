"""Tests for the models: holdout accuracy, target leakage and limited training data."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmill.plans.customers.sql import CLEAN_CUSTOMERS
from starmill.plans.models import (
    anomalies,
    demand,
    prices,
    queries,
    recommendations,
    risk,
    segments,
)
from starmill.plans.models.convergence import ConvergenceWarning
from starmill.plans.models.queries import CUTOFF
from starmill.plans.warehouse.model import FACTS, STATUSES, StoredWarehouse
from starmill.schema import Snapshot
from starmill.scratch import materialize_with_metrics
from tests.samples import make_facts
from tests.support import connect_duckdb, create_df, rows

# Treat convergence warnings as errors: every fit must converge within its tolerance.
pytestmark = pytest.mark.filterwarnings("error:the fit had not converged")

TEST_PERIOD_TIMESTAMPS = {
    "fecha_hora_salida": datetime(2024, 7, 1),
    "fecha_hora_llegada": datetime(2024, 7, 1, 1),
}
SPEND_SCHEMA = (
    "id_cliente bigint, gasto_q decimal(10,2), categoria string, ciudad string"
)


def load_train_test_split(data_dir):
    facts_pdf = pd.read_parquet(f"{data_dir}/fact_vuelos.parquet")
    is_train = facts_pdf.fecha_hora_salida < pd.Timestamp(CUTOFF)
    return facts_pdf[is_train], facts_pdf[~is_train]


def roc_auc(labels, scores):
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def make_star(spark, *overrides):
    statuses_df = create_df(
        spark, STATUSES.columns, [(1, "ON_TIME"), (2, "DELAYED"), (3, "CANCELLED")]
    )
    return Snapshot(
        {FACTS.name: make_facts(spark, *overrides), STATUSES.name: statuses_df}
    )


@pytest.mark.parametrize(
    ("model", "outcome", "folder", "least_area", "bias"),
    [
        (queries.delay_risk_model, "delayed", "small_dir", 0.58, 0.05),
        (queries.delay_risk_model, "delayed", "medium_dir", 0.65, 0.03),
        (queries.cancellation_risk_model, "cancelled", "medium_dir", 0.60, 0.02),
    ],
)
def test_risk_models_meet_auc_and_calibration_thresholds_on_holdout(
    spark, request, model, outcome, folder, least_area, bias
):
    scored_pdf = model(spark, request.getfixturevalue(folder)).toPandas()
    assert scored_pdf.probability.between(0, 1).all()
    assert roc_auc(scored_pdf[outcome], scored_pdf.probability) >= least_area
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf[outcome].mean(), abs=bias
    )


def test_delay_risk_avoids_target_leakage_and_scores_unseen_airlines(spark):
    train_rows = [
        {"aerolinea_key": 1 + n % 2, "estado_vuelo_key": 1 + (n % 4 == 1)}
        for n in range(40)
    ]
    delayed = {"estado_vuelo_key": 2, "retraso_min": 99, "duracion_min": 5}
    test_rows = [
        TEST_PERIOD_TIMESTAMPS | overrides
        for overrides in ({}, delayed, {"aerolinea_key": 9}, {"aerolinea_key": 2})
    ]
    on_time, late, unseen, high_risk = rows(
        risk.predict_delay_risk(make_star(spark, *train_rows, *test_rows), CUTOFF)
    )
    assert on_time[2] == late[2] < unseen[2] < high_risk[2]


def test_delay_risk_works_in_session_with_observed_metrics(spark):
    materialize_with_metrics(spark.range(1), "counted", rows=F.count("*"))
    star = make_star(spark, {}, {}, {}, {"estado_vuelo_key": 2}, TEST_PERIOD_TIMESTAMPS)
    assert rows(risk.predict_delay_risk(star, CUTOFF)) == [
        (5, False, pytest.approx(0.25, abs=1e-3))
    ]


def test_cancellation_risk_works_in_session_with_observed_metrics(spark):
    materialize_with_metrics(spark.range(1), "counted", rows=F.count("*"))
    star = make_star(spark, {}, {}, {}, {"estado_vuelo_key": 3}, TEST_PERIOD_TIMESTAMPS)
    (scored_row,) = rows(risk.predict_cancellation_risk(star, CUTOFF))
    assert scored_row == (
        5,
        False,
        pytest.approx(0.25, abs=1e-3),
        pytest.approx(25, abs=0.1),
    )


def test_risk_defaults_to_one_half_without_training_data(spark):
    scored_df = risk.predict_cancellation_risk(
        make_star(spark, {**TEST_PERIOD_TIMESTAMPS, "estado_vuelo_key": 3}), CUTOFF
    )
    assert rows(scored_df) == [(1, True, 0.5, 50.0)]


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_fare_model_beats_median_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    train_fares, test_fares = (
        pdf.precio_ticket_usd.astype(float) for pdf in load_train_test_split(data_dir)
    )
    scored_pdf = queries.fare_model(spark, data_dir).toPandas()
    actual_fares = scored_pdf.precio_ticket_usd.astype(float)
    assert (
        len(scored_pdf) == (test_fares > 0).sum()
        and (scored_pdf.predicted_usd > 0).all()
    )
    baseline_mae = (actual_fares - train_fares[train_fares > 0].median()).abs().mean()
    assert (actual_fares - scored_pdf.predicted_usd).abs().mean() <= 0.6 * baseline_mae


def test_fare_model_avoids_target_leakage_and_requires_training_data(spark):
    expensive_ticket = {
        **TEST_PERIOD_TIMESTAMPS,
        "precio_ticket_usd": Decimal("900.00"),
        "aeropuerto_origen_key": 5,
    }
    scored_df = prices.predict_fares(
        make_facts(spark, {}, TEST_PERIOD_TIMESTAMPS, expensive_ticket), CUTOFF
    )
    assert [row[2] for row in rows(scored_df)] == pytest.approx([100, 100])
    assert (
        rows(prices.predict_fares(make_facts(spark, expensive_ticket), CUTOFF))[0][2]
        is None
    )


def test_spend_model_beats_category_median_baseline(spark, small_dir):
    customers_pdf = (
        connect_duckdb(small_dir)
        .execute(CLEAN_CUSTOMERS)
        .df()[["id_cliente", "categoria"]]
    )
    scored_pdf = (
        queries.spend_imputation_model(spark, small_dir)
        .toPandas()
        .merge(customers_pdf.fillna("?"))
    )
    scored_pdf["spend"] = scored_pdf.gasto_q.astype(float)
    train_pdf, test_pdf = (
        scored_pdf[scored_pdf.role == role] for role in ("train", "test")
    )
    medians = test_pdf.categoria.map(train_pdf.groupby("categoria").spend.median())
    baseline_error = (
        (test_pdf.spend - medians.fillna(train_pdf.spend.median())).abs().median()
    )
    assert (
        len(scored_pdf) == len(customers_pdf)
        and np.isfinite(scored_pdf.predicted_q).all()
    )
    assert (
        test_pdf.spend - test_pdf.predicted_q
    ).abs().median() <= 0.9 * baseline_error


def test_spend_model_is_fit_on_training_rows_only(spark):
    customers = [
        (1, Decimal(-4), None, "a"),
        (-5, Decimal(999), None, "a"),
        (2, None, "new", "b"),
    ]
    assert rows(
        prices.predict_spend(create_df(spark, SPEND_SCHEMA, customers)).drop("gasto_q")
    ) == [
        (-5, "test", pytest.approx(-4)),
        (1, "train", pytest.approx(-4)),
        (2, "missing", pytest.approx(-4)),
    ]


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_five_segments_meet_explained_variance_threshold(spark, request, folder):
    segments_pdf = queries.passenger_segments(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    features = segments_pdf[["mean_usd", "mean_bags", "mean_lead_days"]].assign(
        n=np.log(segments_pdf.tickets)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(segments_pdf.segment).transform("mean")
    assert set(segments_pdf.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.55 * (features**2).to_numpy().sum()


def test_passengers_with_identical_features_share_a_segment(spark):
    similar_passengers = [{"pasajero_key": 1}, {"pasajero_key": 2}]
    assert [
        row[-1]
        for row in rows(
            segments.segment_passengers(make_facts(spark, *similar_passengers))
        )
    ] == [0, 0]
    mixed_df = make_facts(
        spark, *similar_passengers, {"pasajero_key": 3, "maletas_total": 4}
    )
    first, second, third = (
        row[-1] for row in rows(segments.segment_passengers(mixed_df))
    )
    assert first == second != third


def test_forecast_beats_trailing_mean_without_data_leakage(spark, medium_dir):
    train_pdf, test_pdf = load_train_test_split(medium_dir)
    window = pd.Timedelta(days=28)
    recent_airline_keys = train_pdf[
        train_pdf.fecha_hora_salida >= pd.Timestamp(CUTOFF) - window
    ].aerolinea_key
    result = queries.demand_forecast(spark, medium_dir).orderBy(
        "aerolinea_key", "departure_day"
    )
    result = result.toPandas()
    baseline = result.aerolinea_key.map(recent_airline_keys.value_counts() / 28).fillna(
        0
    )
    assert len(result) == 28 * train_pdf.aerolinea_key.nunique()
    assert (
        result.actual.sum()
        == (test_pdf.fecha_hora_salida < pd.Timestamp(CUTOFF) + window).sum()
    )
    assert (result.actual - result.forecast).abs().mean() < (
        result.actual - baseline
    ).abs().mean()

    history_df = (
        StoredWarehouse(spark, medium_dir)
        .read(FACTS)
        .where("fecha_salida_key < 20240701")
    )
    history_only_forecast = [
        row[3] for row in rows(demand.forecast_demand(history_df, CUTOFF))
    ]
    assert history_only_forecast == pytest.approx(list(result.forecast))


def test_forecast_uses_daily_mean_for_short_history(spark):
    forecast_df = demand.forecast_demand(
        make_facts(spark, {}, {}, {}), date(2024, 1, 12), days=2
    )
    assert rows(forecast_df) == [
        (1, date(2024, 1, 12), 0, 1.5),
        (1, date(2024, 1, 13), 0, 1.5),
    ]


def test_forecast_levels_are_robust_to_date_outlier_and_new_airline(spark):
    def make_flights(airline, days, per_day):
        departures = (datetime(2024, 7, 1) - timedelta(days=n + 1) for n in range(days))
        return [
            {"aerolinea_key": airline, "fecha_hora_salida": ts} for ts in departures
        ] * per_day

    date_outlier = {"fecha_hora_salida": datetime(2020, 1, 1)}
    history_df = make_facts(
        spark,
        date_outlier,
        *make_flights(1, 56, 10),
        *make_flights(2, 10, 4),
        *make_flights(3, 400, 1),
    )
    for airline, _, _, forecast in rows(demand.forecast_demand(history_df, CUTOFF)):
        assert forecast == pytest.approx({1: 10, 2: 4, 3: 1}[airline], rel=0.02)


def test_fit_warns_when_max_iterations_reached_before_convergence(spark, tiny_dir):
    with pytest.warns(ConvergenceWarning):
        segments.segment_passengers(
            StoredWarehouse(spark, tiny_dir).read(FACTS), max_iterations=1
        )


def test_recommendations_exclude_visited_and_beat_popularity_baseline(
    spark, medium_dir
):
    train_pdf, test_pdf = load_train_test_split(medium_dir)
    destination_col = "aeropuerto_destino_key"
    train_visits, test_visits = (
        pdf.groupby("pasajero_key")[destination_col].agg(set)
        for pdf in (train_pdf, test_pdf)
    )
    visitor_counts = train_pdf.groupby(destination_col).pasajero_key.nunique()
    popular_destinations = list(
        visitor_counts.sort_values(ascending=False, kind="stable").index
    )
    recommendations_pdf = queries.destination_recommendations(
        spark, medium_dir
    ).toPandas()
    recommended = recommendations_pdf.groupby("pasajero_key")[destination_col].agg(set)

    hits = baseline_hits = 0
    for passenger_key, visited in train_visits.items():
        assert (
            len(recommended[passenger_key]) == 5
            and not recommended[passenger_key] & visited
        )
        ground_truth = test_visits.get(passenger_key, set())
        hits += bool(recommended[passenger_key] & ground_truth)
        baseline_hits += bool(
            ground_truth.intersection(
                [d for d in popular_destinations if d not in visited][:5]
            )
        )
    assert hits > baseline_hits


def test_recommendations_are_limited_to_available_candidates(spark):
    trips = [(1, 1, 7), (1, 1, 8), (1, 1, 9), (2, 1, 9), (3, 2, 8), (4, 2, 9)]
    columns = ("pasajero_key", "aeropuerto_origen_key", "aeropuerto_destino_key")
    facts_df = make_facts(spark, *(dict(zip(columns, trip)) for trip in trips))
    recommendations_df = recommendations.recommend_destinations(facts_df)
    assert rows(recommendations_df) == [
        (2, 1, 7),
        (2, 2, 8),
        (3, 1, 9),
        (3, 2, 7),
        (4, 1, 8),
        (4, 2, 7),
    ]


def test_injected_anomalies_rank_first_with_expected_reasons(spark, any_size):
    normal_rows = [
        {
            "precio_ticket_usd": Decimal(80 + n),
            "precio_ticket_original": Decimal(80 + n),
        }
        for n in range(40)
    ]
    anomalies_by_reason = {
        "exchange_rate": {"precio_ticket_original": Decimal(1000)},
        "stated_duration": {"duracion_min": 600},
        "booking_lead": {
            "fecha_hora_reserva": datetime(2024, 1, 10, 8) + timedelta(days=9)
        },
        "checked_bags": {"maletas_facturadas": 5},
        "bags": {"maletas_total": 40},
    }
    no_arrival_row = {"fecha_hora_llegada": None, "duracion_min": None}
    scored_df = anomalies.score_anomalies(
        make_facts(spark, *anomalies_by_reason.values(), no_arrival_row, *normal_rows)
    )
    ranked_rows = scored_df.orderBy("rank").collect()
    assert [row.rank for row in ranked_rows] == list(range(1, 47))
    assert {row.record_id: row.reason for row in ranked_rows[:5]} == dict(
        enumerate(anomalies_by_reason, start=1)
    )
    assert ranked_rows[4].score > 3 * ranked_rows[5].score
