"""Tests comparing the approximate reports with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from starmill.functions import sql
from starmill.plans.customers import queries as customers
from starmill.plans.customers.sql import CUSTOMER_SPEND_IMPUTATION
from starmill.plans.reports import queries as reports
from starmill.plans.reports.sql import FACTS_WITH_AIRLINE_AND_STATUS
from starmill.plans.tickets import queries as tickets
from starmill.plans.tickets.feed import FEED_COLUMNS
from tests.support import connect_duckdb, rows


def is_within_rank_error(sorted_values, value, quantile, tolerance):
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    n = len(sorted_values)
    return (
        lower_rank < upper_rank
        and lower_rank / n - tolerance <= quantile <= upper_rank / n + tolerance
    )


def test_approx_feed_profile_matches_exact_profile(spark, medium_dir):
    profile = rows(tickets.approx_feed_profile(spark, medium_dir))
    assert [row[0] for row in profile] == sorted(FEED_COLUMNS)
    connection = connect_duckdb(medium_dir)
    for column, *counts, approx_distinct in profile:
        *expected, exact_distinct = connection.execute(
            f"""
            SELECT count(*), count(*) - count(cell), max(length(cell)), count(DISTINCT cell)
            FROM (SELECT {sql.nullify_placeholders(column)} AS cell FROM ticket_feed)"""
        ).fetchone()
        assert (counts, approx_distinct) == (
            expected,
            pytest.approx(exact_distinct, rel=0.03),
        )


def test_approx_frequent_passengers_match_exact_counts(spark, medium_dir):
    query = f"SELECT {sql.trim_and_lower(sql.nullify_placeholders('passenger_id'))} FROM ticket_feed"
    counts = Counter(
        passenger_id
        for (passenger_id,) in connect_duckdb(medium_dir).execute(query).fetchall()
    )
    del counts[None]
    total = counts.total()
    expected = sorted(
        (passenger_id, n, total)
        for passenger_id, n in counts.items()
        if n * 1000 >= total
    )
    assert rows(tickets.approx_frequent_passengers(spark, medium_dir)) == expected


def test_audit_sample_returns_up_to_ten_unchanged_rows_per_file(spark, small_dir):
    query = f"""
        SELECT row_seq, source_file, count(*) OVER (PARTITION BY source_file),
            {", ".join(FEED_COLUMNS)}
        FROM ticket_feed"""
    all_rows = connect_duckdb(small_dir).execute(query).fetchall()
    sample = rows(tickets.audit_sample(spark, small_dir))
    assert len(set(sample)) == len(sample) and set(sample) <= set(all_rows)
    assert Counter(row[1] for row in sample) == {
        row[1]: min(row[2], 10) for row in all_rows
    }


def test_approx_unique_passengers_are_within_tolerance(spark, medium_dir):
    exact_rows = (
        connect_duckdb(medium_dir)
        .execute("""
        SELECT nacionalidad, coalesce(month, 'all'), count(*), count(DISTINCT pasajero_key)
        FROM (SELECT *, strftime(fecha_hora_salida, '%Y-%m') AS month FROM fact_vuelos)
        JOIN dim_pasajero USING (pasajero_key) GROUP BY nacionalidad, ROLLUP (month)""")
        .fetchall()
    )
    expected = {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.03, abs=1)) for row in exact_rows
    }
    estimates = rows(reports.approx_unique_passengers(spark, medium_dir))
    assert {row[:2]: row[2:] for row in estimates} == expected


def test_approx_delay_quantiles_are_within_rank_error(spark, medium_dir):
    delays = connect_duckdb(medium_dir).execute(f"""
        SELECT al.nombre, list(retraso_min ORDER BY retraso_min)
        FROM {FACTS_WITH_AIRLINE_AND_STATUS}
        WHERE st.nombre <> 'CANCELLED' AND retraso_min IS NOT NULL GROUP BY ALL""")
    delays = dict(delays.fetchall())
    estimates = rows(reports.approx_delay_quantiles(spark, medium_dir))
    assert {row[0]: row[1] for row in estimates} == {
        name: len(v) for name, v in delays.items()
    }
    for airline, _, *values in estimates:
        for value, quantile in zip(values, (0.5, 0.9, 0.99)):
            assert is_within_rank_error(delays[airline], value, quantile, 0.001)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_missing_spend_is_imputed_with_approx_medians(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_rows = sorted(
        connect_duckdb(data_dir).execute(CUSTOMER_SPEND_IMPUTATION).fetchall()
    )
    result = rows(customers.approx_spend_imputation(spark, data_dir))
    expected = [
        (*row[:3], row[3] if row[4] == "given" else None, row[4]) for row in exact_rows
    ]
    assert [(*row[:4], row[5]) for row in result] == expected

    amounts = defaultdict(list)
    for _, _, category, amount, _ in expected:
        if amount is not None:
            amounts["category", category].append(amount)
            amounts["global", None].append(amount)
    imputations = {
        (s, c if s == "category" else None, v)
        for *_, c, _, v, s in result
        if s != "given"
    }
    assert len(imputations) == len({imputation[:2] for imputation in imputations})
    for source, category, value in imputations:
        assert is_within_rank_error(
            sorted(amounts[source, category]), value, 0.5, 0.001
        )
