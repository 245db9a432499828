"""Tests against hand-computed results on synthetic rows with ties, nulls and dangling foreign keys.

Limits and null tokens are hard-coded rather than imported, so that an incorrect constant fails a test.
"""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from starmill.operators.cleaning import null_tokens
from starmill.plans.customers.cleaning import RAW_CUSTOMER_COLUMNS
from starmill.plans.customers.reports import spelling_map
from starmill.plans.reports import conflicts, passengers, routes, sales, standard
from starmill.plans.tickets import audit
from starmill.plans.tickets.cleaning import clean_tickets
from starmill.plans.tickets.swapped_dates import repair_swapped_dates
from starmill.plans.warehouse import changes, checks, model, previews, upkeep
from starmill.schema import Snapshot
from starmill.streaming import monitors
from tests.samples import (
    make_catalogs,
    make_facts,
    make_ticket_feed,
    make_passenger_id,
    ticket,
)
from tests.support import create_df, rows

JANUARY = date(2024, 1, 10)
APRIL = date(2024, 4, 2)
APRIL_FLIGHT_FIELDS = {
    "fecha_salida_key": 3,
    "fecha_hora_salida": datetime(2024, 4, 2, 8),
    "fecha_hora_llegada": datetime(2024, 4, 2, 9, 31),
}
DANGLING_FOREIGN_KEYS = dict.fromkeys(model.FOREIGN_KEYS, 99)


def make_fact_row(origin, destination, usd, **more):
    airport_keys = {
        "aeropuerto_origen_key": origin,
        "aeropuerto_destino_key": destination,
    }
    return {**airport_keys, "fecha_salida_key": 2, "precio_ticket_usd": D(usd), **more}


@pytest.fixture(scope="module")
def star(spark):
    keyed_dates = enumerate([date(2024, 1, 1), JANUARY, APRIL], start=1)
    dimension_rows = {
        model.AIRLINES: [(1, "ZQ", "Zeta"), (2, "ZZ", "Zeta")],
        model.AIRPORTS: [
            (1, "AAA", "Alfa Central", None, "Norte"),
            (2, "BBB"),
            (3, "CCC"),
        ],
        model.PASSENGERS: [
            (n, make_passenger_id(n), "F", 30, c) for n, c in enumerate(["GT", None], 1)
        ],
        model.DATES: [
            (n, d, d.year, d.month, "", d.day, (d.month + 2) // 3)
            for n, d in keyed_dates
        ],
        **{table: [(1, "")] for table in model.VALUE_DIMENSIONS},
        model.STATUSES: [(1, "DELAYED"), (2, "CANCELLED")],
    }
    facts_df = make_facts(
        spark,
        make_fact_row(1, 2, "10.00", retraso_min=30),
        make_fact_row(
            1, 2, "10.01", aerolinea_key=2, retraso_min=None, **APRIL_FLIGHT_FIELDS
        ),
        make_fact_row(
            2, 1, "25.02", pasajero_key=2, estado_vuelo_key=2, fecha_hora_llegada=None
        ),
        make_fact_row(2, 1, "-5.01", pasajero_key=2, duracion_min=None),
        make_fact_row(1, 2, "500.00", **DANGLING_FOREIGN_KEYS),
    )
    tables = {
        table.name: create_df(spark, table.columns, data)
        for table, data in dimension_rows.items()
    }
    return Snapshot({**tables, model.FACTS.name: facts_df})


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def test_rankings_break_ties_by_name_with_nulls_last(star):
    expected_airports = [("AAA", None, "Norte", 2), ("BBB", None, None, 2)]
    assert collect_tuples(standard.top_destinations(star)) == expected_airports
    assert collect_tuples(standard.top_nationalities(star)) == [
        ("GT", 1, 2),
        (None, 1, 2),
    ]
    expected_routes = ["AAA -> BBB", "BBB -> AAA"]
    assert collect_tuples(standard.top_routes(star)) == [
        (r, 2, D("20.01"), D("10.01")) for r in expected_routes
    ]
    assert rows(routes.airline_top_routes(star)) == [
        ("Zeta", rank, route, 2, D("20.01"), D("50.00"))
        for rank, route in enumerate(expected_routes, start=1)
    ]


def test_sales_reports(star):
    assert rows(standard.revenue_by_channel_payment(star)) == [
        ("", "", 4, D("40.02"), D("10.01"))
    ]
    assert rows(sales.booking_lead_time(star)) == [
        ("", "", 4, (9 + 92 + 9 + 9) / 4, 9.0)
    ]
    assert rows(sales.revenue_calendar_rollup(star)) == [
        ("month", 2024, 1, 1, 3, 2, D("30.01")),
        ("month", 2024, 2, 4, 1, 1, D("10.01")),
        ("quarter", 2024, 1, None, 3, 2, D("30.01")),
        ("quarter", 2024, 2, None, 1, 1, D("10.01")),
        ("total", None, None, None, 4, 2, D("40.02")),
        ("year", 2024, None, None, 4, 2, D("40.02")),
    ]


def test_exchange_rate_exactly_ten_percent_from_lower_median_is_not_outlier(spark):
    prices = ["89.99", "90", "100", "105", "110", "110.01", "0"]
    facts_df = make_facts(
        spark, *({"precio_ticket_original": D(price)} for price in prices)
    )
    assert rows(sales.exchange_rate_outliers(facts_df)) == [
        (1, "USD", date(2024, 1, 1), D("0.8999"), D(1)),
        (6, "USD", date(2024, 1, 1), D("1.1001"), D(1)),
    ]


def test_flight_times_and_retention(star):
    assert rows(routes.route_flight_times(star)) == [
        ("AAA", "BBB", 2, 75.5, 75.5, 1),
        ("BBB", "AAA", 1, 60.0, 60.0, 0),
    ]
    assert rows(passengers.cohort_retention(star.read(model.FACTS))) == [
        (date(2024, 1, 1), 0, 3, D("530.01"), D("100.00")),
        (date(2024, 1, 1), 3, 1, D("10.01"), D("33.33")),
    ]


def test_detects_catalog_drift_and_unused_dimension_members(spark, star):
    assert rows(upkeep.detect_catalog_drift(star, make_catalogs(spark))) == [
        ("Dim_Aerolinea", 1, "ZQ", "nombre", "Zeta", "ZetaQ Líneas", 3),
        ("Dim_Aeropuerto", 1, "AAA", "ciudad", None, "Alfa", 4),
    ]
    assert rows(upkeep.find_unused_members(star)) == [("Dim_Aeropuerto", 3, "CCC")]


def test_reconciliation_assigns_each_row_and_amount_to_one_outcome(spark, star):
    raw_df = make_ticket_feed(
        spark,
        *(ticket(n) for n in (5, 7, "07", None, "NA")),
        ticket(8, booking_datetime="?"),
        ticket(9, ticket_price_usd_est="?"),
        ticket(10, seat="1234567", passenger_id=None),
        ticket(11, passenger_id=None),
    )
    single_row_outcomes = (
        "already_stored bad_date bad_id inserted quarantined unresolved".split()
    )
    expected = [(outcome, 1, D("10.05")) for outcome in single_row_outcomes]
    expected += [("bad_price", 1, D(0)), ("duplicate", 2, D("20.10"))]
    reconciliation_df = previews.reconcile_load(
        raw_df, make_catalogs(spark).airlines, star
    )
    assert rows(reconciliation_df.drop("source_file")) == sorted(expected)
    corrections_df = changes.find_ignored_corrections(
        clean_tickets(raw_df), changes.read_stored_states(star)
    )
    assert rows(corrections_df) == [
        (5, None, "ON_TIME", None, "1A", 0, 0, D(500), D("10.05"))
    ]


def test_profiles_timestamp_formats_and_ambiguous_dates(spark):
    timestamp_columns = ("departure_datetime", "arrival_datetime", "booking_datetime")
    values = [
        ("04/09/2025 10:00", "04/04/2025 10:00", "24/09/2025 10:00"),
        ("24-09-2025 10:00", "soon", "N/A"),
    ]
    raw_df = make_ticket_feed(
        spark, *(ticket(1, **dict(zip(timestamp_columns, row))) for row in values)
    )
    assert rows(audit.profile_time_formats(raw_df).drop("source_file")) == [
        (0, 1, 0),
        (1, 3, 1),
        (4, 1, 0),
    ]


def test_repairs_swapped_day_and_month_using_flight_duration(spark):
    raw_df = make_ticket_feed(
        spark,
        ticket(1),
        ticket(
            2,
            departure_datetime="12/04/2025 23:00",
            arrival_datetime="05/12/2025 00:30",
        ),
        ticket(3, duration_min="91"),
    )
    unchanged_values = datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 4), 0
    assert rows(repair_swapped_dates(raw_df)) == [
        (1, "confirmed", *unchanged_values),
        (2, "repaired", datetime(2025, 12, 4, 23), datetime(2025, 12, 5, 0, 30), 236),
        (3, "unverified", *unchanged_values),
    ]


def test_booking_conflicts_require_assigned_seat_or_strict_overlap(spark, star):
    def make_flight(departure_hour, arrival_hour, **more):
        timestamps = (
            datetime(2024, 1, 10 + hour // 24, hour % 24)
            for hour in (departure_hour, arrival_hour)
        )
        return dict(
            zip(("fecha_hora_salida", "fecha_hora_llegada"), timestamps), **more
        )

    facts_df = make_facts(
        spark,
        make_flight(8, 30, asiento="1A"),
        make_flight(29, 31, estado_vuelo_key=99, asiento=""),
        make_flight(31, 32),
        make_flight(8, 8, asiento="1A"),
        make_flight(8, 30, asiento="1A", estado_vuelo_key=2),
        make_flight(29, 31, pasajero_key=2, asiento=""),
    )
    conflicts_df = conflicts.find_booking_conflicts(
        Snapshot({**star.tables, model.FACTS.name: facts_df})
    )
    assert rows(conflicts_df) == [(1, 1, 1, 1, 1), (2, 2, 1, 0, 1), (4, 4, 1, 1, 0)]


def test_streaming_monitor_aggregates(spark, star, tmp_path):
    invalid_tickets = ticket("x", ticket_price=""), ticket(2, booking_datetime=None)
    quality_job = monitors.feed_quality(
        make_ticket_feed(spark, ticket(1), ticket(1), *invalid_tickets), str(tmp_path)
    )
    assert rows(quality_job.stream) == [(date(2025, 4, 1), 4, 1, 1, 1, 2)]
    weekly_windows = rows(
        monitors.airline_punctuality(star.read(model.FACTS), star, str(tmp_path)).stream
    )
    assert weekly_windows[:7] == [
        (date(2024, 1, day), "Zeta", 3, 2, 1, 15.0) for day in range(4, 11)
    ]
    assert (len(weekly_windows), weekly_windows[-1]) == (
        14,
        (APRIL, "Zeta", 1, 1, 0, None),
    )


def test_customer_spellings(spark):
    customers = [{"genero": " f", "ciudad": "nA", "categoria": "hogar"}] * 2 + [
        {"genero": "Mujer"}
    ]
    assert rows(spelling_map(create_df(spark, RAW_CUSTOMER_COLUMNS, customers))) == [
        ("categoria", None, None, 1),
        ("categoria", "hogar", "Hogar", 2),
        ("ciudad", None, None, 1),
        ("ciudad", "nA", None, 2),
        ("genero", " f", "F", 2),
        ("genero", "Mujer", "No especificado", 1),
    ]


def test_constraints_accept_boundary_values_and_reject_out_of_bounds_values(spark):
    columns_by_max_length = {
        2: ["passenger_nationality"],
        3: ["airline_code", "origin_airport", "destination_airport", "currency"],
        6: ["seat"],
        10: ["flight_number"],
        20: ["aircraft_type", "status"],
        30: ["cabin_class", "sales_channel", "payment_method"],
        100: ["airline_name"],
    }
    boundary_cases = [
        (column, "𝄞" * n, "x" * (n + 1), "too_long")
        for n in columns_by_max_length
        for column in columns_by_max_length[n]
    ]
    for columns, *value_pairs in (
        (["duration_min", "delay_min"], ("32767", "32768"), ("-32768", "-32769")),
        (["bags_total", "bags_checked"], ("255", "256"), ("0", "-1")),
        (["ticket_price", "ticket_price_usd_est"], ("99999999.99", "-99999999.995")),
    ):
        boundary_cases += [
            (column, *pair, "range") for column in columns for pair in value_pairs
        ]
    boundary_cases += [
        ("flight_number", " ", None, "not_null"),
        ("currency", " ", None, "not_null"),
    ]
    boundary_cases += [
        (
            "passenger_id",
            make_passenger_id(1).upper(),
            make_passenger_id(1) + "0",
            "uuid",
        )
    ]
    tickets = [
        ticket(2 * n + offset, **{case[0]: case[1 + offset]})
        for n, case in enumerate(boundary_cases)
        for offset in (0, 1)
    ]
    violations_df = checks.find_ticket_violations(
        clean_tickets(make_ticket_feed(spark, *tickets))
    )
    assert rows(violations_df) == [
        (2 * n + 1, case[0], case[3]) for n, case in enumerate(boundary_cases)
    ]

    airports = [
        (n, str(n), "ñ" * (150 + n), "ñ" * (100 + n), "ñ" * (100 + n)) for n in (0, 1)
    ]
    violations_df = checks.find_airport_violations(
        create_df(spark, model.AIRPORTS.columns, airports)
    )
    assert rows(violations_df) == [
        ("1", column, "too_long") for column in ("ciudad", "nombre", "pais")
    ]


def test_only_exact_null_tokens_become_null(spark):
    tokens = [
        *(
            "",
            "#N/A",
            "#N/A N/A",
            "#NA",
            "-1.#IND",
            "-1.#QNAN",
            "-NaN",
            "-nan",
            "1.#IND",
        ),
        *("1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"),
    ]
    preserved_values = [" ", " NA", "NAN", "Null", "na", "none"]
    df = create_df(
        spark, "cell string", [(value,) for value in tokens + preserved_values]
    )
    assert rows(null_tokens(df, ["cell"]).dropna()) == [
        (value,) for value in preserved_values
    ]
