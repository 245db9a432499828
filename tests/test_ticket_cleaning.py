"""Tests for the order and scope of ticket cleaning rules, using synthetic dirty tickets."""

from datetime import datetime
from decimal import Decimal

from starmill.plans.tickets import audit, cleaning, jobs
from tests.samples import (
    make_catalogs,
    make_ticket_feed,
    make_passenger_id,
    ticket,
    write_tickets,
)
from tests.support import rows


def test_cleaning_casts_types_and_standardises_values(spark):
    dirty_ticket = ticket(
        " 07.0",
        passenger_id=f" {make_passenger_id(10).upper()}\t",
        passenger_nationality="na",
        passenger_age="121",
        sales_channel="  ",
        status="N/A",
        delay_min=None,
        bags_total="2.9",
    )
    tickets_df = cleaning.clean_tickets(make_ticket_feed(spark, dirty_ticket))
    (cleaned_row,) = cleaning.resolve_airline_names(
        tickets_df, make_catalogs(spark).airlines
    ).collect()
    expected = {
        "record_id": 7,
        "airline_code": "ZQ",
        "airline_name": "ZetaQ Líneas",
        "departure_datetime": datetime(2025, 3, 9, 2, 30),
        "arrival_datetime": datetime(2025, 3, 9, 4, 0),
        "passenger_id": make_passenger_id(10),
        "passenger_gender": "F",
        "passenger_nationality": "NA",
        "passenger_age": None,
        "sales_channel": "",
        "status": "SIN_DATO",
        "delay_min": 0,
        "bags_total": 2,
        "ticket_price": Decimal("77.60"),
    }
    assert {name: cleaned_row[name] for name in expected} == expected


def test_deduplication_keeps_first_record_even_if_invalid(spark):
    raw_df = make_ticket_feed(
        spark,
        ticket("7", ticket_price="abc"),
        ticket("07"),
        ticket(None),
        ticket("NULL"),
        ticket("x"),
        ticket("X"),
        ticket("8", booking_datetime="31/02/2025 10:00", ticket_price=""),
        ticket("9"),
    )
    assert rows(cleaning.clean_tickets(raw_df).select("record_id")) == [(9,)]
    assert [
        reason
        for _, reason in rows(
            audit.get_rejected_rows(raw_df).select("row_seq", "reason")
        )
    ] == [
        *("bad_price", "duplicate"),
        *("bad_id", "duplicate"),
        *("bad_id", "bad_id"),
        "bad_date",
    ]


def test_repairs_skip_rows_rejected_by_earlier_rules(spark):
    repairable_fields = {
        "arrival_datetime": "1/1/2020 0:00",
        "status": None,
        "passenger_age": "-0.5",
    }
    raw_df = make_ticket_feed(
        spark,
        ticket(1, **repairable_fields),
        ticket(1, **repairable_fields, source_file="b.csv"),
        ticket(2, **repairable_fields, ticket_price="?"),
        ticket(3, **repairable_fields, booking_datetime="?"),
    )
    assert rows(audit.get_repaired_values(raw_df).drop("column_name")) == [
        (1, "age_out_of_range", "-0.5"),
        (1, "defaulted", None),
        (1, "early_arrival", "1/1/2020 0:00"),
        (2, "defaulted", None),
        (2, "early_arrival", "1/1/2020 0:00"),
    ]
    file_audit_df = audit.build_quality_audit(
        audit.count_rows(raw_df), cleaning.validate_tickets(raw_df)
    )
    assert rows(file_audit_df) == [
        ("a.csv", 3, 0, 0, 1, 1, 1, 2, 2, 1),
        ("b.csv", 1, 1, *[0] * 7),
    ]
    assert audit.sum_audit_counts(file_audit_df)["rows_read"] == 4


def test_extraction_and_cleaning_row_counts_reconcile(spark, tmp_path):
    write_tickets(tmp_path / "in" / "9.csv", ticket(1), ticket(2, seat="NA"))
    write_tickets(tmp_path / "in" / "10.csv", ticket("1.0", seat=" 7c"))
    extracted_df = jobs.run_extraction(spark, str(tmp_path / "in"), str(tmp_path))
    assert extracted_df.dtypes == list(jobs.EXTRACTED_SCHEMA.items())
    lineage = rows(extracted_df.select("source_file", "row_no", "seat"))
    assert lineage == [("10.csv", 1, " 7c"), ("9.csv", 2, None)]
    assert rows(spark.read.parquet(str(tmp_path / "files"))) == [
        ("10.csv", 1, 0),
        ("9.csv", 2, 1),
    ]

    raw_df = make_ticket_feed(spark, ticket(1), ticket(1), ticket("x"))
    tickets_df, totals = jobs.run_cleaning(raw_df, make_catalogs(spark).airlines)
    nonzero_counts = {name: count for name, count in totals.items() if count}
    assert nonzero_counts == {
        "rows_read": 3,
        "duplicates": 1,
        "bad_ids": 1,
        "rows_clean": tickets_df.count(),
    }
