"""Tests for loading, restarting, resetting and publishing a warehouse, using synthetic tickets."""

from datetime import datetime
from decimal import Decimal

import pytest

from starmill.operators.dimensions import reject_unresolved
from starmill.plans.tickets.cleaning import clean_tickets
from starmill.plans.tickets.feed import FEED_COLUMNS
from starmill.plans.warehouse import changes, queries, sql
from starmill.plans.warehouse.etl import run_flight_etl
from starmill.plans.warehouse.model import (
    AIRLINES,
    FACTS,
    PASSENGERS,
    STATUSES,
    TABLES,
)
from starmill.sources.stores import ParquetStore
from tests.samples import (
    make_catalogs,
    make_ticket_feed,
    ticket,
    write_tickets,
)
from tests.support import create_df, rows


class FailingStore(ParquetStore):
    """Simulate a partial write: appends to the `failing` table write one row, then raise."""

    failing = FACTS

    def append(self, table, df):
        super().append(table, df.limit(1) if table == self.failing else df)
        if table == self.failing:
            raise OSError("storage went away")


def test_facts_with_unresolved_foreign_keys_are_rejected(spark):
    facts_df = create_df(spark, "id int, b int, a int", [(1, 1, 1), (2, None, None)])
    valid_df, rejected_df = reject_unresolved(facts_df, ["b", "a"])
    assert (rows(valid_df), rows(rejected_df)) == (
        [(1, 1, 1, "")],
        [(2, None, None, "a,b")],
    )


@pytest.mark.parametrize(
    ("columns", "faulty", "phase", "message"),
    [
        (
            FEED_COLUMNS[:-1],
            ticket(2),
            "extract",
            "b.csv lacks the columns bags_checked",
        ),
        (FEED_COLUMNS, ticket(2, currency=None), "validate", "currency of ticket 2"),
    ],
    ids=["missing column", "broken constraint"],
)
def test_invalid_input_aborts_etl_before_loading(
    spark, tmp_path, columns, faulty, phase, message
):
    write_tickets(tmp_path / "in" / "a.csv", ticket(1))
    write_tickets(tmp_path / "in" / "b.csv", faulty, columns=columns)
    store = ParquetStore(spark, str(tmp_path / "warehouse"))
    result = run_flight_etl(
        str(tmp_path / "in"), store, make_catalogs(spark), str(tmp_path / "audit")
    )
    assert (result.status, result.failed_phase, result.refused) == (1, phase, True)
    assert message in str(result.error)
    assert not any(store.exists(table) for table in TABLES)


@pytest.mark.parametrize(
    ("ending", "fault"), [(b"2,\xf1\n", "undecodable"), (b'2,"zq\n', "unclosed_quote")]
)
def test_aborted_run_records_failed_phase_and_malformed_files(
    spark, tmp_path, ending, fault
):
    write_tickets(tmp_path / "in" / "a.csv", ticket(1))
    with (tmp_path / "in" / "a.csv").open("ab") as file:
        file.write(ending)
    store = ParquetStore(spark, str(tmp_path / "warehouse"))
    audit_dir = str(tmp_path / "audit")
    for _ in range(2):
        assert run_flight_etl(
            str(tmp_path / "in"), store, make_catalogs(spark), audit_dir
        ).refused
    runs_df = spark.read.json(f"{audit_dir}/runs").join(
        spark.read.parquet(f"{audit_dir}/faulty_files"), "run"
    )
    assert (
        rows(runs_df.select("status", "failed_phase", "fault"))
        == [(1, "extract", fault)] * 2
    )
    assert not store.exists(FACTS)


def test_merge_applies_latest_valid_correction_and_is_idempotent(spark):
    price = Decimal("10.05")
    existing_rows = [(n, "ON_TIME", "1A", 0, price) for n in (1, 2, 3)]
    raw_df = make_ticket_feed(
        spark,
        ticket(1, seat=None, received_at=datetime(2025, 5, 1)),
        ticket(1, seat="2b"),
        ticket(1, seat="3c", ticket_price="?", received_at=datetime(2025, 6, 1)),
        ticket(2),
        ticket(4),
    )
    merged_df = changes.merge_corrections(
        create_df(spark, changes.STATE_SCHEMA, existing_rows), raw_df
    )
    assert rows(merged_df.select("record_id", "seat", "action")) == [
        (1, None, "updated"),
        (2, "1A", "unchanged"),
        (3, "1A", "unchanged"),
        (4, "1A", "inserted"),
    ]
    remerged_df = changes.merge_corrections(merged_df.drop("action"), raw_df)
    assert rows(remerged_df) == [(*row[:-1], "unchanged") for row in rows(merged_df)]
