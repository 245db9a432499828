"""Tests for streaming restarts, batch replay and late-arriving data, using synthetic tickets."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from starmill.plans.tickets.feed import FEED_COLUMNS, RAW_FEED_SCHEMA
from starmill.plans.warehouse.checks import constraint_check
from starmill.plans.warehouse.model import CHANNELS, FACTS, PAYMENT_METHODS
from starmill.schema import Snapshot, to_ddl
from starmill.sources.stores import ParquetStore
from starmill.streaming import loads, monitors
from starmill.streaming.sessions import booking_sessions
from starmill.streaming.tables import KeyedTable
from tests.samples import (
    make_catalogs,
    make_facts,
    make_ticket_feed,
    ticket,
    write_tickets,
)
from tests.support import (
    LARGE_SCALE_SETTINGS,
    create_df,
    rows,
    count_shuffled_rows,
    settings,
)


class LandingFolder:
    """A Parquet streaming source directory that tests can append rows to."""

    def __init__(self, spark, folder, columns):
        folder.mkdir()
        self._folder = str(folder)
        self.stream = spark.readStream.schema(to_ddl(columns)).parquet(self._folder)

    def deliver(self, df):
        df.write.parquet(self._folder, mode="append")


def crash_before_commit(job):
    """Process a batch but fail before it is committed, so that it is replayed on restart."""

    def process_then_fail(batch_df, batch_id):
        job.handle_batch(batch_df, batch_id)
        raise OSError("lost before the commit")

    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        replace(job, handle_batch=process_then_fail).catch_up()


def test_ticket_copies_handles_replay_and_out_of_order_rows(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path / "in", RAW_FEED_SCHEMA)
    early = datetime(2025, 1, 1)
    late = datetime(2025, 9, 1)

    def create_job():
        return monitors.ticket_copies(landing.stream, str(tmp_path / "state"))

    landing.deliver(
        make_ticket_feed(spark, ticket("07", row_seq=5, received_at=early), ticket("x"))
    )
    crash_before_commit(create_job())
    landing.deliver(
        make_ticket_feed(
            spark, ticket(7, row_seq=2, source_file="b.csv", received_at=late)
        )
    )
    create_job().catch_up()
    assert rows(create_job().result()) == [(7, 2, "b.csv", 2, early, late)]


def test_late_fact_updates_existing_daily_aggregate(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path / "in", FACTS.columns)
    tables = (CHANNELS, PAYMENT_METHODS)
    star = Snapshot(
        {table.name: create_df(spark, table.columns, [(1, "")]) for table in tables}
    )
    job = monitors.channel_revenue(landing.stream, star, str(tmp_path / "state"))
    next_year = {"fecha_hora_reserva": datetime(2025, 1, 1, 23, 59)}
    for batch in ([{}, next_year], [{}, {"canal_venta_key": 9}]):
        landing.deliver(make_facts(spark, *batch))
        job.catch_up()
    assert rows(job.result()) == [
        (date(2024, 1, 1), "", "", 2, Decimal("200.00")),
        (date(2025, 1, 1), "", "", 1, Decimal("100.00")),
    ]


def test_late_booking_merges_two_sessions_exactly_once(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path / "in", FACTS.columns)
    job = booking_sessions(landing.stream, str(tmp_path / "state"))

    def make_timestamp(offset_minutes):
        return datetime(2024, 3, 10, 1, 45) + timedelta(minutes=offset_minutes)

    def append_bookings(*offsets):
        landing.deliver(
            make_facts(
                spark,
                *({"fecha_hora_reserva": make_timestamp(offset)} for offset in offsets)
            )
        )

    append_bookings(0, 60, 60, 91)
    job.catch_up()
    assert job.result().count() == 3
    append_bookings(30, -30)
    crash_before_commit(job)
    job.catch_up()
    assert rows(job.result()) == [
        (1, make_timestamp(-30), make_timestamp(60), 5, Decimal("500.00")),
        (1, make_timestamp(91), make_timestamp(91), 1, Decimal("100.00")),
    ]


def test_large_batch_shuffles_only_rows_with_previously_seen_ids(
    spark, tmp_path, monkeypatch
):
    loader = loads.BatchLoader(
        ParquetStore(spark, str(tmp_path)), make_catalogs(spark), str(tmp_path)
    )
    loader.seen.write(
        create_df(spark, loader.seen.columns, [(2, "a.csv", "bad_price")]), 0
    )
    original_intake_of = loads.Intake.of
    shuffled_counts = []

    def intake_spy(validated_df, catalogs):
        shuffled_counts.append(count_shuffled_rows(validated_df, "seat"))
        return original_intake_of(validated_df, catalogs)

    monkeypatch.setattr(loads.Intake, "of", intake_spy)
    monkeypatch.setattr(loads, "load_star", lambda intake, warehouse: None)
    with settings(spark, LARGE_SCALE_SETTINGS):
        loader.load(
            make_ticket_feed(spark, *map(ticket, ["02", "x", *range(3, 41)])), 1
        )
    assert shuffled_counts[0] <= 3
    seen_rows = rows(loader.seen.read().select("record_id", "obstacle"))
    assert seen_rows == [(2, "bad_price"), *((n, None) for n in range(3, 41))]


def test_incoming_files_load_once_and_invalid_data_is_quarantined(spark, tmp_path):
    input_dir = tmp_path / "in"
    warehouse = ParquetStore(spark, str(tmp_path / "warehouse"))
    write_tickets(input_dir / "a.csv", ticket(1), ticket(2), columns=FEED_COLUMNS[:5])
    write_tickets(input_dir / "b.csv", ticket(1), ticket(3, currency="euro"))

    def create_job():
        state_dir = str(tmp_path / "state")
        return loads.load_arriving_files(
            [str(input_dir)], warehouse, make_catalogs(spark), state_dir
        )

    crash_before_commit(create_job())
    write_tickets(
        input_dir / "c.csv", ticket(1), ticket(2), ticket(3), columns=FEED_COLUMNS[::-1]
    )
    (input_dir / "zero.csv").touch()
    create_job().catch_up()
    write_tickets(input_dir / "_d.csv", ticket(4))
    assert rows(create_job().result()) == [
        ("in", "_d.csv", False, 0, Decimal("0.00")),
        ("in", "a.csv", False, 0, Decimal("0.00")),
        ("in", "b.csv", True, 1, Decimal("10.05")),
        ("in", "c.csv", True, 1, Decimal("10.05")),
        ("in", "zero.csv", False, 0, Decimal("0.00")),
    ]
    file_log_df = spark.read.parquet(str(tmp_path / "state" / "files"))
    assert {
        row.usable for row in file_log_df.filter("file_name = 'zero.csv'").collect()
    } == {False}
    quarantine_df = spark.read.parquet(str(tmp_path / "state" / "quarantine"))
    assert {
        (row.record_id, "EURO" in row.ticket) for row in quarantine_df.collect()
    } == {(3, True)}


def test_files_read_per_batch_stay_bounded_as_history_grows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), {"key": "bigint", "value": "int"}, ["key"])
    expected, file_counts = {}, []
    for batch_id in [*range(16), *range(15, 22)]:
        file_counts.append(len(table.changes(before=batch_id).inputFiles()))
        changes = {batch_id % 5: batch_id, 100 + batch_id: 0}
        table.write(
            create_df(spark, table.columns, list(changes.items())).coalesce(1), batch_id
        )
        expected |= changes
    assert max(file_counts) <= 6 and file_counts[-1] == 3
    assert dict(rows(table.read())) == expected

    keys_df = create_df(spark, "key bigint", [(0,), (1,)])
    assert rows(table.latest(table.changes(before=15, near=keys_df))) == [
        (0, 10),
        (1, 11),
    ]
