"""Backfill the streaming jobs from the tables in a data directory.

Each function takes a Spark session and the data directory, streams a full table through its job in
several micro-batches, stopping and resuming between them, and returns the job's final output.
"""

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from starmill.filesystem import FileSystem
from starmill.plans.tickets.cleaning import REQUIRED_VALUES
from starmill.plans.tickets.feed import ROW_ORDER_COLUMN, read_catalogs, read_feed
from starmill.plans.warehouse.model import (
    AIRLINE,
    CHANNEL,
    FACTS,
    PASSENGER,
    PAYMENT,
    STATUS,
    StoredWarehouse,
)
from starmill.plans.warehouse.sandbox import create_scratch_copy, read_inserted_tickets
from starmill.scratch import new_scratch_path
from starmill.sources.datasets import read_line_archive
from starmill.sources.line_archive import restore_files
from starmill.sources.stores import ParquetStore
from starmill.streaming import loads, monitors
from starmill.streaming.backfill import backfill
from starmill.streaming.sessions import booking_sessions


def stream_file_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest agency files, then office files, as they arrive and return per-file load metrics."""
    landing_dir = new_scratch_path(spark, "landing")
    folders = {name: f"{landing_dir}/{name}" for name in ("agencies", "tickets")}
    for folder in folders.values():
        FileSystem(spark, landing_dir).make_folder(folder)
    warehouse = ParquetStore(spark, new_scratch_path(spark, "warehouse"))
    catalogs = read_catalogs(spark, data_dir)
    job = loads.load_arriving_files(
        list(folders.values()), warehouse, catalogs, _new_state_path(spark)
    )
    for name in folders:
        restore_files(read_line_archive(spark, data_dir, [name]), landing_dir)
        job.catch_up()
    return job.result()


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a copy of the warehouse and return the inserted facts."""
    warehouse = create_scratch_copy(spark, data_dir)
    catalogs = read_catalogs(spark, data_dir)
    build_job = partial(
        loads.load_feed_stream,
        warehouse=warehouse,
        catalogs=catalogs,
        location=_new_state_path(spark),
    )
    backfill(read_feed(spark, data_dir), ROW_ORDER_COLUMN, build_job, in_order=True)
    return read_inserted_tickets(data_dir, warehouse)


def stream_ticket_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the first occurrence and occurrence count of each ticket ID."""
    feed = read_feed(spark, data_dir).select(
        ROW_ORDER_COLUMN, "source_file", "received_at", "record_id"
    )
    build_job = partial(monitors.ticket_copies, location=_new_state_path(spark))
    return backfill(feed, ROW_ORDER_COLUMN, build_job).result()


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return daily data quality metrics, to detect bad deliveries early."""
    required_columns = chain.from_iterable(REQUIRED_VALUES.values())
    feed = read_feed(spark, data_dir).select(
        ROW_ORDER_COLUMN, "received_at", *required_columns
    )
    build_job = partial(monitors.feed_quality, location=_new_state_path(spark))
    return backfill(feed, ROW_ORDER_COLUMN, build_job).result()


def stream_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the facts and return daily booked revenue by sales channel and payment method."""
    warehouse = StoredWarehouse(spark, data_dir)
    keys = (FACTS.key, CHANNEL.foreign_key, PAYMENT.foreign_key)
    facts = warehouse.read(FACTS).select(
        *keys, "fecha_hora_reserva", "precio_ticket_usd"
    )
    build_job = partial(
        monitors.channel_revenue, star=warehouse, location=_new_state_path(spark)
    )
    return backfill(facts, FACTS.key, build_job).result()


def stream_airline_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the facts and return delays and cancellations per airline in sliding 7-day windows."""
    warehouse = StoredWarehouse(spark, data_dir)
    keys = (FACTS.key, AIRLINE.foreign_key, STATUS.foreign_key)
    facts = warehouse.read(FACTS).select(*keys, "fecha_hora_salida", "retraso_min")
    build_job = partial(
        monitors.airline_punctuality, star=warehouse, location=_new_state_path(spark)
    )
    return backfill(facts, FACTS.key, build_job).result()


def stream_booking_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the facts and return each passenger's booking sessions, split on inactivity gaps."""
    columns = (
        FACTS.key,
        PASSENGER.foreign_key,
        "fecha_hora_reserva",
        "precio_ticket_usd",
    )
    facts = StoredWarehouse(spark, data_dir).read(FACTS).select(*columns)
    build_job = partial(booking_sessions, location=_new_state_path(spark))
    return backfill(facts, FACTS.key, build_job).result()


def _new_state_path(spark: SparkSession) -> str:
    return new_scratch_path(spark, "stream")
