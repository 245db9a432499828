"""Streaming aggregations over raw tickets and facts.

None of them sets a watermark, because files can arrive weeks late and must still be counted. The
aggregates are order-independent, and each batch is partially aggregated before the state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.cleaning import require_values
from starmill.plans.reports.measures import (
    with_airline_and_status,
    with_channel_and_payment,
)
from starmill.plans.tickets.cleaning import (
    REQUIRED_VALUES,
    read_ids,
    read_prices,
    read_times,
)
from starmill.plans.tickets.feed import ROW_ORDER_COLUMN
from starmill.plans.warehouse.model import CANCELLED, DELAYED
from starmill.schema import Star
from starmill.streaming.tables import StreamJob, build_aggregation_job


def ticket_copies(feed: DataFrame, location: str) -> StreamJob:
    """Track each valid ticket id's first row and file, occurrence count and receipt time range.

    The state has one row per id, so use the RocksDB state store for large feeds.
    """
    valid_df, _ = require_values(read_ids(feed), ["record_id"], "bad_id")
    duplicate_stats = valid_df.groupBy("record_id").agg(
        F.min(ROW_ORDER_COLUMN).alias("first_row_seq"),
        F.min_by("source_file", ROW_ORDER_COLUMN).alias("source_file"),
        F.count("*").alias("copies"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return build_aggregation_job(duplicate_stats, ["record_id"], location)


def feed_quality(feed: DataFrame, location: str) -> StreamJob:
    """Count total rows, rows with each error type and valid rows per day received."""
    error_conditions = {
        error_type: " OR ".join(f"{name} IS NULL" for name in columns)
        for error_type, columns in REQUIRED_VALUES.items()
    }
    parsed_df = read_prices(read_times(read_ids(feed), REQUIRED_VALUES["bad_date"]))
    counts = parsed_df.groupBy(
        F.col("received_at").cast("date").alias("received_day")
    ).agg(
        F.count("*").alias("rows_received"),
        *(
            F.expr(f"count_if({condition}) AS {error_type}s")
            for error_type, condition in error_conditions.items()
        ),
        F.expr(
            f"count_if(NOT ({' OR '.join(error_conditions.values())})) AS valid_rows"
        ),
    )
    return build_aggregation_job(counts, ["received_day"], location)


def channel_revenue(facts: DataFrame, star: Star, location: str) -> StreamJob:
    """Aggregate ticket count and USD revenue by booking day, sales channel and payment method."""
    keys = ["booking_day", "canal_venta", "metodo_pago"]
    sales = (
        with_channel_and_payment(facts, star)
        .withColumn("booking_day", F.col("fecha_hora_reserva").cast("date"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("total_transacciones"),
            F.sum("precio_ticket_usd").alias("ingresos_totales_usd"),
        )
    )
    return build_aggregation_job(sales, keys, location)


def airline_punctuality(
    facts: DataFrame, star: Star, location: str, days: int = 7
) -> StreamJob:
    """Aggregate delays and cancellations per airline over ``days``-day windows that slide daily."""
    status = F.col("status")
    window = F.window("fecha_hora_salida", f"{days} days", "1 day")
    windowed_stats = (
        with_airline_and_status(facts, star)
        .withColumn("window_start", window["start"].cast("date"))
        .groupBy("window_start", "aerolinea")
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(status == DELAYED).alias("delayed"),
            F.count_if(status == CANCELLED).alias("cancelled"),
            F.avg(F.when(status != CANCELLED, F.col("retraso_min"))).alias(
                "mean_delay_min"
            ),
        )
    )
    return build_aggregation_job(
        windowed_stats, ["window_start", "aerolinea"], location
    )
