"""DuckDB reference queries that the tests use to verify the streaming jobs' final results."""

from starmill.plans.reports.sql import (
    FACTS_WITH_AIRLINE_AND_STATUS,
    FACTS_WITH_CHANNEL_AND_PAYMENT,
    REVENUE,
)
from starmill.plans.tickets.feed import FEED_COLUMNS
from starmill.plans.tickets.sql import (
    CHECKED_TICKET_FILE_CTES,
    TICKET_CTES,
    build_ticket_ctes,
)
from starmill.plans.warehouse.sql import SCREENED_TICKET_CTES
from starmill.sources.sql import cells

FACTS_LOADED_PER_FILE = f"""
WITH {CHECKED_TICKET_FILE_CTES},
landed AS (FROM checked WHERE folder IN ('agencies', 'tickets')),
arrived AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY folder, file_name, row_no) AS row_seq,
        folder || '/' || file_name AS source_file, {cells(FEED_COLUMNS)}
    FROM csv_rows JOIN landed USING (folder, file_name) WHERE usable
),
{build_ticket_ctes("arrived")}, {SCREENED_TICKET_CTES}
SELECT folder, file_name, usable, count(record_id) AS facts_inserted,
    CAST(coalesce(sum(ticket_price_usd_est), 0) AS DECIMAL(20, 2)) AS usd_inserted
FROM landed LEFT JOIN loadable ON source_file = folder || '/' || file_name GROUP BY ALL"""

TICKET_COPIES = f"""
WITH {TICKET_CTES}
SELECT t.record_id, min(row_seq) AS first_row_seq, arg_min(t.source_file, row_seq) AS source_file,
    count(*) AS copies, min(received_at) AS first_received, max(received_at) AS last_received
FROM typed t JOIN ticket_feed USING (row_seq) WHERE t.record_id IS NOT NULL GROUP BY ALL"""

DAILY_FEED_QUALITY = f"""
WITH {TICKET_CTES}
SELECT received_at::DATE AS received_day, count(*) AS rows_received,
    count(*) FILTER (j.record_id IS NULL) AS bad_ids,
    count(*) FILTER (j.departure_datetime IS NULL OR j.booking_datetime IS NULL) AS bad_dates,
    count(*) FILTER (j.ticket_price IS NULL OR j.ticket_price_usd_est IS NULL) AS bad_prices,
    count(*) FILTER (fault IS NULL) AS valid_rows
FROM judged j JOIN ticket_feed USING (row_seq) GROUP BY ALL"""

DAILY_CHANNEL_REVENUE = f"""
SELECT fecha_hora_reserva::DATE AS booking_day, ch.nombre AS canal_venta, pm.nombre AS metodo_pago,
    count(*) AS total_transacciones, {REVENUE} AS ingresos_totales_usd
FROM {FACTS_WITH_CHANNEL_AND_PAYMENT} GROUP BY ALL"""

WEEKLY_AIRLINE_DELAYS = f"""
WITH windowed AS (
    SELECT fecha_hora_salida::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start,
        al.nombre AS aerolinea, st.nombre AS status, retraso_min
    FROM {FACTS_WITH_AIRLINE_AND_STATUS}
)
SELECT window_start, aerolinea, count(*) AS tickets,
    count(*) FILTER (status = 'DELAYED') AS delayed,
    count(*) FILTER (status = 'CANCELLED') AS cancelled,
    avg(retraso_min) FILTER (status <> 'CANCELLED') AS mean_delay_min
FROM windowed GROUP BY ALL"""

BOOKING_SESSIONS = f"""
WITH marked AS (
    SELECT *, (fecha_hora_reserva <= INTERVAL 30 MINUTE + lag(fecha_hora_reserva) OVER (
        PARTITION BY pasajero_key ORDER BY fecha_hora_reserva)) IS NOT TRUE AS starts
    FROM fact_vuelos
),
numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY pasajero_key ORDER BY fecha_hora_reserva) AS n
    FROM marked
)
SELECT pasajero_key, min(fecha_hora_reserva) AS first_booking,
    max(fecha_hora_reserva) AS last_booking, count(*) AS tickets, {REVENUE} AS usd
FROM numbered GROUP BY pasajero_key, n"""
