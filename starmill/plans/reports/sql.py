"""The reports stated in DuckDB's SQL, which the tests compare them with."""

from starmill.functions.sql import ratio
from starmill.plans.tickets.sql import TICKET_CTES
from starmill.plans.warehouse.sql import SCREENED_TICKET_CTES

REVENUE = "CAST(sum(precio_ticket_usd) AS DECIMAL(20, 2))"
FACTS_WITH_AIRLINE_AND_STATUS = """fact_vuelos
JOIN dim_aerolinea al USING (aerolinea_key)
JOIN dim_valores st ON st.valor_key = estado_vuelo_key AND st.tabla = 'Dim_EstadoVuelo'"""
FACTS_WITH_CHANNEL_AND_PAYMENT = """fact_vuelos
JOIN dim_valores ch ON ch.valor_key = canal_venta_key AND ch.tabla = 'Dim_CanalVenta'
JOIN dim_valores pm ON pm.valor_key = metodo_pago_key AND pm.tabla = 'Dim_MetodoPago'"""

_FACTS_WITH_AIRPORTS = """fact_vuelos
JOIN dim_aeropuerto o ON o.aeropuerto_key = aeropuerto_origen_key
JOIN dim_aeropuerto d ON d.aeropuerto_key = aeropuerto_destino_key"""
_MEAN_PRICE = ratio("sum(precio_ticket_usd)", "count(*)", 10, 2)

TOP_DESTINATIONS = """
SELECT codigo_iata AS destino, ciudad, pais, count(*) AS total_vuelos
FROM fact_vuelos JOIN dim_aeropuerto ON aeropuerto_key = aeropuerto_destino_key
GROUP BY ALL ORDER BY total_vuelos DESC, destino LIMIT 5"""

GENDER_DISTRIBUTION = f"""
SELECT genero, count(*) AS total_vuelos,
    {ratio("100 * count(*)", "sum(count(*)) OVER ()", 5, 2)} AS porcentaje
FROM fact_vuelos JOIN dim_pasajero USING (pasajero_key)
GROUP BY genero ORDER BY total_vuelos DESC, genero"""

AIRLINE_DELAYS = f"""
SELECT al.nombre AS aerolinea, count(*) AS vuelos_operados,
    count(*) FILTER (st.nombre = 'DELAYED') AS vuelos_retrasados,
    {ratio("sum(retraso_min)", "count(retraso_min)", 6, 1)} AS retraso_promedio_min,
    max(retraso_min) AS retraso_maximo_min
FROM {FACTS_WITH_AIRLINE_AND_STATUS} WHERE st.nombre <> 'CANCELLED'
GROUP BY al.nombre ORDER BY retraso_promedio_min DESC NULLS LAST, aerolinea"""

REVENUE_BY_CHANNEL_PAYMENT = f"""
SELECT ch.nombre AS canal_venta, pm.nombre AS metodo_pago, count(*) AS total_transacciones,
    {REVENUE} AS ingresos_totales_usd, {_MEAN_PRICE} AS ticket_promedio_usd
FROM {FACTS_WITH_CHANNEL_AND_PAYMENT}
GROUP BY ALL ORDER BY ingresos_totales_usd DESC, canal_venta, metodo_pago"""

CANCELLATION_RATE = f"""
SELECT *, {ratio("100 * vuelos_cancelados", "total_vuelos_vendidos", 5, 2)} AS tasa_cancelacion_pct
FROM (
    SELECT al.nombre AS aerolinea, count(*) AS total_vuelos_vendidos,
        count(*) FILTER (st.nombre = 'CANCELLED') AS vuelos_cancelados
    FROM {FACTS_WITH_AIRLINE_AND_STATUS} GROUP BY ALL
)
ORDER BY tasa_cancelacion_pct DESC, aerolinea"""

TOP_NATIONALITIES = """
SELECT nacionalidad, count(DISTINCT pasajero_key) AS pasajeros_unicos,
    count(*) AS total_vuelos_comprados
FROM fact_vuelos JOIN dim_pasajero USING (pasajero_key)
GROUP BY ALL ORDER BY total_vuelos_comprados DESC, nacionalidad NULLS LAST LIMIT 5"""

MONTHLY_TREND = f"""
SELECT anio, mes, nombre_mes, count(*) AS total_vuelos, {REVENUE} AS ingresos_usd
FROM fact_vuelos JOIN dim_fecha ON fecha_key = fecha_salida_key
GROUP BY ALL ORDER BY anio, mes, nombre_mes"""

TOP_ROUTES = f"""
SELECT o.codigo_iata || ' -> ' || d.codigo_iata AS ruta, count(*) AS total_vuelos,
    {REVENUE} AS ingresos_totales_usd, {_MEAN_PRICE} AS ticket_promedio_usd
FROM {_FACTS_WITH_AIRPORTS} GROUP BY ALL ORDER BY ingresos_totales_usd DESC, ruta LIMIT 10"""

MONTHLY_TREND_AFTER_LOAD = f"""
WITH {TICKET_CTES}, {SCREENED_TICKET_CTES},
sales AS (
    SELECT fecha_salida_key, precio_ticket_usd FROM fact_vuelos
    UNION ALL
    SELECT strftime(departure_datetime, '%Y%m%d')::BIGINT, ticket_price_usd_est
    FROM loadable ANTI JOIN fact_vuelos USING (record_id)
),
days(d) AS (SELECT DISTINCT unnest([departure_datetime, booking_datetime])::DATE FROM accepted),
calendar AS (
    SELECT fecha_key, anio, mes, nombre_mes FROM dim_fecha
    UNION ALL
    SELECT strftime(d, '%Y%m%d')::BIGINT, year(d)::SMALLINT, month(d)::SMALLINT, monthname(d)
    FROM days ANTI JOIN dim_fecha ON fecha_key = strftime(d, '%Y%m%d')::BIGINT
)
SELECT anio, mes, nombre_mes, count(*) AS total_vuelos, {REVENUE} AS ingresos_usd
FROM sales JOIN calendar ON fecha_key = fecha_salida_key GROUP BY ALL"""

BOOKING_LEAD_TIME = """
SELECT ch.nombre AS canal_venta, cb.nombre AS clase_cabina, count(*) AS tickets,
    avg(s.fecha_completa - r.fecha_completa) AS mean_lead_days,
    median(s.fecha_completa - r.fecha_completa) AS median_lead_days
FROM fact_vuelos
JOIN dim_fecha s ON s.fecha_key = fecha_salida_key
JOIN dim_fecha r ON r.fecha_key = fecha_reserva_key
JOIN dim_valores ch ON ch.valor_key = canal_venta_key AND ch.tabla = 'Dim_CanalVenta'
JOIN dim_valores cb ON cb.valor_key = clase_cabina_key AND cb.tabla = 'Dim_ClaseCabina'
GROUP BY ALL"""

REVENUE_CALENDAR_ROLLUP = f"""
SELECT CASE grouping(anio, trimestre, mes)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS level,
    anio, trimestre, mes, count(*) AS total_vuelos,
    count(DISTINCT pasajero_key) AS pasajeros_unicos, {REVENUE} AS ingresos_usd
FROM fact_vuelos JOIN dim_fecha ON fecha_key = fecha_salida_key
GROUP BY ROLLUP (anio, trimestre, mes) HAVING count(*) > 0"""

EXCHANGE_RATE_OUTLIERS = f"""
WITH rates AS (
    SELECT record_id, moneda_original,
        date_trunc('month', fecha_hora_reserva)::DATE AS booking_month,
        {ratio("precio_ticket_original", "precio_ticket_usd", 18, 6)} AS rate
    FROM fact_vuelos WHERE precio_ticket_original > 0 AND precio_ticket_usd > 0
),
medians AS (
    SELECT moneda_original, booking_month,
        list(rate ORDER BY rate)[(count(*) + 1) // 2] AS median_rate
    FROM rates GROUP BY ALL
)
SELECT rates.*, median_rate FROM rates JOIN medians USING (moneda_original, booking_month)
WHERE abs(rate - median_rate) * 10 > median_rate"""

AIRLINE_TOP_ROUTES = f"""
WITH routes AS (
    SELECT al.nombre AS aerolinea, o.codigo_iata || ' -> ' || d.codigo_iata AS ruta,
        count(*) AS total_vuelos, {REVENUE} AS ingresos_totales_usd
    FROM {_FACTS_WITH_AIRPORTS} JOIN dim_aerolinea al USING (aerolinea_key) GROUP BY ALL
)
SELECT aerolinea,
    row_number() OVER (PARTITION BY aerolinea ORDER BY ingresos_totales_usd DESC, ruta)::INTEGER
    AS posicion,
    ruta, total_vuelos, ingresos_totales_usd,
    {ratio("100 * total_vuelos", "sum(total_vuelos) OVER (PARTITION BY aerolinea)", 5, 2)}
    AS porcentaje
FROM routes QUALIFY posicion <= 10"""

ROUTE_FLIGHT_TIMES = f"""
WITH flown AS (
    SELECT o.codigo_iata AS origen, d.codigo_iata AS destino, duracion_min,
        date_sub('minute', fecha_hora_salida, fecha_hora_llegada) AS elapsed
    FROM {_FACTS_WITH_AIRPORTS} WHERE fecha_hora_llegada IS NOT NULL
)
SELECT origen, destino, count(*) AS tickets, avg(elapsed) AS mean_minutes,
    median(elapsed) AS median_minutes, count(*) FILTER (duracion_min <> elapsed) AS mismatches
FROM flown GROUP BY ALL"""


def _build_cheapest_path_ctes(links: str) -> str:
    """Common table expressions: ``links`` and the best ``paths`` over them."""
    return f"""RECURSIVE links(origen, destino, cost) AS MATERIALIZED ({links}),
paths(origen, destino, cost, legs) USING KEY (origen, destino) AS (
    SELECT origen, destino, cost::DECIMAL(20, 2), 1 FROM links WHERE origen <> destino
    UNION ALL
    SELECT p.origen, l.destino, p.cost + l.cost, p.legs + 1
    FROM paths p
    JOIN links l ON l.origen = p.destino AND l.destino <> p.origen
    LEFT JOIN recurring.paths best ON best.origen = p.origen AND best.destino = l.destino
    WHERE best.cost IS NULL OR p.cost + l.cost < best.cost
    QUALIFY row_number() OVER (PARTITION BY p.origen, l.destino ORDER BY p.cost + l.cost) = 1
)"""


_ROUTE_EDGES = (
    f"SELECT DISTINCT o.codigo_iata, d.codigo_iata, 1 FROM {_FACTS_WITH_AIRPORTS}"
)
_FARE_EDGES = f"""
    SELECT o.codigo_iata, d.codigo_iata, {_MEAN_PRICE}
    FROM {_FACTS_WITH_AIRPORTS} WHERE precio_ticket_usd > 0 GROUP BY ALL"""

ROUTE_FEWEST_LEGS = f"WITH {_build_cheapest_path_ctes(_ROUTE_EDGES)} SELECT origen, destino, legs FROM paths"

CHEAPEST_CONNECTIONS = f"""
WITH {_build_cheapest_path_ctes(_FARE_EDGES)}
SELECT origen, destino, paths.cost AS cheapest_usd, legs, links.cost AS direct_usd
FROM paths LEFT JOIN links USING (origen, destino)"""

PASSENGER_COHORT_RETENTION = f"""
WITH flights AS (
    SELECT *, date_trunc('month', min(fecha_hora_salida) OVER (PARTITION BY pasajero_key))::DATE
        AS cohort_month
    FROM fact_vuelos
),
cells AS (
    SELECT cohort_month,
        date_diff('month', cohort_month, fecha_hora_salida)::INTEGER AS months_since,
        count(DISTINCT pasajero_key) AS passengers, {REVENUE} AS ingresos_usd
    FROM flights GROUP BY ALL
)
SELECT c.*, {ratio("100 * c.passengers", "opening.passengers", 5, 2)} AS retention_pct
FROM cells c
JOIN cells opening ON opening.cohort_month = c.cohort_month AND opening.months_since = 0"""

PASSENGER_JOURNEYS = f"""
WITH legs AS (
    SELECT *, row_number() OVER w AS n,
        (aeropuerto_origen_key = lag(aeropuerto_destino_key) OVER w AND fecha_hora_salida
            BETWEEN lag(fecha_hora_llegada) OVER w
            AND lag(fecha_hora_llegada) OVER w + INTERVAL 24 HOUR) IS NOT TRUE AS starts
    FROM fact_vuelos
    WINDOW w AS (PARTITION BY pasajero_key ORDER BY fecha_hora_salida, record_id, vuelo_key)
),
numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY pasajero_key ORDER BY n) AS journey FROM legs
)
SELECT first(record_id ORDER BY n) AS first_record_id, pasajero_key,
    first(aeropuerto_origen_key ORDER BY n) AS aeropuerto_origen_key,
    last(aeropuerto_destino_key ORDER BY n) AS aeropuerto_destino_key,
    min(fecha_hora_salida) AS departs, last(fecha_hora_llegada ORDER BY n) AS arrives,
    count(*) AS legs, {REVENUE} AS usd
FROM numbered GROUP BY pasajero_key, journey"""

BOOKING_CONFLICTS = """
WITH flown AS (
    FROM fact_vuelos WHERE estado_vuelo_key NOT IN (
        SELECT valor_key FROM dim_valores WHERE tabla = 'Dim_EstadoVuelo' AND nombre = 'CANCELLED')
)
FROM (
    SELECT vuelo_key, record_id, pasajero_key,
        (SELECT count(*) FROM flown b
            WHERE b.vuelo_key <> a.vuelo_key AND b.aerolinea_key = a.aerolinea_key
                AND b.numero_vuelo = a.numero_vuelo AND b.fecha_hora_salida = a.fecha_hora_salida
                AND b.asiento = a.asiento AND b.asiento <> '') AS same_seat,
        (SELECT count(*) FROM flown b
            WHERE b.vuelo_key <> a.vuelo_key AND b.pasajero_key = a.pasajero_key
                AND a.fecha_hora_salida < a.fecha_hora_llegada
                AND b.fecha_hora_salida < b.fecha_hora_llegada
                AND a.fecha_hora_salida < b.fecha_hora_llegada
                AND b.fecha_hora_salida < a.fecha_hora_llegada) AS overlapping
    FROM flown a
)
WHERE same_seat > 0 OR overlapping > 0"""
