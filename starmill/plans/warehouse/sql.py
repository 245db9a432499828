"""DuckDB reference queries that the tests use to verify the warehouse jobs' results."""

from starmill.functions import sql
from starmill.plans.tickets.feed import PRICE_COLUMNS
from starmill.plans.tickets.sql import (
    RAW_TICKET_CTES,
    TICKET_CTES,
    build_ticket_ctes,
    with_airline_names,
)
from starmill.plans.warehouse.checks import MAX_LENGTHS, VALUE_RANGES
from starmill.plans.warehouse.model import (
    DATE_KEY_SOURCE_COLUMNS,
    FOREIGN_KEYS,
    ROLES,
    TABLES,
    VALUE_ROLES,
)

_RULES = (
    ("flight_number", "not_null", "flight_number IS NULL"),
    ("currency", "not_null", "currency IS NULL"),
    ("passenger_id", "uuid", f"NOT {sql.is_uuid('passenger_id')}"),
    *(
        (name, "too_long", f"length({name}) > {max_length}")
        for name, max_length in MAX_LENGTHS.items()
    ),
    *(
        (name, "range", f"{name} < {lo} OR {name} > {hi}")
        for name, (lo, hi) in VALUE_RANGES.items()
    ),
    *((name, "range", f"abs({name}) >= 100000000") for name in PRICE_COLUMNS),
)
_VIOLATIONS = " UNION ALL ".join(
    f"SELECT record_id, '{column}', '{rule}' FROM named WHERE {violation_condition}"
    for column, rule, violation_condition in _RULES
)

# CTEs that filter the clean tickets down to loadable rows. They must follow the ticket CTEs.
SCREENED_TICKET_CTES = f"""
named AS MATERIALIZED ({with_airline_names("clean")}),
violations(record_id, column_name, rule) AS MATERIALIZED ({_VIOLATIONS}),
accepted AS MATERIALIZED (FROM named ANTI JOIN violations USING (record_id)),
loadable AS (
    FROM accepted WHERE airline_code IS NOT NULL AND origin_airport IS NOT NULL
        AND destination_airport IS NOT NULL AND passenger_id IS NOT NULL
)"""

# The primary and business key of every stored row, and the row count of each of the ten tables.
_STORED_KEY_CTES = f"""
stored(tabla, surrogate, business_key) AS MATERIALIZED (
    SELECT 'Fact_Vuelos', vuelo_key, CAST(record_id AS VARCHAR) FROM fact_vuelos
    UNION ALL SELECT 'Dim_Aerolinea', aerolinea_key, codigo_iata FROM dim_aerolinea
    UNION ALL SELECT 'Dim_Aeropuerto', aeropuerto_key, codigo_iata FROM dim_aeropuerto
    UNION ALL SELECT 'Dim_Pasajero', pasajero_key, passenger_id FROM dim_pasajero
    UNION ALL SELECT 'Dim_Fecha', fecha_key, CAST(fecha_key AS VARCHAR) FROM dim_fecha
    UNION ALL SELECT tabla, valor_key, nombre FROM dim_valores
    WHERE tabla IN {tuple(role.dimension.name for role in VALUE_ROLES)}
),
known AS MATERIALIZED (
    SELECT tabla, {sql.trim_and_lower("business_key")} AS folded, min(surrogate) AS surrogate,
        arg_min(business_key, surrogate) AS spelling
    FROM stored GROUP BY ALL
),
sizes AS (
    SELECT tabla, count(surrogate) AS total_registros
    FROM (SELECT unnest({[table.name for table in TABLES]}) AS tabla) LEFT JOIN stored USING (tabla)
    GROUP BY ALL
)"""

_STATUS_JOIN = """
LEFT JOIN dim_valores v ON valor_key = estado_vuelo_key AND tabla = 'Dim_EstadoVuelo'"""


def _build_business_key_expr(source_column: str) -> str:
    if source_column not in DATE_KEY_SOURCE_COLUMNS:
        return source_column
    return f"CAST(CAST(strftime({DATE_KEY_SOURCE_COLUMNS[source_column]}, '%Y%m%d') AS BIGINT) AS VARCHAR)"


def _build_members_cte(tickets: str) -> str:
    members_query = " UNION ".join(
        f"SELECT '{role.dimension.name}', {_build_business_key_expr(role.source)} FROM {tickets} "
        f"WHERE {_build_business_key_expr(role.source)} IS NOT NULL"
        for role in ROLES
    )
    return f"members(tabla, business_key) AS MATERIALIZED ({members_query})"


def _build_first_ticket_subquery(tickets: str, key: str) -> str:
    return f"(FROM {tickets} QUALIFY row_seq = min(row_seq) OVER (PARTITION BY {key}))"


# Left joins from ticket t to each role's stored member, aliased by the role's foreign key.
_DIMENSION_JOINS = " ".join(
    f"LEFT JOIN known {role.foreign_key} ON {role.foreign_key}.tabla = '{role.dimension.name}' "
    f"AND {role.foreign_key}.folded = lower(t.{role.source})"
    for role in ROLES
    if role.dimension.has_surrogate_key
)


def _build_read_back_query(tickets: str) -> str:
    """Build a query for the tickets as read back after a load, given the members in ``known``."""
    canonical_exprs = {
        role.source: f"coalesce({role.foreign_key}.spelling, t.{role.source}) AS {role.source}"
        for role in ROLES
    }
    return f"""
SELECT t.record_id, {canonical_exprs["airline_code"]},
    coalesce(al.nombre, first_of_airline.airline_name) AS airline_name, t.flight_number,
    {canonical_exprs["origin_airport"]}, {canonical_exprs["destination_airport"]}, t.departure_datetime,
    t.arrival_datetime, CAST(t.duration_min AS SMALLINT) AS duration_min, {canonical_exprs["status"]},
    CAST(t.delay_min AS SMALLINT) AS delay_min, {canonical_exprs["aircraft_type"]}, {canonical_exprs["cabin_class"]},
    t.seat, {canonical_exprs["passenger_id"]},
    coalesce(p.genero, first_of_passenger.passenger_gender) AS passenger_gender,
    CAST(if(p.genero IS NULL, first_of_passenger.passenger_age, p.edad) AS SMALLINT)
        AS passenger_age,
    if(p.genero IS NULL, first_of_passenger.passenger_nationality, p.nacionalidad)
        AS passenger_nationality,
    t.booking_datetime, {canonical_exprs["sales_channel"]}, {canonical_exprs["payment_method"]},
    CAST(t.ticket_price AS DECIMAL(10, 2)) AS ticket_price, t.currency,
    CAST(t.ticket_price_usd_est AS DECIMAL(10, 2)) AS ticket_price_usd_est,
    CAST(t.bags_total AS SMALLINT) AS bags_total, CAST(t.bags_checked AS SMALLINT) AS bags_checked,
    if(o.codigo_iata IS NULL, listed_o.ciudad, o.ciudad) AS origin_city,
    if(d.codigo_iata IS NULL, listed_d.ciudad, d.ciudad) AS destination_city
FROM {tickets} t {_DIMENSION_JOINS}
JOIN {_build_first_ticket_subquery("accepted", "airline_code")} first_of_airline
    ON first_of_airline.airline_code = t.airline_code
JOIN {_build_first_ticket_subquery("accepted", "passenger_id")} first_of_passenger
    ON first_of_passenger.passenger_id = t.passenger_id
LEFT JOIN dim_aerolinea al ON al.aerolinea_key = aerolinea_key.surrogate
LEFT JOIN dim_pasajero p ON p.pasajero_key = pasajero_key.surrogate
LEFT JOIN dim_aeropuerto o ON o.aeropuerto_key = aeropuerto_origen_key.surrogate
LEFT JOIN dim_aeropuerto d ON d.aeropuerto_key = aeropuerto_destino_key.surrogate
LEFT JOIN airport_catalog listed_o ON listed_o.codigo_iata = t.origin_airport
LEFT JOIN airport_catalog listed_d ON listed_d.codigo_iata = t.destination_airport"""


FLIGHT_ETL_RUN = f"""
WITH {RAW_TICKET_CTES}, {build_ticket_ctes("delivered")}, {SCREENED_TICKET_CTES},
known AS (SELECT '' AS tabla, '' AS folded, 0 AS surrogate, '' AS spelling WHERE false)
{_build_read_back_query("(FROM loadable WHERE NOT EXISTS (FROM violations))")}"""

NEWLY_LOADED_TICKETS = f"""
WITH {TICKET_CTES}, {SCREENED_TICKET_CTES}, {_STORED_KEY_CTES}
{_build_read_back_query("(FROM loadable ANTI JOIN fact_vuelos USING (record_id))")}"""

STAGED_STAR_SIZES = f"""
WITH {TICKET_CTES}, {_build_members_cte("clean")}
SELECT tabla, count(business_key) AS total_registros
FROM (SELECT unnest({[table.name for table in TABLES]}) AS tabla)
LEFT JOIN (FROM members UNION ALL SELECT 'Fact_Vuelos', '' FROM clean) USING (tabla)
GROUP BY ALL"""

WAREHOUSE_INCREMENTAL_LOAD = f"""
WITH {TICKET_CTES}, {SCREENED_TICKET_CTES}, {_STORED_KEY_CTES}, {_build_members_cte("accepted")},
inserted AS (
    SELECT tabla, lower(business_key) AS folded FROM members
    UNION SELECT 'Fact_Vuelos', CAST(record_id AS VARCHAR) FROM loadable
    EXCEPT SELECT tabla, folded FROM known
)
SELECT tabla, total_registros AS rows_before, count(folded) AS rows_inserted,
    total_registros + count(folded) AS rows_after
FROM sizes LEFT JOIN inserted USING (tabla) GROUP BY tabla, total_registros"""

WAREHOUSE_RESET = f"""
WITH {_STORED_KEY_CTES}
SELECT tabla, total_registros AS rows_before,
    coalesce(len(string_split(members, ',')), 0) AS rows_after, members
FROM sizes LEFT JOIN (VALUES
    ('Dim_EstadoVuelo', 'ON_TIME,DELAYED,CANCELLED'),
    ('Dim_ClaseCabina', 'ECONOMY,PREMIUM_ECONOMY,BUSINESS'),
    ('Dim_CanalVenta', 'APP,WEB,AEROPUERTO,CALL_CENTER,AGENCIA'),
    ('Dim_MetodoPago', 'EFECTIVO,TARJETA,TRANSFERENCIA,PAYPAL,PUNTOS')
) seeds(tabla, members) USING (tabla)"""

WAREHOUSE_DATABASE_LOAD = f"""
WITH {_STORED_KEY_CTES}
SELECT *, CASE WHEN tabla = 'Fact_Vuelos' THEN
    (SELECT CAST(coalesce(sum(precio_ticket_usd), 0) AS DECIMAL(20, 2)) FROM fact_vuelos)
    END AS ingresos_usd
FROM sizes"""

LOAD_VALIDATION = f"""
WITH {_STORED_KEY_CTES}
SELECT *, CASE WHEN tabla = 'Fact_Vuelos' THEN
    (SELECT count(*) FROM fact_vuelos WHERE {" OR ".join(f"{k} IS NULL" for k in FOREIGN_KEYS)})
    END AS filas_con_fk_nula
FROM sizes"""


def _build_constraint_query(
    table: str, from_clause: str, column: str, rule: str, violation_count_expr: str
) -> str:
    return f"""
SELECT '{table}' AS tabla, '{column}' AS column_name, '{rule}' AS rule, count(*) AS rows_checked,
    count(DISTINCT {column}) AS distinct_values, {violation_count_expr} AS violations
FROM {from_clause}"""


def _build_constraint_queries() -> list[str]:
    from_clauses = {table: table.name.lower() for table in TABLES}
    key_columns = {table: (table.key, table.business_key) for table in TABLES}
    for role in VALUE_ROLES:
        from_clauses[role.dimension] = (
            f"dim_valores WHERE tabla = '{role.dimension.name}'"
        )
        key_columns[role.dimension] = ("valor_key", "nombre")

    queries = []
    for table in TABLES:
        for column in dict.fromkeys(key_columns[table]):
            duplicate_count = f"count({column}) - count(DISTINCT {sql.trim_and_lower(f'{column}::VARCHAR')})"
            queries.append(
                _build_constraint_query(
                    table.name, from_clauses[table], column, "unique", duplicate_count
                )
            )
    for role in ROLES:
        member_keys_query = f"SELECT {key_columns[role.dimension][0]} FROM {from_clauses[role.dimension]}"
        orphan_count = f"count(*) FILTER (({role.foreign_key} IN ({member_keys_query})) IS NOT TRUE)"
        queries.append(
            _build_constraint_query(
                "Fact_Vuelos",
                "fact_vuelos",
                role.foreign_key,
                "foreign_key",
                orphan_count,
            )
        )
    for column, condition in (
        ("genero", "genero IN ('M', 'F', 'X')"),
        ("edad", "edad IS NULL OR edad BETWEEN 0 AND 120"),
        ("passenger_id", sql.is_uuid("passenger_id")),
    ):
        failure_count = f"count(*) FILTER (({condition}) IS NOT TRUE)"
        queries.append(
            _build_constraint_query(
                "Dim_Pasajero", "dim_pasajero", column, "check", failure_count
            )
        )
    return queries


WAREHOUSE_CONSTRAINT_CHECK = " UNION ALL ".join(_build_constraint_queries())

AIRLINE_DIMENSION = f"""
WITH {TICKET_CTES}, named AS ({with_airline_names("clean")})
SELECT airline_code AS codigo_iata, airline_name AS nombre
FROM {_build_first_ticket_subquery("named", "airline_code")} WHERE airline_code IS NOT NULL"""

AIRPORT_DIMENSION = f"""
WITH {TICKET_CTES}, {_build_members_cte("clean")}
SELECT business_key AS codigo_iata, nombre, ciudad, pais
FROM members LEFT JOIN airport_catalog c ON c.codigo_iata = business_key
WHERE tabla = 'Dim_Aeropuerto'"""

PASSENGER_DIMENSION = f"""
WITH {TICKET_CTES}
SELECT passenger_id, passenger_gender AS genero, passenger_age AS edad,
    passenger_nationality AS nacionalidad
FROM {_build_first_ticket_subquery("clean", "passenger_id")} WHERE passenger_id IS NOT NULL"""

DATE_DIMENSION = f"""
WITH {TICKET_CTES},
days(d) AS (SELECT DISTINCT unnest([departure_datetime, booking_datetime])::DATE FROM clean)
SELECT strftime(d, '%Y%m%d')::BIGINT AS fecha_key, d AS fecha_completa, year(d)::SMALLINT AS anio,
    month(d)::SMALLINT AS mes, monthname(d) AS nombre_mes, day(d)::SMALLINT AS dia,
    quarter(d)::SMALLINT AS trimestre, dayname(d) AS nombre_dia, isodow(d) > 5 AS es_fin_semana
FROM days"""

VALUE_DIMENSIONS = f"""
WITH {TICKET_CTES}, {_build_members_cte("clean")}
SELECT tabla, business_key AS nombre FROM members
WHERE tabla IN {tuple(role.dimension.name for role in VALUE_ROLES)}"""

NEW_DIMENSION_MEMBERS = f"""
WITH {TICKET_CTES}, {_build_members_cte("clean")}, {_STORED_KEY_CTES}
SELECT m.* FROM members m ANTI JOIN known k ON k.tabla = m.tabla AND folded = lower(business_key)"""

_FOREIGN_KEY_EXPRESSIONS = {
    role.foreign_key: (
        f"{role.foreign_key}.surrogate"
        if role.dimension.has_surrogate_key
        else f"{_build_business_key_expr(role.source)}::BIGINT"
    )
    for role in ROLES
}
_UNRESOLVED_KEY_EXPRESSIONS = ", ".join(
    f"if({key} IS NULL, '{key}', NULL)" for key in sorted(FOREIGN_KEYS)
)

FACT_KEY_RESOLUTION = f"""
WITH {TICKET_CTES}, {_STORED_KEY_CTES},
keyed AS (
    SELECT record_id, {", ".join(f"{_FOREIGN_KEY_EXPRESSIONS[key]} AS {key}" for key in FOREIGN_KEYS)}
    FROM clean t {_DIMENSION_JOINS}
)
SELECT *, concat_ws(',', {_UNRESOLVED_KEY_EXPRESSIONS}) AS unresolved FROM keyed"""

NEW_FACT_KEYS = f"""
WITH {TICKET_CTES}
SELECT record_id, row_seq, source_file,
    row_number() OVER (ORDER BY row_seq) + (SELECT coalesce(max(vuelo_key), 0) FROM fact_vuelos)
    AS vuelo_key
FROM clean ANTI JOIN fact_vuelos USING (record_id)"""

STAR_FLAT_EXPORT = """
SELECT record_id, numero_vuelo, asiento, retraso_min, precio_ticket_usd, al.nombre AS aerolinea,
    o.codigo_iata AS origen, o.ciudad AS ciudad_origen, o.pais AS pais_origen,
    d.codigo_iata AS destino, d.ciudad AS ciudad_destino, d.pais AS pais_destino,
    a.nombre AS aeronave, c.nombre AS clase_cabina, v.nombre AS canal_venta,
    m.nombre AS metodo_pago, e.nombre AS estado_vuelo, passenger_id, genero, edad, nacionalidad,
    s.fecha_completa AS fecha_salida, r.fecha_completa AS fecha_reserva, s.es_fin_semana
FROM fact_vuelos
JOIN dim_aerolinea al USING (aerolinea_key)
JOIN dim_pasajero USING (pasajero_key)
JOIN dim_aeropuerto o ON o.aeropuerto_key = aeropuerto_origen_key
JOIN dim_aeropuerto d ON d.aeropuerto_key = aeropuerto_destino_key
JOIN dim_fecha s ON s.fecha_key = fecha_salida_key
JOIN dim_fecha r ON r.fecha_key = fecha_reserva_key
JOIN dim_valores a ON a.valor_key = aeronave_key AND a.tabla = 'Dim_Aeronave'
JOIN dim_valores c ON c.valor_key = clase_cabina_key AND c.tabla = 'Dim_ClaseCabina'
JOIN dim_valores v ON v.valor_key = canal_venta_key AND v.tabla = 'Dim_CanalVenta'
JOIN dim_valores m ON m.valor_key = metodo_pago_key AND m.tabla = 'Dim_MetodoPago'
JOIN dim_valores e ON e.valor_key = estado_vuelo_key AND e.tabla = 'Dim_EstadoVuelo'"""

TICKET_CONSTRAINT_VIOLATIONS = (
    f"WITH {TICKET_CTES}, {SCREENED_TICKET_CTES} SELECT * FROM violations"
)

LOAD_RECONCILIATION = f"""
WITH {TICKET_CTES}, {SCREENED_TICKET_CTES},
outcomes AS (
    SELECT source_file, ticket_price_usd_est,
        CASE WHEN reason IS NOT NULL THEN reason
            WHEN row_seq NOT IN (SELECT row_seq FROM accepted) THEN 'quarantined'
            WHEN row_seq NOT IN (SELECT row_seq FROM loadable) THEN 'unresolved'
            WHEN record_id IN (SELECT record_id FROM fact_vuelos) THEN 'already_stored'
            ELSE 'inserted' END AS outcome
    FROM judged
)
SELECT source_file, outcome, count(*) AS row_count,
    CAST(coalesce(sum(ticket_price_usd_est), 0) AS DECIMAL(28, 2)) AS usd
FROM outcomes GROUP BY ALL"""

RESENT_TICKET_CHANGES = f"""
WITH {TICKET_CTES}
SELECT record_id, v.nombre AS stored_status, status AS sent_status, asiento AS stored_seat,
    seat AS sent_seat, retraso_min::INTEGER AS stored_delay, delay_min AS sent_delay,
    precio_ticket_usd::DECIMAL(18, 2) AS stored_usd, ticket_price_usd_est AS sent_usd
FROM clean JOIN fact_vuelos USING (record_id) {_STATUS_JOIN}
WHERE v.nombre IS DISTINCT FROM status OR asiento IS DISTINCT FROM seat
    OR retraso_min IS DISTINCT FROM delay_min OR precio_ticket_usd <> ticket_price_usd_est"""

TICKET_CORRECTION_UPSERT = f"""
WITH {TICKET_CTES},
target AS (
    SELECT record_id, v.nombre AS status, asiento AS seat, retraso_min::INTEGER AS delay_min,
        precio_ticket_usd::DECIMAL(18, 2) AS usd
    FROM fact_vuelos {_STATUS_JOIN}
    QUALIFY vuelo_key = max(vuelo_key) OVER (PARTITION BY record_id)
),
sent AS (
    SELECT j.record_id, j.status, j.seat, j.delay_min, j.ticket_price_usd_est AS usd
    FROM judged j JOIN ticket_feed USING (row_seq) WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY j.record_id ORDER BY received_at DESC, row_seq DESC) = 1
),
changed AS (FROM sent EXCEPT FROM target)
SELECT *, if(record_id IN (SELECT record_id FROM target), 'updated', 'inserted') AS action
FROM changed
UNION ALL SELECT *, 'unchanged' FROM target ANTI JOIN changed USING (record_id)"""

PASSENGER_ATTRIBUTE_HISTORY = f"""
WITH {TICKET_CTES},
ordered AS (
    SELECT *, (passenger_gender, passenger_age, passenger_nationality) AS attributes,
        row_number() OVER (PARTITION BY passenger_id ORDER BY booking_datetime, record_id) AS n,
        count(*) OVER (PARTITION BY passenger_id) AS total
    FROM clean WHERE passenger_id IS NOT NULL
),
starts AS (
    FROM ordered
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY passenger_id ORDER BY n)
)
SELECT passenger_id, row_number() OVER w AS version, passenger_gender AS genero,
    passenger_age AS edad, passenger_nationality AS nacionalidad, booking_datetime AS valid_from,
    lead(booking_datetime) OVER w AS valid_to, coalesce(lead(n) OVER w, total + 1) - n AS tickets
FROM starts WINDOW w AS (PARTITION BY passenger_id ORDER BY n)"""

_FACT_REFERENCES = " UNION ALL ".join(
    f"SELECT '{role.dimension.name}', {role.foreign_key} FROM fact_vuelos"
    for role in ROLES
)
_CATALOG_ATTRIBUTE_PAIRS = " UNION ALL ".join(
    f"""
    SELECT '{table}', {key}, c.codigo_iata, '{name}', d.{name}, c.{name}
    FROM {table} d JOIN {catalog} c ON c.codigo_iata = upper({sql.trim_whitespace("d.codigo_iata")})"""
    for table, key, catalog, attributes in (
        ("Dim_Aerolinea", "aerolinea_key", "airline_catalog", ["nombre"]),
        (
            "Dim_Aeropuerto",
            "aeropuerto_key",
            "airport_catalog",
            ["nombre", "ciudad", "pais"],
        ),
    )
    for name in attributes
)

CATALOG_DRIFT = f"""
WITH pointers(tabla, member_key) AS ({_FACT_REFERENCES}),
pairs(tabla, member_key, codigo_iata, column_name, stored_value, catalog_value) AS ({_CATALOG_ATTRIBUTE_PAIRS})
SELECT *,
    (SELECT count(*) FROM pointers u WHERE u.tabla = p.tabla AND u.member_key = p.member_key)
    AS uses
FROM pairs p WHERE stored_value IS DISTINCT FROM catalog_value"""

UNUSED_DIMENSION_MEMBERS = f"""
WITH {_STORED_KEY_CTES}, pointers(tabla, member_key) AS ({_FACT_REFERENCES})
SELECT tabla, surrogate AS member_key, business_key
FROM stored s ANTI JOIN pointers u ON u.tabla = s.tabla AND u.member_key = s.surrogate
WHERE s.tabla <> 'Fact_Vuelos'"""

FLIGHT_TOTALS = f"""
WITH {TICKET_CTES}, {SCREENED_TICKET_CTES},
sold(batch, code, number, departure, price) AS (
    SELECT 1, codigo_iata, numero_vuelo, fecha_hora_salida, precio_ticket_usd
    FROM fact_vuelos JOIN dim_aerolinea USING (aerolinea_key)
    UNION ALL
    SELECT 2, airline_code, flight_number, departure_datetime, ticket_price_usd_est
    FROM loadable WHERE record_id NOT IN (SELECT record_id FROM fact_vuelos)
),
flights AS (
    SELECT upper({sql.trim_whitespace("code")}) AS airline_code,
        upper({sql.trim_whitespace("number")}) AS flight_number, departure::DATE AS departure_day,
        min(batch) AS first_batch, count(*) AS tickets, sum(price)::DECIMAL(20, 2) AS usd
    FROM sold GROUP BY ALL
)
SELECT airline_code, flight_number, departure_day,
    row_number() OVER (ORDER BY first_batch, airline_code, flight_number, departure_day)
    AS flight_key, first_batch, tickets, usd
FROM flights"""

MAINTENANCE_SUMMARY = f"""
WITH unused AS MATERIALIZED ({UNUSED_DIMENSION_MEMBERS}),
drifted AS (
    SELECT tabla, member_key, count(*) FILTER (length(catalog_value)
        > if(tabla = 'Dim_Aeropuerto' AND column_name = 'nombre', 150, 100)) > 0 AS refused
    FROM ({CATALOG_DRIFT}) ANTI JOIN unused USING (tabla, member_key) GROUP BY tabla, member_key
),
counted AS (
    SELECT tabla, total_registros AS rows_before,
        (SELECT count(*) FROM unused WHERE tabla = t.tabla) AS rows_removed,
        (SELECT count(*) FROM drifted WHERE tabla = t.tabla AND NOT refused) AS rows_updated,
        (SELECT count(*) FROM drifted WHERE tabla = t.tabla AND refused) AS rows_refused,
        ingresos_usd
    FROM ({WAREHOUSE_DATABASE_LOAD}) t
)
SELECT * EXCLUDE (ingresos_usd), rows_before - rows_removed AS rows_after, ingresos_usd
FROM counted"""
