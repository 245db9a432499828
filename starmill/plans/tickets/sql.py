"""DuckDB reference queries that the tests compare the ticket jobs' results against."""

from starmill.functions import sql
from starmill.plans.tickets.feed import (
    CATEGORY_COLUMNS,
    CODE_COLUMNS,
    FEED_COLUMNS,
    PRICE_COLUMNS,
    TIME_COLUMNS,
    ZERO_FILL_COLUMNS,
)
from starmill.sources.sql import CSV_TABLES, cells, build_file_validation_cte

FEED_COLUMN_LIST = ", ".join(FEED_COLUMNS)

_SLASHED = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
_HYPHENED = "[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}"
_CLOCK_24 = " ([01]?[0-9]|2[0-3]):[0-9]{1,2}"
_CLOCK_12 = " (0?[1-9]|1[0-2]):[0-9]{1,2} [AP]M"
_TIME_PATTERNS = (
    (_SLASHED + _CLOCK_24, "%d/%m/%Y %H:%M"),
    (_HYPHENED + _CLOCK_12, "%m-%d-%Y %I:%M %p"),
    (_HYPHENED + _CLOCK_24, "%m-%d-%Y %H:%M"),
    (_HYPHENED + _CLOCK_24, "%d-%m-%Y %H:%M"),
    (_SLASHED + _CLOCK_24, "%m/%d/%Y %H:%M"),
    (_SLASHED + _CLOCK_12, "%d/%m/%Y %I:%M %p"),
)


def _build_timestamp_candidates(normalized_expr: str) -> str:
    return ", ".join(
        sql.parse_timestamp(normalized_expr, *pattern) for pattern in _TIME_PATTERNS
    )


def _normalize_code(column: str) -> str:
    return f"upper({sql.trim_whitespace(sql.nullify_placeholders(column))})"


def build_ticket_ctes(feed_table: str) -> str:
    """Build the CTEs that parse (``typed``), validate (``judged``) and filter (``clean``) a feed."""
    column_exprs = {
        "record_id": sql.parse_whole_number("record_id"),
        "airline_name": sql.nullify_placeholders("airline_name"),
        "passenger_id": sql.trim_and_lower(sql.nullify_placeholders("passenger_id")),
        "gender": _normalize_code("passenger_gender"),
        "age": sql.number("passenger_age"),
        "duration_min": sql.parse_truncated_number("duration_min"),
        **{
            name: f"coalesce({sql.parse_truncated_number(name)}, 0)"
            for name in ZERO_FILL_COLUMNS
        },
        **{name: _normalize_code(name) for name in CODE_COLUMNS},
        **{
            name: f"coalesce({_normalize_code(name)}, 'SIN_DATO')"
            for name in CATEGORY_COLUMNS
        },
        **{
            name: f"coalesce({_build_timestamp_candidates(f'tidy_{name}')})"
            for name in TIME_COLUMNS
        },
        **{name: sql.parse_amount(name) for name in PRICE_COLUMNS},
    }
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in column_exprs.items())
    normalized_times = ", ".join(
        f"upper({sql.collapse_whitespace(name)}) AS tidy_{name}"
        for name in TIME_COLUMNS
    )
    return f"""
parsed AS MATERIALIZED (SELECT row_seq, source_file, raw, {select_list} FROM (
    SELECT *, struct_pack({FEED_COLUMN_LIST}) AS raw, {normalized_times} FROM {feed_table}
)),
typed AS (
    SELECT * REPLACE (
            CASE WHEN arrival_datetime < departure_datetime THEN NULL ELSE arrival_datetime END
            AS arrival_datetime),
        parsed.arrival_datetime < departure_datetime AS early,
        CASE WHEN age BETWEEN 0 AND 120 THEN TRY_CAST(trunc(age) AS INTEGER) END AS passenger_age,
        CASE WHEN gender IN ('M', 'MASCULINO') THEN 'M'
            WHEN gender IN ('F', 'FEMENINO') THEN 'F' ELSE 'X' END AS passenger_gender,
        coalesce('n' || record_id, 't' || {sql.nullify_placeholders("raw.record_id")}) AS identity
    FROM parsed
),
judged AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY identity) AS copies,
        CASE WHEN record_id IS NULL THEN 'bad_id'
            WHEN departure_datetime IS NULL OR booking_datetime IS NULL THEN 'bad_date'
            WHEN ticket_price IS NULL OR ticket_price_usd_est IS NULL THEN 'bad_price' END AS fault,
        CASE WHEN row_seq > min(row_seq) OVER (PARTITION BY identity) THEN 'duplicate'
            ELSE fault END AS reason
    FROM typed
),
clean AS (SELECT row_seq, source_file, {FEED_COLUMN_LIST} FROM judged WHERE reason IS NULL)"""


def with_airline_names(tickets_table: str) -> str:
    """Build a query that returns the tickets with standardized airline names."""
    fallback_name = sql.title_case(sql.trim_whitespace("airline_name"))
    return f"""
    SELECT t.* REPLACE (coalesce(nombre, {fallback_name}, airline_code) AS airline_name)
    FROM {tickets_table} t LEFT JOIN airline_catalog ON codigo_iata = airline_code"""


TICKET_CTES = build_ticket_ctes("ticket_feed")
CHECKED_TICKET_FILE_CTES = f"{CSV_TABLES}, {build_file_validation_cte(FEED_COLUMNS)}"

# The `delivered` CTE holds the sales offices' rows, and is empty if any of their files is invalid.
RAW_TICKET_CTES = f"""{CHECKED_TICKET_FILE_CTES},
delivered AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY file_name, row_no) AS row_seq, file_name AS source_file,
        row_no, {cells(FEED_COLUMNS)}
    FROM csv_rows
    WHERE folder = 'tickets' AND NOT EXISTS (FROM checked WHERE folder = 'tickets' AND NOT usable)
)"""

_DEFAULTED_VALUES = " UNION ALL ".join(
    f"""SELECT source_file, record_id, '{name}', 'defaulted', raw.{name}
    FROM dated WHERE {sql.nullify_placeholders(f"raw.{name}")} IS NULL"""
    for name in CATEGORY_COLUMNS
)
_REPAIR_CTES = f"""
dated AS (FROM judged WHERE reason IS NULL OR reason = 'bad_price'),
repairs(source_file, record_id, column_name, rule, raw_value) AS (
    SELECT source_file, record_id, 'arrival_datetime', 'early_arrival', raw.arrival_datetime
    FROM dated WHERE early
    UNION ALL
    SELECT source_file, record_id, 'passenger_age', 'age_out_of_range', raw.passenger_age
    FROM judged
    WHERE reason IS NULL AND age NOT BETWEEN 0 AND 120
        AND TRY_CAST(trunc(age) AS INTEGER) IS NOT NULL
    UNION ALL {_DEFAULTED_VALUES}
)"""

CSV_FILE_CHECK = f"""
WITH {CHECKED_TICKET_FILE_CTES} SELECT * FROM checked WHERE folder IN ('tickets', 'agencies')"""

CSV_UNION_PROFILE = f"""
WITH {CSV_TABLES},
names AS (
    SELECT column_name, count(DISTINCT file_name) AS files
    FROM (SELECT file_name, unnest(header) AS column_name FROM csv_files WHERE folder = 'tickets')
    GROUP BY ALL
),
united AS (
    SELECT column_name, files, row_no,
        {sql.nullify_placeholders("fields[list_position(header, column_name)]")} AS cell
    FROM names LEFT JOIN csv_rows ON folder = 'tickets'
)
SELECT column_name, files, count(row_no) AS total_rows, count(row_no) - count(cell) AS null_cells,
    CAST(max(length(cell)) AS INTEGER) AS longest
FROM united GROUP BY ALL"""

FLIGHT_EXTRACT = f"""
WITH {RAW_TICKET_CTES}
SELECT source_file, row_no, {FEED_COLUMN_LIST} FROM delivered
QUALIFY row_seq = min(row_seq) OVER (
    PARTITION BY coalesce('n' || {sql.parse_whole_number("record_id")}, 't' || record_id))"""

CLEAN_FLIGHTS = f"WITH {TICKET_CTES} {with_airline_names('clean')}"

TICKET_PLACEHOLDERS = f"""
SELECT row_seq, {", ".join(f"{sql.nullify_placeholders(name)} AS {name}" for name in FEED_COLUMNS)}
FROM ticket_feed"""

TICKET_DEDUP = f"""
WITH {TICKET_CTES}
SELECT row_seq, source_file, raw.*, copies FROM judged WHERE reason IS DISTINCT FROM 'duplicate'"""

TICKET_NUMBERS = f"""
WITH {TICKET_CTES}
SELECT row_seq, record_id, duration_min, delay_min, passenger_age, bags_total, bags_checked
FROM typed"""

TICKET_TIMES = (
    f"WITH {TICKET_CTES} SELECT row_seq, {', '.join(TIME_COLUMNS)} FROM typed"
)

TICKET_PRICES = (
    f"WITH {TICKET_CTES} SELECT row_seq, {', '.join(PRICE_COLUMNS)} FROM typed"
)

TICKET_CODES = f"""
WITH {TICKET_CTES}
SELECT row_seq, airline_code, flight_number, origin_airport, destination_airport, status,
    aircraft_type, cabin_class, seat, passenger_id, passenger_gender, passenger_nationality,
    sales_channel, payment_method, currency
FROM typed"""

TICKET_AIRLINE_NAMES = f"""
WITH {TICKET_CTES}
SELECT row_seq, airline_code, airline_name FROM ({with_airline_names("typed")})"""

TICKET_REJECTS = f"""
WITH {TICKET_CTES}
SELECT row_seq, source_file, raw.record_id, reason FROM judged WHERE reason IS NOT NULL"""

TICKET_REPAIRS = (
    f"WITH {TICKET_CTES}, {_REPAIR_CTES} SELECT * EXCLUDE (source_file) FROM repairs"
)

TICKET_QUALITY_AUDIT = f"""
WITH {TICKET_CTES}, {_REPAIR_CTES},
findings AS (
    SELECT source_file, coalesce(reason, 'clean') AS finding, true AS is_row FROM judged
    UNION ALL SELECT source_file, rule, false FROM repairs
)
SELECT source_file, count(*) FILTER (is_row) AS rows_read,
    count(*) FILTER (finding = 'duplicate') AS duplicates,
    count(*) FILTER (finding = 'bad_id') AS bad_ids,
    count(*) FILTER (finding = 'bad_date') AS bad_dates,
    count(*) FILTER (finding = 'bad_price') AS bad_prices,
    count(*) FILTER (finding = 'clean') AS rows_clean,
    count(*) FILTER (finding = 'early_arrival') AS early_arrivals,
    count(*) FILTER (finding = 'defaulted') AS values_defaulted,
    count(*) FILTER (finding = 'age_out_of_range') AS ages_nulled
FROM findings GROUP BY ALL"""

TICKET_TIME_FORMATS = f"""
WITH cells AS (SELECT source_file, unnest([{", ".join(TIME_COLUMNS)}]) AS cell FROM ticket_feed),
tidied AS (
    SELECT source_file, upper({sql.collapse_whitespace("cell")}) AS tidy
    FROM cells WHERE {sql.nullify_placeholders("cell")} IS NOT NULL
),
readings AS (SELECT source_file, [{_build_timestamp_candidates("tidy")}] AS times FROM tidied)
SELECT source_file,
    coalesce(list_position(list_transform(times, lambda t: t IS NOT NULL), true), 0) AS form,
    count(*) AS cells, count(*) FILTER (list_unique(times) > 1) AS ambiguous_cells
FROM readings GROUP BY ALL"""

_AUDIT_TRAIL_ENTRIES = " UNION ALL ".join(
    f"SELECT row_seq, '{name}', record_id, '{action}', '{rule}', raw.{name} FROM judged WHERE {predicate}"
    for action, rule, columns, predicate_template in (
        ("dropped", "duplicate", ["record_id"], "reason = 'duplicate'"),
        ("dropped", "bad_id", ["record_id"], "reason = 'bad_id'"),
        (
            "dropped",
            "bad_date",
            TIME_COLUMNS[::2],
            "reason = 'bad_date' AND {} IS NULL",
        ),
        ("dropped", "bad_price", PRICE_COLUMNS, "reason = 'bad_price' AND {} IS NULL"),
        (
            "excluded",
            "unresolved",
            ["airline_code", "origin_airport", "destination_airport", "passenger_id"],
            "reason IS NULL AND {} IS NULL",
        ),
    )
    for name, predicate in zip(columns, map(predicate_template.format, columns))
)

AUDIT_TRAIL = f"""
WITH {RAW_TICKET_CTES}, {build_ticket_ctes("delivered")}, {_REPAIR_CTES},
hits(row_seq, column_name, record_id, action, rule, raw_value) AS (
    {_AUDIT_TRAIL_ENTRIES} UNION ALL
    SELECT row_seq, column_name, record_id, 'repaired', rule, raw_value
    FROM repairs JOIN dated USING (record_id)
)
SELECT source_file, row_no, hits.* EXCLUDE (row_seq) FROM hits JOIN delivered USING (row_seq)"""

_TIMESTAMP_CANDIDATE_CTES = ", ".join(f"""{name}_readings AS (
    SELECT DISTINCT record_id, unnest([{_build_timestamp_candidates("cell")}]) AS reading,
        coalesce({_build_timestamp_candidates("cell")}) AS usual
    FROM (SELECT record_id, upper({sql.collapse_whitespace(f"raw.{name}_datetime")}) AS cell
        FROM judged WHERE reason IS NULL))""" for name in ("departure", "arrival"))

SWAPPED_DATE_REPAIRS = f"""
WITH {TICKET_CTES}, {_TIMESTAMP_CANDIDATE_CTES},
fits AS (
    SELECT record_id, min(d.reading) AS departs, min(a.reading) AS arrives,
        CASE WHEN bool_or(d.reading = d.usual AND a.reading = a.usual) THEN 'confirmed'
            WHEN count(*) = 1 THEN 'repaired' END AS verdict
    FROM clean JOIN departure_readings d USING (record_id) JOIN arrival_readings a USING (record_id)
    WHERE duration_min >= 0 AND date_diff('minute', d.reading, a.reading) = duration_min
    GROUP BY record_id
)
SELECT record_id, coalesce(verdict, 'unverified') AS outcome,
    if(verdict = 'repaired', departs, c.departure_datetime) AS departure_datetime,
    if(verdict = 'repaired', arrives, c.arrival_datetime) AS arrival_datetime,
    if(verdict = 'repaired', departs::DATE - c.departure_datetime::DATE, 0)::INTEGER AS shift_days
FROM clean c LEFT JOIN fits USING (record_id)"""
