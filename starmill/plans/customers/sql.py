"""DuckDB reference queries that the tests use to verify the customer jobs."""

from starmill.functions import sql
from starmill.plans.customers.cleaning import CUSTOMER_COLUMNS, TEXT_COLUMNS
from starmill.sources.sql import CSV_TABLES, cells, build_file_validation_cte

_COLUMN_LIST = ", ".join(CUSTOMER_COLUMNS)
_SIGNUP_DATE_TEXT = sql.trim_whitespace("fecha_registro")
_YEAR_FIRST_DATE = sql.parse_timestamp(
    _SIGNUP_DATE_TEXT, "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"
)
_DAY_FIRST_DATE = sql.parse_timestamp(
    _SIGNUP_DATE_TEXT, "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"
)
_MEDIAN_TEMPLATE = "round(median(gasto_q::DECIMAL(18, 3)) OVER ({}), 2)::DECIMAL(10, 2)"


def _build_customer_ctes(source_table: str) -> str:
    """Build the CTEs for each cleaning stage, from ``raw`` to ``clean``."""
    return f"""
raw AS MATERIALIZED (
    SELECT row_seq, id_cliente, {", ".join(f"{sql.nullify_placeholders(c)} AS {c}" for c in TEXT_COLUMNS)}
    FROM {source_table}
),
every_row AS MATERIALIZED (
    SELECT row_seq, id_cliente, {sql.title_case(sql.collapse_whitespace("nombre"))} AS nombre,
        CASE upper({sql.trim_whitespace("genero")}) WHEN 'M' THEN 'M' WHEN 'F' THEN 'F'
            ELSE 'No especificado' END AS genero,
        coalesce({_YEAR_FIRST_DATE}, {_DAY_FIRST_DATE})::DATE AS fecha_registro,
        {sql.parse_amount("gasto_q", 10)} AS gasto_q,
        CASE WHEN {sql.trim_and_lower("ciudad")} NOT IN ('na', 'nan', '')
            THEN {sql.title_case(sql.collapse_whitespace("ciudad"))} END AS ciudad,
        {sql.title_case(sql.trim_whitespace("categoria"))} AS categoria
    FROM raw
),
standardized AS (FROM every_row QUALIFY row_seq = min(row_seq) OVER (PARTITION BY id_cliente)),
filled AS (
    SELECT * REPLACE (coalesce(gasto_q, of_category, of_all) AS gasto_q)
    FROM (
        SELECT *, {_MEDIAN_TEMPLATE.format("PARTITION BY categoria")} AS of_category,
            {_MEDIAN_TEMPLATE.format("")} AS of_all,
            CASE WHEN gasto_q IS NOT NULL THEN 'given' WHEN of_category IS NOT NULL THEN 'category'
                WHEN of_all IS NOT NULL THEN 'global' ELSE 'none' END AS source
        FROM standardized
    )
),
clean AS MATERIALIZED (
    SELECT id_cliente, nombre, genero, fecha_registro, gasto_q,
        coalesce(ciudad, 'No especificado') AS ciudad, categoria
    FROM filled WHERE id_cliente IS NOT NULL AND fecha_registro IS NOT NULL
)"""


def _build_column_profile_sql(stage: str, column: str) -> str:
    data_type = (
        "string"
        if stage == "raw" and column in TEXT_COLUMNS
        else CUSTOMER_COLUMNS[column]
    )
    return f"""
SELECT '{stage}' AS stage, '{column}' AS column_name, '{data_type}' AS data_type,
    count(*) AS total_rows, count(*) - count({column}) AS null_cells
FROM {stage}"""


_CUSTOMER_CTES = _build_customer_ctes("customer_feed")
_IS_INTEGER = f"""regexp_full_match({sql.trim_whitespace("cell")}, '[+-]?[0-9]+')"""

CUSTOMER_CLEANING_RUN = f"""
WITH {CSV_TABLES}, {build_file_validation_cte(list(CUSTOMER_COLUMNS))},
delivered AS (
    SELECT * REPLACE ({sql.parse_whole_number("id_cliente")} AS id_cliente)
    FROM (
        SELECT row_number() OVER (ORDER BY file_name, row_no) AS row_seq,
            {cells(list(CUSTOMER_COLUMNS))}
        FROM csv_rows
        WHERE folder = 'customers'
            AND NOT EXISTS (FROM checked WHERE folder = 'customers' AND NOT usable)
    )
),
{_build_customer_ctes("delivered")}
SELECT * REPLACE (nullif(nombre, '') AS nombre, nullif(categoria, '') AS categoria) FROM clean"""

CSV_COLUMN_TYPES = f"""
WITH {CSV_TABLES},
cells AS (
    SELECT file_name, column_name, row_no,
        {sql.nullify_placeholders("fields[list_position(header, column_name)]")} AS cell
    FROM (SELECT folder, file_name, unnest(header) AS column_name FROM csv_files)
    LEFT JOIN csv_rows USING (folder, file_name)
    WHERE folder = 'customers'
)
SELECT file_name, column_name, count(row_no) AS data_rows,
    count(row_no) - count(cell) AS null_cells,
    CASE WHEN bool_and({_IS_INTEGER})
            AND count(TRY_CAST({sql.trim_whitespace("cell")} AS BIGINT)) = count(cell) THEN 'bigint'
        WHEN bool_and({sql.is_number("cell")}) THEN 'double' ELSE 'string' END AS inferred_type
FROM cells GROUP BY file_name, column_name"""

CLEAN_CUSTOMERS = f"WITH {_CUSTOMER_CTES} SELECT * FROM clean ORDER BY id_cliente"

CUSTOMER_EXACT_DEDUP = f"""
WITH {_CUSTOMER_CTES}
SELECT min(row_seq) AS row_seq, {_COLUMN_LIST}, count(*) AS copies FROM raw GROUP BY ALL"""

CUSTOMER_DUPLICATE_REPORT = f"""
WITH {_CUSTOMER_CTES}
SELECT total_rows, total_rows - variants AS exact_duplicates,
    variants - rows_left AS key_duplicates, rows_left
FROM (
    SELECT (SELECT count(*) FROM raw) AS total_rows,
        (SELECT count(*) FROM (SELECT DISTINCT {_COLUMN_LIST} FROM raw)) AS variants,
        (SELECT count(*) FROM (SELECT DISTINCT id_cliente FROM raw)) AS rows_left
)"""

CUSTOMER_STANDARDIZE = f"WITH {_CUSTOMER_CTES} SELECT * FROM every_row"

CUSTOMER_SPEND_IMPUTATION = f"""
WITH {_CUSTOMER_CTES} SELECT row_seq, id_cliente, categoria, gasto_q, source FROM filled"""

CUSTOMER_STAGE_PROFILE = f"WITH {_CUSTOMER_CTES} " + " UNION ALL ".join(
    _build_column_profile_sql(stage, column)
    for stage in ("raw", "standardized", "clean")
    for column in CUSTOMER_COLUMNS
)

CUSTOMER_RAW_CATEGORY_COUNTS = f"""
WITH {_CUSTOMER_CTES} SELECT categoria, count(id_cliente) AS conteo_registros FROM raw GROUP BY ALL"""

CUSTOMER_CATEGORY_SPEND = f"""
WITH {_CUSTOMER_CTES}
SELECT categoria, count(gasto_q) AS customers, avg(gasto_q) AS mean_spend
FROM clean WHERE categoria IS NOT NULL GROUP BY ALL"""

CUSTOMER_CITY_GENDER = f"""
WITH {_CUSTOMER_CTES}
SELECT ciudad, count(*) FILTER (genero = 'F') AS f, count(*) FILTER (genero = 'M') AS m,
    count(*) FILTER (genero = 'No especificado') AS no_especificado
FROM clean GROUP BY ALL"""

CUSTOMER_SPELLING_MAP = f"""
WITH {_CUSTOMER_CTES},
cells AS (
    SELECT unnest(['genero', 'ciudad', 'categoria']) AS column_name,
        unnest([r.genero, r.ciudad, r.categoria]) AS raw_value,
        unnest([e.genero, e.ciudad, e.categoria]) AS clean_value
    FROM raw r JOIN every_row e USING (row_seq)
)
SELECT *, count(*) AS row_count FROM cells GROUP BY ALL"""
