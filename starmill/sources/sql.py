"""CSV parsing and validation rules in DuckDB SQL, applied to the ``csv_lines`` line archive."""

from collections.abc import Sequence

from starmill.functions import sql

# Common table expressions: csv_files has one row per file and csv_rows one per data row.
CSV_TABLES = r"""
csv_records AS MATERIALIZED (
    SELECT folder, file_name,
        row_number() OVER (PARTITION BY folder, file_name ORDER BY line_no) - 1 AS row_no,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
        ) AS fields
    FROM (
        SELECT *,
            CASE WHEN line_no = min(line_no) OVER (PARTITION BY folder, file_name)
                THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END AS line
        FROM csv_lines WHERE suffix(file_name, '.csv')
    )
    WHERE NOT regexp_full_match(line, '[ \t]*')
),
csv_files AS (
    SELECT folder, file_name, coalesce(fields, []) AS header
    FROM (SELECT DISTINCT folder, file_name FROM csv_lines WHERE suffix(file_name, '.csv'))
    LEFT JOIN (FROM csv_records WHERE row_no = 0) USING (folder, file_name)
),
csv_rows AS (FROM csv_records JOIN csv_files USING (folder, file_name) WHERE row_no > 0)"""


def build_file_validation_cte(required_columns: Sequence[str]) -> str:
    """Build the ``checked`` CTE, which holds each file's validation result."""
    return f"""
checked AS (
    SELECT folder, file_name, data_rows, missing_columns,
        CASE WHEN missing_columns = '' THEN overlong END AS overlong_rows,
        missing_columns = '' AND overlong = 0 AS usable
    FROM (
        SELECT folder, file_name, count(row_no) AS data_rows,
            count(*) FILTER (len(fields) > len(f.header)) AS overlong,
            coalesce(array_to_string(list_filter({sorted(required_columns)},
                lambda name: NOT list_contains(f.header, name)), ','), '') AS missing_columns
        FROM csv_files f LEFT JOIN csv_rows USING (folder, file_name)
        GROUP BY folder, file_name, f.header
    )
)"""


def cells(columns: Sequence[str]) -> str:
    """Build a select list for ``columns`` over ``csv_rows``, converting placeholders to null."""
    cell_exprs = {name: f"fields[list_position(header, '{name}')]" for name in columns}
    return ", ".join(
        f"{sql.nullify_placeholders(cell)} AS {name}"
        for name, cell in cell_exprs.items()
    )
