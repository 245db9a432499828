"""Builders for test datasets with edge-case rows, malformed files or empty tables."""

import random
from collections.abc import Callable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmill.plans.tickets.feed import (
    CATEGORY_COLUMNS,
    CODE_COLUMNS,
    PRICE_COLUMNS,
    TIME_COLUMNS,
    ZERO_FILL_COLUMNS,
)
from starmill.plans.warehouse.model import FOREIGN_KEYS

Rows = list[dict]

# Synthetic, deliberately corrupted test values.
NULL_LIKE_VALUES = [
    None,
    "",
    " ",
    "\t",
    "\N{IDEOGRAPHIC SPACE}",
    "NA",
    " NA",
    "na",
    "null",
    "#N/A",
]
EDGE_CASE_NUMBERS = [
    *(
        "0",
        "-0",
        "+7",
        "07",
        "7.0",
        "7.",
        ".5",
        "-.5",
        "1e2",
        "1E-2",
        "12e-1",
        "0.7e1",
        "2,5",
    ),
    *(
        "120",
        "120.5",
        "119.99",
        "255",
        "256",
        "32767",
        "32768",
        "-32769",
        "2.675",
        "-2.675",
    ),
    *(
        "2147483647",
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "99999999.995",
    ),
    *(
        "1e400",
        "12d",
        "inf",
        "0x1F",
        "1_000",
        "1 2",
        ".",
        "+",
        "e5",
        "\N{NO-BREAK SPACE}42\t",
    ),
    "\N{ARABIC-INDIC DIGIT THREE}",
]
EDGE_CASE_TIMESTAMPS = [
    *("29/02/2024 0:0", "29/02/2023 10:00", "9/3/2025 02:30", "03-09-2025 2:30 am"),
    *(
        "12-31-2024 12:00 AM",
        "12-31-2024 12:00 pm",
        "31-12-2024 23:59",
        "12/31/2024 23:59",
    ),
    *(
        "31/12/2024 11:59 PM",
        "12/31/2024 11:59 PM",
        "31-12-2024 11:59 PM",
        "1/1/2025 24:00",
    ),
    *(
        "1/1/25 10:00",
        "1/1/0000 10:00",
        "1/1/1500 10:00",
        "1-1-2025 0:30 AM",
        "1/1-2025 10:00",
    ),
    *("1/1/2025 10:00:00", "2025-01-01 10:00", "\t4/9/2025 \N{EM SPACE} 10:05 "),
]
EDGE_CASE_STRINGS = [
    "o'ruvel-AIR 3d",
    "  ñandú  del\tsur ",
    'a,"b"',
    "x" * 40,
    "Nan",
    "zz",
    "é",
    "a\\",
]
EDGE_CASE_DATES = [
    "2024-2-29",
    "2023-02-29",
    "1/2/2024",
    "02/30/2024",
    "24-01-01",
    "2024/01/01",
    "0000-1-1",
]


def build_edge_case_dataset(source: str, target: Path) -> str:
    """Copy a dataset, injecting edge-case values, orphaned and duplicate keys, and key skew."""
    rng = random.Random(7)
    return _copy_dataset(
        source, target, lambda name, rows: _CORRUPTORS_BY_TABLE[name](rows, rng)
    )


def build_empty_dataset(source: str, target: Path) -> str:
    """Copy a dataset's tables with their schemas but no rows."""
    return _copy_dataset(source, target, lambda name, rows: rows.clear())


def build_bad_schema_dataset(source: str, target: Path) -> str:
    """Copy a dataset, adding a file with the wrong schema to the ticket and customer folders."""

    def add_bad_schema_files(name: str, rows: Rows) -> None:
        if name == "csv_lines":
            bad_header = {"file_name": "_wrong.csv", "line_no": 1, "line_text": "a;b"}
            rows += [
                {"folder": folder, **bad_header} for folder in ("tickets", "customers")
            ]

    return _copy_dataset(source, target, add_bad_schema_files)


def _copy_dataset(
    source: str, target: Path, mutate_rows: Callable[[str, Rows], None]
) -> str:
    for name in _CORRUPTORS_BY_TABLE:
        table = pq.read_table(f"{source}/{name}.parquet")
        rows = table.to_pylist()
        mutate_rows(name, rows)
        random.Random(1).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )
    return str(target)


def _inject_values(rows: Rows, chance: random.Random, columns, values: list) -> None:
    for column in columns:
        for row, value in zip(chance.sample(rows, len(values)), values):
            row[column] = value


def _corrupt_tickets(rows: Rows, chance: random.Random) -> None:
    for row in rows[::3]:
        row["passenger_id"] = rows[0]["passenger_id"]
    numeric_columns = [
        "record_id",
        "duration_min",
        "passenger_age",
        *ZERO_FILL_COLUMNS,
        *PRICE_COLUMNS,
    ]
    text_columns = [
        "airline_name",
        "passenger_id",
        "passenger_gender",
        *CODE_COLUMNS,
        *CATEGORY_COLUMNS,
    ]
    _inject_values(rows, chance, numeric_columns, NULL_LIKE_VALUES + EDGE_CASE_NUMBERS)
    _inject_values(rows, chance, TIME_COLUMNS, NULL_LIKE_VALUES + EDGE_CASE_TIMESTAMPS)
    _inject_values(rows, chance, text_columns, NULL_LIKE_VALUES + EDGE_CASE_STRINGS)
    rows += [
        {**rows[5], "row_seq": 10**12 + offset} for offset in range(len(rows) // 2)
    ]
    rows[1]["row_seq"] = -5


def _corrupt_customers(rows: Rows, chance: random.Random) -> None:
    for index, row in enumerate(rows[::3]):
        name = f"Ana Paz{'a' * (index % 40)}"
        row.update(
            nombre=name,
            ciudad="Villa Alta",
            fecha_registro="2024-05-05",
            categoria="hogar",
        )
    _inject_values(
        rows,
        chance,
        ["nombre", "genero", "ciudad", "categoria"],
        NULL_LIKE_VALUES + EDGE_CASE_STRINGS,
    )
    _inject_values(rows, chance, ["gasto_q"], NULL_LIKE_VALUES + EDGE_CASE_NUMBERS)
    _inject_values(rows, chance, ["fecha_registro"], NULL_LIKE_VALUES + EDGE_CASE_DATES)
    _inject_values(rows, chance, ["id_cliente"], [None, None, -5, -5, 0])


def _corrupt_csv_lines(rows: Rows, chance: random.Random) -> None:
    first_file = min(
        row["file_name"] for row in rows if row["file_name"].startswith("boletos_1")
    )
    first_file_rows = [row for row in rows if row["file_name"] == first_file]
    for folder, name in (
        ("tickets", "a b+c%20ñ.csv"),
        ("agencies", first_file),
        ("tickets", "X.CSV"),
    ):
        rows += [
            {**row, "folder": folder, "file_name": name} for row in first_file_rows
        ]
    edge_case_names = iter(["_a.csv", ".a.csv", "a_10:30.csv", "escaped~a.csv"] * 3)
    files = sorted({(row["folder"], row["file_name"]) for row in rows})
    for folder in ("agencies", "customers", "tickets"):
        csv_files = [
            file for file in files if file[0] == folder and file[1].endswith(".csv")
        ]
        rename_map = dict(zip(csv_files[:0:-1][:4], edge_case_names))
        for row in rows:
            row["file_name"] = rename_map.get(
                (row["folder"], row["file_name"]), row["file_name"]
            )
    rows.append(
        {
            "folder": "agencies",
            "file_name": "blank.csv",
            "line_no": 4,
            "line_text": " \t",
        }
    )
    lines = [
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        'nombre,"id_cliente",genero,fecha_registro,gasto_q,ciudad,categoria,nota',
        '"paz, ""ana"" \\",1.0,f,1/2/2024,"7,5",null ,  ,5',
        "  ,2,,2024-1-1",
        ",,,,,,,",
        'nombre,"id_cliente",genero,fecha_registro,gasto_q,ciudad,categoria,1e3',
    ]
    rows += [
        {
            "folder": "customers",
            "file_name": "extra.csv",
            "line_no": 10 * n,
            "line_text": line,
        }
        for n, line in enumerate(lines)
    ]


def _corrupt_facts(rows: Rows, chance: random.Random) -> None:
    departure = datetime(2024, 3, 9, 2, 30)
    for index, row in enumerate(rows[::3]):
        arrival = departure + timedelta(minutes=90, seconds=index % 2 * 59)
        row.update(
            pasajero_key=1,
            aeropuerto_origen_key=1 + index % 3,
            aeropuerto_destino_key=1 + (index + 1) % 3,
            fecha_hora_salida=departure,
            fecha_hora_llegada=arrival,
            fecha_hora_reserva=datetime(2023, 3, 12)
            + timedelta(hours=chance.randrange(200) / 4),
        )
        departure = arrival + timedelta(
            minutes=chance.choice([0, 60, 60, 60, 1440, 1440, 1441])
        )
    _inject_values(rows, chance, FOREIGN_KEYS, [-1, 0, 1, 40, 10**9])
    _inject_values(
        rows, chance, ["duracion_min", "retraso_min"], [None, 32767, -32768, 0]
    )
    _inject_values(
        rows, chance, ["maletas_total", "maletas_facturadas"], [32767, -32768]
    )
    _inject_values(
        rows, chance, ["fecha_hora_llegada"], [None, datetime(1969, 12, 31, 23, 59, 30)]
    )
    prices = [
        Decimal(text)
        for text in ("0.00", "0.01", "-0.01", "99999999.99", "-99999999.99")
    ]
    _inject_values(
        rows, chance, ["precio_ticket_original", "precio_ticket_usd"], prices
    )
    rows[4].update(precio_ticket_original=prices[3], precio_ticket_usd=prices[1])
    rows += [
        {**row, "vuelo_key": row["vuelo_key"] + 10**6, "asiento": "9Z"}
        for row in rows[::9]
    ]


def _make_dimension_corruptor(
    surrogate_key: str, business_key: str
) -> Callable[[Rows, random.Random], None]:
    """Return a function that duplicates some members, varying business key case and whitespace."""

    def corrupt_dimension(rows: Rows, chance: random.Random) -> None:
        for row in chance.sample(rows, 4):
            rows.append({**row, surrogate_key: row[surrogate_key] + 5000})
            row[business_key] = f" {row[business_key].swapcase()}\t"

    return corrupt_dimension


def _corrupt_value_dimensions(rows: Rows, chance: random.Random) -> None:
    _make_dimension_corruptor("valor_key", "nombre")(rows, chance)
    rows.append({"valor_key": 10**9, "tabla": "dim_estadovuelo", "nombre": "CANCELLED"})


def _drop_some_rows(rows: Rows, chance: random.Random) -> None:
    del rows[::7]


_CORRUPTORS_BY_TABLE = {
    "ticket_feed": _corrupt_tickets,
    "customer_feed": _corrupt_customers,
    "csv_lines": _corrupt_csv_lines,
    "airline_catalog": _drop_some_rows,
    "airport_catalog": _drop_some_rows,
    "fact_vuelos": _corrupt_facts,
    "dim_aerolinea": _make_dimension_corruptor("aerolinea_key", "codigo_iata"),
    "dim_aeropuerto": _make_dimension_corruptor("aeropuerto_key", "codigo_iata"),
    "dim_pasajero": _make_dimension_corruptor("pasajero_key", "passenger_id"),
    "dim_fecha": _drop_some_rows,
    "dim_valores": _corrupt_value_dimensions,
}
