"""Warehouse constraints, checked on tickets before a load and on the tables after it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.constraints import (
    RowRule,
    check,
    check_constraints,
    foreign_key,
    list_violations,
    unique,
)
from starmill.operators.joins import union_by_name
from starmill.plans.tickets.feed import PRICE_COLUMNS
from starmill.plans.warehouse.model import (
    AIRLINES,
    AIRPORTS,
    FACTS,
    FOREIGN_KEYS,
    PASSENGERS,
    ROLES,
    TABLES,
)
from starmill.schema import Star

# Warehouse column constraints, keyed by source ticket column.
REQUIRED_COLUMNS = ("flight_number", "currency")
MAX_LENGTHS = {
    "passenger_nationality": 2,
    "airline_code": 3,
    "origin_airport": 3,
    "destination_airport": 3,
    "currency": 3,
    "seat": 6,
    "flight_number": 10,
    "aircraft_type": 20,
    "status": 20,
    "cabin_class": 30,
    "sales_channel": 30,
    "payment_method": 30,
    "airline_name": 100,
}
VALUE_RANGES = {
    "duration_min": (-32768, 32767),
    "delay_min": (-32768, 32767),
    "bags_total": (0, 255),
    "bags_checked": (0, 255),
}
PRICE_LIMIT = 100_000_000

_ID_IS_UUID = (
    r"passenger_id RLIKE r'\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z'"
)

TICKET_RULES = (
    *(RowRule(name, "not_null", f"{name} IS NOT NULL") for name in REQUIRED_COLUMNS),
    *(
        RowRule(name, "too_long", f"length({name}) <= {max_len}")
        for name, max_len in MAX_LENGTHS.items()
    ),
    *(
        RowRule(name, "range", f"{name} BETWEEN {lo} AND {hi}")
        for name, (lo, hi) in VALUE_RANGES.items()
    ),
    *(RowRule(name, "range", f"abs({name}) < {PRICE_LIMIT}") for name in PRICE_COLUMNS),
    RowRule("passenger_id", "uuid", _ID_IS_UUID),
)

# Maximum length of each dimension column that is populated from a catalog.
CATALOG_MAX_LENGTHS = {
    AIRLINES: {"nombre": 100},
    AIRPORTS: {"nombre": 150, "ciudad": 100, "pais": 100},
}

STAR_CONSTRAINTS = (
    *(unique(table, table.key) for table in TABLES),
    *(unique(table, table.business_key) for table in TABLES if table.has_surrogate_key),
    *(foreign_key(FACTS, role.foreign_key, role.dimension) for role in ROLES),
    check(PASSENGERS, "genero", "genero IS NOT NULL AND genero IN ('M', 'F', 'X')"),
    check(PASSENGERS, "edad", "edad BETWEEN 0 AND 120"),
    check(PASSENGERS, "passenger_id", f"passenger_id IS NOT NULL AND {_ID_IS_UUID}"),
)


class ConstraintError(Exception):
    """Raised when data violates a warehouse constraint."""


def find_ticket_violations(tickets: DataFrame) -> DataFrame:
    """Return one row per clean ticket and column that violates a warehouse constraint."""
    return list_violations(tickets, "record_id", TICKET_RULES)


def find_airport_violations(airports: DataFrame) -> DataFrame:
    """Return one row per airport and column that exceeds the dimension's maximum length."""
    max_lengths = CATALOG_MAX_LENGTHS[AIRPORTS].items()
    rules = [
        RowRule(name, "too_long", f"length({name}) <= {max_len}")
        for name, max_len in max_lengths
    ]
    return list_violations(airports, AIRPORTS.business_key, rules)


def constraint_check(star: Star) -> DataFrame:
    """Return one row per unique, foreign key and check constraint, with its violations."""
    return check_constraints(star, STAR_CONSTRAINTS).withColumnRenamed(
        "table_name", "tabla"
    )


def count_table_rows(star: Star, **fact_sums: str) -> DataFrame:
    """Count rows (``total_registros``) per table (``tabla``) in a single shuffle.

    Empty tables are included. Each value in ``fact_sums`` is a SQL expression summed over the fact
    table; the result is null for dimensions.
    """
    sum_inputs = [f"{expression} AS {name}" for name, expression in fact_sums.items()]
    rows_df = union_by_name(
        star.read(table).selectExpr(
            f"'{table.name}' AS tabla",
            "true AS is_row",
            *(sum_inputs if table == FACTS else ()),
        )
        for table in TABLES
    )
    table_names = ", ".join(f"'{table.name}'" for table in TABLES)
    table_names_df = rows_df.sparkSession.sql(f"VALUES {table_names} AS t(tabla)")
    sum_exprs = (
        f"if(tabla = '{FACTS.name}', zeroifnull(sum({name})), NULL) AS {name}"
        for name in fact_sums
    )
    grouped = union_by_name([rows_df, table_names_df.coalesce(1)]).groupBy("tabla")
    return grouped.agg(
        F.count("is_row").alias("total_registros"), *map(F.expr, sum_exprs)
    )


def load_validation(star: Star) -> DataFrame:
    """Return each table's row count and the number of fact rows with a null foreign key."""
    has_null_key = " OR ".join(f"{key} IS NULL" for key in FOREIGN_KEYS)
    return count_table_rows(star, filas_con_fk_nula=f"int({has_null_key})")
