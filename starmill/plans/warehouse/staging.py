"""Staging tables for the star schema, built from clean tickets and keyed by business key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.times import date_key
from starmill.operators.dimensions import extract_members
from starmill.operators.joins import enrich_from_catalog
from starmill.plans.tickets.feed import FEED_COLUMNS, ROW_ORDER_COLUMN
from starmill.plans.warehouse.model import (
    AIRPORTS,
    DATES,
    DATE_KEY_SOURCE_COLUMNS,
    DIMENSIONS,
    FACTS,
    ROLES,
)
from starmill.schema import DimensionRole, Snapshot, Table
from starmill.scratch import materialize

_CALENDAR_EXPRESSIONS = (
    "smallint(year(fecha_completa)) AS anio",
    "smallint(month(fecha_completa)) AS mes",
    "date_format(fecha_completa, 'MMMM') AS nombre_mes",
    "smallint(day(fecha_completa)) AS dia",
    "smallint(quarter(fecha_completa)) AS trimestre",
    "date_format(fecha_completa, 'EEEE') AS nombre_dia",
    "weekday(fecha_completa) >= 5 AS es_fin_semana",
)


def build_star(tickets: DataFrame, airport_catalog: DataFrame) -> Snapshot:
    """Build the nine dimensions and the fact table. ``tickets`` is scanned more than once."""
    members = materialize(extract_dimension_members(tickets), "members")
    tables = {
        table.name: build_dimension(members, table, airport_catalog)
        for table in DIMENSIONS
    }
    return Snapshot({**tables, FACTS.name: stage_fact(tickets)})


def extract_dimension_members(
    tickets: DataFrame, roles: Sequence[DimensionRole] = ROLES
) -> DataFrame:
    """Extract the dimension members that the tickets reference in ``roles`` into one DataFrame.

    Airline names and passenger attributes come from the member's first ticket. Only departure
    and booking dates become date members; gaps in the calendar are not filled.
    """
    return extract_members(_with_date_keys(tickets), roles, ROW_ORDER_COLUMN)


def build_dimension(
    members: DataFrame, dimension: Table, airport_catalog: DataFrame | None = None
) -> DataFrame:
    """Select one dimension's members under its column names, with the surrogate key if present.

    Dates are enriched with calendar attributes, and airports with their catalog name and location.
    """
    business_key = dimension.business_key
    include_key = "key" in members.columns and dimension.has_surrogate_key
    dimension_df = members.filter(f"dimension = '{dimension.name}'").selectExpr(
        *([f"key AS {dimension.key}"] if include_key else []),
        f"CAST(business_key AS {dimension.columns[business_key]}) AS {business_key}",
        *(name for role in get_dimension_roles(dimension) for name in role.attributes),
    )
    if dimension == AIRPORTS:
        return enrich_from_catalog(dimension_df, business_key, airport_catalog)
    if dimension == DATES:
        date_expr = "to_date(lpad(fecha_key, 8, '0'), 'yyyyMMdd') AS fecha_completa"
        return dimension_df.selectExpr("*", date_expr).selectExpr(
            "*", *_CALENDAR_EXPRESSIONS
        )
    return dimension_df


def get_dimension_roles(*dimensions: Table) -> list[DimensionRole]:
    """Return the roles through which the fact table references any of the given dimensions."""
    return [role for role in ROLES if role.dimension in dimensions]


def stage_fact(tickets: DataFrame) -> DataFrame:
    """Return one row per ticket with its business keys, fact columns and two date keys."""
    attribute_columns = {
        source for role in ROLES for source in role.attributes.values()
    }
    fact_columns = (name for name in FEED_COLUMNS if name not in attribute_columns)
    return _with_date_keys(tickets).selectExpr(*fact_columns, *DATE_KEY_SOURCE_COLUMNS)


def _with_date_keys(tickets: DataFrame) -> DataFrame:
    return tickets.withColumns(
        {
            key: date_key(F.col(timestamp_column))
            for key, timestamp_column in DATE_KEY_SOURCE_COLUMNS.items()
        }
    )
