"""Types and helpers for defining the tables of a star schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """The schema of a dimension or fact table. The first column is the primary key.

    ``month_of`` names the time column that may be used to partition the table by month.
    """

    name: str
    business_key: str
    columns: Mapping[str, str] = field(hash=False, repr=False)
    month_of: str | None = None

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def has_surrogate_key(self) -> bool:
        return self.key != self.business_key


@dataclass(frozen=True)
class DimensionRole:
    """A foreign key relationship from the fact table to a dimension.

    ``source`` is the staged column that holds the member's business key. ``attributes`` maps each
    dimension attribute to its staged column; a new member takes these values from its first row.
    """

    foreign_key: str
    dimension: Table
    source: str
    attributes: Mapping[str, str] = field(default_factory=dict, hash=False)


class Star(Protocol):
    """Interface for reading the tables of a star schema."""

    def read(self, table: Table) -> DataFrame:
        """Read a table as a DataFrame."""


@dataclass(frozen=True)
class Snapshot:
    """A star schema backed by existing DataFrames, keyed by table name."""

    tables: Mapping[str, DataFrame]

    def read(self, table: Table) -> DataFrame:
        return self.tables[table.name]


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and types."""
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) `{name}`" for name, data_type in columns.items()
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")
