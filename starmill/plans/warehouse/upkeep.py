"""Detection of the stale and unused members that accumulate in append-only dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.text import upper_code
from starmill.operators.dimensions import read_stored_members
from starmill.operators.joins import union_by_name
from starmill.plans.tickets.feed import Catalogs
from starmill.plans.warehouse.model import AIRLINES, AIRPORTS, DIMENSIONS, FACTS
from starmill.plans.warehouse.staging import get_dimension_roles
from starmill.schema import Star, Table


def detect_catalog_drift(star: Star, catalogs: Catalogs) -> DataFrame:
    """Find stored airline and airport attributes that differ from the current catalogs.

    ``uses`` counts the foreign key references to each member, to help prioritize fixes.
    """

    def pair_attributes(dimension: Table, catalog: DataFrame) -> DataFrame:
        join_key = dimension.business_key
        attributes = [name for name in catalog.columns if name != join_key]
        stack_args = ", ".join(
            f"'{name}', stored.{name}, listed.{name}" for name in attributes
        )
        stored = (
            star.read(dimension)
            .withColumn(join_key, upper_code(F.col(join_key)))
            .alias("stored")
        )
        return stored.join(catalog.alias("listed"), join_key).selectExpr(
            f"'{dimension.name}' AS dimension",
            f"{dimension.key} AS key",
            join_key,
            f"stack({len(attributes)}, {stack_args}) AS (column_name, stored_value, catalog_value)",
        )

    attribute_pairs = [
        pair_attributes(AIRLINES, catalogs.airlines),
        pair_attributes(AIRPORTS, catalogs.airports),
    ]
    stale = union_by_name(attribute_pairs).filter(
        "stored_value IS DISTINCT FROM catalog_value"
    )
    stale_with_counts = stale.join(
        _count_member_references(star, AIRLINES, AIRPORTS), ["dimension", "key"], "left"
    )
    return stale_with_counts.fillna({"uses": 0}).toDF(
        "tabla", "member_key", *stale_with_counts.columns[2:]
    )


def find_unused_members(star: Star) -> DataFrame:
    """Find members that no fact row references, such as those added only by skipped tickets."""
    reference_counts = _count_member_references(star, *DIMENSIONS)
    # An anti join would be pushed down to each dimension's scan and read the fact table nine times.
    joined = read_stored_members(star, DIMENSIONS).join(
        reference_counts, ["dimension", "key"], "left"
    )
    unused = joined.filter(F.isnull("uses"))
    return unused.selectExpr("dimension AS tabla", "key AS member_key", "business_key")


def _count_member_references(star: Star, *dimensions: Table) -> DataFrame:
    roles = get_dimension_roles(*dimensions)
    stack_args = ", ".join(
        f"'{role.dimension.name}', {role.foreign_key}" for role in roles
    )
    references = star.read(FACTS).selectExpr(
        f"stack({len(roles)}, {stack_args}) AS (dimension, key)"
    )
    return references.groupBy("dimension", "key").agg(F.count("*").alias("uses"))
