"""Profiles and pivots of the customer table before and after cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.dedup import duplicate_report
from starmill.operators.joins import union_by_name
from starmill.operators.profiling import crosstab, group_summary, profile, value_counts
from starmill.plans.customers.cleaning import CUSTOMER_COLUMNS, UNSPECIFIED, standardize


def duplicate_summary(raw_df: DataFrame) -> DataFrame:
    """Return one row counting total rows, exact duplicates, other duplicate IDs and rows left."""
    return duplicate_report(raw_df.select(*CUSTOMER_COLUMNS), ["id_cliente"])


def stage_profile(**stages: DataFrame) -> DataFrame:
    """Return the row count, type and null count of each customer column at each named ``stage``."""
    return union_by_name(
        profile(df.select(*CUSTOMER_COLUMNS)).select(F.lit(stage).alias("stage"), "*")
        for stage, df in stages.items()
    )


def raw_category_counts(raw_df: DataFrame) -> DataFrame:
    """Count rows with a non-null ID per raw category value, to expose inconsistent spelling."""
    return value_counts(raw_df, "categoria", "id_cliente").toDF(
        "categoria", "conteo_registros"
    )


def spelling_map(raw_df: DataFrame) -> DataFrame:
    """Map each raw gender, city and category value to its standardized value and row count.

    This shows which variants standardization merges and which stay distinct, such as those with a
    missing accent.
    """
    columns = ("genero", "ciudad", "categoria")
    stack_args = ", ".join(f"'{name}', raw.{name}, {name}" for name in columns)
    standardized_df = standardize(raw_df.withColumn("raw", F.struct(*columns)))
    group_cols = ("column_name", "raw_value", "clean_value")
    unpivoted_df = standardized_df.selectExpr(
        f"stack({len(columns)}, {stack_args})"
    ).toDF(*group_cols)
    return unpivoted_df.groupBy(*group_cols).agg(F.count("*").alias("row_count"))


def category_spend(customers_df: DataFrame) -> DataFrame:
    """Return the number of customers with non-null spend and their mean spend per category."""
    summary_df = group_summary(customers_df, "categoria", "gasto_q")
    return summary_df.toDF("categoria", "customers", "mean_spend")


def city_by_gender(customers_df: DataFrame) -> DataFrame:
    """Count customers per city, with one column per gender."""
    gender_aliases = {"F": "f", "M": "m", UNSPECIFIED: "no_especificado"}
    return crosstab(customers_df, "ciudad", "genero", gender_aliases)
