"""Clean raw customer rows for loading into a database.

Step order matters: deduplicate first, compute medians from the remaining rows, and only then
drop rows with a missing date or ID.
"""

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.cleaning import (
    fill_defaults,
    normalize_text,
    null_tokens,
    require_values,
    restrict_domain,
    standardize_amounts,
    standardize_dates,
)
from starmill.operators.dedup import dedup_first
from starmill.operators.medians import impute_group_median
from starmill.sources.datasets import read_dataset

# Schema of the cleaned customer table.
CUSTOMER_COLUMNS = {
    "id_cliente": "bigint",
    "nombre": "string",
    "genero": "string",
    "fecha_registro": "date",
    "gasto_q": "decimal(10,2)",
    "ciudad": "string",
    "categoria": "string",
}
TEXT_COLUMNS = tuple(name for name in CUSTOMER_COLUMNS if name != "id_cliente")
RAW_CUSTOMER_COLUMNS = {
    "row_seq": "bigint",
    **CUSTOMER_COLUMNS,
    **dict.fromkeys(TEXT_COLUMNS, "string"),
}

# Accepted sign-up date formats, title-cased placeholders for a missing city, and the default for
# an unknown gender or city.
DATE_FORMATS = ("yyyy-M-d", "d/M/yyyy")
CITY_PLACEHOLDERS = ("Na", "Nan", "")
UNSPECIFIED = "No especificado"


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw customers from ``data_dir``, converting placeholder values to null."""
    return null_tokens(
        read_dataset(spark, data_dir, "customer_feed", RAW_CUSTOMER_COLUMNS),
        TEXT_COLUMNS,
    )


def standardize(raw_df: DataFrame) -> DataFrame:
    """Standardize all values without dropping rows or filling missing amounts and cities."""
    return (
        raw_df.transform(normalize_text, ["nombre", "ciudad"], collapse=True)
        .transform(normalize_text, ["categoria"])
        .transform(null_tokens, ["ciudad"], CITY_PLACEHOLDERS)
        .transform(restrict_domain, "genero", ["M", "F"], UNSPECIFIED)
        .transform(standardize_dates, ["fecha_registro"], DATE_FORMATS)
        .transform(standardize_amounts, ["gasto_q"], CUSTOMER_COLUMNS["gasto_q"])
    )


def dedup_customers(raw_df: DataFrame) -> DataFrame:
    """Keep and standardize the first row per ID, even if invalid. All null IDs count as one."""
    return standardize(dedup_first(raw_df, ["id_cliente"], ["row_seq"]))


def impute_spend(customers_df: DataFrame, exact: bool = True) -> DataFrame:
    """Fill missing spend with the category median, falling back to the global median.

    The added ``source`` column is ``given``, ``category``, ``global`` or ``none``.
    """
    imputed_df = impute_group_median(customers_df, "gasto_q", "categoria", exact)
    return imputed_df.replace("group", "category", "source")


def handle_missing_values(customers_df: DataFrame) -> DataFrame:
    """Fill null cities with ``UNSPECIFIED`` and drop rows missing an ID or a sign-up date."""
    filled_df = fill_defaults(customers_df, {"ciudad": UNSPECIFIED})
    valid_df, _ = require_values(
        filled_df, ["id_cliente", "fecha_registro"], "incomplete"
    )
    return valid_df


def finalize_customers(customers_df: DataFrame) -> DataFrame:
    """Build the clean, unsorted customer table from the output of ``dedup_customers``."""
    return handle_missing_values(impute_spend(customers_df)).select(*CUSTOMER_COLUMNS)
