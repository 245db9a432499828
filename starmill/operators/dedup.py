"""Deduplication and duplicate counting. All comparisons treat nulls as equal.

Every operator reduces duplicates map-side before the shuffle, so a hot key that covers a third
of all rows costs no more than any other key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import split_possible_matches
from starmill.operators.ranking import top_per_group


def dedup_exact(df: DataFrame, order_by: str) -> DataFrame:
    """Deduplicate on all columns except ``order_by``, keeping its minimum and a ``copies`` count."""
    group_cols = [name for name in df.columns if name != order_by]
    deduped_df = df.groupBy(*group_cols).agg(
        F.min(order_by).alias(order_by), F.count("*").alias("copies")
    )
    return deduped_df.select(*df.columns, "copies")


def dedup_first(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row per key by ``order_by``. ``dropDuplicates`` would keep an arbitrary one."""
    return top_per_group(df, keys, order_by, 1, "_copy").drop("_copy")


def dedup_first_with_count(
    df: DataFrame, keys: Sequence[str | Column], order_by: str
) -> DataFrame:
    """Like ``dedup_first``, but also add the row count per key as ``copies``."""
    first_row = F.min_by(F.struct(*df.columns), order_by).alias("first")
    return (
        df.groupBy(*keys)
        .agg(first_row, F.count("*").alias("copies"))
        .select("first.*", "copies")
    )


def split_duplicate_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose ``key`` is null or possibly duplicated, and rows known to be unique.

    Only the keys are shuffled, so wide rows with a unique key can skip deduplication.
    """
    key_counts_df = df.groupBy(key).agg(F.count("*").alias("_copies"))
    return split_possible_matches(df, key_counts_df.filter("_copies > 1"), key)


def duplicate_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row counting total rows, exact duplicates, other key duplicates and rows left."""
    row_counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    key_counts_df = row_counts_df.groupBy(*keys).agg(
        F.sum("_copies").alias("_rows"), F.count("*").alias("_variants")
    )
    total_rows = F.zeroifnull(F.sum("_rows"))
    distinct_rows = F.zeroifnull(F.sum("_variants"))
    return key_counts_df.agg(
        total_rows.alias("total_rows"),
        (total_rows - distinct_rows).alias("exact_duplicates"),
        (distinct_rows - F.count("*")).alias("key_duplicates"),
        F.count("*").alias("rows_left"),
    )
