"""Sorting, top-k and sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, measure: str, tiebreakers: Sequence[str]) -> DataFrame:
    """Sort by ``measure`` descending, then by ``tiebreakers`` ascending, with nulls last."""
    return df.orderBy(
        F.desc_nulls_last(measure), *(F.asc_nulls_last(name) for name in tiebreakers)
    )


def top_k(df: DataFrame, measure: str, tiebreakers: Sequence[str], k: int) -> DataFrame:
    """Return the first ``k`` rows of ``sort_rows``. Each task keeps ``k``, avoiding a full sort."""
    return sort_rows(df, measure, tiebreakers).limit(k)


def top_per_group(
    df: DataFrame,
    by: Sequence[str | Column],
    order: Sequence[str | Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark turns a filter on ``row_number`` into a group limit that runs before the shuffle, so
    even a heavily skewed group shuffles only ``k`` rows per input partition.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank_col) <= k)


def sample_per_group(
    df: DataFrame, by: Sequence[str], row_id: str, k: int, seed: int
) -> DataFrame:
    """Sample ``k`` rows from each group, uniformly and without replacement.

    Rows are ordered by a hash of the unique ``row_id``, so the sample is deterministic regardless
    of partitioning or task retries.
    """
    sample_hash = F.xxhash64(F.lit(seed), *by, row_id)
    return top_per_group(df, by, [sample_hash, row_id], k, "_draw").drop("_draw")
