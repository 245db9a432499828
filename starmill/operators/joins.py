"""Broadcast and salted joins between a large table and a lookup table of any size."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.text import tidy_name
from starmill.operators.skew import DEFAULT_MIN_HOT_ROWS, build_hot_key_condition
from starmill.session import get_shuffle_partitions

# Session config for the maximum estimated size, in bytes, of a broadcast lookup table. Defaults to
# Spark's auto-broadcast threshold, with a floor so small code tables fit even if that is disabled.
MAX_BROADCAST_SETTING = "spark.starmill.maxBroadcastBytes"
_ALWAYS_BROADCAST_BYTES = 256 * 1024

# Key bitmap size in 64-bit words (a prime), which is also its maximum row count when broadcast.
_BITMAP_WORDS = 1_048_573


def fits_broadcast(
    df: DataFrame, min_limit_bytes: int = _ALWAYS_BROADCAST_BYTES
) -> bool:
    """Check whether Spark's size estimate, based on the input files, is within the broadcast limit."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return int(plan.stats().sizeInBytes()) <= _get_broadcast_limit(
        df.sparkSession, min_limit_bytes
    )


def inputs_fit_broadcast(df: DataFrame) -> bool:
    """Check whether the total size of a DataFrame's inputs is within the ``fits_broadcast`` limit.

    Spark estimates a join's size as the product of its sides, which is large even if both are small.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return total_bytes <= _get_broadcast_limit(df.sparkSession, _ALWAYS_BROADCAST_BYTES)


def _get_broadcast_limit(spark: SparkSession, min_limit_bytes: int) -> int:
    if (limit := spark.conf.get(MAX_BROADCAST_SETTING, None)) is None:
        threshold = (
            spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
        )
        limit = max(threshold, min_limit_bytes)
    return int(limit)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    row_id: str | None = None,
    min_hot_rows: int = DEFAULT_MIN_HOT_ROWS,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key.

    The lookup table is broadcast if it fits. Otherwise a salted shuffle join spreads the rows of
    each hot key over all partitions, by a hash of ``row_id`` or else of the whole row, and
    replicates only the lookup rows for those keys.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    is_hot = None if df.isStreaming else build_hot_key_condition(df, on, min_hot_rows)
    return salted_join(df, lookup_df, on, how, is_hot, row_id)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    is_hot: Column | None,
    row_id: str | None = None,
) -> DataFrame:
    """Run the shuffle path of ``lookup_join``, with ``is_hot`` from ``build_hot_key_condition``."""
    if is_hot is None:
        return df.join(lookup_df, list(on), how)

    num_salts = F.when(is_hot, 4 * get_shuffle_partitions(df.sparkSession)).otherwise(1)
    row_hash = F.hash(row_id) if row_id else F.hash(*df.columns)
    salted_df = df.withColumn("_salt", F.pmod(row_hash, num_salts))
    # Hot keys are identified by their hash, so the join key types must match on both sides.
    cast_df = lookup_df.withColumns(
        {name: F.col(name).cast(dict(df.dtypes)[name]) for name in on}
    )
    replicated_df = cast_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def prefilter_by_keys(
    stored_df: DataFrame, incoming_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prefilter ``stored_df`` for a join, keeping at least the rows with a key in ``incoming_df``.

    If only the incoming keys can be broadcast, as when a small batch is joined to a large warehouse
    table, non-matching rows are dropped during the scan and never shuffled.
    """
    keys_df = incoming_df.select(*on)
    if fits_broadcast(stored_df) or not fits_broadcast(keys_df):
        return stored_df
    return stored_df.join(F.broadcast(keys_df), list(on), "left_semi")


def flag_possible_matches(
    df: DataFrame, keys_df: DataFrame, key: str, output_col: str = "listed"
) -> DataFrame:
    """Add ``output_col``, which is false only if a non-null ``key`` is definitely not in ``keys_df``.

    Any number of keys is mapped into a fixed-size bitmap, similar to a Bloom filter. Wide rows can
    then be filtered out during the scan, before a join would shuffle them.
    """
    bit_index = (
        f"`{key}`"
        if df.schema[key].dataType.typeName() == "long"
        else f"xxhash64(`{key}`)"
    )
    word_index = F.expr(f"pmod(shiftright({bit_index}, 6), {_BITMAP_WORDS})").alias(
        "_word"
    )
    bit_mask = F.expr(f"shiftleft(1L, int({bit_index} & 63))")
    bitmap_df = keys_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    joined_df = df.select("*", word_index).join(F.broadcast(bitmap_df), "_word", "left")
    is_set = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined_df.select(*df.columns, is_set.alias(output_col))


def split_possible_matches(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose ``key`` is null or may be in ``keys_df``, and definite non-matches.

    Each output scans ``df`` separately.
    """
    flagged_df = flag_possible_matches(df, keys_df, key, "_listed")
    is_candidate = F.isnull(key) | F.col("_listed")
    return flagged_df.filter(is_candidate).drop("_listed"), flagged_df.filter(
        ~is_candidate
    ).drop("_listed")


def enrich_from_catalog(df: DataFrame, key: str, catalog_df: DataFrame) -> DataFrame:
    """Left join the catalog's columns on ``key``. Unmatched rows are kept, with nulls."""
    return lookup_join(df, catalog_df, [key])


def with_canonical_name(
    df: DataFrame, code_col: str, name_col: str, catalog_df: DataFrame
) -> DataFrame:
    """Set ``name_col`` to the catalog name, falling back to its title-cased value, then the code.

    ``catalog_df`` has two columns: a unique code, matched to ``code_col``, and its name.
    """
    joined_df = lookup_join(df, catalog_df.toDF(code_col, "_listed_name"), [code_col])
    canonical_name = F.coalesce("_listed_name", tidy_name(F.col(name_col)), code_col)
    return joined_df.withColumn(name_col, canonical_name).select(*df.columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
