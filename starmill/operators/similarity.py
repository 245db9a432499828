"""Fuzzy matching of strings within edit distance 1, without pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def find_one_edit_links(
    df: DataFrame, node_col: str, text_col: str, blocking_keys: Sequence[str]
) -> DataFrame:
    """Return ``src``, ``dst`` edges linking strings at edit distance 1 within each block.

    ``df`` must have one row per distinct block and non-empty string, with a unique ``node_col``.
    An edit inserts, deletes or replaces one code point.

    Two strings are one edit apart if and only if they share a pattern: the same prefix and suffix
    around a wildcard of at most one code point. All strings with the same pattern are neighbours,
    so each is linked only to the lowest node ID among them; the connected components equal those
    of the all-pairs graph. A pattern matches at most one string per character that can fill its
    wildcard, however large the block.
    """
    text, length = F.col(text_col), F.length(text_col)
    # Wildcard position 2i is the gap after i code points, and 2i + 1 is the next code point.
    wildcards_df = _filter_candidates(df, node_col, text_col, blocking_keys).withColumn(
        "hole", F.explode(F.sequence(F.lit(0), 2 * length))
    )
    prefix_length = F.shiftright("hole", 1)
    prefix = F.left(text, prefix_length)
    suffix = F.substring(text, F.col("hole") - prefix_length + 1, length)
    # Replace each pattern with a 128-bit hash so shuffle size is not quadratic in string length.
    patterns_df = wildcards_df.withColumns({"_start": prefix, "_end": suffix}).select(
        F.col(node_col).alias("src"),
        *(
            F.xxhash64(F.lit(salt), *blocking_keys, "_start", "_end").alias(salt)
            for salt in ("a", "b")
        ),
    )
    edges_df = patterns_df.select(
        "src", F.min("src").over(Window.partitionBy("a", "b")).alias("dst")
    )
    return edges_df.filter("src != dst").distinct()


def _filter_candidates(
    df: DataFrame, node_col: str, text_col: str, blocking_keys: Sequence[str]
) -> DataFrame:
    """Drop strings that cannot have a match, using four hash keys per string.

    A single edit leaves either the first or the last half of the shorter string unchanged.
    """

    def hash_halves(shorter_length: Column) -> list[Column]:
        half_length = F.shiftright(shorter_length, 1)
        halves = {
            "first": F.left(text_col, half_length),
            "last": F.right(text_col, half_length),
        }
        return [
            F.xxhash64(*blocking_keys, shorter_length, F.lit(side), half)
            for side, half in halves.items()
        ]

    hash_keys = [*hash_halves(F.length(text_col)), *hash_halves(F.length(text_col) - 1)]
    keyed_df = df.select(node_col, F.explode(F.array(*hash_keys)).alias("half"))
    key_counts_df = keyed_df.groupBy("half").agg(
        F.min(node_col).alias(node_col), F.count("*").alias("holders")
    )
    unique_key_counts_df = key_counts_df.filter("holders = 1").groupBy(node_col).count()
    return df.join(
        unique_key_counts_df.filter(F.col("count") == len(hash_keys)),
        node_col,
        "left_anti",
    )
