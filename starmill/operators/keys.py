"""Generate consecutive surrogate keys without moving all rows to a single partition.

Rows are numbered within each partition, then offset by a join to the row counts of the preceding
partitions. They are materialized in between, so keys stay stable if an executor is lost.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.operators.joins import fits_broadcast
from starmill.scratch import materialize, materialize_with_metrics

# monotonically_increasing_id() increments within a partition; its upper bits hold the partition ID.
_PARTITION_ID_EXPR = "int(shiftright(_place, 33))"


def next_key(existing_df: DataFrame, key: str) -> int:
    """Return the maximum existing key plus one, or 1 for an empty table."""
    return existing_df.agg(F.zeroifnull(F.max(key))).first()[0] + 1


def assign_keys(
    df: DataFrame, key: str, start: int = 1, order: Sequence[str | Column] = ()
) -> tuple[DataFrame, int]:
    """Add a gapless ``key`` from ``start``, in ``order`` if given, and also return the row count."""
    ordered_df = df.orderBy(*order) if order else df
    numbered_df, row_counts = _assign_sequence_numbers(
        ordered_df.withColumn("_series", F.lit("")), key, start, [""]
    )
    return numbered_df, row_counts.total()


def assign_series_numbers(
    df: DataFrame, output_col: str, series: Column, series_names: Sequence[str]
) -> tuple[DataFrame, Counter[str]]:
    """Number each series in ``series_names`` from 1 in one pass, and also return their row counts.

    Rows with a null ``series`` get a null number.
    """
    return _assign_sequence_numbers(
        df.withColumn("_series", series).sortWithinPartitions("_series"),
        output_col,
        1,
        series_names,
    )


def _assign_sequence_numbers(
    df: DataFrame, output_col: str, start: int, series_names: Sequence[str]
) -> tuple[DataFrame, Counter[str]]:
    count_exprs = {
        f"rows_{i}": F.count_if(F.col("_series") == name)
        for i, name in enumerate(series_names)
    }
    indexed_df = df.withColumn("_place", F.monotonically_increasing_id())
    indexed_df, metrics = materialize_with_metrics(
        indexed_df, "numbered", **count_exprs
    )
    indexed_df = indexed_df.withColumn("_partition", F.expr(_PARTITION_ID_EXPR))

    offset_keys = ["_series", "_partition"]
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy("_series").orderBy("_partition")
    )
    offset = start + running_count - F.count("*") - F.min("_place")
    offsets_df = indexed_df.groupBy(*offset_keys).agg(offset.alias("_shift"))
    if not fits_broadcast(offsets_df):
        # Spark only gets an accurate size estimate for the small offsets table once it is written.
        offsets_df = materialize(offsets_df, "offsets")
    numbered_df = indexed_df.join(offsets_df, offset_keys, "left").withColumn(
        output_col, F.expr("_place + _shift")
    )
    input_cols = (name for name in df.columns if name not in ("_series", output_col))
    return numbered_df.select(*input_cols, output_col), +Counter(
        dict(zip(series_names, map(metrics.get, count_exprs)))
    )
