"""Row numbering and group aggregates that scale to arbitrarily large groups."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.corpus import checkpoint_and_cleanup
from starmill.operators.joins import lookup_join
from starmill.operators.skew import build_hot_key_condition

_BUCKET_BITS = 12


def shuffle_sort_key(id_col: str) -> Column:
    """Return a deterministic pseudo-random sort key that is unique per id."""
    return F.xxhash64(F.lit("order"), id_col)


def add_shuffled_index(df: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add a contiguous 0-based index within each non-null group, ordered by a hash of ``doc_id``.

    The leading hash bits split each group into 4,096 buckets. Each bucket is numbered independently
    and offset by the row count of the preceding buckets, so no task sorts an entire group.
    """
    df = checkpoint_and_cleanup(df, "to-number")
    sort_key = shuffle_sort_key("doc_id")
    bucketed_df = df.withColumn("_stretch", F.shiftright(sort_key, 64 - _BUCKET_BITS))
    running_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("_stretch")
    )
    bucket_sizes_df = bucketed_df.groupBy(group_col, "_stretch").count()
    offsets_df = bucket_sizes_df.select(
        group_col, "_stretch", (running_count - F.col("count")).alias("_before")
    )
    row_in_bucket = F.row_number().over(
        Window.partitionBy(group_col, "_stretch").orderBy(sort_key, *df.columns)
    )
    joined_df = bucketed_df.join(offsets_df, [group_col, "_stretch"])
    return joined_df.select(
        *df.columns, (F.col("_before") + row_in_bucket - 1).alias(output_col)
    )


def with_stored_position(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and each row's 0-based ``position`` in a table written sorted.

    A scan does not preserve that order. The position is null unless ``docs`` scans Parquet files.
    """
    try:
        metadata_df = docs.select(
            "doc_id", "text", docs.metadataColumn("_metadata").alias("stored")
        )
        rows_df = metadata_df.select(
            "doc_id", "text", "stored.file_path", "stored.row_index"
        )
    except AnalysisException:
        return docs.select(
            "doc_id", "text", F.lit(None).cast("bigint").alias("position")
        )
    file_offset = F.sum(F.count("*")).over(Window.orderBy("file_path")) - F.count("*")
    offsets_df = checkpoint_and_cleanup(
        rows_df.groupBy("file_path").agg(file_offset.alias("before")), "file-offsets"
    )
    joined_df = lookup_join(
        rows_df, offsets_df, ["file_path"], "inner", row_id="row_index"
    )
    return joined_df.selectExpr("doc_id", "text", "before + row_index AS position")


def with_group_totals(df: DataFrame, group_col: str, **aggregates: Column) -> DataFrame:
    """Add aggregates over each non-null group to its rows. ``df`` is scanned multiple times.

    Non-skewed keys use a window function. Hot keys, of which there are at most twice the number of
    shuffle partitions, are aggregated separately and joined back with a broadcast join.
    """
    window_exprs = {
        name: agg.over(Window.partitionBy(group_col))
        for name, agg in aggregates.items()
    }
    if (is_hot := build_hot_key_condition(df, [group_col])) is None:
        return df.withColumns(window_exprs)
    hot_df = df.filter(is_hot)
    hot_totals_df = hot_df.groupBy(group_col).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    non_hot_df = df.filter(~is_hot).withColumns(window_exprs)
    return non_hot_df.unionByName(hot_df.join(F.broadcast(hot_totals_df), group_col))
