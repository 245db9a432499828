"""Data profiling: column statistics, value counts, group summaries and crosstabs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.numbers import percentage
from starmill.operators.joins import lookup_join
from starmill.operators.skew import sketch_merge_bucket
from starmill.scratch import materialize

# Distinct counts use HyperLogLog sketches of 2 ** 14 registers: a standard error below 1%.
SKETCH_BITS = 14


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its ``data_type``, ``total_rows`` and ``null_cells``."""
    metrics = {
        name: {"data_type": F.lit(dtype), **_null_counts(name)}
        for name, dtype in df.dtypes
    }
    return _aggregate_per_column(df, metrics)


def profile_text(df: DataFrame) -> DataFrame:
    """Return each string column's row count, null count, max length and distinct count estimate."""

    def build_hll_sketch(name: str) -> Column:
        # Hash the values first: the sketch ignores empty strings, which must be counted here.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), SKETCH_BITS
        )

    partial_aggs = (
        F.struct(
            F.count_if(F.isnull(name)).alias("nulls"),
            F.max(F.length(name)).alias("longest"),
            build_hll_sketch(name).alias("sketch"),
        ).alias(name)
        for name in df.columns
    )
    merge_buckets = df.withColumn("_lane", sketch_merge_bucket()).groupBy("_lane")
    metrics = {
        name: {
            "total_rows": F.zeroifnull(F.sum("_rows")),
            "null_cells": F.zeroifnull(F.sum(F.col(name).nulls)),
            "longest": F.max(F.col(name).longest),
            "distinct_est": F.hll_sketch_estimate(F.hll_union_agg(F.col(name).sketch)),
        }
        for name in df.columns
    }
    return _aggregate_per_column(
        merge_buckets.agg(F.count("*").alias("_rows"), *partial_aggs), metrics
    )


def value_counts(df: DataFrame, by: str, count_col: str) -> DataFrame:
    """Return the non-null ``count`` of ``count_col`` for each value of ``by``, including null."""
    return df.groupBy(by).agg(F.count(count_col).alias("count"))


def group_summary(df: DataFrame, by: str, value: str) -> DataFrame:
    """Return the ``count`` and unrounded ``mean`` of ``value`` per non-null value of ``by``."""
    mean = F.try_divide(F.sum(value).cast("double"), F.count(value))
    grouped = df.filter(F.isnotnull(by)).groupBy(by)
    return grouped.agg(F.count(value).alias("count"), mean.alias("mean"))


def crosstab(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count rows by two columns, with 0 in empty cells.

    ``aliases`` maps the values of ``pivot_col`` to include to output column names. Without it,
    every distinct value becomes a column, which takes an extra pass.
    """
    if aliases is None:
        pivoted_df = df.groupBy(index_col).pivot(pivot_col).count()
        return pivoted_df.fillna(
            0, subset=[f"`{name}`" for name in pivoted_df.columns[1:]]
        )
    count_exprs = (
        F.count_if(F.col(pivot_col) == value).alias(name)
        for value, name in aliases.items()
    )
    return df.groupBy(index_col).agg(*count_exprs)


def share_of_total(counts_df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with each row's ``count_col`` as a percentage of the column total.

    Intended for small aggregated reports, since the window moves all rows to one partition.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return counts_df.withColumn(output_col, percentage(F.col(count_col), total))


def frequent_values(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Return values found in at least 1/``one_in`` of non-null rows, with ``rows`` and ``total_rows``.

    Such a value is at least as frequent in some merge bucket, so that bucket's fixed-size
    frequent-items sketch cannot miss it. A second pass counts only those candidates, so rare
    values are never shuffled.
    """
    values_df = df.select(column).dropna()
    top_k_agg = F.expr(
        f"approx_top_k(`{column}`, {2 * one_in}, {10 * one_in}) AS items"
    )
    merge_buckets = values_df.withColumn("_lane", sketch_merge_bucket()).groupBy(
        "_lane"
    )
    items_df = merge_buckets.agg(top_k_agg, F.count("*").alias("rows")).select(
        "rows", F.inline("items")
    )
    frequent_df = (
        items_df.filter(F.col("count") * 2 * one_in >= F.col("rows"))
        .select("item")
        .toDF(column)
    )
    candidates_df = materialize(frequent_df.distinct(), "candidates")
    flagged_df = lookup_join(
        values_df, candidates_df.withColumn("_candidate", F.col(column)), [column]
    )
    counts_df = materialize(
        flagged_df.groupBy("_candidate").agg(F.count("*").alias("rows")), "counts"
    )
    return (
        counts_df.withColumn("total_rows", counts_df.agg(F.sum("rows")).scalar())
        .filter(
            F.isnotnull("_candidate") & (F.col("rows") * one_in >= F.col("total_rows"))
        )
        .withColumnRenamed("_candidate", column)
    )


def _null_counts(column: str) -> dict[str, Column]:
    return {"total_rows": F.count("*"), "null_cells": F.count_if(F.isnull(column))}


def _aggregate_per_column(
    df: DataFrame, metrics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute the metrics of all columns in one pass and return one row per column."""
    metric_structs = (
        F.struct(
            F.lit(column).alias("column_name"),
            *(expr.alias(name) for name, expr in column_metrics.items()),
        )
        for column, column_metrics in metrics.items()
    )
    return df.agg(F.array(*metric_structs).alias("columns")).select(F.inline("columns"))
