"""Exact and approximate medians for groups of any size, and median imputation."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from starmill.operators.joins import fits_broadcast, lookup_join
from starmill.operators.skew import sketch_merge_bucket
from starmill.scratch import materialize

_SUMMARY_POINTS = 2000

# Each step of the search splits a range of values into at most 2 ** 18 buckets.
_BITS_PER_STEP = 18
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def middle_values(
    df: DataFrame, by: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Return each group's ``lower`` and ``upper`` middle non-null values, equal for odd counts.

    ``value`` must be an integer or a decimal of up to 18 digits. Each row counts ``weight`` times.

    Spark's ``median`` collects all distinct values of a group in one task. This builds a
    distributed histogram instead, then repeatedly splits the bucket containing the median into
    finer buckets. No task sorts more than one step's buckets per group. A histogram small enough
    to broadcast is searched in a single step.
    """
    data_type = df.schema[value].dataType
    bits, scale = _bits_and_scale(data_type)
    grouped = df.filter(F.isnotnull(value)).groupBy(*by, value)
    histogram_df = grouped.agg(
        (F.sum(weight) if weight else F.count("*")).alias("_rows")
    ).select(
        F.struct(*by).alias("group"),
        (F.col(value) * 10**scale).cast("bigint").alias("units"),
        F.col("_rows").alias("rows"),
    )
    if not fits_broadcast(histogram_df):
        histogram_df = materialize(histogram_df, "histogram")
    coarsest_shift, *finer_shifts = (
        [0] if fits_broadcast(histogram_df) else range(0, bits, _BITS_PER_STEP)[::-1]
    )

    buckets_df = _bucket_histogram(histogram_df, coarsest_shift).withColumns(
        {"below": F.lit(0), "total": F.sum("rows").over(Window.partitionBy("group"))}
    )
    median_buckets_df = _find_median_buckets(buckets_df)
    for shift in finer_shifts:
        parent_buckets_df = histogram_df.withColumn(
            "bucket", F.shiftright("units", shift + _BITS_PER_STEP)
        )
        candidates_df = parent_buckets_df.join(median_buckets_df, ["group", "bucket"])
        median_buckets_df = _find_median_buckets(
            _bucket_histogram(candidates_df, shift, "below", "total")
        )

    middle_value = (F.col("bucket") * F.lit(Decimal(1).scaleb(-scale))).cast(data_type)
    bounds_df = median_buckets_df.groupBy("group").agg(
        F.min(middle_value).alias("lower"), F.max(middle_value).alias("upper")
    )
    return bounds_df.select("group.*", "lower", "upper")


def exact_median(
    df: DataFrame, by: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Return each group's ``median``, the mean of its two middle values. Omit all-null groups."""
    half = F.lit(Decimal("0.5"))
    median = F.col("lower") * half + F.col("upper") * half
    return middle_values(df, by, value, weight).select(*by, median.alias("median"))


def mean_and_median(
    histogram_df: DataFrame,
    by: Sequence[str],
    value: str,
    weight: str,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return each group's total ``weight``, ``mean``, exact ``median`` and totals of ``sums``.

    Each row of ``histogram_df`` represents ``weight`` occurrences of its non-null ``value``.
    """
    histogram_df = materialize(
        histogram_df.select(*by, value, weight, *sums), "histogram"
    )
    keyed_df = histogram_df.withColumn("_group", F.struct(*by))
    mean = F.sum(F.col(value) * F.col(weight)).cast("double") / F.sum(weight)
    totals_df = keyed_df.groupBy("_group").agg(
        mean.alias("mean"), *(F.sum(name).alias(name) for name in (weight, *sums))
    )
    summary_df = totals_df.join(
        exact_median(keyed_df, ["_group"], value, weight), "_group"
    )
    return summary_df.select(
        "_group.*", weight, "mean", F.col("median").cast("double"), *sums
    )


def approximate_median(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Estimate each group's ``median`` as one of its values, with a rank error of at most 0.1%."""
    quantiles_sql = ", ".join(
        f"{(i + 0.5) / _SUMMARY_POINTS}D" for i in range(_SUMMARY_POINTS)
    )
    merge_buckets = (
        df.filter(F.isnotnull(value))
        .withColumn("_lane", sketch_merge_bucket())
        .groupBy(*by, "_lane")
    )
    summaries_df = merge_buckets.agg(
        F.expr(
            f"percentile_approx(`{value}`, array({quantiles_sql}), {2 * _SUMMARY_POINTS}) AS _points"
        ),
        F.count("*").alias("_rows"),
    )
    # A merge bucket emits no more quantile points than it has rows.
    num_points = F.least("_rows", F.lit(_SUMMARY_POINTS))
    sampled_points = F.transform(
        F.sequence(F.lit(1), num_points),
        lambda i: F.get(
            "_points", ((i - 0.5) * _SUMMARY_POINTS / num_points).cast("int")
        ),
    )
    points_df = summaries_df.select(
        *by, (F.col("_rows") / num_points).alias("_weight"), F.explode(sampled_points)
    )
    group_window = Window.partitionBy(*by)
    is_upper_half = 2 * F.sum("_weight").over(group_window.orderBy("col")) >= F.sum(
        "_weight"
    ).over(group_window)
    upper_half_df = points_df.withColumn("_reached", is_upper_half).filter("_reached")
    return upper_half_df.groupBy(*by).agg(F.min("col").alias("median"))


def impute_group_median(
    df: DataFrame, value: str, by: str, exact: bool = True
) -> DataFrame:
    """Fill nulls in ``value`` with the group median, falling back to the global median.

    A null group key forms its own group, and medians are rounded to the column's type. The added
    column ``source`` is ``given``, ``group``, ``global``, or ``none`` if no row has a value.
    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    group_key = F.col(by)
    global_key = F.lit(None).cast(df.schema[by].dataType)
    scopes = F.array(_scope(False, group_key), _scope(True, global_key))
    median_fn = exact_median if exact else approximate_median
    medians_df = median_fn(
        df.select(F.inline(scopes), value), ["is_global", "member"], value
    )
    rounded_median = F.col("median").cast(df.schema[value].dataType)
    medians_df = materialize(medians_df.withColumn("median", rounded_median), "medians")

    group_medians_df = medians_df.filter(~F.col("is_global")).select(
        F.struct("member").alias("_group"), F.col("median").alias("_group_median")
    )
    keyed_df = df.withColumn("_group", F.struct(group_key.alias("member")))
    candidates = {
        "given": F.col(value),
        "group": F.col("_group_median"),
        "global": medians_df.filter("is_global").select("median").scalar(),
    }
    source_labels = (
        F.when(F.isnotnull(candidate), name) for name, candidate in candidates.items()
    )
    source = F.coalesce(*source_labels, F.lit("none"))
    imputed_cols = {value: F.coalesce(*candidates.values()), "source": source}
    joined_df = lookup_join(keyed_df, group_medians_df, ["_group"])
    return joined_df.withColumns(imputed_cols).select(*df.columns, "source")


def _scope(is_global: bool, group_key: Column) -> Column:
    return F.struct(F.lit(is_global).alias("is_global"), group_key.alias("member"))


def _bits_and_scale(data_type: DataType) -> tuple[int, int]:
    """Return the bit width of the type's unscaled integer values, and its decimal scale."""
    if isinstance(data_type, DecimalType) and data_type.precision <= 18:
        return (2 * 10**data_type.precision).bit_length(), data_type.scale
    if data_type.simpleString() in _INTEGER_BITS:
        return _INTEGER_BITS[data_type.simpleString()], 0
    raise TypeError(f"cannot take an exact median of {data_type.simpleString()}")


def _bucket_histogram(
    histogram_df: DataFrame, shift: int, *passthrough_cols: str
) -> DataFrame:
    bucketed_df = histogram_df.withColumn("bucket", F.shiftright("units", shift))
    if shift == 0:
        return bucketed_df
    return bucketed_df.groupBy("group", "bucket", *passthrough_cols).agg(
        F.sum("rows").alias("rows")
    )


def _find_median_buckets(buckets_df: DataFrame) -> DataFrame:
    """Return each group's one or two median buckets, with the row count ``below`` each.

    The input buckets must be contiguous by rank, and the first one's ``below`` must hold the
    number of rows that precede them.
    """
    window = Window.partitionBy("group").orderBy("bucket")
    running_count = F.first("below").over(window) + F.sum("rows").over(window)
    return (
        buckets_df.withColumn("through", running_count)
        .filter("total BETWEEN 2 * (through - rows) AND 2 * through")
        .selectExpr("`group`", "bucket", "through - rows AS below", "total")
    )
