"""Skew-tolerant gaps-and-islands and interval operations on each key's ordered rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.operators.joins import lookup_join
from starmill.operators.skew import build_hot_key_condition
from starmill.scratch import materialize

RunPredicate = Callable[[Column, Column], Column]


def collapse_runs(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    is_same_run: RunPredicate,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Collapse the rows of each non-null ``key`` into runs, sorted by the unique ``order``.

    ``is_same_run(previous, row)`` takes two consecutive rows as structs and returns whether the
    second extends the first one's run; null counts as false. The result has one row per run:
    ``key``, ``run`` (from 1), the structs ``first``, ``last`` and ``following`` (the next run's
    first row), ``length``, and the total of each column in ``sums``.

    Regular keys use a single window. Hot keys are range-partitioned, processed in parallel and
    then merged. ``df`` is read more than once.
    """
    other_cols = [name for name in df.columns if name != key and name not in order]
    rows_df = df.select(key, F.struct(*order, *other_cols).alias("row"))
    is_hot = build_hot_key_condition(df, [key])
    if is_hot is None:
        return _collapse_within_partitions(rows_df, [key], is_same_run, sums)
    regular_runs_df = _collapse_within_partitions(
        rows_df.filter(~is_hot), [key], is_same_run, sums
    )
    return regular_runs_df.unionByName(
        _collapse_across_ranges(rows_df.filter(is_hot), key, is_same_run, sums)
    )


def merge_spans(
    df: DataFrame, key: str, start: str, end: str, gap_minutes: int, sums: Sequence[str]
) -> DataFrame:
    """Merge each key's time intervals that overlap or are at most ``gap_minutes`` apart.

    Intervals that start in the same tumbling window of ``gap_minutes`` always merge, so they are
    pre-aggregated before the shuffle. The rows one task sorts for a key are then bounded by the
    number of windows, however many rows that key has.
    """
    agg_exprs = [F.min(start).alias(start), F.max(end).alias(end)]
    agg_exprs += [
        F.sum(name).cast(df.schema[name].dataType).alias(name) for name in sums
    ]
    preaggregated_df = df.groupBy(
        key, F.window(start, f"{gap_minutes} minutes")["start"]
    ).agg(*agg_exprs)

    window = Window.partitionBy(key).orderBy(start)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.col(start) - max_previous_end <= F.make_dt_interval(
        mins=F.lit(gap_minutes)
    )
    flagged_df = preaggregated_df.withColumn(
        "_opens", F.when(is_within_gap, 0).otherwise(1)
    )
    numbered_df = flagged_df.withColumn("_span", F.sum("_opens").over(window))
    return numbered_df.groupBy(key, "_span").agg(*agg_exprs).drop("_span")


def count_overlaps(
    df: DataFrame, key: str, start: str, end: str, output_col: str, row_id: str
) -> DataFrame:
    """Add ``output_col`` with the number of other intervals of the same ``key`` each row overlaps.

    This counts the intervals that start before the row ends, minus those that have ended by its
    start. Both are running totals, computed within each day and offset by the preceding days, so
    no task sorts all of a key's intervals. An interval that does not end after its start has no
    overlaps. ``df`` is read twice.
    """
    is_valid_interval = F.col(end) > F.col(start)
    endpoints_df = df.filter(is_valid_interval).selectExpr(
        key, f"stack(2, {start}, 1, {end}, 0) AS (_at, _opens)"
    )
    event_counts_df = endpoints_df.groupBy(
        key, "_at", F.col("_at").cast("date").alias("_day")
    ).agg(
        F.sum("_opens").alias("_starts"),
        F.count_if(F.col("_opens") == 0).alias("_ends"),
    )
    count_cols = ("_starts", "_ends")
    daily_window = Window.partitionBy(key).orderBy("_day")
    intraday_window = Window.partitionBy(key, "_day")
    daily_offsets_df = event_counts_df.groupBy(key, "_day").agg(
        *(
            (F.sum(F.sum(c)).over(daily_window) - F.sum(c)).alias(f"{c}_before")
            for c in count_cols
        )
    )
    running_starts, running_ends = (
        F.col(f"{c}_before") + F.sum(c).over(intraday_window.orderBy("_at"))
        for c in count_cols
    )
    totals_df = event_counts_df.join(daily_offsets_df, [key, "_day"]).select(
        key,
        "_at",
        (running_starts - F.col("_starts")).alias("_started"),
        running_ends.alias("_ended"),
    )
    totals_df = materialize(totals_df, "running-totals")
    for time_col, total_col in ((end, "_started"), (start, "_ended")):
        lookup_df = totals_df.select(key, F.col("_at").alias(time_col), total_col)
        df = lookup_join(df, lookup_df, [key, time_col], row_id=row_id)
    overlap_count = F.when(
        is_valid_interval, F.col("_started") - F.col("_ended") - 1
    ).otherwise(0)
    return df.withColumn(output_col, overlap_count).drop("_started", "_ended")


def _collapse_within_partitions(
    rows_df: DataFrame,
    partition_cols: Sequence[str],
    is_same_run: RunPredicate,
    sums: Sequence[str],
) -> DataFrame:
    """Collapse rows into runs within each window partition.

    The optional ``before`` and ``after`` columns hold the rows just outside the partition. A run
    that began before the partition is numbered 0.
    """
    window = Window.partitionBy(*partition_cols).orderBy("row")
    previous_row = F.lag("row").over(window)
    next_row = F.lead("row").over(window)
    if "before" in rows_df.columns:
        previous_row = F.coalesce(previous_row, "before")
        next_row = F.coalesce(next_row, "after")
    new_run_flag = F.when(is_same_run(F.col("previous"), F.col("row")), 0).otherwise(1)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows_df.withColumns({"previous": previous_row, "following": next_row})
        .withColumn("run", F.sum(new_run_flag).over(running_window))
        .groupBy(*partition_cols, "run")
        .agg(
            F.min("row").alias("first"),
            F.max("row").alias("last"),
            F.max_by("following", "row").alias("following"),
            F.count("*").alias("length"),
            *(F.sum(f"row.{name}").alias(name) for name in sums),
        )
    )


def _collapse_across_ranges(
    rows_df: DataFrame, key: str, is_same_run: RunPredicate, sums: Sequence[str]
) -> DataFrame:
    """Collapse runs for keys too large for one task. Per-key windows sort only one row per range."""
    # Range boundaries come from a sample, so materialize the rows to keep them stable.
    partitioned_df = rows_df.repartitionByRange(key, "row").withColumn(
        "range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    range_keys = [key, "range"]
    key_window = Window.partitionBy(key).orderBy("range")

    bounds_df = partitioned_df.groupBy(*range_keys).agg(
        F.min("row").alias("head"), F.max("row").alias("tail")
    )
    neighbours_df = bounds_df.select(
        *range_keys,
        F.lag("tail").over(key_window).alias("before"),
        F.lead("head").over(key_window).alias("after"),
    )
    with_neighbours_df = lookup_join(
        partitioned_df, materialize(neighbours_df, "range-borders"), range_keys, "inner"
    )
    partial_runs_df = materialize(
        _collapse_within_partitions(with_neighbours_df, range_keys, is_same_run, sums),
        "partial-runs",
    )

    run_counts_df = partial_runs_df.groupBy(*range_keys).agg(
        F.max("run").alias("opened")
    )
    offsets_df = run_counts_df.select(
        *range_keys, (F.sum("opened").over(key_window) - F.col("opened")).alias("base")
    )
    return (
        lookup_join(
            partial_runs_df, materialize(offsets_df, "run-offsets"), range_keys, "inner"
        )
        .groupBy(key, (F.col("base") + F.col("run")).alias("run"))
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max_by("following", "last").alias("following"),
            *(
                F.sum(c).cast(partial_runs_df.schema[c].dataType).alias(c)
                for c in ("length", *sums)
            ),
        )
    )
