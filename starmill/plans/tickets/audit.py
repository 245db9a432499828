"""Data quality audits of the ticket feed: rejected rows, repaired values and format profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.text import null_if_token
from starmill.functions.times import parse_timestamp_format
from starmill.operators.cleaning import repair_flag
from starmill.operators.joins import flag_possible_matches
from starmill.operators.ranking import sample_per_group
from starmill.plans.tickets.cleaning import (
    REPAIR_RULES,
    REQUIRED_VALUES,
    validate_tickets,
    is_valid,
)
from starmill.plans.tickets.feed import ROW_ORDER_COLUMN, TIME_COLUMNS, TIME_FORMATS
from starmill.scratch import materialize

# Maps each repair rule to the audit column that counts it.
_REPAIR_COUNTS = {
    "early_arrival": "early_arrivals",
    "defaulted": "values_defaulted",
    "age_out_of_range": "ages_nulled",
}


def get_rejected_rows(feed: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning drops, with a ``reason``: ``duplicate`` or the ``fault``.

    Duplicates are found by joining on the unique row position. Ranking within each id would cause
    skew by sending all rows of a heavily duplicated id to one task. Rejected positions are computed
    from a narrow projection and then used to prefilter the full rows during the scan.
    """
    deduplicated = validate_tickets(feed).select(
        ROW_ORDER_COLUMN, "fault", F.lit(True).alias("is_first")
    )
    reason = (
        F.when(F.col("is_first"), F.col("fault")).otherwise("duplicate").alias("reason")
    )
    row_reasons = (
        feed.select(ROW_ORDER_COLUMN)
        .join(deduplicated, ROW_ORDER_COLUMN, "left")
        .select(ROW_ORDER_COLUMN, reason)
    )
    rejected = materialize(row_reasons.filter(F.isnotnull("reason")), "rejected")
    candidates = flag_possible_matches(feed, rejected, ROW_ORDER_COLUMN).filter(
        "listed"
    )
    return candidates.join(rejected, ROW_ORDER_COLUMN).select(*feed.columns, "reason")


def get_repaired_values(feed: DataFrame) -> DataFrame:
    """Return one row per ticket and nulled or defaulted column, with the rule and raw value."""
    validated = validate_tickets(feed.withColumn("raw", F.struct(*REPAIR_RULES)))
    repair_structs = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.col(f"raw.{column}").alias("raw_value"),
            was_repaired(column).alias("applied"),
        )
        for column, rule in REPAIR_RULES.items()
    )
    exploded = validated.select("record_id", F.inline(F.array(*repair_structs)))
    return exploded.filter("applied").drop("applied")


def build_quality_audit(rows_read: DataFrame, validated: DataFrame) -> DataFrame:
    """Count rows read, rows rejected by reason, clean rows and repairs per ``source_file``.

    ``rows_read`` is the output of ``count_rows`` for the feed that produced ``validated``.
    """
    counts = {
        f"{fault}s": F.count_if(F.col("fault") == fault) for fault in REQUIRED_VALUES
    }
    counts["rows_clean"] = F.count_if(is_valid())
    for rule, count_name in _REPAIR_COUNTS.items():
        columns = [
            column
            for column, column_rule in REPAIR_RULES.items()
            if column_rule == rule
        ]
        counts[count_name] = sum(F.count_if(was_repaired(column)) for column in columns)
    return count_duplicates_per_file(rows_read, validated, **counts)


def count_duplicates_per_file(
    rows_read: DataFrame, deduplicated: DataFrame, **counts: Column
) -> DataFrame:
    """Return ``rows_read``, ``duplicates`` and any extra ``counts`` per ``source_file``.

    ``counts`` are aggregated over ``deduplicated``. The duplicate count is rows read minus rows
    left after deduplication, so duplicates do not need to be tracked through the shuffle.
    """
    deduplicated_counts = deduplicated.groupBy("source_file").agg(
        F.count("*").alias("firsts"),
        *(count.alias(name) for name, count in counts.items()),
    )
    file_counts = rows_read.join(deduplicated_counts, "source_file", "left").fillna(0)
    return file_counts.selectExpr(
        "source_file", "rows_read", "rows_read - firsts AS duplicates", *counts
    )


def count_rows(feed: DataFrame) -> DataFrame:
    """Return the row count per ``source_file`` as ``rows_read``."""
    return feed.groupBy("source_file").agg(F.count("*").alias("rows_read"))


def sum_audit_counts(audit: DataFrame) -> dict[str, int]:
    """Sum the counts of a per-file audit across all files."""
    count_columns = [name for name in audit.columns if name != "source_file"]
    return (
        audit.agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns))
        .first()
        .asDict()
    )


def profile_time_formats(feed: DataFrame) -> DataFrame:
    """Count total and ambiguous timestamp values per source file and format.

    ``form`` is the 1-based index of the first matching format, or 0 if the value is unparseable.
    A value is ambiguous if two formats parse it differently, with day and month swapped.
    """
    raw_values = feed.select(
        "source_file", F.explode(F.array(*TIME_COLUMNS)).alias("cell")
    )
    raw_value = F.col("cell")
    parsed_columns = {
        f"form_{index}": parse_timestamp_format(raw_value, time_format)
        for index, time_format in enumerate(TIME_FORMATS, start=1)
    }
    format_matches = (
        F.when(F.isnotnull(name), index)
        for index, name in enumerate(parsed_columns, start=1)
    )
    is_ambiguous = F.least(*parsed_columns) != F.greatest(*parsed_columns)
    return (
        raw_values.filter(F.isnotnull(null_if_token(raw_value)))
        .withColumns(parsed_columns)
        .groupBy("source_file", F.coalesce(*format_matches, F.lit(0)).alias("form"))
        .agg(
            F.count("*").alias("cells"),
            F.count_if(is_ambiguous).alias("ambiguous_cells"),
        )
    )


def sample_rows_per_file(
    feed: DataFrame, rows_per_file: int = 10, seed: int = 0
) -> DataFrame:
    """Return a seeded random sample of each file's raw rows, with its row count as ``file_rows``."""
    sample = sample_per_group(
        feed, ["source_file"], ROW_ORDER_COLUMN, rows_per_file, seed
    )
    return sample.join(
        count_rows(feed).withColumnRenamed("rows_read", "file_rows"), "source_file"
    )


def was_repaired(column: str) -> Column:
    """Return whether ``column`` was repaired on a row that no earlier check had rejected.

    Age is checked last, on valid tickets only. The other repairs precede the price check.
    """
    is_eligible = is_valid()
    if column != "passenger_age":
        is_eligible |= F.col("fault") == "bad_price"
    return is_eligible & F.col(repair_flag(column))
