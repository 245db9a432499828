"""Row-level cleaning rules. None of them shuffles, and all compose with ``DataFrame.transform``.

Rules that nullify or fill a value accept ``mark=True`` to also flag the affected rows in a
boolean column named by ``repair_flag``.
"""

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions import numbers, text, times


def repair_flag(column: str) -> str:
    """Return the name of the flag column that records whether a rule repaired ``column``."""
    return f"{column}_repaired"


def conform_to_schema(
    df: DataFrame,
    columns: Mapping[str, str],
    source_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select and cast columns to a target schema; ``source_columns`` maps target to source names."""
    source_columns = source_columns or {}
    return df.selectExpr(
        *(
            f"CAST(`{source_columns.get(name, name)}` AS {data_type}) `{name}`"
            for name, data_type in columns.items()
        )
    )


def null_tokens(
    df: DataFrame,
    columns: Iterable[str],
    tokens: Sequence[str] = text.NULL_PLACEHOLDERS,
) -> DataFrame:
    """Replace missing-value placeholders with null."""
    return _transform_columns(df, columns, text.null_if_token, tuple(tokens))


def normalize_codes(
    df: DataFrame, columns: Iterable[str], lower: bool = False
) -> DataFrame:
    """Trim and upper-case (or lower-case) codes. Whitespace-only values become empty strings."""
    return _transform_columns(df, columns, text.match_key if lower else text.upper_code)


def normalize_text(
    df: DataFrame, columns: Iterable[str], collapse: bool = False
) -> DataFrame:
    """Trim and title-case names; ``collapse`` also reduces inner whitespace to a single space."""
    return _transform_columns(df, columns, text.tidy_name, collapse)


def coerce_numeric(
    df: DataFrame,
    columns: Iterable[str],
    data_type: str = "int",
    whole_only: bool = False,
) -> DataFrame:
    """Parse integers. Fractional values are truncated, or set to null with ``whole_only``."""
    parser = numbers.whole_number if whole_only else numbers.truncated_number
    return _transform_columns(df, columns, parser, data_type)


def standardize_amounts(
    df: DataFrame, columns: Iterable[str], data_type: str = "decimal(18,2)"
) -> DataFrame:
    """Parse exact amounts that use a point or a comma as the decimal separator."""
    return _transform_columns(df, columns, numbers.amount, data_type)


def standardize_timestamps(
    df: DataFrame, columns: Iterable[str], formats: Sequence[str]
) -> DataFrame:
    """Parse mixed-format timestamp columns, using the first format that matches each value."""
    return _transform_columns(df, columns, times.first_timestamp, tuple(formats))


def standardize_dates(
    df: DataFrame, columns: Iterable[str], formats: Sequence[str]
) -> DataFrame:
    """Parse mixed-format date columns, using the first format that matches each value."""
    return _transform_columns(df, columns, times.first_date, tuple(formats))


def recode(
    df: DataFrame, column: str, mapping: Mapping[str, str], default: str
) -> DataFrame:
    """Map trimmed, upper-cased codes to values. Unmapped codes and nulls get ``default``."""
    return _transform_columns(df, [column], _map_codes, tuple(mapping.items()), default)


def restrict_domain(
    df: DataFrame, column: str, allowed: Iterable[str], default: str
) -> DataFrame:
    """Replace codes not in ``allowed`` with ``default``, ignoring the values' case and padding."""
    return recode(df, column, {code: code for code in allowed}, default)


def null_if_before(
    df: DataFrame, end: str, start: str, mark: bool = False
) -> DataFrame:
    """Set ``end`` to null where it is strictly before ``start``. No rows are dropped."""
    flagged_df = df.withColumn(
        repair_flag(end), F.expr(f"(`{end}` < `{start}`) IS TRUE")
    )
    return _apply_repairs(flagged_df, {end: None}, mark)


def null_outside_range(
    df: DataFrame, column: str, low: int, high: int, mark: bool = False
) -> DataFrame:
    """Like ``coerce_numeric``, but set values outside ``low`` to ``high`` inclusive to null.

    The range is checked before truncation, so 120.5 is above 120. No rows are dropped.
    """
    is_out_of_range = F.equal_null(
        _cached_expression(numbers.lies_outside, column, low, high), F.lit(True)
    )
    parsed_value = _cached_expression(numbers.truncated_number, column, "int")
    flagged_df = df.withColumns(
        {repair_flag(column): is_out_of_range, column: parsed_value}
    )
    return _apply_repairs(flagged_df, {column: None}, mark)


def fill_defaults(
    df: DataFrame, defaults: Mapping[str, Hashable], mark: bool = False
) -> DataFrame:
    """Fill nulls with a per-column default. Empty strings are left unchanged."""
    flagged_df = df.withColumns(
        {repair_flag(name): _cached_expression(F.isnull, name) for name in defaults}
    )
    return _apply_repairs(flagged_df, defaults, mark)


def flag_missing(
    df: DataFrame, required: Mapping[str, Sequence[str]], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the first label in ``required`` that has a null column, else null."""
    columns = list(dict.fromkeys(name for names in required.values() for name in names))
    labels = [
        F.when(F.isnull(name), label)
        for label, names in required.items()
        for name in names
    ]
    return evaluate_once(df, columns).withColumn(output_col, F.coalesce(*labels))


def require_values(
    df: DataFrame, columns: Sequence[str], reason: str
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with no nulls in ``columns`` and rejected rows labelled with ``reason``."""
    flagged_df = flag_missing(df, {reason: columns}, "reason")
    return flagged_df.filter(F.isnull("reason")).drop("reason"), flagged_df.filter(
        F.isnotnull("reason")
    )


def evaluate_once(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on ``columns`` so that later filters reuse their computed values.

    The optimizer pushes a filter below a projection by inlining the projected expressions, which
    would parse each value once per reference. It does not push the filter below a generator.
    The rows are unchanged.
    """
    exploded_df = df.withColumn("_values", F.explode(F.array(F.struct(*columns))))
    return exploded_df.selectExpr(
        *(
            f"_values.`{name}`" if name in columns else f"`{name}`"
            for name in df.columns
        )
    )


@cache
def _cached_expression(
    function: Callable[..., Column], column: str, *arguments: Hashable
) -> Column:
    """Build and cache a column expression.

    Building a parser takes dozens of JVM calls, which streaming jobs would repeat every micro-batch.
    """
    return function(F.col(column), *arguments)


def _transform_columns(
    df: DataFrame,
    columns: Iterable[str],
    function: Callable[..., Column],
    *arguments: Hashable,
) -> DataFrame:
    return df.withColumns(
        {name: _cached_expression(function, name, *arguments) for name in columns}
    )


def _apply_repairs(
    flagged_df: DataFrame, replacements: Mapping[str, Hashable], mark: bool
) -> DataFrame:
    """Set each column to its replacement value where its repair flag is true."""
    repaired_df = flagged_df.withColumns(
        {
            name: _cached_expression(
                _replace_if_flagged, name, repair_flag(name), value
            )
            for name, value in replacements.items()
        }
    )
    return repaired_df if mark else repaired_df.drop(*map(repair_flag, replacements))


def _replace_if_flagged(current: Column, flag: str, value: Hashable) -> Column:
    return F.when(F.col(flag), value).otherwise(current)


def _map_codes(
    spelling: Column, pairs: Sequence[tuple[str, str]], default: str
) -> Column:
    mapping = F.create_map(*(F.lit(item) for pair in pairs for item in pair))
    return F.coalesce(
        F.try_element_at(mapping, text.upper_code(spelling)), F.lit(default)
    )
