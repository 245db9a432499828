"""Exact numeric parsing for dirty text.

A valid number has an optional sign, ASCII digits with at most one decimal point and an optional
exponent, and may be padded with whitespace. Invalid input and values that overflow the target type
parse as null. Parsing never raises, and results never pass through binary floating point.

Each parser has a fast path for plain notation, so a typical value costs one match and one cast.
"""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.functions.text import strip

_NUMBER_PATTERN = (
    r"(?U)\A\s*+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
_INTEGER_PATTERN = r"(?U)\A\s*+[+-]?[0-9]++\s*+\z"
_PLAIN_DECIMAL_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]*+)?\z"
_PLAIN_INTEGER_PATTERN = r"\A[+-]?[0-9]++(?:\.0*+)?\z"
_PLAIN_AMOUNT_PATTERN = r"\A[+-]?[0-9]++[.,]?[0-9]*+\z"


def is_number(text: Column) -> Column:
    """Return whether the text is a valid number of any magnitude."""
    return text.rlike(_NUMBER_PATTERN)


def is_bigint(text: Column) -> Column:
    """Return whether the text is an optionally signed integer that fits in 64 bits."""
    return text.rlike(_INTEGER_PATTERN) & strip(text).try_cast("bigint").isNotNull()


def whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse a whole number (``07``, ``7.0`` and ``0.7e1`` all give 7), or return null."""
    # Avoid _let: ids are parsed before a shuffle, where a lambda would add two copies of each row.
    rounded = _round_to_decimal(strip(text), "decimal(20,0)")
    is_whole = is_number(text) & (
        _significant_digits(text) == _significant_digits(rounded.cast("string"))
    )
    fast_path = F.when(
        text.rlike(_PLAIN_INTEGER_PATTERN), _integer_part(text, data_type)
    )
    return fast_path.when(is_whole, rounded.try_cast(data_type))


def truncated_number(text: Column, data_type: str = "int") -> Column:
    """Parse a number and truncate it toward zero."""
    fallback = _comparison_proxy(text).try_cast(data_type)
    return F.when(
        text.rlike(_PLAIN_DECIMAL_PATTERN), _integer_part(text, data_type)
    ).otherwise(fallback)


def lies_outside(text: Column, low: int, high: int) -> Column:
    """Return whether the number, including its fractional part, is outside ``[low, high]``.

    The result is null if the text is not a number within the 32-bit integer range.
    """

    def is_out_of_range(value: Column) -> Column:
        return F.when(F.isnotnull(value.try_cast("int")), ~value.between(low, high))

    fast_path = F.abs(_integer_part(text, "int") - (low + high) / 2) > (high - low) / 2
    return F.when(text.rlike(_PLAIN_INTEGER_PATTERN), fast_path).otherwise(
        _let(_comparison_proxy(text), is_out_of_range)
    )


def amount(text: Column, data_type: str = "decimal(18,2)") -> Column:
    """Parse an amount with a decimal point or comma as ``data_type``, rounding half away from zero."""
    normalized = F.replace(text, F.lit(","), F.lit("."))
    fallback = _let(
        _extract_number(normalized), lambda number: _round_to_decimal(number, data_type)
    )
    return F.when(
        text.rlike(_PLAIN_AMOUNT_PATTERN), normalized.try_cast(data_type)
    ).otherwise(fallback)


def ratio(numerator: Column, denominator: Column, data_type: str) -> Column:
    """Divide a count or monetary amount by a count, rounding exactly, half away from zero.

    The casts give the quotient a scale of 18, enough to avoid double-rounding errors near a tie.
    """
    quotient = F.try_divide(
        numerator.cast("decimal(22,2)"), denominator.cast("decimal(19,0)")
    )
    return quotient.cast(data_type)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return ratio(part * 100, total, "decimal(5,2)")


def _integer_part(text: Column, data_type: str) -> Column:
    return F.substring_index(text, ".", 1).try_cast(data_type)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once. Intended for rarely taken branches.

    Spark interprets lambdas and compiles the enclosing projection as many small methods. If these
    branches were inlined, whole-stage codegen would emit one method too large to JIT-compile.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _extract_number(text: Column) -> Column:
    return F.when(is_number(text), strip(text))


def _round_to_decimal(number: Column, data_type: str) -> Column:
    """Round to a decimal type, guarding against extreme exponents that stall or break the cast."""
    magnitude = F.abs(number.try_cast("double"))
    return (
        F.when(magnitude == 0, "0").when(magnitude < 1e38, number).try_cast(data_type)
    )


def _significant_digits(number: Column) -> Column:
    """Return the digits without the sign, decimal point, exponent, or leading and trailing zeros."""
    return F.btrim(F.regexp_replace(number, "[eE].*|[^0-9]", ""), F.lit("0"))


def _comparison_proxy(text: Column) -> Column:
    """Return a short decimal that compares to any integer the same way the exact number does.

    Casting to any fixed scale would round a long enough ``0.999...`` to 1. Instead, compare
    significant digits to find which side of its nearest integer the number is on: that integer's
    digits are a prefix of the number's unless it was rounded away from zero.
    """

    def build_proxy(number: Column) -> Column:
        rounded = _round_to_decimal(number, "decimal(20,0)")
        digits = _significant_digits(number)
        rounded_digits = _significant_digits(rounded.cast("string"))
        direction = (
            F.when(digits == rounded_digits, 0)
            .when(F.startswith(digits, rounded_digits), 1)
            .otherwise(-1)
        )
        signed_half = F.when(number.startswith("-"), Decimal("-0.5")).otherwise(
            Decimal("0.5")
        )
        return rounded + direction * signed_half

    return _let(_extract_number(text), build_proxy)
