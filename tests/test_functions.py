"""Tests comparing the column expressions with plain Python. All malformed text is synthetic."""

import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from starmill.functions import numbers, text, times
from starmill.functions.csv import split_fields
from starmill.plans.tickets.feed import TIME_FORMATS
from tests import awkward
from tests.support import create_df


def evaluate_on_cells(spark, function, cells):
    """Map each cell to the function's result, evaluated in tasks to avoid constant folding."""
    df = create_df(spark, "cell string", [(cell,) for cell in cells]).repartition(2)
    return dict(df.select("cell", function(F.col("cell"))).collect())


def generate_numeric_strings():
    rng = random.Random(3)
    random_cases = [
        "".join(rng.choices("0011299..e+- ,", k=rng.randint(1, 7))) for _ in range(4000)
    ]
    boundary_cases = [
        *("0." + "9" * 60, "7." + "0" * 60, "7." + "0" * 60 + "1", "119." + "9" * 60),
        *(
            "120." + "0" * 60 + "1",
            "0" * 5000 + "7",
            "9" * 5000,
            "1" + "0" * 60 + "e-59",
        ),
        *(
            "9" * 60 + "e-59",
            "-1e-400",
            "0e400",
            "1e-99999999",
            "1e99999999",
            "1e2147483647",
        ),
        *(
            "9007199254740993",
            "9007199254740993e0",
            "-9223372036854775808",
            "-2147483648.9",
        ),
        *(
            " -2147483648.9",
            " 2147483647.9",
            "9999999999999999.995",
            "0.00" + "4" + "9" * 50,
        ),
        *(
            "7\n",
            "\x017",
            "7\x1f",
            "1e+2",
            "5e-1",
            "95e-1",
            "1095e-1",
            "1e2147483648000",
        ),
    ]
    return [
        *awkward.NULL_LIKE_VALUES,
        *awkward.EDGE_CASE_NUMBERS,
        *boundary_cases,
        *random_cases,
    ]


def parse_decimal(cell):
    """Parse a cell as a Decimal, or return None if it is invalid or overflows every target type."""
    trimmed = (cell or "").strip(text.WHITESPACE)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", trimmed):
        return None
    return Decimal(trimmed) if Decimal(trimmed).copy_abs() < 10**20 else None


def int_in_range_or_none(value, bits):
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def round_to_cents(value):
    rounded = value.quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**16 else None


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            numbers.whole_number,
            lambda v: int_in_range_or_none(int(v), 64) if v == int(v) else None,
        ),
        (numbers.truncated_number, lambda v: int_in_range_or_none(int(v), 32)),
        (
            lambda cell: numbers.lies_outside(cell, 0, 120),
            lambda v: (
                None if int_in_range_or_none(int(v), 32) is None else not 0 <= v <= 120
            ),
        ),
    ],
    ids=["whole", "truncated", "outside"],
)
def test_integers_are_parsed_without_precision_loss(spark, function, expected):
    for cell, result in evaluate_on_cells(
        spark, function, generate_numeric_strings()
    ).items():
        value = parse_decimal(cell)
        assert result == (None if value is None else expected(value)), cell


def test_amounts_are_rounded_exactly(spark):
    for cell, result in evaluate_on_cells(
        spark, numbers.amount, generate_numeric_strings()
    ).items():
        value = parse_decimal(cell and cell.replace(",", "."))
        assert result == (None if value is None else round_to_cents(value)), cell


def test_ratio_rounds_half_away_from_zero_even_for_large_counts(spark):
    cases = [(1, 8), (-1, 8), (1, 0), (5 * 10**11 - 1, 10**14), (5 * 10**11, 10**14)]
    df = create_df(spark, "a bigint, b bigint", cases)
    result = [
        row[0] for row in df.select(numbers.ratio(df.a, df.b, "decimal(5,2)")).collect()
    ]
    assert result == [
        Decimal("0.13"),
        Decimal("-0.13"),
        None,
        Decimal("0.00"),
        Decimal("0.01"),
    ]


def strptime_any(cell):
    formats = ["%d/%m/%Y %H:%M", "%m-%d-%Y %I:%M %p", "%m-%d-%Y %H:%M"]
    formats += ["%d-%m-%Y %H:%M", "%m/%d/%Y %H:%M", "%d/%m/%Y %I:%M %p"]
    for fmt in formats:
        try:
            return datetime.strptime((cell or "").strip(), fmt)
        except ValueError:
            pass
    return None


def test_mixed_format_timestamp_parsing_matches_strptime(spark):
    choice = random.Random(5).choice
    date_parts = ["0", "1", "02", "3", "09", "12", "13", "29", "30", "31", "32"]
    random_cases = [
        f"{choice(date_parts)}{sep}{choice(date_parts)}{sep}{choice(['2024', '2025', '1900', '0001', '25'])} "
        f"{choice(['0', '2', '02', '11', '12', '13', '23', '24'])}:{choice(['5', '30', '59', '60'])}"
        f"{choice(['', '', ' AM', ' pm', 'PM'])}"
        for sep in "/-" * 3000
    ]
    cells = [*awkward.NULL_LIKE_VALUES, *awkward.EDGE_CASE_TIMESTAMPS, *random_cases]
    results = evaluate_on_cells(
        spark, lambda cell: times.first_timestamp(cell, TIME_FORMATS), cells
    )
    assert results == {cell: strptime_any(cell) for cell in cells}


def test_dates_must_be_valid_and_have_four_digit_years(spark):
    formats = ["yyyy-M-d", "d/M/yyyy"]
    results = evaluate_on_cells(
        spark, lambda cell: times.first_date(cell, formats), awkward.EDGE_CASE_DATES
    )
    parsed_dates = {cell: day for cell, day in results.items() if day}
    assert parsed_dates == {
        "2024-2-29": date(2024, 2, 29),
        "1/2/2024": date(2024, 2, 1),
    }


def test_unsupported_format_fields_raise(spark):
    with pytest.raises(ValueError, match="'ss'"):
        times.first_timestamp(F.lit(""), ["d/M/yyyy H:m:ss"])


def test_minutes_between_ignores_dst_and_truncates_toward_zero(spark):
    start = datetime(2024, 3, 10, 1, 30)
    ends = [datetime(2024, 3, 10, 3, 30, 59), datetime(2024, 3, 10, 1, 28, 1)]
    df = create_df(
        spark, "a timestamp_ntz, b timestamp_ntz", [(start, end) for end in ends]
    )
    assert [
        row[0] for row in df.select(times.minutes_between(df.a, df.b)).collect()
    ] == [120, -1]


def generate_random_strings():
    rng = random.Random(9)
    alphabet = "aiBIñÉß3_-' \t\n\N{NO-BREAK SPACE}\N{CYRILLIC SMALL LETTER YA}"
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(5000)]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.upper_code, lambda cell: cell.strip().upper()),
        (text.match_key, lambda cell: cell.strip().lower()),
        (text.tidy_name, lambda cell: cell.strip().title()),
        (
            lambda cell: text.tidy_name(cell, True),
            lambda cell: " ".join(cell.split()).title(),
        ),
    ],
    ids=["code", "match", "name", "collapsed name"],
)
def test_whitespace_and_case_normalization_matches_python(spark, function, expected):
    cells = [*generate_random_strings(), "Ab " * 3000 + "c", "ab " * 3000]
    assert evaluate_on_cells(spark, function, cells) == {
        cell: expected(cell) for cell in cells
    }


def test_only_exact_placeholders_become_null(spark):
    non_placeholders = ["na", " NA", " ", "Null", "NA NA"]
    results = evaluate_on_cells(
        spark, text.null_if_token, [*text.NULL_PLACEHOLDERS, *non_placeholders]
    )
    assert results == {
        **dict.fromkeys(text.NULL_PLACEHOLDERS),
        **{cell: cell for cell in non_placeholders},
    }


def test_quoted_csv_fields_round_trip(spark):
    rng = random.Random(2)

    def serialize_field(field):
        needs_quotes = "," in field or '"' in field or rng.random() < 0.2
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    records = [
        [
            "".join(rng.choices('a ,"\\ñ', k=rng.randint(0, 4)))
            for _ in range(num_fields)
        ]
        for num_fields in [1, 2, 3, 5] * 500
    ]
    fields_by_line = {
        ",".join(map(serialize_field, fields)): fields
        for fields in [*records, ['",' * 5000, ""]]
    }
    assert evaluate_on_cells(spark, split_fields, fields_by_line) == fields_by_line
