"""DuckDB SQL equivalents of the column expressions, for the reference queries used in tests.

They are implemented differently from the Spark expressions and parse numbers to 18 decimal places.
"""

from starmill.functions.text import NULL_PLACEHOLDERS

_WHITESPACE_PATTERN = r"[\s\p{Z}\x0B\x85]"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def nullify_placeholders(text: str) -> str:
    """Return SQL that replaces missing-value placeholders with null."""
    tokens = ", ".join(f"'{token}'" for token in NULL_PLACEHOLDERS)
    return f"CASE WHEN {text} NOT IN ({tokens}) THEN {text} END"


def trim_whitespace(text: str) -> str:
    """Return SQL that removes leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def collapse_whitespace(text: str) -> str:
    """Return SQL that trims the text and collapses each run of whitespace to one space."""
    return f"trim(regexp_replace({text}, '{_WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def trim_and_lower(text: str) -> str:
    """Return SQL that trims and lowercases the text."""
    return f"lower({trim_whitespace(text)})"


def title_case(text: str) -> str:
    """Return SQL that capitalises each run of letters."""
    runs = rf"regexp_extract_all({text}, '\p{{L}}+|\P{{L}}+')"
    capitalised = f"list_transform({runs}, lambda run: upper(run[1]) || lower(run[2:]))"
    return f"CASE WHEN {text} = '' THEN '' ELSE array_to_string({capitalised}, '') END"


def is_number(text: str) -> str:
    """Return SQL that checks whether the text is a valid number."""
    return f"regexp_full_match({trim_whitespace(text)}, '{_NUMBER_PATTERN}')"


def number(text: str) -> str:
    """Return SQL that parses the text as a decimal, or null if invalid."""
    return f"CASE WHEN {is_number(text)} THEN TRY_CAST({trim_whitespace(text)} AS DECIMAL(38, 18)) END"


def parse_whole_number(text: str) -> str:
    """Return SQL that parses a whole number, or null if invalid or fractional."""
    value = number(text)
    return f"CASE WHEN {value} = trunc({value}) THEN TRY_CAST({value} AS BIGINT) END"


def parse_truncated_number(text: str) -> str:
    """Return SQL that parses a number and truncates it toward zero, or null if invalid."""
    return f"TRY_CAST(trunc({number(text)}) AS INTEGER)"


def parse_amount(text: str, precision: int = 18) -> str:
    """Return SQL that parses an amount with a decimal point or comma, rounded to two decimals."""
    normalized = f"replace({text}, ',', '.')"
    return f"TRY_CAST(round({number(normalized)}, 2) AS DECIMAL({precision}, 2))"


def parse_timestamp(text: str, pattern: str, time_format: str) -> str:
    """Return a ``strptime`` call guarded by a regex, since it also accepts two-digit years."""
    parsed = f"try_strptime({text}, '{time_format}')"
    return f"if(regexp_full_match({text}, '{pattern}') AND year({parsed}) > 0, {parsed}, NULL)"


def is_uuid(text: str) -> str:
    """Return SQL that checks whether the text is a hyphenated UUID."""
    return f"regexp_full_match({text}, '(?i)[0-9a-f]{{8}}(-[0-9a-f]{{4}}){{3}}-[0-9a-f]{{12}}')"


def ratio(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """Return SQL that divides two values with at most two decimal places.

    The quotient is rounded half away from zero using integer arithmetic.
    """
    dividend = f"CAST(({numerator}) * 100 AS HUGEINT) * {10**scale}"
    divisor = f"CAST(({denominator}) * 100 AS HUGEINT)"
    unscaled = f"sign({dividend}) * ((2 * abs({dividend}) + {divisor}) // nullif(2 * {divisor}, 0))"
    scale_factor = f"{10**-scale:.{scale}f}"
    return f"CAST(CAST({unscaled} AS DECIMAL(30, 0)) * {scale_factor} AS DECIMAL({precision}, {scale}))"
