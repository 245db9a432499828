"""Column expressions for trimming, case normalisation and text comparison."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with Unicode's White_Space property. Spark's own trim removes only U+0020.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value placeholders from spreadsheets and data tools: the pandas.read_csv defaults.
NULL_PLACEHOLDERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_TITLE_CASE_PATTERN = r"\A(?:[A-ZÀ-ÖØ-Þ][a-zà-öø-ÿ]*+(?: (?!\z)|\z))++\z"
_PLAIN_WORDS_PATTERN = r"\A\p{L}++(?: \p{L}++)*+\z"


def null_if_token(text: Column, tokens: Sequence[str] = NULL_PLACEHOLDERS) -> Column:
    """Replace values that exactly match one of ``tokens`` (case-sensitive, untrimmed) with null."""
    return F.when(~text.isin(*tokens), text)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def collapse_spaces(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, r"(?U)\s+", " ")


def upper_code(text: Column) -> Column:
    """Normalise a code by trimming and uppercasing it."""
    return _normalize_case(text, "A-Z", F.upper)


def match_key(text: Column) -> Column:
    """Normalise a business key for comparison by trimming and lowercasing it."""
    return _normalize_case(text, "a-z", F.lower)


def title_case(text: Column) -> Column:
    """Capitalise every run of letters, so that ``o'neil-DIAZ 3m`` gives ``O'Neil-Diaz 3M``.

    ``initcap`` only starts a word after a space, so a temporary space is inserted before each run.
    """
    spaced = F.regexp_replace(text, r"\p{L}+", " $0")
    return F.regexp_replace(F.initcap(spaced), r" (?=\p{L})", "")


def tidy_name(text: Column, collapse: bool = False) -> Column:
    """Trim and title-case a name; ``collapse`` also reduces internal whitespace to single spaces.

    Names that are already normalised, or are plain words in the wrong case, take a fast path.
    """
    trimmed = strip(text)
    return (
        F.when(text.rlike(_TITLE_CASE_PATTERN), text)
        .when(text.rlike(_PLAIN_WORDS_PATTERN), F.initcap(text))
        .otherwise(title_case(collapse_spaces(trimmed) if collapse else trimmed))
    )


def _normalize_case(
    text: Column, letter_range: str, convert_case: Callable[[Column], Column]
) -> Column:
    """Trim and convert case, with a much cheaper fast path for values that are already normalised.

    The root collation makes the result independent of the JVM locale; Turkish, for example, has
    different casing rules for i.
    """
    normalized = F.collate(
        convert_case(F.collate(strip(text), "UNICODE")), "UTF8_BINARY"
    )
    return F.when(text.rlike(rf"\A[{letter_range}0-9_-]*+\z"), text).otherwise(
        normalized
    )
