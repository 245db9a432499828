"""Wall-clock date and time expressions, independent of the session time zone and locale.

Format strings support these fields; any other character is matched literally:

``yyyy``  four-digit year from 0001        ``H``  hour 0-23
``M``     month, one or two digits         ``h``  hour 1-12, together with ``a`` for AM or PM
``d``     day, one or two digits           ``m``  minute, one or two digits

A space matches any run of whitespace, and leading and trailing whitespace is ignored.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# On a 12-hour clock "12" means hour zero, so it leaves the hour capture group empty.
_FIELD_PATTERNS = {
    "yyyy": "((?!0000)[0-9]{4})",
    "M": "(1[0-2]|0?[1-9])",
    "d": "([12][0-9]|3[01]|0?[1-9])",
    "H": "(2[0-3]|[01]?[0-9])",
    "h": "(?:12|(1[01]|0?[1-9]))",
    "m": "([0-5]?[0-9])",
    "a": "([AaPp][Mm])",
}


def _reformat_datetime(text: Column, time_format: str, template: str) -> Column:
    """Reformat the text using ``template``, or return null if it does not match ``time_format``.

    Matching with a regex first avoids parser exceptions on values in other formats, which would
    cost far more than the parsing itself.
    """
    pattern_body, group_refs = "", {}
    for token in re.findall(r"[A-Za-z]+|.", time_format):
        if token in _FIELD_PATTERNS:
            pattern_body += _FIELD_PATTERNS[token]
            group_refs[token] = f"${len(group_refs) + 1}"
        elif token.isalpha():
            raise ValueError(f"unknown field {token!r} in the format {time_format!r}")
        else:
            pattern_body += r"\s++" if token == " " else re.escape(token)
    pattern = rf"(?U)\A\s*+{pattern_body}\s*+\z"
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, template.format(**group_refs)),
    )


def parse_timestamp_format(text: Column, time_format: str) -> Column:
    """Parse the text as a ``timestamp_ntz`` in the given format, or return null if invalid."""
    if "a" not in time_format:
        return _reformat_datetime(text, time_format, "{yyyy}-{M}-{d} {H}:{m}").try_cast(
            "timestamp_ntz"
        )
    iso = _reformat_datetime(text, time_format, "{yyyy}-{M}-{d} {h}:{m}")
    am_timestamp = F.replace(iso, F.lit(" :"), F.lit(" 0:")).try_cast("timestamp_ntz")
    return am_timestamp + F.make_dt_interval(
        hours=F.when(text.rlike("[Pp][Mm]"), 12).otherwise(0)
    )


def first_timestamp(text: Column, formats: Sequence[str]) -> Column:
    """Parse the text with the first format that yields a valid timestamp, or return null."""
    return F.coalesce(
        *(parse_timestamp_format(text, time_format) for time_format in formats)
    )


def first_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse the text with the first format that yields a valid date, or return null."""
    template = "{yyyy}-{M}-{d}"
    return F.coalesce(
        *(_reformat_datetime(text, fmt, template).try_cast("date") for fmt in formats)
    )


def date_key(timestamp: Column) -> Column:
    """Convert a date or timestamp to an integer yyyymmdd date key."""
    date = timestamp.cast("date")
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast(
        "bigint"
    )


def month_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def days_between(start: Column, end: Column) -> Column:
    """Return the number of calendar days from ``start`` to ``end`` (dates or timestamps)."""
    return F.datediff(end.cast("date"), start.cast("date"))


def minutes_between(start: Column, end: Column) -> Column:
    """Return the wall-clock minutes between two ``timestamp_ntz`` values, truncated toward zero."""
    return (end - start).cast("interval minute").cast("bigint")
