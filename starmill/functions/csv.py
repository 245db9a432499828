"""Column expressions for parsing CSV lines with an unknown number of fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_AND_COMMA = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_UNCLOSED_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+'


def ends_inside_quotes(line: Column) -> Column:
    """Return whether the line ends in an unterminated quoted field."""
    field_pattern = rf'(?:{_UNCLOSED_QUOTED_FIELD}"|(?!"))[^,]*+,'
    return line.contains('"') & line.rlike(
        rf"\A(?:{field_pattern})*+{_UNCLOSED_QUOTED_FIELD}\z"
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted, untrimmed fields.

    Fields are comma-delimited and may be enclosed in double quotes. Embedded quotes are escaped by
    doubling, and backslashes are literal. Unlike ``from_csv``, this keeps extra fields and
    distinguishes empty fields from missing ones.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
