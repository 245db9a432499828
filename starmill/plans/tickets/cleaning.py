"""Clean raw feed rows into typed, standardized tickets, deduplicated by id.

Deduplication runs before validation, so a ticket whose first occurrence is invalid is dropped even
if a later duplicate is valid. Only deduplication shuffles; all other rules are row-level.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.text import null_if_token
from starmill.operators.cleaning import (
    coerce_numeric,
    fill_defaults,
    flag_missing,
    normalize_codes,
    null_if_before,
    null_outside_range,
    null_tokens,
    recode,
    repair_flag,
    standardize_amounts,
    standardize_timestamps,
)
from starmill.operators.dedup import (
    dedup_first,
    dedup_first_with_count,
    split_duplicate_candidates,
)
from starmill.operators.joins import with_canonical_name, inputs_fit_broadcast
from starmill.plans.tickets.feed import (
    AGE_RANGE,
    CATEGORY_COLUMNS,
    CODE_COLUMNS,
    GENDER_MAPPING,
    NO_DATA,
    OTHER_GENDER,
    PRICE_COLUMNS,
    ROW_ORDER_COLUMN,
    TIME_COLUMNS,
    TIME_FORMATS,
    ZERO_FILL_COLUMNS,
)

# Required columns, keyed by the ``fault`` code reported when one is null. Checked in this order.
REQUIRED_VALUES = {
    "bad_id": ("record_id",),
    "bad_date": ("departure_datetime", "booking_datetime"),
    "bad_price": PRICE_COLUMNS,
}

# Maps each column that cleaning may null out or default to the name of its repair rule.
REPAIR_RULES = {
    "arrival_datetime": "early_arrival",
    **dict.fromkeys(CATEGORY_COLUMNS, "defaulted"),
    "passenger_age": "age_out_of_range",
}


def read_ids(rows: DataFrame) -> DataFrame:
    """Parse ``record_id`` as a bigint, or null if it is not a valid integer."""
    return coerce_numeric(rows, ["record_id"], "bigint", whole_only=True)


def read_times(rows: DataFrame, columns: Sequence[str] = TIME_COLUMNS) -> DataFrame:
    """Parse timestamp columns using any of the feed's supported formats."""
    return standardize_timestamps(rows, columns, TIME_FORMATS)


def read_prices(rows: DataFrame) -> DataFrame:
    """Parse the original and USD prices as exact amounts with cent precision."""
    return standardize_amounts(rows, PRICE_COLUMNS)


def apply_value_rules(rows: DataFrame) -> DataFrame:
    """Apply all value rules without dropping rows, and flag the repairs in ``REPAIR_RULES``.

    Out-of-range ages and arrivals before departure are set to null. Missing categories default to
    a placeholder dimension member so the ticket is not dropped during the load. Spark prunes unused
    columns and collapses the parsers into one projection, since none depends on another's output.
    """
    code_columns = [*CODE_COLUMNS, *CATEGORY_COLUMNS]
    return (
        rows.transform(null_tokens, [*code_columns, "passenger_id", "airline_name"])
        .transform(normalize_codes, code_columns)
        .transform(normalize_codes, ["passenger_id"], lower=True)
        .transform(recode, "passenger_gender", GENDER_MAPPING, OTHER_GENDER)
        .transform(read_ids)
        .transform(read_prices)
        .transform(read_times)
        .transform(coerce_numeric, ["duration_min", *ZERO_FILL_COLUMNS])
        .transform(null_outside_range, "passenger_age", *AGE_RANGE, mark=True)
        .transform(null_if_before, "arrival_datetime", "departure_datetime", mark=True)
        .transform(fill_defaults, dict.fromkeys(CATEGORY_COLUMNS, NO_DATA), mark=True)
        .fillna(dict.fromkeys(ZERO_FILL_COLUMNS, 0))
    )


def resolve_airline_names(tickets: DataFrame, airline_catalog: DataFrame) -> DataFrame:
    """Look up each ticket's airline name in the catalog, falling back to the name in the feed."""
    airline_names = airline_catalog.select("codigo_iata", "nombre")
    return with_canonical_name(tickets, "airline_code", "airline_name", airline_names)


def standardize(rows: DataFrame) -> DataFrame:
    """Run ``apply_value_rules`` and add ``fault``: the first failed not-null check, or null."""
    return flag_missing(apply_value_rules(rows), REQUIRED_VALUES, "fault")


def deduplicate_tickets(feed: DataFrame, count_copies: bool = False) -> DataFrame:
    """Keep the first raw row per ticket id, valid or not, optionally with a ``copies`` count.

    ``7``, ``07`` and ``7.0`` are the same id. Unparseable ids are compared as exact strings, and
    all missing ids form one group. For large feeds, rows whose id is known to be unique skip the
    shuffle unless ``count_copies`` is set.
    """
    keyed = feed.withColumn("_number", F.col("record_id"))
    keyed = coerce_numeric(keyed, ["_number"], "bigint", whole_only=True)
    dedup_keys = [
        "_number",
        F.when(F.isnull("_number"), null_if_token(F.col("record_id"))),
    ]
    if count_copies:
        return dedup_first_with_count(keyed, dedup_keys, ROW_ORDER_COLUMN).drop(
            "_number"
        )
    if inputs_fit_broadcast(feed):
        return dedup_first(keyed, dedup_keys, [ROW_ORDER_COLUMN]).drop("_number")
    duplicate_candidates, unique_rows = split_duplicate_candidates(keyed, "_number")
    return unique_rows.unionByName(
        dedup_first(duplicate_candidates, dedup_keys, [ROW_ORDER_COLUMN])
    ).drop("_number")


def validate_tickets(feed: DataFrame) -> DataFrame:
    """Deduplicate and standardize the feed, adding the ``fault`` column and repair flags."""
    return standardize(deduplicate_tickets(feed))


def is_valid() -> Column:
    """Return a predicate that is true for rows that passed validation."""
    return F.isnull("fault")


def filter_valid_tickets(validated: DataFrame) -> DataFrame:
    """Keep the rows that passed validation and drop the ``fault`` and repair flag columns."""
    return validated.filter(is_valid()).drop("fault", *map(repair_flag, REPAIR_RULES))


def clean_tickets(feed: DataFrame) -> DataFrame:
    """Return valid, typed tickets, deduplicated by id.

    Apply ``resolve_airline_names`` to the result if canonical airline names are needed.
    """
    return filter_valid_tickets(validate_tickets(feed))
