"""Resolve dates with an ambiguous day and month using the ticket's flight duration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.times import (
    days_between,
    minutes_between,
    parse_timestamp_format,
)
from starmill.plans.tickets.cleaning import (
    deduplicate_tickets,
    standardize,
    filter_valid_tickets,
)
from starmill.plans.tickets.feed import TIME_FORMATS


def repair_swapped_dates(feed: DataFrame) -> DataFrame:
    """Return each clean ticket's ``outcome``, timestamps and departure shift in days.

    Every format that parses a value yields a candidate timestamp. A pair of candidates matches if
    the arrival is exactly ``duration_min`` after the departure. A ticket is ``confirmed`` if its
    default pair matches and ``repaired`` if exactly one other pair does. Otherwise it is
    ``unverified`` and keeps its cleaned timestamps.
    """
    candidate_columns = {
        "departures": _parse_timestamp_candidates("departure_datetime"),
        "arrivals": _parse_timestamp_candidates("arrival_datetime"),
    }
    tickets = filter_valid_tickets(
        standardize(deduplicate_tickets(feed).withColumns(candidate_columns))
    )

    def matches_duration(departure: Column, arrival: Column) -> Column:
        duration = F.col("duration_min")
        return (duration >= 0) & (minutes_between(departure, arrival) == duration)

    def find_matching_pairs(departure: Column) -> Column:
        arrivals = F.filter(
            "arrivals", lambda arrival: matches_duration(departure, arrival)
        )
        return F.transform(arrivals, lambda arrival: F.array(departure, arrival))

    outcome = (
        F.when(
            matches_duration(F.get("departures", 0), F.get("arrivals", 0)), "confirmed"
        )
        .when(F.size("fitting") == 1, "repaired")
        .otherwise("unverified")
    )
    pairs_df = tickets.withColumn(
        "fitting", F.flatten(F.transform("departures", find_matching_pairs))
    )
    repaired_pair = F.when(F.col("outcome") == "repaired", F.get("fitting", 0))
    departure = F.coalesce(repaired_pair[0], "departure_datetime")
    return pairs_df.withColumn("outcome", outcome).select(
        "record_id",
        "outcome",
        departure.alias("departure_datetime"),
        F.coalesce(repaired_pair[1], "arrival_datetime").alias("arrival_datetime"),
        days_between(F.col("departure_datetime"), departure).alias("shift_days"),
    )


def _parse_timestamp_candidates(column: str) -> Column:
    """Return the distinct timestamps the value can be parsed as, with the default parse first."""
    candidates = (
        parse_timestamp_format(F.col(column), time_format)
        for time_format in TIME_FORMATS
    )
    return F.array_distinct(F.array_compact(F.array(*candidates)))
