"""Detection of booking conflicts between stored tickets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.dimensions import star_join
from starmill.operators.joins import lookup_join
from starmill.operators.sequences import count_overlaps
from starmill.plans.warehouse.model import AIRLINE, CANCELLED, FACTS, PASSENGER, STATUS
from starmill.schema import Star
from starmill.scratch import materialize

_SEAT_KEY_COLUMNS = [
    AIRLINE.foreign_key,
    "numero_vuelo",
    "fecha_hora_salida",
    "asiento",
]
_TICKET_ID_COLUMNS = [FACTS.key, "record_id", PASSENGER.foreign_key]


def find_booking_conflicts(star: Star) -> DataFrame:
    """Find tickets with a double-booked seat or a passenger on overlapping flights.

    ``same_seat`` and ``overlapping`` count the other tickets involved. Both are computed from
    aggregates, which avoids a pairwise self-join. Cancelled tickets are excluded.
    """
    facts = star_join(
        star.read(FACTS), star, STATUS, "left", FACTS.key, status="nombre_estado"
    )
    operated = facts.filter(~F.col("status").eqNullSafe(CANCELLED))
    operated = materialize(
        operated.select(*_TICKET_ID_COLUMNS, *_SEAT_KEY_COLUMNS, "fecha_hora_llegada"),
        "flown",
    )

    seat_counts = (
        operated.filter("asiento != ''")
        .groupBy(*_SEAT_KEY_COLUMNS)
        .agg((F.count("*") - 1).alias("same_seat"))
    )
    with_seat_counts = lookup_join(
        operated,
        seat_counts.filter("same_seat > 0"),
        _SEAT_KEY_COLUMNS,
        row_id=FACTS.key,
    )
    interval_cols = PASSENGER.foreign_key, "fecha_hora_salida", "fecha_hora_llegada"
    with_overlaps = count_overlaps(
        materialize(with_seat_counts, "seated"),
        *interval_cols,
        "overlapping",
        FACTS.key
    )
    conflicts = with_overlaps.select(
        *_TICKET_ID_COLUMNS, "same_seat", "overlapping"
    ).fillna({"same_seat": 0})
    return conflicts.filter("same_seat > 0 OR overlapping > 0")
