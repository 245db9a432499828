"""Time-based train/test split for ticket models."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_cutoff(facts: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split facts into departures before ``cutoff`` and departures on or after it."""
    is_before_cutoff = F.col("fecha_hora_salida") < F.lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    return facts.filter(is_before_cutoff), facts.filter(~is_before_cutoff)
