"""Warehouse validation and publishing of the nine standard reports."""

from pyspark.sql import DataFrame

from starmill.plans.reports import standard
from starmill.plans.warehouse.checks import ConstraintError, load_validation
from starmill.plans.warehouse.model import TABLES
from starmill.schema import Snapshot, Star
from starmill.sources.stores import publish_results

_REPORTS = (
    standard.top_destinations,
    standard.gender_distribution,
    standard.airline_delays,
    standard.revenue_by_channel_payment,
    standard.cancellation_rate,
    standard.top_nationalities,
    standard.monthly_trend,
    standard.top_routes,
)


def publish_reports(warehouse: Star, output_dir: str) -> dict[str, DataFrame]:
    """Write ``load_validation`` and the eight other reports, overwriting previous output.

    Raises ``ConstraintError`` if any fact has a null foreign key, leaving the other reports
    unchanged. Each table is opened once, starting with the fact table, so on Parquet all reports
    see a consistent snapshot with no missing dimension rows, even while a load is appending.
    """
    snapshot = Snapshot({table.name: warehouse.read(table) for table in TABLES})
    published = publish_results(
        {"load_validation": load_validation(snapshot)}, output_dir
    )
    if (
        violation := published["load_validation"]
        .filter("filas_con_fk_nula > 0")
        .first()
    ) is not None:
        raise ConstraintError(
            f"{violation.filas_con_fk_nula} facts have a null foreign key"
        )
    return published | publish_results(
        {report.__name__: report(snapshot) for report in _REPORTS}, output_dir
    )
