"""Helpers for running a load on a scratch copy of a warehouse without modifying the original."""

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.keys import next_key
from starmill.plans.tickets.feed import read_catalogs, read_feed
from starmill.plans.warehouse.lifecycle import copy_warehouse
from starmill.plans.warehouse.loading import load_feed
from starmill.plans.warehouse.model import FACTS, StoredWarehouse
from starmill.plans.warehouse.views import as_tickets
from starmill.scratch import new_scratch_path
from starmill.sources.stores import ParquetStore


def create_scratch_copy(spark: SparkSession, data_dir: str) -> ParquetStore:
    """Create a writable copy of the warehouse in ``data_dir``."""
    warehouse_copy = ParquetStore(spark, new_scratch_path(spark, "warehouse"))
    copy_warehouse(StoredWarehouse(spark, data_dir), warehouse_copy)
    return warehouse_copy


def load_pending_feed(data_dir: str, warehouse_copy: ParquetStore) -> dict[str, int]:
    """Load the ticket feed in ``data_dir`` into the copy, writing the audit output there too."""
    feed = read_feed(warehouse_copy.spark, data_dir)
    catalogs = read_catalogs(warehouse_copy.spark, data_dir)
    return load_feed(feed, catalogs, warehouse_copy, f"{warehouse_copy.location}/audit")


def read_inserted_tickets(data_dir: str, warehouse_copy: ParquetStore) -> DataFrame:
    """Return the fact rows inserted into the copy, joined to their dimensions as tickets."""
    first_new_key = next_key(
        StoredWarehouse(warehouse_copy.spark, data_dir).read(FACTS), FACTS.key
    )
    return as_tickets(
        warehouse_copy.read(FACTS).filter(f"{FACTS.key} >= {first_new_key}"),
        warehouse_copy,
    )
