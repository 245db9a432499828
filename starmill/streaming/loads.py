"""Load the warehouse continuously from a stream of raw rows or from incoming files.

Each micro-batch runs a regular load. Loads are idempotent because they insert only missing rows,
so a batch replayed after a failure completes the earlier attempt without creating duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.dimensions import find_new_wide_facts
from starmill.operators.joins import union_by_name
from starmill.plans.reports.measures import MONEY_TYPE
from starmill.plans.tickets.cleaning import validate_tickets, read_ids
from starmill.plans.tickets.extract import to_feed_rows
from starmill.plans.tickets.feed import FEED_COLUMNS, ROW_ORDER_COLUMN, Catalogs
from starmill.plans.warehouse.lifecycle import init_warehouse
from starmill.plans.warehouse.loading import Intake, load_star
from starmill.plans.warehouse.model import FACTS
from starmill.scratch import materialize
from starmill.session import run_concurrently
from starmill.sources.csv_files import parse_lines
from starmill.sources.listing import (
    CSV_PATTERN,
    list_empty_or_hidden_files,
    folder_and_name_columns,
    with_lineage,
)
from starmill.sources.stores import StarStore
from starmill.streaming.tables import KeyedTable, StreamJob

_SEEN_IDS_SCHEMA = {
    "record_id": "bigint",
    "source_file": "string",
    "obstacle": "string",
}
_QUARANTINE_SCHEMA = {
    "record_id": "bigint",
    "source_file": "string",
    "ticket": "string",
}
_FILE_LOG_SCHEMA = {
    "folder": "string",
    "file_name": "string",
    "data_rows": "bigint",
    "missing_columns": "string",
    "overlong_rows": "bigint",
    "usable": "boolean",
    "fault": "string",
}


class BatchLoader:
    """Loads a feed incrementally, in feed order, with the same result as a single full load.

    This requires tracking ids across batches, because deduplication keeps the first occurrence of
    an id even if that row was never stored. ``seen`` lists each id with its first source file and
    rejection reason, if any; ``quarantine`` holds the tickets that violate a constraint, as JSON.
    """

    def __init__(self, warehouse: StarStore, catalogs: Catalogs, location: str):
        self._warehouse = warehouse
        self._catalogs = catalogs
        spark = warehouse.spark
        self.seen = KeyedTable(
            spark, f"{location}/seen", _SEEN_IDS_SCHEMA, ["record_id"]
        )
        self.quarantine = KeyedTable(
            spark, f"{location}/quarantine", _QUARANTINE_SCHEMA, ["record_id"]
        )

    def load(self, feed: DataFrame, batch_id: int) -> None:
        """Load one batch. Only earlier batches' ids are skipped, so a replay sees the same rows."""
        intake = Intake.of(
            validate_tickets(self._unseen(feed, batch_id)), self._catalogs
        )
        quarantined_df = intake.quarantined().withColumn(
            "ticket", F.to_json(F.struct(*FEED_COLUMNS))
        )
        run_concurrently(
            self._warehouse.spark,
            [
                lambda: self.seen.write(intake.rows, batch_id),
                lambda: self.quarantine.write(quarantined_df, batch_id),
                lambda: load_star(intake, self._warehouse),
            ],
        )

    def _unseen(self, feed: DataFrame, batch_id: int) -> DataFrame:
        """Return the raw rows with a parseable id that did not appear in an earlier batch."""
        parsed_df = read_ids(feed.withColumn("_raw_id", F.col("record_id")))
        parsed_df = parsed_df.filter(F.isnotnull("record_id"))
        current_ids = materialize(parsed_df.select("record_id"), "ids")
        seen_ids = self.seen.changes(before=batch_id, near=current_ids)
        unseen_df = find_new_wide_facts(parsed_df, seen_ids, "record_id")
        return unseen_df.withColumn("record_id", F.col("_raw_id")).drop("_raw_id")


def load_feed_stream(
    feed: DataFrame, warehouse: StarStore, catalogs: Catalogs, location: str
) -> StreamJob:
    """Build a job that loads raw rows arriving in feed order. Its result is the ``seen`` table."""
    init_warehouse(warehouse)
    loader = BatchLoader(warehouse, catalogs, location)
    return StreamJob(feed, loader.load, f"{location}/checkpoint", loader.seen.read)


def load_arriving_files(
    folders: Sequence[str], warehouse: StarStore, catalogs: Catalogs, location: str
) -> StreamJob:
    """Watch landing folders and load each new ticket file once, skipping invalid files.

    Files must arrive atomically, and folder names must be unique. ``location/files`` logs every
    file's validation result, including empty and hidden files. The job's result has one row per
    file with its inserted fact totals, assuming that nothing else loads this warehouse.
    """
    spark = warehouse.spark
    init_warehouse(warehouse)
    loader = BatchLoader(warehouse, catalogs, location)
    file_log = KeyedTable(
        spark, f"{location}/files", _FILE_LOG_SCHEMA, ["folder", "file_name"]
    )

    def load_batch(lines: DataFrame, batch_id: int) -> None:
        scanned_paths = lines.selectExpr("path", "false AS hidden").distinct()
        empty_or_hidden = list_empty_or_hidden_files(spark, folders, CSV_PATTERN)
        files = parse_lines(lines, scanned_paths.unionByName(empty_or_hidden))
        validation_results = materialize(files.check(FEED_COLUMNS), "checked")
        file_log.write(validation_results, batch_id)
        source_file = F.concat_ws(
            "/", f"{ROW_ORDER_COLUMN}.folder", f"{ROW_ORDER_COLUMN}.file_name"
        )
        feed_rows = to_feed_rows(files.only(validation_results.filter("usable")))
        loader.load(feed_rows.withColumn("source_file", source_file), batch_id)

    def summarize_loads_by_file() -> DataFrame:
        facts = warehouse.read(FACTS).join(loader.seen.read(), "record_id")
        totals = facts.groupBy("source_file").agg(
            F.count("*").alias("facts"), F.sum("precio_ticket_usd").alias("usd")
        )
        # A hidden file does not trigger a micro-batch, so it may not be in the log yet.
        logged_files = file_log.read()
        empty_or_hidden = list_empty_or_hidden_files(
            spark, folders, CSV_PATTERN
        ).select(*folder_and_name_columns())
        unlogged_files = empty_or_hidden.join(
            logged_files, ["folder", "file_name"], "left_anti"
        )
        files = union_by_name([logged_files, unlogged_files]).fillna({"usable": False})
        files = files.withColumn("source_file", F.concat_ws("/", "folder", "file_name"))
        return files.join(totals, "source_file", "left").select(
            "folder",
            "file_name",
            "usable",
            F.zeroifnull("facts").alias("facts_inserted"),
            F.zeroifnull("usd").cast(MONEY_TYPE).alias("usd_inserted"),
        )

    sources = (
        spark.readStream.text(folder, pathGlobFilter=CSV_PATTERN) for folder in folders
    )
    lines = union_by_name(map(with_lineage, sources))
    return StreamJob(
        lines, load_batch, f"{location}/checkpoint", summarize_loads_by_file
    )
