"""Maintenance for the insert-only warehouse: prune and refresh dimensions, repartition facts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.text import upper_code
from starmill.operators.joins import lookup_join, union_by_name
from starmill.plans.tickets.feed import Catalogs
from starmill.plans.warehouse.checks import CATALOG_MAX_LENGTHS, count_table_rows
from starmill.plans.warehouse.model import AIRLINES, AIRPORTS, FACTS, TABLES
from starmill.plans.warehouse.upkeep import find_unused_members
from starmill.schema import Star, Table
from starmill.scratch import materialize, scratch_scope
from starmill.session import run_concurrently
from starmill.sources.stores import ParquetStore, publish_results

_OUTCOMES = ("removed", "updated", "refused")


def maintain_warehouse(
    source: Star, target: ParquetStore, catalogs: Catalogs, report_folder: str
) -> DataFrame:
    """Write a cleaned-up copy of ``source`` to a new ``target`` and summarize changes per table.

    Unused dimension members are removed, the rest are refreshed from their catalogs, and the fact
    table is partitioned by departure month. All keys are preserved. A member whose new value would
    exceed the maximum length is left unchanged and recorded in the new table
    ``report_folder/refused``, which is written before any other table.
    """
    if any(map(target.exists, TABLES)):
        raise FileExistsError(f"{target.location} already holds a warehouse")
    with scratch_scope(target.spark):
        unused_df = materialize(find_unused_members(source), "unused")

        def read_used_members(table: Table) -> DataFrame:
            unused_keys_df = (
                unused_df.filter(F.col("tabla") == table.name)
                .select("member_key")
                .toDF(table.key)
            )
            return source.read(table).join(unused_keys_df, table.key, "left_anti")

        def rewrite_table(table: Table) -> None:
            if table == FACTS:
                target.replace(table, source.read(table), by_month=True)
            else:
                target.replace(
                    table,
                    (
                        refreshed[table]
                        if table in refreshed
                        else read_used_members(table)
                    ),
                )

        catalog_dfs = {AIRLINES: catalogs.airlines, AIRPORTS: catalogs.airports}
        refreshed = {
            table: _refresh_members(read_used_members(table), table, catalog_dfs[table])
            for table in catalog_dfs
        }
        changes = union_by_name(
            [unused_df.withColumn("outcome", F.lit("removed")), *refreshed.values()]
        )
        rejected_df = changes.filter("outcome = 'refused'").select(
            "tabla", "member_key", "codigo_iata"
        )
        publish_results({"refused": rejected_df}, report_folder, replace=False)
        run_concurrently(
            target.spark, (partial(rewrite_table, table) for table in TABLES)
        )
        summary = {"summary": _summarize_changes(source, target, changes)}
        return publish_results(summary, report_folder, replace=False)["summary"]


def _refresh_members(members: DataFrame, table: Table, catalog: DataFrame) -> DataFrame:
    """Refresh dimension members from the catalog, setting ``outcome`` on those that differ."""
    max_lengths = CATALOG_MAX_LENGTHS[table]
    lookup_df = catalog.select(
        F.col("codigo_iata").alias("code"), F.struct(*max_lengths).alias("listed")
    )
    normalized_df = members.withColumn("code", upper_code(F.col("codigo_iata")))
    joined_df = lookup_join(normalized_df, lookup_df, ["code"])
    is_changed = {
        name: f"listed.{name} IS DISTINCT FROM {name}" for name in max_lengths
    }
    is_too_long = (
        f"{is_changed[name]} AND length(listed.{name}) > {max_lengths[name]}"
        for name in max_lengths
    )
    outcome = F.when(F.expr(" OR ".join(is_too_long)), "refused").when(
        F.isnotnull("listed") & F.expr(" OR ".join(is_changed.values())), "updated"
    )
    audit_columns = {
        "outcome": outcome,
        "tabla": F.lit(table.name),
        "member_key": F.col(table.key),
    }
    updated_columns = {
        name: F.expr(f"if(outcome = 'updated', listed.{name}, {name})")
        for name in max_lengths
    }
    return materialize(
        joined_df.withColumns(audit_columns)
        .withColumns(updated_columns)
        .drop("listed"),
        "refreshed",
    )


def _summarize_changes(source: Star, target: Star, changes: DataFrame) -> DataFrame:
    count_exprs = {
        f"rows_{name}": F.count_if(F.col("outcome") == name) for name in _OUTCOMES
    }
    change_counts_df = changes.groupBy("tabla").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    before_df = count_table_rows(source).toDF("tabla", "rows_before")
    after_df = count_table_rows(target, ingresos_usd="precio_ticket_usd")
    after_df = after_df.withColumnRenamed("total_registros", "rows_after")
    return (
        before_df.join(change_counts_df, "tabla", "left")
        .fillna(0)
        .join(after_df, "tabla")
    )
