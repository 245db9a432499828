"""Scalability tests for physical query plans and scratch storage usage."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from starmill import scratch
from starmill.operators.joins import (
    MAX_BROADCAST_SETTING,
    lookup_join,
    prefilter_by_keys,
)
from starmill.operators.profiling import profile_text
from starmill.plans.reports import queries as reports
from starmill.plans.tickets.audit import get_rejected_rows
from starmill.plans.tickets.cleaning import (
    validate_tickets,
    clean_tickets,
    deduplicate_tickets,
)
from starmill.plans.tickets.feed import read_feed
from starmill.plans.warehouse import queries as warehouse
from starmill.plans.warehouse.model import FACTS, PASSENGERS, StoredWarehouse
from starmill.session import run_concurrently
from tests.samples import make_ticket_feed, ticket
from tests.support import (
    LARGE_SCALE_SETTINGS,
    get_executed_plan,
    create_df,
    rows,
    count_shuffled_rows,
    settings,
)

UNTRUNCATED_PLAN_SETTINGS = {
    "spark.sql.maxMetadataStringLength": "9999",
    "spark.sql.debug.maxToStringFields": "99",
}


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, UNTRUNCATED_PLAN_SETTINGS):
        yield


def get_scanned_columns(plan, table):
    (schema,) = re.findall(rf"{table}\.parquet.*ReadSchema: struct<(.*)>", plan)
    return set(re.findall(r"(\w+):", schema))


def test_cleaning_shuffles_and_parses_once_without_python_udfs(spark, tiny_dir):
    plan = get_executed_plan(clean_tickets(read_feed(spark, tiny_dir)))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert plan.count("regexp_replace(departure_datetime") == 6
    assert "Python" not in plan


def test_large_feed_deduplication_shuffles_only_duplicate_or_invalid_ids(spark):
    ids = [*range(1, 41), "07", "7.0", "x", "x", None, "N/A", -3]
    with settings(spark, LARGE_SCALE_SETTINGS):
        deduplicated_df = deduplicate_tickets(
            make_ticket_feed(spark, *map(ticket, ids))
        )
        assert 3 <= count_shuffled_rows(deduplicated_df, "seat") <= 7
        assert rows(deduplicated_df.select("row_seq")) == [
            (n,) for n in (*range(1, 41), 43, 45, 47)
        ]


def test_small_feed_is_scanned_once_even_after_join(spark, tiny_dir):
    offices_df = create_df(
        spark, "source_file string, office int", [(f"{n}.csv", n) for n in range(999)]
    )
    joined_df = read_feed(spark, tiny_dir).join(offices_df, "source_file", "left")
    assert (
        get_executed_plan(deduplicate_tickets(joined_df)).count("ticket_feed.parquet")
        == 1
    )


def test_date_dimension_prunes_unused_feed_columns(spark, tiny_dir):
    plan = get_executed_plan(warehouse.date_dimension(spark, tiny_dir))
    assert get_scanned_columns(plan, "ticket_feed") == {
        *("row_seq", "record_id", "departure_datetime", "booking_datetime"),
        *("ticket_price", "ticket_price_usd_est"),
    }


def test_report_aggregates_facts_before_join(spark, tiny_dir):
    plan = get_executed_plan(reports.top_destinations(spark, tiny_dir))
    assert get_scanned_columns(plan, "fact_vuelos") == {"aeropuerto_destino_key"}
    assert plan.index("TakeOrdered") < plan.index("Join") < plan.index("partial_count")


def test_dimension_is_broadcast_only_below_size_threshold(spark, tiny_dir):
    star = StoredWarehouse(spark, tiny_dir)

    def get_join_plan():
        return get_executed_plan(
            lookup_join(star.read(FACTS), star.read(PASSENGERS), [PASSENGERS.key])
        )

    assert "Broadcast" in get_join_plan()
    with settings(spark, LARGE_SCALE_SETTINGS):
        salted_plan = get_join_plan()
    assert "Broadcast" not in salted_plan and "_salt" in salted_plan


def test_prefilter_by_small_batch_does_not_shuffle_large_warehouse(spark, tiny_dir):
    facts_df = StoredWarehouse(spark, tiny_dir).read(FACTS)
    batch_df = create_df(spark, "vuelo_key bigint", [(1,), (2,), (-1,)])
    with settings(spark, {**LARGE_SCALE_SETTINGS, MAX_BROADCAST_SETTING: "1000"}):
        filtered_df = prefilter_by_keys(facts_df, batch_df, ["vuelo_key"])
        assert filtered_df.count() == 2
        assert "hashpartitioning" not in get_executed_plan(filtered_df)


def test_rejected_rows_are_selected_from_wide_feed_before_shuffle(spark, tiny_dir):
    with settings(spark, LARGE_SCALE_SETTINGS):
        plan = get_executed_plan(get_rejected_rows(read_feed(spark, tiny_dir)))
    assert len(get_scanned_columns(plan, "ticket_feed")) == 29
    plan_above_scan = plan[: plan.index("ticket_feed.parquet")]
    assert plan_above_scan.rindex("Exchange") < plan_above_scan.rindex(
        "BroadcastHashJoin"
    )


def test_sketches_are_merged_in_two_stages_without_coalescing_scan(spark, tiny_dir):
    plan = get_executed_plan(profile_text(read_feed(spark, tiny_dir).select("seat")))
    assert plan.count("Exchange") == 2 and "Coalesce " not in plan


def test_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer("steps")
    first_df = checkpointer.write(spark.range(3))
    first_path = Path(urlparse(first_df.inputFiles()[0]).path)
    assert (
        checkpointer.write(first_df.filter("id > 0")).count() == 2
        and not first_path.exists()
    )


def test_checkpoint_survives_inner_scope_and_is_deleted_with_checkpointer_scope(spark):
    with scratch.scratch_scope(spark):
        checkpointer = scratch.IterationCheckpointer("steps")
        with scratch.scratch_scope(spark):
            checkpoint_path = Path(
                urlparse(checkpointer.write(spark.range(3)).inputFiles()[0]).path
            )
        assert checkpoint_path.exists()
    assert not checkpoint_path.exists()


def test_scratch_scope_deletes_only_its_own_tables_across_threads(spark):
    def get_file_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_path = get_file_path(scratch.materialize(spark.range(3), "kept"))
    with scratch.scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, [lambda: scratch.materialize(spark.range(3), "brief")]
        )
        scoped_path = get_file_path(scoped_df)
        assert (
            scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scoped_path.exists()
        )
    assert unscoped_path.exists() and not scoped_path.exists()


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(spark)
