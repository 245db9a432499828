"""Tests that Pfair mixing keeps each source within one block of its target share."""

import random
from collections import Counter
from itertools import islice

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmill.llm import queries
from starmill.llm.mixing import (
    Pool,
    earliest_deadline_first,
    mix_sources,
    schedule_documents,
    compute_temperature_quotas,
)
from starmill.llm.pfair import iter_chunk_start_turns, iter_turns
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES
from tests.support import create_df, rows

SOURCE_SIZES = {"web": 400, "books": 90, None: 41, "unlisted": 5}
SOURCE_WEIGHTS = {"web": 7, "books": 3, None: 2, "unused": 0}


def build_corpus(spark, sizes, more=()):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    docs = create_df(spark, "doc_id long, source string", [*enumerate(sources), *more])
    return docs.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def build_parquet_corpus(spark, data_dir, num_docs, source_expr):
    columns = [
        "id AS doc_id",
        "'' AS text",
        "'en' AS lang",
        f"{source_expr} AS source",
        "0L AS n_chars",
    ]
    spark.range(num_docs).selectExpr(*columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def assert_proportional_mix(schedule, shares):
    block_counts = Counter()
    for num_slots, source in enumerate(schedule, start=1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - share * num_slots) < 1
            for name, share in shares.items()
        )


def test_schedule_stays_within_one_block_of_target_for_random_weights():
    rng = random.Random(0)
    for _ in range(100):
        weights = [rng.choice([1, 2, 5, 17, 60]) for _ in range(rng.randint(1, 9))]
        shares = {
            source: weight / sum(weights) for source, weight in enumerate(weights)
        }
        assert_proportional_mix(2 * list(earliest_deadline_first(weights)), shares)


def test_chunked_schedule_matches_single_pass_schedule():
    rng = random.Random(0)
    for _ in range(300):
        quotas = rng.sample([1, 2, 3, 5, 17, 60, 211], rng.randint(1, 6))
        tiers, chunk_size = [
            (quota, rng.choice([1, 1, 2, 9])) for quota in quotas
        ], rng.randint(1, 90)
        sources = [
            (tier, n) for tier, (_, size) in enumerate(tiers) for n in range(size)
        ]
        full_schedule = earliest_deadline_first([quotas[tier] for tier, _ in sources])
        assert [sources[source] for source in full_schedule] == [
            (tier, turn % tiers[tier][1])
            for start_turns in iter_chunk_start_turns(tiers, chunk_size)
            for tier, turn in islice(iter_turns(tiers, start_turns), chunk_size)
        ]


def test_fills_every_quota_with_thousands_of_sources(spark, tmp_path):
    # 7,000 sources have three blocks and 7,000 have two; every block should be selected.
    source_expr = "concat(id div 20, if(id % 20 < 12, 'a', 'b'))"
    docs = build_parquet_corpus(spark, tmp_path, 140_000, source_expr)
    selected = queries.pfair_mixture(spark, str(tmp_path)).filter("selected").collect()
    assert len({(row.slot, row.place) for row in selected}) == 140_000
    assert {row.slot for row in selected} == set(range(35_000))
    assert {row.share for row in selected} == {3 / 35_000, 2 / 35_000}
    assert all(row.release <= row.slot < row.deadline for row in selected)
    assert corpus_pipeline.mix_sources(spark, docs, "").count() == 140_000


def test_quota_table_selects_exact_block_counts(spark, any_size):
    quotas = create_df(spark, "source string, quota long", list(SOURCE_WEIGHTS.items()))
    scheduled = schedule_documents(build_corpus(spark, SOURCE_SIZES), quotas).collect()
    assert len(scheduled) == sum(SOURCE_SIZES.values())
    assert {(row.slot, row.selected) for row in scheduled if row.share == 0} == {
        (None, False)
    }
    assert all(row.release <= row.slot < row.deadline for row in scheduled if row.share)
    selected = [row for row in scheduled if row.selected]
    assert Counter(row.source for row in selected) == {"web": 28, "books": 12, None: 8}
    by_slot = {row.slot: row.source for row in selected}
    assert_proportional_mix(
        [by_slot[n] for n in range(12)], {s: w / 12 for s, w in SOURCE_WEIGHTS.items()}
    )


def test_schedules_blocks_within_windows_until_a_source_is_exhausted(spark):
    scheduled = schedule_documents(
        build_corpus(spark, SOURCE_SIZES), SOURCE_WEIGHTS, block_size=4
    ).collect()
    assert len(scheduled) == sum(SOURCE_SIZES.values())
    assert {(row.slot, row.selected) for row in scheduled if row.share == 0} == {
        (None, False)
    }
    assert all(row.release <= row.slot < row.deadline for row in scheduled if row.share)

    selected = [row for row in scheduled if row.selected]
    assert len({(row.slot, row.place) for row in selected}) == len(selected)
    by_slot = {row.slot: row.source for row in selected}
    assert_proportional_mix(
        [by_slot[n] for n in range(len(by_slot))],
        {s: w / 12 for s, w in SOURCE_WEIGHTS.items()},
    )
    assert sum(row.source is None for row in selected) == 41


def test_mixing_preserves_columns_and_order_is_independent_of_partitioning(
    spark, any_size
):
    docs = build_corpus(spark, {"a": 4, "b": 20}, more=[(0, "a"), (None, "a")])
    mixed = mix_sources(docs, {"a": 1, "b": 2}, block_size=1)
    assert mixed.columns == docs.columns
    mixed_rows = mixed.collect()
    assert "".join(row.source for row in dict.fromkeys(mixed_rows)) == "babbabbabbabb"
    assert len(mixed_rows) == 14
    assert (
        mix_sources(docs.repartition(5), {"b": 2, "a": 1}, block_size=1).collect()
        == mixed_rows
    )


def test_temperature_quotas_downsample_large_source_and_keep_tiny_source(spark):
    docs = build_corpus(spark, {"hot": 3600, "cold": 400, None: 1})
    assert dict(compute_temperature_quotas(docs).collect()) == {
        "hot": 732,
        "cold": 100,
        None: 1,
    }


def test_small_unweighted_sources_are_scheduled_as_one_pool(spark):
    docs = build_corpus(
        spark, {"hot": 400, "cold": 100, **{f"site-{n}": 1 for n in range(60)}}
    )
    weights = {"hot": 25, "cold": 12, Pool.OTHERS: 13}

    selected = (
        schedule_documents(docs, weights, block_size=1).filter("selected").collect()
    )
    assert all(row.release <= row.slot < row.deadline for row in selected)
    assert len({row.source for row in selected if row.pooled}) == 60
    # The pool is exhausted first, so selection stops at the slot for its 61st block.
    schedule = 5 * list(earliest_deadline_first([12, 25, 13]))
    end_slot = [slot for slot, source in enumerate(schedule) if source == 2][60]
    assert sorted(row.slot for row in selected) == list(range(end_slot))
    assert sum(row.source == "cold" for row in selected) == schedule[:end_slot].count(0)
    by_slot = {row.slot: Pool.OTHERS if row.pooled else row.source for row in selected}
    assert_proportional_mix(
        [by_slot[n] for n in range(end_slot)], {s: w / 50 for s, w in weights.items()}
    )


def test_large_source_is_capped_at_its_share_in_long_tail_corpus(spark, tmp_path):
    docs = build_parquet_corpus(
        spark, tmp_path, 70_000, "if(id < 40000, 'hot', string(id))"
    )
    selected = queries.pfair_mixture(spark, str(tmp_path)).filter("selected")
    shares = selected.groupBy(F.col("source") == "hot", "share").count()
    assert rows(shares) == [(False, 1 / 30_133, 30_000), (True, 133 / 30_133, 4 * 133)]
    assert rows(selected.select("slot").distinct()) == [
        (slot,) for slot in range(30_133)
    ]

    pooled = mix_sources(docs, {"hot": 1, Pool.OTHERS: 50}, block_size=1)
    assert rows(pooled.groupBy(F.col("source") == "hot").count()) == [
        (False, 30_000),
        (True, 600),
    ]


def test_pool_only_mixture_excludes_zero_weight_sources(spark):
    docs = build_corpus(
        spark, {"barred": 5, None: 2, **{f"site-{n}": 3 for n in range(9)}}
    )
    mixed = mix_sources(docs, {"barred": 0, Pool.OTHERS: 1})
    assert rows(mixed) == rows(docs.filter("NOT source <=> 'barred'"))


def test_handles_empty_inputs_and_rejects_negative_weights(spark):
    empty_df = build_corpus(spark, {})
    assert (
        rows(compute_temperature_quotas(empty_df))
        == rows(mix_sources(empty_df, compute_temperature_quotas(empty_df)))
        == []
    )
    assert (
        rows(mix_sources(empty_df, {}))
        == rows(mix_sources(build_corpus(spark, SOURCE_SIZES), {}))
        == []
    )
    with pytest.raises(ValueError):
        schedule_documents(empty_df, {"web": -1})


def test_pfair_mixture_query_matches_target_shares(spark, small_dir):
    selected = queries.pfair_mixture(spark, small_dir).filter("selected").collect()
    by_slot = {row.slot: row.source for row in selected}
    assert_proportional_mix(
        [by_slot[n] for n in range(len(by_slot))], {r.source: r.share for r in selected}
    )
    assert len(selected) > 500
