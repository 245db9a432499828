"""Tests for shard balance and data movement in the weighted hash tree."""

import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starmill.llm import queries
from starmill.llm.sharding import (
    Shard,
    add_shard,
    assign_shards,
    shard_for_key,
    build_uniform_tree,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    read_table_rows,
    usable,
)
from tests.support import rows

TREE = build_uniform_tree(regions=3, racks=2, shards=2)
NUM_KEYS = 120_000


def count_shard_moves(spark, old_tree, new_tree):
    pairs = spark.range(NUM_KEYS).groupBy(
        shard_for_key(F.col("id"), old_tree), shard_for_key(F.col("id"), new_tree)
    )
    return {(old, new): count for old, new, count in pairs.count().collect()}


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [replace(shard, weight=shard.number % 4) for shard in TREE]
    sizes = Counter(
        {
            old: count
            for (old, _), count in count_shard_moves(spark, tree, tree[::-1]).items()
        }
    )
    for shard in tree:
        assert sizes[shard.number] == pytest.approx(
            NUM_KEYS * shard.weight / 18, rel=0.05
        )


def test_adding_shard_moves_only_its_share_of_keys(spark):
    move_counts = count_shard_moves(spark, TREE, add_shard(TREE, "region-1", "rack-0"))
    moved = {pair: count for pair, count in move_counts.items() if pair[0] != pair[1]}
    assert {new for _, new in moved} == {12}
    assert sum(moved.values()) == pytest.approx(NUM_KEYS / 13, rel=0.05)


def test_increasing_shard_weight_moves_keys_only_into_subtrees_containing_it(spark):
    reweighted = [replace(TREE[0], weight=3), *TREE[1:]]
    for old, new in count_shard_moves(spark, TREE, reweighted):
        path_diffs = [(a, b) for a, b in zip(TREE[old].path, TREE[new].path) if a != b]
        assert not path_diffs or path_diffs[0][1] in TREE[0].path


def test_reweighting_within_rack_moves_keys_only_within_that_rack(spark):
    reweighted = [replace(TREE[0], weight=1.5), replace(TREE[1], weight=0.5), *TREE[2:]]
    assert [
        pair
        for pair in count_shard_moves(spark, TREE, reweighted)
        if pair[0] != pair[1]
    ] == [(1, 0)]


def test_assigns_and_writes_edge_case_rows(spark, tmp_path):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    assignments = rows(assign_shards(docs, TREE))
    assert [row[0] for row in assignments] == sorted(
        doc_id for doc_id, _ in usable(EDGE_CASE_ROWS)
    )
    assert_contiguous_slots(row[1:] for row in assignments)
    write_shards(docs, TREE, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written.select("doc_id", "shard")) == [row[:2] for row in assignments]
    assert rows(assign_shards(create_documents_df(spark, []), TREE)) == []


def test_rejects_tree_with_zero_total_weight(spark):
    with pytest.raises(ValueError):
        shard_for_key(F.col("id"), [Shard(0, "north", "a", weight=0)])


def test_hash_tree_shards_query_assigns_every_document(spark, small_dir):
    result = rows(queries.hash_tree_shards(spark, small_dir))
    texts = sorted(read_table_rows(small_dir, "documents", "doc_id", "text"))
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for n, text in texts
    ]
    assert [row[:4] for row in result] == expected
    assert {row[4] for row in result} == set(range(16))
    assert_contiguous_slots(row[4:6] for row in result)
    assert {row[6] for row in result if row[6] != row[4]} == {16}
