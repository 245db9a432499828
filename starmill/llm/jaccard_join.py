"""Near-duplicate clustering using an exact Jaccard similarity join on word shingles.

If two parity sketches differ in at most ``d`` bits, then any ``d + 1`` parts of one include at
least one that matches the other. Joining on equal parts within each size band therefore has no
false negatives.

1. Documents with identical shingle sets are collapsed into a single *node*.
2. A candidate filter counts the parts each node shares with any other node. Most nodes share too
   few to have a match and are pruned without shuffling their text.
3. Each remaining node is assigned to the *buckets* of its ``d + 1`` rarest parts (prefix filtering).
4. Each node is compared with its *leader*, the most representative node in its buckets. This
   connects a cluster of near-duplicates of any size in linear time.
5. Nodes that share a bucket but are still in different components are compared in *tiles* of
   bounded size, which emit only the edges that merge components rather than all matching pairs.

Every comparison checks the Hamming distance of the sketches first, and then the shingle sets.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.batches import (
    Columns,
    to_list_array,
    map_slices,
    matrix_to_lists,
    run_starts,
)
from starmill.llm.components import connected_components
from starmill.llm.corpus import (
    checkpoint_and_cleanup,
    checkpoint_with_metric,
    select_texts,
    join_texts,
)
from starmill.llm.ordering import with_group_totals
from starmill.llm.parity_sketches import SizeBands, Sets, shingle_sets
from starmill.operators.joins import lookup_join, union_by_name

_FINGERPRINT_COLUMNS = ["print", "check", "n_shingles"]
_BAND_OFFSETS = (0, 1)

# Target number of parts sorted per slice in the candidate filter, and the minimum slice count.
_SCREEN_PARTS = 2_000_000
_LEAST_SCREEN_SLICES = 128

# Sentinel in the candidate filter for any key that a task has already seen in two sketches.
_KNOWN_SHARED = 0

# A node's weight is its shingle count plus this, which bounds both the bytes and pairs per tile.
_NODE_BASE_WEIGHT = 256

# Candidate node ids store a uniqueness score (the share of parts no other node has) from this bit
# upwards, so the smallest id in any group belongs to its most representative node.
_ODDNESS_SHIFT = 56


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    block_weight: int = 400_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    Texts are split into words on ASCII whitespace, with A to Z lower-cased. Two documents match if
    the Jaccard similarity of their shingle sets is greater than or equal to ``threshold``. A
    component's id is its smallest document id. Shingles are compared by 64-bit hashes.

    A text with fewer than ``shingle_words`` words forms one shingle, and a text with no words
    matches nothing. Texts are never truncated. Rows that share an id are each evaluated on their
    own text. A tile holds two blocks of about ``block_weight`` shingles; this setting does not
    affect the result.
    """
    if not 0.5 <= threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "need a threshold from 0.5 to 1, and at least one word per shingle"
        )
    bands = SizeBands(Fraction(threshold).limit_denominator(10_000))
    texts = select_texts(docs)

    ddl = (
        "doc_id long, version long, print long, check long, n_shingles long,"
        " filled array<long>, allowances array<long>"
    )
    versioned = texts.withColumn("version", F.xxhash64("text"))
    profiles = map_slices(
        versioned, partial(_profile_shingle_sets, bands, shingle_words), ddl
    )
    profiles, total_shingles = checkpoint_with_metric(
        profiles, "profiles", F.sum("n_shingles")
    )
    nodes = profiles.filter("n_shingles > 0").groupBy(
        *_FINGERPRINT_COLUMNS, "filled", "allowances"
    )
    nodes = nodes.agg(
        F.min("doc_id").alias("doc_id"),
        F.min_by("version", "doc_id").alias("version"),
        F.count("*").alias("copies"),
    )
    nodes = checkpoint_and_cleanup(
        nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    slices = max(total_shingles // _SCREEN_PARTS, _LEAST_SCREEN_SLICES)
    candidates = _filter_candidates(
        nodes, _count_shared_parts(texts, bands, shingle_words, slices)
    )
    candidate_texts = join_texts(candidates, docs).filter("version = xxhash64(text)")
    candidate_texts = candidate_texts.select("doc_id", "node", "text").distinct()
    ddl = "node long, weight long, shingles binary"
    sets = checkpoint_and_cleanup(
        map_slices(candidate_texts, partial(_build_shingles, shingle_words), ddl),
        "shingle-sets",
    )

    members = _link_to_leaders(_build_prefix_buckets(sets, bands), sets, bands)
    leader_edges = (
        members.filter("component != node").select("component", "node").toDF("a", "b")
    )
    edges = leader_edges.union(
        _find_remaining_links(members, sets, bands, block_weight)
    )
    return _assign_component_ids(profiles, nodes, connected_components(edges))


def _profile_shingle_sets(
    bands: SizeBands, shingle_words: int, batch: pa.RecordBatch
) -> Columns:
    """Compute each set's size, fingerprints and per-band filled-part count and mismatch limit."""
    sets = shingle_sets(batch["text"], shingle_words)
    row_indices = (bands.filled_parts(sets, offset).owners for offset in _BAND_OFFSETS)
    filled_counts = [
        np.bincount(indices, minlength=len(batch)) for indices in row_indices
    ]
    max_mismatches = [bands.allowances(sets.sizes, offset) for offset in _BAND_OFFSETS]
    return {
        "doc_id": batch["doc_id"],
        "version": batch["version"],
        "print": sets.fingerprints(1),
        "check": sets.fingerprints(2),
        "n_shingles": sets.sizes,
        "filled": matrix_to_lists(np.stack(filled_counts, axis=1)),
        "allowances": matrix_to_lists(np.stack(max_mismatches, axis=1)),
    }


def _count_shared_parts(
    texts: DataFrame, bands: SizeBands, shingle_words: int, slices: int
) -> DataFrame:
    """Return partial counts of shared parts per ``sketch`` (a fingerprint and a band offset).

    This is the only shuffle that scales with the word count, so parts are packed into arrays and
    their keys truncated. Key collisions can only inflate a count, which just adds more candidates.
    """
    partition_fn = partial(_partition_parts, bands, shingle_words, slices)
    partitioned = map_slices(
        texts, partition_fn, "slice long, keys array<int>, sketches array<long>"
    )
    return partitioned.groupBy("slice").applyInArrow(
        _count_shared_in_slice, "sketch long, shared long"
    )


def _partition_parts(
    bands: SizeBands, shingle_words: int, slices: int, batch: pa.RecordBatch
) -> Columns:
    """Partition a batch's parts into slices, emitting each key at most twice to avoid hot keys."""
    sets = shingle_sets(batch["text"], shingle_words)
    fingerprints = sets.fingerprints(1)
    is_first = np.isin(
        np.arange(len(batch)), np.unique(fingerprints, return_index=True)[1]
    )
    sets = Sets(sets.values[np.repeat(is_first, sets.sizes)], sets.sizes * is_first)
    parts = [bands.filled_parts(sets, offset) for offset in _BAND_OFFSETS]
    keys = np.concatenate([part.keys for part in parts]).view(np.uint64)
    sketches = np.concatenate(
        [fingerprints[part.owners] << 1 | offset for offset, part in enumerate(parts)]
    )

    order = np.argsort(keys)
    keys, sketches = keys[order], sketches[order]
    excess_indices = 2 + np.flatnonzero(keys[2:] == keys[:-2])
    keys[excess_indices] = (
        sketches[excess_indices].view(np.uint64) << 32 | _KNOWN_SHARED
    )
    slice_ids = ((keys >> 32) * slices >> 32).astype(np.min_scalar_type(slices))
    order = np.argsort(slice_ids, kind="stable")
    starts = run_starts(slice_ids[order])
    lengths = np.diff(starts, append=len(order))
    return {
        "slice": slice_ids[order[starts]],
        "keys": to_list_array(keys[order].astype(np.int32), lengths),
        "sketches": to_list_array(sketches[order], lengths),
    }


def _count_shared_in_slice(dealt: pa.Table) -> pa.Table:
    keys, sketches = (
        pc.list_flatten(dealt[name]).to_numpy() for name in ("keys", "sketches")
    )
    order = np.argsort(keys)
    keys, sketches = keys[order], sketches[order]
    starts = run_starts(keys)
    has_multiple_sketches = np.minimum.reduceat(
        sketches, starts
    ) != np.maximum.reduceat(sketches, starts)
    is_shared = np.repeat(has_multiple_sketches, np.diff(starts, append=len(keys))) | (
        keys == _KNOWN_SHARED
    )
    return pa.table(
        list(np.unique(sketches[is_shared], return_counts=True)), ["sketch", "shared"]
    )


def _filter_candidates(nodes: DataFrame, shared_counts: DataFrame) -> DataFrame:
    """Keep the nodes that share enough parts with the rest of the corpus to possibly match."""
    node_struct = F.struct("node", "doc_id", "version", "filled", "allowances").alias(
        "own"
    )
    combined = union_by_name(
        [
            nodes.select(F.shiftleft("print", 1).alias("sketch"), node_struct),
            shared_counts,
        ]
    )
    band_sums = (
        F.expr(f"zeroifnull(sum(shared) FILTER (WHERE sketch & 1 = {i}))")
        for i in _BAND_OFFSETS
    )
    totals = combined.groupBy(F.shiftright("sketch", 1))
    totals = totals.agg(
        F.array(*band_sums).alias("shared"), F.collect_list("own").alias("own")
    )
    predicates = (
        f"filled[{i}] > 0 AND filled[{i}] - shared[{i}] <= allowances[{i}]"
        for i in _BAND_OFFSETS
    )
    candidates = totals.select("shared", F.inline("own")).filter(
        " OR ".join(predicates)
    )
    uniqueness_expr = "ceil(127 * greatest(1 - shared[0] / filled[0], 0))"
    ranked_id_expr = f"shiftleft({uniqueness_expr}, {_ODDNESS_SHIFT}) + node AS node"
    return checkpoint_and_cleanup(
        candidates.selectExpr(ranked_id_expr, "doc_id", "version"), "screened"
    )


def _build_shingles(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    sets = shingle_sets(batch["text"], shingle_words)
    return {
        "node": batch["node"],
        "weight": sets.sizes + _NODE_BASE_WEIGHT,
        "shingles": sets.pack(),
    }


def _build_prefix_buckets(sets: DataFrame, bands: SizeBands) -> DataFrame:
    """Return the ``keys`` of each node's rarest parts, and its ``leader``.

    The leader is the smallest node that has any of those parts. All nodes rank parts in the same
    global order, so the first part that two matching nodes share is within the first
    ``allowance + 1`` of both. Parts from common passages rank last and rarely enter this prefix.
    """
    ddl = "node long, step int, allowance int, empty boolean, key long"
    parts = map_slices(sets, partial(_explode_parts, bands), ddl, "shingles")
    with_counts = with_group_totals(
        parts, "key", uses=F.count("*"), leader=F.min("node")
    )
    rank = F.row_number().over(
        Window.partitionBy("node", "step").orderBy("empty", "uses", "key")
    )
    ranked = with_counts.repartition("node").withColumn("rank", rank)
    prefixes = ranked.filter("rank <= allowance + 1 AND uses > 1").groupBy("node")
    return prefixes.agg(
        F.collect_list("key").alias("keys"), F.min("leader").alias("leader")
    )


def _explode_parts(bands: SizeBands, batch: pa.RecordBatch) -> Columns:
    sets = Sets.unpack(batch["shingles"])
    nodes = batch["node"].to_numpy()
    chunks = []
    for offset in _BAND_OFFSETS:
        filled = bands.filled_parts(sets, offset)
        max_mismatches = bands.allowances(sets.sizes, offset)
        for is_empty, parts in (
            (False, filled),
            (True, bands.spare_parts(sets, offset, filled)),
        ):
            values = (
                nodes[parts.owners],
                offset,
                max_mismatches[parts.owners],
                is_empty,
                parts.keys,
            )
            chunks.append(np.broadcast_arrays(*values))
    column_names = ("node", "step", "allowance", "empty", "key")
    return {
        name: np.concatenate(column) for name, column in zip(column_names, zip(*chunks))
    }


def _link_to_leaders(
    buckets: DataFrame, sets: DataFrame, bands: SizeBands
) -> DataFrame:
    """Assign each node an initial ``component``: its leader if they match, otherwise itself."""

    def assign_component(batch: pa.RecordBatch) -> Columns:
        node_sets, leader_sets = (
            Sets.unpack(batch[name]).split() for name in ("shingles", "led_by")
        )
        is_match = np.fromiter(map(bands.are_linked, node_sets, leader_sets), bool)
        component = np.where(is_match, batch["leader"], batch["node"])
        return dict(zip(batch.column_names, batch.columns), component=component)

    # Nothing downstream requires partitioning by leader, so Spark can split skewed join partitions.
    leaders = sets.select("node", "shingles").toDF("leader", "led_by")
    pairs = buckets.join(sets, "node").join(leaders, "leader")
    ddl = "node long, weight long, keys array<long>, component long"
    return checkpoint_and_cleanup(
        map_slices(pairs, assign_component, ddl, "shingles"), "members"
    )


def _find_remaining_links(
    members: DataFrame, sets: DataFrame, bands: SizeBands, block_weight: int
) -> DataFrame:
    """Find the edges that merge components sharing a bucket.

    Such buckets are grouped by their smallest component, the ``anchor``. Within a group, nodes
    outside the anchor are hashed into ``loose`` blocks, which are compared with every block. The
    ``anchored`` blocks are already connected, so they need not be compared with each other.
    """
    bucket_entries = members.withColumn("key", F.explode("keys")).drop("keys")
    component_ranges = bucket_entries.groupBy("key").agg(
        F.min("component").alias("anchor"), F.max("component")
    )
    mixed_buckets = checkpoint_and_cleanup(
        component_ranges.filter("anchor != `max(component)`").select("key", "anchor"),
        "mixed",
    )
    anchor_groups = checkpoint_and_cleanup(
        bucket_entries.join(mixed_buckets, "key").drop("key").distinct(), "pooled"
    )

    is_unanchored = F.col("component") != F.col("anchor")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / block_weight
        )

    block_counts = anchor_groups.groupBy("anchor").agg(
        count_blocks(is_unanchored).alias("loose"),
        count_blocks(~is_unanchored).alias("anchored"),
    )
    node_hash = F.xxhash64("node")
    num_unanchored = F.col("loose")
    block_id = F.when(is_unanchored, F.pmod(node_hash, num_unanchored)).otherwise(
        num_unanchored + F.pmod(node_hash, "anchored")
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_unanchored, num_unanchored + F.col("anchored")).otherwise(
            num_unanchored
        )
        - 1,
    )
    with_block_counts = lookup_join(
        anchor_groups, block_counts, ["anchor"], "inner", row_id="node"
    )
    tile_rows = with_block_counts.join(sets.drop("weight"), "node").withColumn(
        "other", F.explode(paired_blocks)
    )
    tile_rows = tile_rows.withColumns(
        {"low": F.least(block_id, "other"), "high": F.greatest(block_id, "other")}
    )
    tiles = tile_rows.groupBy("anchor", "low", "high")
    return tiles.applyInArrow(
        lambda tile: _find_tile_links(bands, tile), "a long, b long"
    )


def _find_tile_links(bands: SizeBands, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("weight")
    old_components = tile["component"].to_numpy()
    new_components = bands.link(
        Sets.unpack(tile["shingles"].combine_chunks()), old_components
    )
    components, first_indices = np.unique(old_components, return_index=True)
    is_merged = components != new_components[first_indices]
    return pa.table(
        {"a": new_components[first_indices][is_merged], "b": components[is_merged]}
    )


def _assign_component_ids(
    profiles: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    original_ids = {
        name: F.col(name) % (1 << _ODDNESS_SHIFT) for name in components.columns
    }
    with_components = nodes.join(components.withColumns(original_ids), "node", "left")
    clustered = with_components.filter("copies > 1 OR component IS NOT NULL").select(
        *_FINGERPRINT_COLUMNS,
        "doc_id",
        "copies",
        F.coalesce("component", "node").alias("component"),
    )
    clustered = checkpoint_and_cleanup(clustered, "grouped")
    component_stats = clustered.groupBy("component").agg(
        F.min("doc_id").alias("first_id"), F.sum("copies").alias("size")
    )
    assignments = lookup_join(
        clustered, component_stats, ["component"], "inner", row_id="doc_id"
    )
    assignments = checkpoint_and_cleanup(
        assignments.select(*_FINGERPRINT_COLUMNS, "first_id", "size"), "named"
    )
    return lookup_join(
        profiles.select("doc_id", *_FINGERPRINT_COLUMNS),
        assignments,
        _FINGERPRINT_COLUMNS,
        row_id="doc_id",
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("first_id", "doc_id").alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
    )
