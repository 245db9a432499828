"""Earliest-deadline-first scheduling of any number of sources, computed in parallel chunks.

Sources with equal quotas have the same release times and deadlines, so they are scheduled
round-robin and tracked as one tier. A schedule of ``n`` slots has fewer than ``sqrt(2 * n)`` tiers.
A cheap first pass computes each tier's turn count at the start of every chunk. The chunks are then
scheduled in parallel, with the same result as scheduling all slots sequentially.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starmill.session import get_shuffle_partitions

# One (positive quota, number of sources) pair per tier. Deadline ties are broken in this order.
Tiers = Sequence[tuple[int, int]]

_MIN_STRETCH, _SLOTS_PER_TIER = 1 << 14, 64


def total_slots(tiers: Tiers) -> int:
    """Return the number of slots in the schedule."""
    return sum(quota * num_sources for quota, num_sources in tiers)


def build_slot_table(spark: SparkSession, tiers: Tiers) -> DataFrame:
    """Return one row per slot: its 0-based ``offset`` and its tier's ``quota`` and ``turn``.

    In a tier of ``n`` sources, turn ``k`` is block ``k // n`` of source ``k % n``.
    """
    chunk_size = max(_MIN_STRETCH, _SLOTS_PER_TIER * len(tiers))
    quotas = np.array([quota for quota, _ in tiers], np.int64)

    def generate_chunk_starts(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn_counts in iter_chunk_start_turns(tiers, chunk_size):
            yield pa.record_batch(
                {"served": pa.array([turn_counts], pa.list_(pa.int64()))}
            )

    def schedule_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn_counts in (
            row.as_py() for batch in batches for row in batch["served"]
        ):
            tier, turn = np.fromiter(
                islice(iter_turns(tiers, turn_counts), chunk_size), (np.int64, 2)
            ).T
            offset = sum(turn_counts) + np.arange(len(turn))
            yield pa.record_batch(
                {"offset": offset, "quota": quotas[tier], "turn": turn}
            )

    chunk_starts_df = spark.range(0, 1, 1, 1).mapInArrow(
        generate_chunk_starts, "served array<long>"
    )
    num_partitions = min(
        get_shuffle_partitions(spark), total_slots(tiers) // chunk_size + 1
    )
    return chunk_starts_df.repartition(num_partitions).mapInArrow(
        schedule_chunks, "offset long, quota long, turn long"
    )


def iter_turns(tiers: Tiers, turn_counts: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Yield ``(tier, turn)`` for each remaining slot, resuming from the per-tier ``turn_counts``."""
    num_slots = total_slots(tiers)
    pending_heap = []
    ready_heap = []

    def enqueue(tier: int, turn: int) -> None:
        quota, num_sources = tiers[tier]
        heapq.heappush(
            pending_heap,
            (*_scheduling_window(turn // num_sources, quota, num_slots), tier, turn),
        )

    for tier, turn in enumerate(turn_counts):
        enqueue(tier, turn)
    for slot in range(sum(turn_counts), num_slots):
        while pending_heap and pending_heap[0][0] <= slot:
            heapq.heappush(ready_heap, heapq.heappop(pending_heap)[1:])
        _, tier, turn = heapq.heappop(ready_heap)
        enqueue(tier, turn + 1)
        yield tier, turn


def iter_chunk_start_turns(tiers: Tiers, chunk_size: int) -> Iterator[list[int]]:
    """Yield the per-tier turn counts at the start of each chunk of ``chunk_size`` slots."""
    turn_counts = [0] * len(tiers)
    for start in range(0, total_slots(tiers), chunk_size):
        turn_counts = _count_turns_before(tiers, turn_counts, start)
        yield turn_counts


def _count_turns_before(
    tiers: Tiers, turn_counts: Sequence[int], end: int
) -> list[int]:
    """Return each tier's turn count before slot ``end``, given the counts before an earlier slot.

    All blocks due by ``end`` are scheduled, with priority over the rest. The remaining idle slots
    go to blocks whose scheduling windows span ``end``; each source has at most one such block.
    """
    num_slots = total_slots(tiers)
    start = sum(turn_counts)
    turn_counts = list(turn_counts)
    arrivals = np.zeros(end - start, np.int64)
    spanning_blocks = []
    for tier, (quota, num_sources) in enumerate(tiers):
        (first_block, turns_taken), num_due = (
            divmod(turn_counts[tier], num_sources),
            end * quota // num_slots,
        )
        if first_block < num_due:
            first_release, remainder = divmod(first_block * num_slots, quota)
            release_offsets = np.maximum(
                first_release
                - start
                + (remainder + np.arange(num_due - first_block) * num_slots) // quota,
                0,
            )
            np.add.at(arrivals, release_offsets, num_sources)
            arrivals[release_offsets[0]] -= turns_taken
            turn_counts[tier] = num_due * num_sources
        release, deadline = _scheduling_window(num_due, quota, num_slots)
        spanning_blocks.append(
            (max(release - start, 0), deadline, tier, (num_due + 1) * num_sources)
        )

    spanning_blocks.sort()
    cumulative_idle = np.maximum.accumulate(np.r_[0, np.cumsum(1 - arrivals)])
    idle_counts = np.diff(
        cumulative_idle[[*(release for release, *_ in spanning_blocks), end - start]]
    )
    ready_heap = []
    for block, idle_slots in zip(spanning_blocks, idle_counts.tolist()):
        heapq.heappush(ready_heap, block[1:])
        while idle_slots:
            _, tier, max_turns = ready_heap[0]
            turns = min(idle_slots, max_turns - turn_counts[tier])
            turn_counts[tier] += turns
            idle_slots -= turns
            if turn_counts[tier] == max_turns:
                heapq.heappop(ready_heap)
    return turn_counts


def _scheduling_window(block: int, quota: int, num_slots: int) -> tuple[int, int]:
    return block * num_slots // quota, -(-(block + 1) * num_slots // quota)
