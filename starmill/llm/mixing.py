"""Interleave sources at target weights using Pfair scheduling.

Each source is shuffled and split into blocks. Block ``j`` of a source with share ``w`` is released
at slot ``floor(j / w)`` and has deadline ``ceil((j + 1) / w)``, and each slot is assigned to the
released block with the earliest deadline. After any number of slots ``t``, each source's block
count differs from ``w * t`` by less than one.

Targets are either a table of exact quotas, for any number of sources, or a short list of integer
weights. The schedule is periodic, with a period equal to the sum of the targets. One period is
computed from the targets alone, and all blocks are joined to it to look up their slots.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from enum import Enum

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.corpus import checkpoint_and_cleanup, checkpoint_with_metric
from starmill.llm.ordering import add_shuffled_index, shuffle_sort_key
from starmill.llm.pfair import build_slot_table, total_slots
from starmill.operators.joins import lookup_join, union_by_name
from starmill.session import get_shuffle_partitions

BLOCK_SIZE = 4

# Maximum sum of weights. Also caps the row count of the broadcast schedule and source list.
MAX_PERIOD = 100_000


class Pool(Enum):
    """Special weight keys. ``OTHERS`` represents all sources that are not listed explicitly."""

    OTHERS = "others"


Weights = Mapping[str | Pool | None, int]


def compute_temperature_quotas(
    docs: DataFrame, exponent: float = 0.5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute a ``quota`` per ``source``, proportional to ``size ** exponent`` and capped at size.

    Sizes and quotas are measured in blocks, over all documents.
    """
    source_counts = checkpoint_and_cleanup(
        _select_sources(docs).groupBy("source").count(), "source-sizes"
    )
    num_blocks = F.ceil(F.col("count") / block_size)
    scale = source_counts.agg(F.sum(num_blocks) / F.sum(num_blocks**exponent)).scalar()
    quota = F.least(num_blocks, F.round(num_blocks**exponent * scale)).cast("bigint")
    return source_counts.select("source", quota.alias("quota"))


def schedule_documents(
    docs: DataFrame, weights: Weights | DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Assign each document a position in the mixture, based on its ``doc_id`` and ``source``.

    Adds the source's target ``share``, the document's ``block`` and its index (``place``) in that
    block, and the block's ``release``, ``deadline`` and ``slot``. A source's last block may be
    partial.

    If ``weights`` is a table with one ``quota`` per ``source``, each source's first ``quota``
    blocks are ``selected``; if it has fewer, its remaining slots stay empty. If it is a mapping,
    the mixture ends at the first slot whose source is exhausted, and all earlier slots are
    ``selected``.

    If ``Pool.OTHERS`` has a weight, unlisted sources are ``pooled``: they are shuffled together,
    have a single share and error bound, and end the mixture when exhausted, like any other source.

    Null is treated as a regular source. Documents from a source with no weight are not selected
    and have no slot. With quotas, deadline ties are broken by descending quota and then by source
    hash; with a mapping, by name, with null first and the pool last. Duplicate rows each get their
    own position, and document text is not used.
    """
    if block_size < 1:
        raise ValueError("need a positive block size")
    if isinstance(weights, DataFrame):
        return _schedule_quotas(docs, weights, block_size)
    if min(weights.values(), default=0) < 0 or sum(weights.values()) > MAX_PERIOD:
        raise ValueError(f"need weights of 0 to {MAX_PERIOD} in all")
    if len(weights) > MAX_PERIOD:
        raise ValueError(f"at most {MAX_PERIOD} sources can be listed; pool the others")
    period = max(sum(weights.values()), 1)
    schedule = _build_period_schedule(weights)
    streams = docs.sparkSession.createDataFrame(schedule)
    slot_table = streams.select("stream", F.posexplode("slots").alias("turn", "offset"))
    streams = streams.selectExpr(
        "stream", "name", "pooled", "nullif(size(slots), 0) AS weight"
    )

    named_streams = F.broadcast(streams.filter("NOT pooled").select("name", "stream"))
    doc_streams = (
        _select_sources(docs)
        .join(named_streams, F.expr("source <=> name"), "left")
        .drop("name")
    )
    doc_streams = doc_streams.fillna({"stream": len(schedule) - 1})
    streams = streams.drop("name")
    slot = F.expr(f"block div weight * {period} + offset").alias("slot")

    def add_slot(blocks: DataFrame) -> DataFrame:
        weighted = blocks.join(F.broadcast(streams), "stream")
        with_turn = weighted.withColumn("turn", F.expr("int(block % weight)"))
        return with_turn.join(
            F.broadcast(slot_table), ["stream", "turn"], "left"
        ).select("*", slot)

    stream_sizes = streams.select("stream").join(
        doc_streams.groupBy("stream").count(), "stream", "left"
    )
    first_missing_block = F.expr(
        f"(zeroifnull(count) + {block_size - 1}) div {block_size}"
    )
    first_empty_slot = F.expr("coalesce(min(slot), 0)")
    [end_slot] = (
        add_slot(stream_sizes.withColumn("block", first_missing_block))
        .agg(first_empty_slot)
        .first()
    )

    indexed = add_shuffled_index(doc_streams, "stream", "number")
    return add_slot(
        indexed.withColumn("block", F.expr(f"number div {block_size}"))
    ).selectExpr(
        "doc_id",
        "source",
        f"zeroifnull(weight) / {period} AS share",
        "block",
        f"int(number % {block_size}) AS place",
        f"block * {period} div weight AS release",
        f"((block + 1) * {period} + weight - 1) div weight AS deadline",
        "slot",
        f"coalesce(slot < {end_slot}, false) AS selected",
        "pooled AND weight IS NOT NULL AS pooled",
    )


def mix_sources(
    docs: DataFrame, weights: Weights | DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the selected rows of ``docs`` with all their columns, sorted in mixture order.

    Rows with the same id and source share a single position.

    The texts go through only one shuffle. Each source is consumed in shuffle sort key order, so its
    maximum key in each output partition is enough to route every row to a partition or drop it.
    """
    key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
    ).alias("key")
    scheduled = schedule_documents(
        _select_sources(docs).distinct(), weights, block_size
    ).filter("selected")
    scheduled, max_slot = checkpoint_with_metric(
        scheduled.select(key, "slot", "place"), "mixture", F.max("slot")
    )
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    scheduled = scheduled.withColumn(
        "part", F.expr(f"int(slot * {num_partitions} div {max_slot + 1})")
    )

    # Bucket each source's partition bounds by the sort key's leading bits to keep each list short.
    sort_key = shuffle_sort_key("key.doc_id")
    leading_bits = F.shiftright(
        sort_key, 64 - max(num_partitions.bit_length() - 4, 1)
    ).alias("leading")
    bucket = F.struct("key.source", leading_bits).alias("stretch")
    upper_bounds = scheduled.groupBy(bucket, "part").agg(F.max(sort_key).alias("last"))
    bounds_by_bucket = upper_bounds.groupBy("stretch").agg(
        F.collect_list(F.struct("last", "part")).alias("cuts")
    )

    rows = docs.select(key, F.struct("*").alias("row")).filter("key.doc_id IS NOT NULL")
    rows = lookup_join(
        rows.select("*", bucket),
        checkpoint_and_cleanup(bounds_by_bucket, "cuts"),
        ["stretch"],
        "inner",
        "key",
    )
    partition_id = F.array_min(
        F.filter("cuts", lambda bound: bound.last >= sort_key)
    ).getField("part")
    routed = rows.select("key", "row", partition_id.alias("part")).filter(
        "part IS NOT NULL"
    )
    combined = union_by_name([routed, scheduled]).repartitionById(
        num_partitions, "part"
    )
    key_window = Window.partitionBy("part", "key")
    with_positions = combined.withColumns(
        {name: F.max(name).over(key_window) for name in ("slot", "place")}
    )
    return (
        with_positions.dropna(subset="row")
        .sortWithinPartitions("slot", "place")
        .select("row.*")
    )


def earliest_deadline_first(weights: Sequence[int]) -> Iterator[int]:
    """Yield the index in ``weights`` of the source assigned to each slot of one period."""
    period = sum(weights)
    pending = [(0, source, 0) for source, weight in enumerate(weights) if weight]
    released = []
    for slot in range(period):
        while pending and pending[0][0] <= slot:
            _, source, block = heapq.heappop(pending)
            deadline = -(-(block + 1) * period // weights[source])
            heapq.heappush(released, (deadline, source, block))
        _, source, block = heapq.heappop(released)
        heapq.heappush(
            pending, ((block + 1) * period // weights[source], source, block + 1)
        )
        yield source


def _schedule_quotas(docs: DataFrame, quotas: DataFrame, block_size: int) -> DataFrame:
    """Implement ``schedule_documents`` for a quota table. Collects only the distinct quotas."""
    # Wrap the source in a struct so that null joins and groups like any other value.
    stream = F.struct(F.col("source").cast("string").alias("source")).alias("stream")
    streams = quotas.select(stream, F.col("quota").cast("bigint")).filter("quota > 0")
    streams = add_shuffled_index(
        streams.withColumn("doc_id", F.xxhash64("stream")), "quota", "member"
    )
    streams = checkpoint_and_cleanup(streams.drop("doc_id"), "quotas")
    tier_sizes = streams.groupBy("quota").agg(F.count("*").alias("members"))
    tiers = sorted(map(tuple, tier_sizes.collect()), reverse=True)
    period = total_slots(tiers)
    slot_table = checkpoint_and_cleanup(
        build_slot_table(docs.sparkSession, tiers), "turns"
    )

    doc_streams = lookup_join(
        _select_sources(docs).select("doc_id", stream),
        streams,
        ["stream"],
        "left",
        "doc_id",
    )
    indexed = add_shuffled_index(doc_streams, "stream", "number").join(
        F.broadcast(tier_sizes), "quota", "left"
    )
    blocks = indexed.withColumn("block", F.expr(f"number div {block_size}"))
    with_turn = blocks.withColumn("turn", F.expr("block % quota * members + member"))
    # Multiply as decimals, since billions of blocks would overflow a bigint.
    return lookup_join(
        with_turn, slot_table, ["quota", "turn"], "left", "doc_id"
    ).selectExpr(
        "doc_id",
        "stream.source",
        f"zeroifnull(quota) / {max(period, 1)} AS share",
        "block",
        f"int(number % {block_size}) AS place",
        f"block * {period}BD div quota AS release",
        f"((block + 1) * {period}BD + quota - 1) div quota AS deadline",
        f"block div quota * {period} + offset AS slot",
        "coalesce(block < quota, false) AS selected",
        "false AS pooled",
    )


def _build_period_schedule(weights: Weights) -> pa.Table:
    """Return the ``stream`` id and one period's ``slots`` for each listed source, then the pool."""
    names = sorted(
        weights.keys() - {Pool.OTHERS}, key=lambda name: (name is not None, name)
    )
    stream_weights = [*(weights[name] for name in names), weights.get(Pool.OTHERS, 0)]
    slots = [[] for _ in stream_weights]
    for slot, stream in enumerate(earliest_deadline_first(stream_weights)):
        slots[stream].append(slot)
    return pa.table(
        {
            "stream": pa.array(range(len(stream_weights)), pa.int32()),
            "name": pa.array([*names, None], pa.string()),
            "pooled": [False] * len(names) + [True],
            "slots": pa.array(slots, pa.list_(pa.int64())),
        }
    )


def _select_sources(docs: DataFrame) -> DataFrame:
    doc_sources = docs.select(
        F.col("doc_id").cast("bigint"), F.col("source").cast("string")
    )
    return doc_sources.filter("doc_id IS NOT NULL")
