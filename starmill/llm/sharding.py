"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from a hash of the document id
and the child's name, with a rate equal to its weight, and the lowest score is selected. A child is
therefore selected in proportion to its weight, and changing one weight does not affect its
siblings' scores: documents move only into or out of the subtrees whose weights changed.

Capacity added later forms a new *generation*, which is hashed independently of the existing
capacity in its region. It takes a proportional share from all shards, and no other document moves.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.ordering import add_shuffled_index


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree, which receives documents in proportion to its weight."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0

    @property
    def path(self) -> tuple[str, str, str]:
        """The node names hashed at the region, rack and shard levels."""
        region = f"{self.region}@{self.generation}"
        return region, f"{region}/{self.rack}", f"{region}/{self.rack}/{self.number}"


def build_uniform_tree(regions: int, racks: int, shards: int) -> list[Shard]:
    """Build equal-weight shards numbered from 0, with ``shards`` per rack and ``racks`` per region."""
    locations = product(range(regions), range(racks), range(shards))
    return [
        Shard(n, f"region-{region}", f"rack-{rack}")
        for n, (region, rack, _) in enumerate(locations)
    ]


def add_shard(
    tree: Sequence[Shard], region: str, rack: str, weight: float = 1.0
) -> list[Shard]:
    """Return the tree with one shard added. Documents are only reassigned to the new shard."""
    number = max(shard.number for shard in tree) + 1
    generation = max(shard.generation for shard in tree) + 1
    return [*tree, Shard(number, region, rack, weight, generation)]


def shard_for_key(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number for ``key``. Shards with weight 0 are drained and receive no keys."""
    active_shards = [shard for shard in tree if shard.weight > 0]
    if not active_shards or len({shard.number for shard in tree}) < len(tree):
        raise ValueError("a tree needs distinct shard numbers and some positive weight")
    return _select_shard(key, active_shards, level=0)


def assign_shards(
    docs: DataFrame, tree: Sequence[Shard], *extra_cols: Column
) -> DataFrame:
    """Return ``doc_id``, the ``extra_cols``, ``shard`` and a contiguous 0-based ``slot`` per shard.

    The shard depends only on the id and the tree, so null, empty and long texts are treated alike.
    Slots follow a deterministic pseudo-random order. Rows that share an id get adjacent slots in
    the same shard.
    """
    valid_df = docs.select(F.col("doc_id").cast("bigint"), *extra_cols).filter(
        "doc_id IS NOT NULL"
    )
    sharded_df = valid_df.withColumn("shard", shard_for_key(F.col("doc_id"), tree))
    return add_shuffled_index(sharded_df, "shard", "slot")


def write_shards(docs: DataFrame, tree: Sequence[Shard], path: str) -> None:
    """Write documents with a non-null id to new Parquet partitions at ``path/shard=N``.

    There is no shuffle: each task writes one file per shard. Any existing ``shard`` column is
    replaced.
    """
    shard = shard_for_key(F.col("doc_id").cast("bigint"), tree)
    sharded_df = docs.filter("doc_id IS NOT NULL").withColumn("shard", shard)
    sharded_df.write.parquet(path, partitionBy="shard")


def _select_shard(key: Column, shards: Sequence[Shard], level: int) -> Column:
    if len(shards) == 1:
        return F.lit(shards[0].number)
    children = defaultdict(list)
    for shard in sorted(shards, key=lambda shard: shard.path):
        children[shard.path[level]].append(shard)
    scores = F.array(
        *(_rendezvous_score(key, name, subtree) for name, subtree in children.items())
    )
    selected_position = F.array_position(scores, F.array_min(scores)).cast("int")
    # elt evaluates only the selected branch, so scores are not computed for the other subtrees.
    branches = (
        _select_shard(key, subtree, level + 1).cast("string")
        for subtree in children.values()
    )
    return F.elt(selected_position, *branches).cast("int")


def _rendezvous_score(key: Column, node_name: str, shards: Sequence[Shard]) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(node_name), key), 12) + 0.5
    ) / float(1 << 52)
    return -F.log(uniform) / sum(shard.weight for shard in shards)
