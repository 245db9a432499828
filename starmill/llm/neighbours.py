"""Approximate nearest neighbour search using beam search over sharded, robust-pruned graphs.

Rows are hash-partitioned into shards by id, so shards stay balanced even when vectors are clustered
or duplicated. Each shard has its own graph. Queries run against every shard in blocks, and the
per-shard results are merged into a global top k.

Both input tables have ``vec_id`` and ``embedding``. A row is ignored if its id is null, or if its
vector is null, all zero or has a null or non-finite component. Vectors are compared only with
others of the same dimension.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.batches import (
    Columns,
    arrow_schema,
    to_list_array,
    lists_to_matrix,
    matrix_to_lists,
)
from starmill.llm.corpus import checkpoint_and_cleanup
from starmill.llm.pruned_graph import NO_EDGE, Graph, build_graph
from starmill.session import get_shuffle_partitions

_INDEX_SCHEMA = (
    "shard int, dimensions int, node int, vec_ids array<long>, vector array<double>,"
    " edges array<int>, entry boolean"
)
_MATCHES_SCHEMA = "query_id long, vec_id long, score double"


def build_index(
    vectors: DataFrame,
    shard_size: int = 4096,
    degree: int = 32,
    beam_width: int = 48,
    alpha: float = 1.2,
) -> DataFrame:
    """Build a graph index with about ``shard_size`` rows per shard.

    The result has one row per graph node and can be stored as a table. Duplicate vectors within a
    shard share a single node that lists all their ``vec_ids``.
    """
    valid_df = _filter_valid_vectors(vectors)
    sharded_df = valid_df.withColumn(
        "shard", _hash_partition_id(valid_df.count() // shard_size + 1)
    )
    schema = arrow_schema(_INDEX_SCHEMA)

    def build_group(shard_rows: pa.Table) -> pa.Table:
        return pa.table(
            _build_shard(shard_rows, degree, beam_width, alpha), schema=schema
        )

    # Graph construction is expensive for its input size, so partitions must not be coalesced by size.
    repartitioned_df = sharded_df.repartition(
        4 * get_shuffle_partitions(vectors.sparkSession), "shard"
    )
    return checkpoint_and_cleanup(
        repartitioned_df.groupBy("shard", "dimensions").applyInArrow(
            build_group, _INDEX_SCHEMA
        ),
        "graph-index",
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = 96,
    block_size: int = 2048,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is
    the exact Euclidean distance in double precision, with ties broken by the smaller id. A query
    never matches its own id, and returns all candidates if there are fewer than ``k``. Rows that
    share an id are deduplicated, keeping the smallest distance.
    """
    queries = checkpoint_and_cleanup(_filter_valid_vectors(queries), "queries")
    num_blocks = queries.count() // block_size + 1
    max_shard = index.agg(F.max("shard")).first()[0] or 0
    query_blocks_df = queries.withColumn("block", _hash_partition_id(num_blocks))
    query_blocks_df = query_blocks_df.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(max_shard)))
    )
    replicated_index_df = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )

    schema = arrow_schema(_MATCHES_SCHEMA)

    def search_group(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not nodes or not query_block:
            return schema.empty_table()
        return _search_shard(nodes, query_block, k, max(beam_width, k + 1)).cast(schema)

    group_keys = ("shard", "dimensions", "block")
    cogrouped = replicated_index_df.groupBy(*group_keys).cogroup(
        query_blocks_df.groupBy(*group_keys)
    )
    # Each id pair occurs in only one cogroup, so tasks can keep just their top k before the shuffle.
    matches_df = cogrouped.applyInArrow(search_group, _MATCHES_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast("array<double>").alias("vector"),
        F.size("embedding").alias("dimensions"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    return df.where(
        F.isnotnull("vec_id") & is_finite & F.exists("vector", lambda value: value != 0)
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _build_shard(rows: pa.Table, degree: int, beam_width: int, alpha: float) -> Columns:
    shard = rows["shard"][0]
    dimensions = rows["dimensions"][0]
    matrix = lists_to_matrix(rows["vector"], dimensions.as_py())
    vectors, row_to_node = np.unique(matrix, axis=0, return_inverse=True)
    node_vec_pairs = np.unique(
        np.c_[row_to_node.ravel(), rows["vec_id"].to_numpy()], axis=0
    )
    graph = build_graph(vectors, degree, beam_width, alpha)
    node_ids = np.arange(len(vectors))
    return {
        "shard": pa.repeat(shard, len(vectors)),
        "dimensions": pa.repeat(dimensions, len(vectors)),
        "node": node_ids,
        "vec_ids": to_list_array(
            node_vec_pairs[:, 1].copy(), np.bincount(node_vec_pairs[:, 0])
        ),
        "vector": matrix_to_lists(vectors),
        "edges": matrix_to_lists(graph.edges),
        "entry": np.isin(node_ids, graph.entries),
    }


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, beam_width: int
) -> pa.Table:
    """Return the top ``k`` beam search matches for each query id, excluding self-matches."""
    nodes, dimensions = nodes.sort_by("node"), nodes["dimensions"][0].as_py()
    graph = Graph(
        lists_to_matrix(nodes["vector"], dimensions),
        lists_to_matrix(nodes["edges"], len(nodes["edges"][0])),
        np.flatnonzero(nodes["entry"]),
    )
    query_vectors = lists_to_matrix(queries["vector"], dimensions)
    beams, _ = graph.search(query_vectors, beam_width)
    scores = np.stack(
        [
            np.sqrt(((graph.vectors[n] - query_vectors) ** 2).sum(axis=1))
            for n in beams.T
        ],
        1,
    )
    query_idx, beam_idx = np.nonzero(beams != NO_EDGE)

    # A node's ids are sorted and equidistant, so only the first k + 1 can reach the top k.
    candidate_ids = pc.list_slice(nodes["vec_ids"].combine_chunks(), 0, k + 1).take(
        beams[query_idx, beam_idx]
    )
    parent_idx = pc.list_parent_indices(candidate_ids).to_numpy()
    matches = pd.DataFrame(
        {
            "query_id": queries["vec_id"].to_numpy()[query_idx[parent_idx]],
            "vec_id": candidate_ids.flatten().to_numpy(),
            "score": scores[query_idx, beam_idx][parent_idx],
        }
    )
    non_self_matches = matches[matches["query_id"] != matches["vec_id"]].sort_values(
        ["score", "vec_id"]
    )
    top_k = (
        non_self_matches.drop_duplicates(["query_id", "vec_id"])
        .groupby("query_id")
        .head(k)
    )
    return pa.Table.from_pandas(top_k, preserve_index=False)
