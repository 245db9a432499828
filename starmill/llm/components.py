"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.corpus import checkpoint_and_cleanup, checkpoint_with_metric
from starmill.operators.joins import lookup_join

# Arrow batches that a task contracts at a time: one million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges (``a``, ``b``) without self-loops.

    Each task first reduces its local edges to star graphs. Every node then merges into the minimum
    of itself and its neighbours, and the contracted graph is solved recursively. Nodes are ordered
    by id, which collapses a star in one step. Every third level orders them by a reseeded hash
    instead, which shortens any chain by a constant factor.
    """
    stars = checkpoint_and_cleanup(
        edges.hint("rebalance", "a").mapInArrow(_build_local_stars, "a long, b long"),
        "stars",
    )
    order_by_id = depth % 3 < 2
    endpoints = F.explode(F.array("a", "b"))
    sort_key = F.col("other") if order_by_id else F.xxhash64("other", F.lit(depth))
    parents = (
        stars.withColumn("node", endpoints)
        .withColumn("other", endpoints)
        .groupBy("node")
    )
    parents = parents.agg(
        F.min_by("other", sort_key).alias("component"),
        F.expr("bool_or(node = b) AND count_if(other != node) > 1 AS joins_stars"),
    )
    parents, num_connecting_nodes = checkpoint_with_metric(
        parents, "parents", F.count_if("joins_stars")
    )
    parents = parents.drop("joins_stars")
    if order_by_id and not num_connecting_nodes:
        return parents

    source_mapped = lookup_join(
        stars, parents.toDF("a", "from"), ["a"], "inner", row_id="b"
    )
    cross_edges = source_mapped.join(parents.toDF("b", "to"), "b").filter("from != to")
    contracted = cross_edges.select(
        F.least("from", "to").alias("a"), F.greatest("from", "to").alias("b")
    )
    component_mapping = connected_components(contracted, depth + 1).toDF(
        "component", "merged"
    )
    merged = lookup_join(parents, component_mapping, ["component"], row_id="node")
    return checkpoint_and_cleanup(
        merged.selectExpr("node", "coalesce(merged, component) component"), "components"
    )


def _build_local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield edges from the smallest node of each local component to each of its other nodes."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            np.concatenate([edges["a"], edges["b"]]), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(nodes))
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        is_child = nodes[roots] != nodes
        yield pa.record_batch({"a": nodes[roots][is_child], "b": nodes[is_child]})
