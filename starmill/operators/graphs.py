"""Connected components, PageRank and shortest paths over an edge list with ``src`` and ``dst``.

Each algorithm runs iterative joins and writes intermediate results to the shared checkpoint
directory, which truncates lineage and limits recomputation when an executor is lost.
"""

import math
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmill.operators.joins import lookup_join, salted_join
from starmill.operators.skew import build_hot_key_condition
from starmill.scratch import (
    IterationCheckpointer,
    materialize,
    new_scratch_path,
    scratch_scope,
)

_CHECKPOINT_INTERVAL = 12


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the lowest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Long chains collapse in logarithmically many steps, and the
    number of edges never grows.
    """
    pairs_df = edges.select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    checkpointer = IterationCheckpointer("links")
    pairs_df = checkpointer.write(pairs_df.filter("high != low").distinct())
    while not _is_star_forest(pairs_df):
        min_neighbours_df = _min_neighbours(pairs_df).withColumnRenamed("high", "low")
        large_star_df = lookup_join(pairs_df, min_neighbours_df, ["low"], row_id="high")
        pairs_df = large_star_df.select(
            "high", F.coalesce("lowest", "low").alias("low")
        ).distinct()
        pairs_df = checkpointer.write(pairs_df)

        small_star_df = lookup_join(
            pairs_df, _min_neighbours(pairs_df), ["high"], "inner", row_id="low"
        )
        new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
            F.col("low")
        )
        pairs_df = small_star_df.select(
            new_high.alias("high"), F.col("lowest").alias("low")
        ).distinct()
        pairs_df = checkpointer.write(pairs_df)
    return pairs_df.toDF("node", "root")


def _min_neighbours(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(pairs_df: DataFrame) -> bool:
    """Check whether every node that has a lower neighbour has no other neighbour."""
    endpoints_df = pairs_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees_df.filter("is_high = 1 AND edges > 1").isEmpty()


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-13
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with a positive ``weight``.

    Scores sum to 1, with an L1 error of at most ``tolerance``. From a dangling node (one without
    outgoing edges) the random walk teleports to any node.

    Teleportation is uniform, so scores are proportional to the solution of ``visits = 1 + inflow``.
    No iteration needs a global aggregate, so ``_CHECKPOINT_INTERVAL`` of them run as one query.
    """
    transitions_df = _build_transitions(edges, damping)
    is_hot = build_hot_key_condition(transitions_df, ["node"])
    decay = damping**_CHECKPOINT_INTERVAL
    checkpointer = IterationCheckpointer("scores")
    scores_df = transitions_df.filter("share = 0").selectExpr("node", "1D AS visits")
    # Each checkpoint scales the error by at most ``decay``, so this bound guarantees convergence.
    for checkpoint_index in range(
        2 + math.ceil(math.log(tolerance * (1 - decay) / 4, decay))
    ):
        next_scores_df = scores_df
        for _ in range(_CHECKPOINT_INTERVAL):
            contributions_df = salted_join(
                transitions_df,
                next_scores_df.hint("shuffle_hash"),
                ["node"],
                "inner",
                is_hot,
                "dst",
            )
            inflow_df = contributions_df.groupBy("dst").agg(
                F.expr("1 + sum(share * visits)")
            )
            next_scores_df = inflow_df.toDF("node", "visits")
        joined_df = next_scores_df.join(scores_df.toDF("node", "before"), "node")
        if checkpoint_index == 0:
            # Closed subgraphs converge slowest, at exactly ``decay``, so extrapolate to their limit.
            joined_df = joined_df.withColumn(
                "visits", (joined_df.visits - decay * joined_df.before) / (1 - decay)
            )
        observation = Observation()
        metrics = F.expr("sum(visits) AS total"), F.expr(
            "sum(abs(visits - before)) AS change"
        )
        scores_df = checkpointer.write(
            joined_df.observe(observation, *metrics).select("node", "visits")
        )
        total, delta = (observation.get[name] or 0.0 for name in ("total", "change"))
        if checkpoint_index and 2 * delta * decay / (1 - decay) <= tolerance * total:
            break
    return scores_df.select("node", (F.col("visits") / total).alias("score"))


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Return each edge's damped transition probability as ``share``, plus zero-share self-loops."""
    edges = materialize(
        edges.select("src", "dst", F.col("weight").cast("double")), "edges"
    )
    out_weights_df = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    share = damping * F.col("weight") / F.col("outgoing")
    transitions_df = lookup_join(edges, out_weights_df, ["src"], "inner").select(
        "src", "dst", share
    )
    nodes_df = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    self_loops_df = nodes_df.selectExpr("node", "node AS dst", "0D AS share")
    return materialize(self_loops_df.union(transitions_df), "transitions")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths as ``src``, ``dst``, ``cost`` and ``legs`` (hop count).

    Edges must have a non-negative integer ``cost``. Each reachable pair of distinct nodes gets its
    minimum total cost, with ties broken by the fewest hops.

    Each iteration extends the frontier by one edge and writes only the paths that are cheaper than
    all paths with fewer hops. The search stops when no path improves.
    """
    spark = edges.sparkSession
    pair_cols = ["src", "dst"]
    output_path = new_scratch_path(spark, "shortest-paths")

    def select_shortest(paths_df: DataFrame) -> DataFrame:
        shortest = F.min(F.struct("cost", "legs")).alias("least")
        return (
            paths_df.filter("src != dst")
            .groupBy(*pair_cols)
            .agg(shortest)
            .select(*pair_cols, "least.*")
        )

    with scratch_scope(spark):
        direct_df = materialize(
            select_shortest(
                edges.selectExpr(*pair_cols, "bigint(cost) cost", "1 legs")
            ),
            "edges",
        )
        next_hop_df, frontier_df, known_paths_df = (
            direct_df.drop("legs").toDF("dst", "next", "step"),
            direct_df,
            direct_df,
        )
        multi_hop_dir = new_scratch_path(spark, "paths")
        for hops in count(2):
            extended_df = lookup_join(
                frontier_df, next_hop_df, ["dst"], "inner", row_id="src"
            ).selectExpr(
                "src", "next AS dst", "cost + step AS cost", "legs + 1 AS legs"
            )
            improved_df, observation = (
                select_shortest(known_paths_df.union(extended_df)).filter(
                    F.col("legs") == hops
                ),
                Observation(),
            )
            observed_df = improved_df.drop("legs").observe(
                observation, F.count("*").alias("paths")
            )
            observed_df.write.parquet(f"{multi_hop_dir}/legs={hops}")
            if not observation.get["paths"]:
                break
            multi_hop_df = spark.read.schema(direct_df.schema).parquet(multi_hop_dir)
            frontier_df, known_paths_df = multi_hop_df.filter(
                F.col("legs") == hops
            ), direct_df.unionByName(multi_hop_df)
        select_shortest(known_paths_df).write.parquet(output_path)
    return spark.read.schema(direct_df.schema).parquet(output_path)
