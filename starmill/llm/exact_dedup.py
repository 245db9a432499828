"""Exact deduplication by merging sorted runs of digests in a binomial tree.

Each input partition is sorted into a run with one entry per digest. Each level merges the runs
whose ids differ only in their lowest bits; matching entries keep the preferred document id and sum
their group sizes. Merges are partitioned by digest across all tasks, so even the root is not a
bottleneck, and a text contributes one entry per run regardless of how many duplicates it has.

The merge runs twice. The first pass uses only digests to find candidate duplicates. The second
processes just those candidates with their texts, and at every level merges entries only if the
texts are byte-identical.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.corpus import (
    checkpoint_and_cleanup,
    checkpoint_with_metric,
    select_texts,
    join_texts,
)
from starmill.operators.joins import lookup_join, flag_possible_matches

# Binomial tree steps combined into one merge level; 3 steps give a fan-in of 8 runs.
STEPS_PER_LEVEL = 3

# Duplicates are shuffled with their texts, so the hot-key threshold is far lower than for narrow rows.
_MIN_HOT_COPIES = 1_000


def sha256(text: Column) -> Column:
    """Return the binary SHA-256 digest of a text's UTF-8 bytes."""
    return F.unhex(F.sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    steps_per_level: int = STEPS_PER_LEVEL,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row.

    Byte-identical texts form a group, and ``keep`` selects whether its ``smallest`` or ``largest``
    id is kept. Null and empty texts form one group. Repeated rows are returned and counted once per
    occurrence. Different texts with colliding digests are never merged.
    """
    if keep not in ("smallest", "largest") or steps_per_level < 1:
        raise ValueError(
            "keep is 'smallest' or 'largest', and a level takes at least one step"
        )
    keep_agg = F.min if keep == "smallest" else F.max
    leaf_columns = (
        digest(F.col("text")).alias("digest"),
        F.spark_partition_id().alias("run"),
    )

    digests, digest_groups = merge_runs(
        select_texts(docs).select("doc_id", *leaf_columns), keep_agg, steps_per_level
    )
    unique_docs = digest_groups.filter("group_size = 1").withColumn(
        "doc_id", F.col("keep_id")
    )

    duplicate_digests = digest_groups.filter("group_size > 1").select("digest")
    candidates = lookup_join(
        digests, duplicate_digests, ["digest"], "left_semi", "doc_id", _MIN_HOT_COPIES
    )
    candidates = checkpoint_and_cleanup(
        candidates.selectExpr("doc_id", "digest AS expected").distinct(), "suspects"
    )
    candidate_texts = join_texts(candidates, docs).filter(
        digest(F.col("text")) == F.col("expected")
    )
    text_leaves, text_groups = merge_runs(
        candidate_texts.select("doc_id", *leaf_columns, "text"),
        keep_agg,
        steps_per_level,
    )
    members = lookup_join(
        text_leaves, text_groups, ["digest", "text"], "inner", "doc_id", _MIN_HOT_COPIES
    )

    all_docs = unique_docs.unionByName(members.drop("text", "run"))
    is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    return all_docs.select("doc_id", "keep_id", "group_size", is_kept, "digest")


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Deduplicate ``docs`` by text, keeping all columns. Unique texts are not shuffled."""
    duplicates = find_exact_duplicates(docs, keep).filter("group_size > 1")
    keep_flags = checkpoint_and_cleanup(
        duplicates.select("doc_id", "digest", "kept").distinct(), "verdicts"
    )
    flagged = flag_possible_matches(
        select_texts(docs, F.struct("*").alias("row")), keep_flags, "doc_id"
    )
    candidates = flagged.filter("listed").select(
        "doc_id", sha256(F.col("text")).alias("digest"), "row"
    )
    retained = candidates.join(
        keep_flags.filter("NOT kept"), ["doc_id", "digest"], "left_anti"
    )
    deduplicated = retained.dropDuplicates(["doc_id", "digest"]).select("row")
    return (
        flagged.filter("NOT listed")
        .select("row")
        .unionByName(deduplicated)
        .select("row.*")
    )


def merge_runs(
    leaves: DataFrame, keep_agg: Callable[[str], Column], steps_per_level: int
) -> tuple[DataFrame, DataFrame]:
    """Merge all runs into one, returning the checkpointed ``leaves`` and the merged root.

    The merge key is every column except ``doc_id`` and ``run``. The root contains the key columns,
    ``keep_id`` and ``group_size``.
    """
    leaves, max_run_id = checkpoint_with_metric(leaves, "leaves", F.max("run"))
    key_columns = [name for name in leaves.columns if name not in ("doc_id", "run")]
    # Spark cannot hash-aggregate a struct, so this forces a sort-based aggregation at each level.
    runs = leaves.select(
        "run",
        *key_columns,
        F.struct("doc_id").alias("best"),
        F.lit(1).cast("bigint").alias("group_size"),
    )
    for _ in range(0, max(max_run_id.bit_length(), 1), steps_per_level):
        parent_run = F.shiftright("run", steps_per_level).alias("run")
        runs = runs.groupBy(parent_run, *key_columns).agg(
            keep_agg("best").alias("best"), F.sum("group_size").alias("group_size")
        )
    root = runs.select(
        *key_columns, F.col("best.doc_id").alias("keep_id"), "group_size"
    )
    return leaves, checkpoint_and_cleanup(root, "root")
