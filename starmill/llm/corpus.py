"""Helpers for reading a corpus and selecting documents without shuffling the whole corpus."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.joins import flag_possible_matches
from starmill.scratch import materialize, materialize_with_metrics
from starmill.sources.datasets import read_dataset

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents dataset from ``data_dir``."""
    return read_dataset(spark, data_dir, "documents", DOCUMENT_COLUMNS)


def read_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    """Read the manual labels in ``data_dir``: ``doc_id``, and ``label_column`` as ``label``."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", F.col(label_column).alias("label"))


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``extra_columns``, dropping null ids."""
    doc_id = F.col("doc_id").cast("bigint")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.filter(doc_id.isNotNull()).select(
        doc_id.alias("doc_id"), text.alias("text"), *extra_columns
    )


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls and ids with conflicting labels."""
    non_null = labels.select(
        F.col("doc_id").cast("bigint"), F.col("label").cast("int")
    ).dropna()
    label_ranges = non_null.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    return label_ranges.filter("label = top AND label IN (0, 1)").drop("top")


def assign_fold(num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id as a string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def checkpoint_and_cleanup(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and delete its shuffle files.

    A chain of checkpoints then needs disk space for its largest step rather than for all steps.
    """
    with freeing_shuffles(df.sparkSession):
        return materialize(df, label)


def checkpoint_with_metric(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, int]:
    """Like ``checkpoint_and_cleanup``, but also return the aggregate ``metric`` (0 if null).

    The metric is computed in the same pass as the write.
    """
    with freeing_shuffles(df.sparkSession):
        checkpointed, metrics = materialize_with_metrics(df, label, total=metric)
    return checkpointed, metrics["total"] or 0


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of up to ``max_rows`` rows, chosen by hashing their values."""
    row_hash = F.pmod(F.xxhash64(F.lit("sample"), *df.columns), F.lit(1 << 40))
    # Pre-filter so that the final limit task does not receive ``max_rows`` rows per partition.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(row_hash < fraction * (1 << 40))
        .orderBy(row_hash, *df.columns)
        .limit(max_rows)
    )


def join_texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``df`` to the ``text`` in ``docs`` on ``doc_id``. Note that ``df`` is read twice."""
    candidates = (
        flag_possible_matches(select_texts(docs), df, "doc_id")
        .filter("listed")
        .drop("listed")
    )
    return df.join(candidates, "doc_id")


def drop_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose id is null or in ``excluded_ids``, keeping all columns."""
    excluded_ids = checkpoint_and_cleanup(excluded_ids.select("doc_id"), "unwanted")
    packed = docs.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("row"))
    flagged = flag_possible_matches(
        packed.filter("doc_id IS NOT NULL"), excluded_ids, "doc_id"
    )
    false_positives = flagged.filter("listed").join(excluded_ids, "doc_id", "left_anti")
    return flagged.filter("NOT listed").unionByName(false_positives).select("row.*")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make each query in the block delete its shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
