"""Helpers for detecting and mitigating data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.session import get_shuffle_partitions

# Session config: a key with fewer rows than this is never worth splitting.
MIN_HOT_ROWS_SETTING = "spark.starmill.minHotKeyRows"
DEFAULT_MIN_HOT_ROWS = 10_000

# The sample is sized so that the smallest hot key appears about this many times.
_HOT_KEY_SAMPLE_HITS = 50

_MERGE_BUCKETS = 512


def build_hot_key_condition(
    df: DataFrame, keys: Sequence[str], min_rows: int = DEFAULT_MIN_HOT_ROWS
) -> Column | None:
    """Return a predicate matching the hot keys of ``df``, or ``None`` if it has none.

    A key is hot if it alone would fill half of an average shuffle partition, so there are at
    most twice as many hot keys as partitions. They are estimated from a sample of the key columns
    and affect only where rows are processed, never the result. The session config can override
    ``min_rows``.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(min_rows)))
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / min_rows)
    max_hot_keys = 2 * get_shuffle_partitions(spark)
    key_hash = F.xxhash64(*keys)

    sample_df = df.select(*keys).sample(fraction, seed=0).select(key_hash.alias("key"))
    top_counts = (
        sample_df.rollup("key").count().orderBy(F.desc("count")).take(max_hot_keys + 1)
    )
    sample_size = max((count for _, count in top_counts), default=0)
    threshold = max(sample_size / max_hot_keys, min_rows * fraction)
    hot_keys = [
        key for key, count in top_counts if key is not None and count >= threshold
    ]
    return key_hash.isin(hot_keys) if hot_keys else None


def sketch_merge_bucket() -> Column:
    """Return the intermediate bucket for a scan task's sketches in a two-stage aggregation.

    Merging the sketches of all splits of a very large input directly would send hundreds of
    gigabytes to a single task.
    """
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_BUCKETS))
