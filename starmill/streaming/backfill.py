"""Backfill a streaming job from historical data to bootstrap its state."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.filesystem import FileSystem
from starmill.scratch import new_scratch_path
from starmill.streaming.tables import StreamJob

# The batches are a full copy of the history. Small row groups let several tasks read one file.
_BATCH_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 4 * 2**20}


def backfill(
    history: DataFrame,
    key: str,
    build_job: Callable[[DataFrame], StreamJob],
    in_order: bool = False,
    num_batches: int = 3,
) -> StreamJob:
    """Replay all of ``history`` through a streaming job in batches, and return the job.

    Rows are hash-partitioned into batches on the unique ``key``, or range-partitioned if
    ``in_order`` is set. All batches are staged in one parallel write. Each batch is then moved
    as a unit to a landing folder, and the job resumes from its checkpoint to process it.
    """
    spark = history.sparkSession
    staging_dir = new_scratch_path(spark, "waiting")
    landing_dir = new_scratch_path(spark, "landing")
    batch_col = (
        _range_bucket_id(history, key, num_batches)
        if in_order
        else F.pmod(F.xxhash64(key), num_batches)
    )
    batched_df = history.withColumn("batch", batch_col)
    batched_df.write.options(**_BATCH_WRITE_OPTIONS).parquet(
        staging_dir, partitionBy="batch"
    )

    filesystem = FileSystem(spark, landing_dir)
    filesystem.make_folder(landing_dir)
    stream_df = spark.readStream.schema(history.schema).parquet(
        landing_dir, recursiveFileLookup=True
    )
    job = build_job(stream_df)
    for batch_index in range(num_batches):
        if filesystem.exists(f"{staging_dir}/batch={batch_index}"):
            filesystem.move(
                f"{staging_dir}/batch={batch_index}", f"{landing_dir}/{batch_index}"
            )
            job.catch_up()
    return job


def _range_bucket_id(history: DataFrame, key: str, num_buckets: int) -> Column:
    """Return each row's bucket index, using approximate quantiles of ``key`` as boundaries."""
    quantiles = [index / num_buckets for index in range(num_buckets)]
    lower_bounds = (
        history.agg(F.percentile_approx(key, quantiles, 100)).first()[0] or []
    )
    return sum(
        ((F.col(key) > bound).cast("int") for bound in lower_bounds[1:]), F.lit(0)
    )
