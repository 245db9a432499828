"""Scratch storage for intermediate tables in the cluster's shared checkpoint directory.

A result that is read several times, or that must not change when an executor is lost, is
materialized as Parquet. Unlike a cache, it survives executor loss, supports column pruning in
later scans, and has a known size when Spark chooses a join strategy.

Each application creates its own directory under ``spark.checkpoint.dir`` and never deletes
anything outside it.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starmill.filesystem import TemporaryFolder

_app_scratch_dirs: dict[str, str] = {}
_app_scratch_dirs_lock = threading.Lock()
_scope_scratch_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmill-"))
    return sc.getCheckpointDir()


def _get_current_scratch_dir(spark: SparkSession) -> str:
    return _scope_scratch_dir.get() or _get_app_scratch_dir(spark)


def _get_app_scratch_dir(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _app_scratch_dirs_lock:
        if app_id not in _app_scratch_dirs:
            temp_dir = TemporaryFolder(spark, get_shared_dir(spark), "starmill")
            _app_scratch_dirs[app_id] = temp_dir.path
        return _app_scratch_dirs[app_id]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique shared path, valid until its ``scratch_scope`` or the application ends."""
    return f"{_get_current_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit.

    Use this for work that writes all its results elsewhere, such as a load or a micro-batch.
    """
    temp_dir = TemporaryFolder(spark, _get_current_scratch_dir(spark), "scope")
    token = _scope_scratch_dir.set(temp_dir.path)
    try:
        yield
    finally:
        _scope_scratch_dir.reset(token)
        temp_dir.remove()


def materialize(
    df: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to scratch Parquet and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and return it with the aggregate metrics observed in the same pass."""
    observation = Observation()
    observed = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed, label), observation.get


class IterationCheckpointer:
    """Checkpoints an iterative computation in which each step reads only the previous result.

    Checkpoints belong to the ``scratch_scope`` that was active when the checkpointer was created,
    so a step may open its own scope.
    """

    def __init__(self, label: str):
        self._label = label
        self._scope = _scope_scratch_dir.get()
        self._folder: TemporaryFolder | None = None

    def write(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as the next checkpoint, then delete the previous one."""
        spark = df.sparkSession
        previous_dir = self._folder
        parent_dir = self._scope or _get_app_scratch_dir(spark)
        self._folder = TemporaryFolder(spark, parent_dir, self._label)
        df.write.parquet(self._folder.path, mode="append")
        if previous_dir is not None:
            previous_dir.remove()
        return spark.read.schema(df.schema).parquet(self._folder.path)
