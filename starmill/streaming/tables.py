"""A Parquet table that supports streaming upserts, and helpers to run the jobs that write to it."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmill.filesystem import FileSystem
from starmill.operators.cleaning import conform_to_schema
from starmill.operators.dedup import dedup_first
from starmill.operators.joins import prefilter_by_keys
from starmill.schema import to_ddl
from starmill.scratch import scratch_scope

_FAN_IN = 4


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored as a changelog. Reads return the latest row for each key.

    Each micro-batch appends only its changed rows and deletes nothing. A batch replayed after a
    failure appends the same rows under the same batch ID, so replays are idempotent for readers.

    Every 4 batches are also compacted into a run sorted by key, every 4 such runs into a larger
    one, and so on. After ``n`` batches a reader opens at most ``3 * log4(n)`` runs, and can skip
    data outside its key range.
    """

    spark: SparkSession
    location: str
    columns: Mapping[str, str]
    keys: Sequence[str]

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert ``changes`` by appending them to the changelog, then run any compaction due."""
        conform_to_schema(changes, self.columns).write.parquet(
            self._folder(batch_id, 1), mode="append"
        )
        end, span = batch_id + 1, 1
        while end % (span * _FAN_IN) == 0:
            span *= _FAN_IN
        if span > 1 and not self._is_complete(end - span, span):
            compacted = dedup_first(
                self._scan(end - span, end), self.keys, [F.desc("batch_id")]
            )
            compacted.orderBy(*self.keys).write.parquet(
                self._folder(end - span, span), mode="append"
            )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._is_complete(batch_id, 1)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        folders = FileSystem(self.spark, self.location).matching(
            self.location, "batch_id=*"
        )
        last_batch_id = max(
            (int(folder.rpartition("=")[2]) for folder in folders), default=-1
        )
        return self.latest(self.changes(before=last_batch_id + 1))

    def changes(self, before: int, near: DataFrame | None = None) -> DataFrame:
        """Return changelog rows, with their ``batch_id``, from batches earlier than ``before``.

        The result includes each key's latest row from those batches. If ``near`` is given, rows
        with no match in it on the first key column may be pruned. ``near`` is evaluated twice.
        """
        changes, key = self._scan(0, before), self.keys[0]
        if near is None or before == 0:
            return changes
        min_key, max_key = near.agg(F.min(key), F.max(key)).first()
        return prefilter_by_keys(
            changes.filter(F.col(key).between(min_key, max_key)), near, [key]
        )

    def latest(self, changes: DataFrame) -> DataFrame:
        """Deduplicate ``changes``, keeping the latest row for each key."""
        return dedup_first(changes, self.keys, [F.desc("batch_id")]).drop("batch_id")

    def _scan(self, start: int, end: int) -> DataFrame:
        """Read the batches in ``[start, end)`` using the fewest runs that cover them."""
        filesystem = FileSystem(self.spark, self.location)
        run_paths = []
        batch_paths = []
        while start < end:
            spans = (
                _FAN_IN**power for power in range((end - start).bit_length(), 0, -1)
            )
            aligned_spans = (
                span for span in spans if start % span == 0 and start + span <= end
            )
            span = next(
                (span for span in aligned_spans if self._is_complete(start, span)), 1
            )
            if filesystem.exists(folder := self._folder(start, span)):
                (run_paths if span > 1 else batch_paths).append(folder)
            start += span
        schema = to_ddl({**self.columns, "batch_id": "bigint"})
        runs = self.spark.read.schema(schema).parquet(*run_paths)
        batch_reader = self.spark.read.schema(schema).option("basePath", self.location)
        return (
            runs.unionByName(batch_reader.parquet(*batch_paths))
            if batch_paths
            else runs
        )

    def _folder(self, start: int, span: int) -> str:
        name = (
            f"_merged/{start}-{start + span - 1}" if span > 1 else f"batch_id={start}"
        )
        return f"{self.location}/{name}"

    def _is_complete(self, start: int, span: int) -> bool:
        return FileSystem(self.spark, self.location).exists(
            f"{self._folder(start, span)}/_SUCCESS"
        )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and a function that reads its output.

    Offsets and state are stored in ``checkpoint``, so a job that is stopped and recreated with
    the same arguments resumes where it left off.
    """

    stream: DataFrame
    handle_batch: Callable[[DataFrame, int], None]
    checkpoint: str
    result: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the job with a Spark trigger, such as ``processingTime="1 minute"``."""
        writer = self.stream.writeStream.outputMode("update").foreachBatch(self._handle)
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            self.handle_batch(batch, batch_id)


def build_aggregation_job(
    aggregate: DataFrame, keys: Sequence[str], location: str
) -> StreamJob:
    """Build a job that upserts a streaming aggregation by ``keys`` into a table at ``location``."""
    table = KeyedTable(
        aggregate.sparkSession, f"{location}/table", dict(aggregate.dtypes), keys
    )
    return StreamJob(aggregate, table.write, f"{location}/checkpoint", table.read)
