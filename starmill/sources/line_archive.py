"""Restore delivered text files from an archive table with one row per line."""

import posixpath
from collections import defaultdict
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame

from starmill.filesystem import FileSystem
from starmill.scratch import new_scratch_path, scratch_scope
from starmill.session import run_concurrently, get_shuffle_partitions
from starmill.sources.listing import escape_file_name

_FILE_KEY_COLUMNS = ("folder", "file_name")


def restore_files(lines: DataFrame, root: str) -> None:
    """Write each archived file atomically to ``root/folder/file_name``.

    ``lines`` has ``folder``, ``file_name``, ``line_no`` and ``line_text``. ``root`` must be on the
    same file system as the shared checkpoint folder. Names that Spark would skip are escaped.

    Lines are range-partitioned evenly across tasks, and the file system concatenates each file's
    parts. Where concatenation is unsupported, as on object stores, each file is written by one
    task. Files are then renamed concurrently, since each rename blocks on the file system.
    """
    spark = lines.sparkSession
    filesystem = FileSystem(spark, root)
    num_partitions = get_shuffle_partitions(spark)
    if filesystem.can_concatenate(root):
        lines = lines.repartitionByRange(num_partitions, *_FILE_KEY_COLUMNS, "line_no")
    else:
        lines = lines.repartition(num_partitions, *_FILE_KEY_COLUMNS)
    sorted_lines = lines.sortWithinPartitions(*_FILE_KEY_COLUMNS, "line_no").select(
        *_FILE_KEY_COLUMNS, "line_text"
    )

    def commit_file(target: str, part_paths: list[str]) -> None:
        filesystem.move(filesystem.concatenate(part_paths), target)

    with scratch_scope(spark):
        staging_dir = new_scratch_path(spark, "restored")
        sorted_lines.write.partitionBy(*_FILE_KEY_COLUMNS).option(
            "maxRecordsPerFile", 0
        ).text(staging_dir)

        parts_by_target = defaultdict(list)
        for uri in sorted(
            spark.read.text(staging_dir, recursiveFileLookup=True).inputFiles()
        ):
            part_path = unquote(uri)
            folder, name = map(_parse_partition_value, part_path.split("/")[-3:-1])
            parts_by_target[
                posixpath.join(root, folder, escape_file_name(name))
            ].append(part_path)
        for folder in set(map(posixpath.dirname, parts_by_target)):
            filesystem.make_folder(folder)
        run_concurrently(
            spark, (partial(commit_file, *item) for item in parts_by_target.items())
        )


def _parse_partition_value(partition: str) -> str:
    """Return the value of a ``column=value`` partition folder name, rejecting path traversal."""
    name = unquote(partition.partition("=")[2])
    if "/" in name or name in (".", ".."):
        raise ValueError(f"{name!r} is not a plain file or folder name")
    return name
