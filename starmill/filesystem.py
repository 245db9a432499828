"""File system operations that the DataFrame API does not provide."""

import uuid
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

# Matches the data files, partition directories and metadata that Spark writes for a table.
_TABLE_FILES_GLOB = "{part-*,month=*,_*,.*.crc}"


class FileSystem:
    """Wrapper for the Hadoop file system of ``location``: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._gateway = sc._gateway
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())
        if is_instance_of(
            self._gateway, self._hadoop, "org.apache.hadoop.fs.LocalFileSystem"
        ):
            # Use the raw file system, since the checksumming wrapper does not support concat.
            self._hadoop = self._hadoop.getRaw()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        if not self._hadoop.mkdirs(self._path(path)):
            raise OSError(f"could not create the folder {path}")

    def matching(
        self, directory: str, pattern: str, only_empty: bool = False
    ) -> list[str]:
        """List the URIs of entries matching a glob, including hidden ones.

        If ``only_empty`` is set, return only zero-byte files.
        """
        glob_filter = self._gateway.jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        entries = (
            self._hadoop.listStatus(self._path(directory), glob_filter)
            if self.exists(directory)
            else ()
        )
        if only_empty:
            entries = [
                entry for entry in entries if entry.getLen() == 0 and entry.isFile()
            ]
        return [entry.getPath().toUri().toString() for entry in entries]

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._hadoop.create(self._path(path), False)) as stream:
            stream.write(bytearray(text.encode()))

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def require_replaceable(self, path: str) -> None:
        """Raise if ``path`` exists and contains anything other than Spark table files."""
        if self.exists(path):
            entries = self._hadoop.listStatus(self._path(path))
            table_filter = self._gateway.jvm.org.apache.hadoop.fs.GlobFilter(
                _TABLE_FILES_GLOB
            )
            if len(entries) > len(
                self._hadoop.listStatus(self._path(path), table_filter)
            ):
                raise FileExistsError(
                    f"{path} holds other files than an earlier result"
                )

    def can_concatenate(self, path: str) -> bool:
        """Return whether ``concatenate`` is supported under ``path``, as on HDFS and local disks."""
        return self._hadoop.hasPathCapability(
            self._path(path), "fs.capability.paths.concat"
        )

    def concatenate(self, part_paths: Sequence[str]) -> str:
        """Concatenate files, in order, into one file in their shared directory and return its path."""
        if len(part_paths) == 1:
            return part_paths[0]
        merged_path = f"{part_paths[0]}.whole"
        sources = self._gateway.new_array(self._path, len(part_paths))
        for index, part_path in enumerate(part_paths):
            sources[index] = self._path(part_path)
        self._hadoop.createNewFile(self._path(merged_path))
        self._hadoop.concat(self._path(merged_path), sources)
        return merged_path


class TemporaryFolder(FileSystem):
    """A temporary directory under ``parent``, deleted by ``remove`` or on JVM exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, parent)
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self.make_folder(self.path)
        self._hadoop.deleteOnExit(self._path(self.path))

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._hadoop.cancelDeleteOnExit(self._path(self.path))
        self._hadoop.delete(self._path(self.path), True)
