"""List every file in a folder, including those that a Spark scan skips.

A scan returns no rows for a zero-byte file. It also skips names that start with ``.`` or ``_``,
and cannot open a name with a colon. This library escapes such names in the files it writes for
itself; external files are flagged as ``hidden``, so that they are rejected, not silently dropped.
"""

from collections.abc import Sequence
from fnmatch import fnmatchcase
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.filesystem import FileSystem

CSV_PATTERN = "*.csv"

_HIDDEN_FILE_GLOB = "{[_.]*,*:*}"
_ESCAPE_PREFIX = "escaped~"


def escape_file_name(name: str) -> str:
    """Escape ``name`` if needed so Spark can read it. ``folder_and_name_columns`` reverses this."""
    needs_escaping = name.startswith(("_", ".", _ESCAPE_PREFIX)) or ":" in name
    return _ESCAPE_PREFIX + quote(name, safe="") if needs_escaping else name


def folder_and_name_columns() -> list[Column]:
    """Return the ``folder`` and unescaped ``file_name`` columns derived from ``path``."""
    parts = F.split(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))), "/")
    name = F.element_at(parts, -1)
    unescaped_name = F.try_url_decode(F.substr(name, F.lit(len(_ESCAPE_PREFIX) + 1)))
    name = F.coalesce(F.when(name.startswith(_ESCAPE_PREFIX), unescaped_name), name)
    return [F.element_at(parts, -2).alias("folder"), name.alias("file_name")]


def scan_lines(
    spark: SparkSession,
    folders: str | Sequence[str],
    pattern: str,
    separator: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the lines with lineage columns, and a file listing with ``path`` and ``hidden``.

    Missing folders are treated as empty.
    """
    folders = [folders] if isinstance(folders, str) else folders
    existing_folders = [
        folder for folder in folders if FileSystem(spark, folder).exists(folder)
    ]
    text = spark.read.text(existing_folders, lineSep=separator, pathGlobFilter=pattern)
    return with_lineage(text), _build_paths_df(
        spark, text.inputFiles(), existing_folders, pattern
    )


def list_empty_or_hidden_files(
    spark: SparkSession, folders: Sequence[str], pattern: str
) -> DataFrame:
    """Return the ``path`` of each zero-byte or ``hidden`` file."""
    empty_file_uris = (
        FileSystem(spark, folder).matching(folder, pattern, only_empty=True)
        for folder in folders
    )
    return _build_paths_df(
        spark, [uri for uris in empty_file_uris for uri in uris], folders, pattern
    )


def with_lineage(text: DataFrame) -> DataFrame:
    """Add the source file path and split offset to each line of a batch or streaming text scan."""
    return text.filter(~F.col("_metadata.file_name").contains(":")).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )


def _build_paths_df(
    spark: SparkSession, uris: Sequence[str], folders: Sequence[str], pattern: str
) -> DataFrame:
    hidden_by_path = dict.fromkeys(map(_normalize_uri, uris), False)
    for folder in folders:
        for uri in FileSystem(spark, folder).matching(folder, _HIDDEN_FILE_GLOB):
            if fnmatchcase(unquote(uri.rpartition("/")[2]), pattern):
                hidden_by_path[_normalize_uri(uri)] = True
    schema = pa.schema({"path": pa.string(), "hidden": pa.bool_()})
    return spark.createDataFrame(
        pa.table([list(hidden_by_path), list(hidden_by_path.values())], schema=schema)
    )


def _normalize_uri(uri: str) -> str:
    """Normalize a file URI to the form scans report: ``file:/x`` rather than ``file:///x``."""
    return uri.replace(":///", ":/", 1)
