"""Read folders of CSV files with per-file headers, and write clean CSV.

Spark's CSV reader binds columns by position, so it silently swaps the columns of a file that
orders them differently. This module reads files as lines, large ones in parallel splits, and joins
each line to its own file's header. A single query plan handles any number of files and layouts.

Byte-order marks and blank lines are ignored. A file is rejected if it is not UTF-8, if its name
hides it from Spark, or if it has multiline records; use ``csv_exports`` for multiline files.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from starmill.filesystem import FileSystem
from starmill.functions.csv import ends_inside_quotes, split_fields
from starmill.operators.joins import fits_broadcast
from starmill.schema import to_ddl
from starmill.scratch import materialize
from starmill.sources.listing import CSV_PATTERN, folder_and_name_columns, scan_lines

# Escape quotes inside a quoted field by doubling them; Spark's default escape is a backslash.
_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}
_MAX_ERRORS_IN_MESSAGE = 20
_FILE_ERROR_MESSAGES = {
    "hidden_name": "must be renamed: Spark reads no name with ':' or a leading '_' or '.'",
    "undecodable": "is not valid UTF-8",
    "unclosed_quote": "has a line that ends inside a quoted field",
}

# Broadcasting the split metadata avoids shuffling every line, so it is worthwhile well above
# Spark's broadcast threshold. This limit corresponds to about a million splits in Parquet.
_SPLITS_BROADCAST_BYTES = 64 << 20


class ExtractionError(Exception):
    """Raised when a delivery has no files or contains invalid files."""


@dataclass(frozen=True)
class CsvFiles:
    """A snapshot of a set of CSV files, so that validation and loading see the same data.

    ``paths`` has one row per file, ``lines`` the fields of each non-blank line, and ``splits`` one
    row per file split, with the file's header and the offset that converts a line's ``place`` to
    its row number.
    """

    paths: DataFrame
    lines: DataFrame
    splits: DataFrame

    def files(self) -> DataFrame:
        """Return ``header``, ``data_rows`` and ``overlong_rows`` per file, including empty files.

        ``fault`` is ``hidden_name``, ``undecodable`` or ``unclosed_quote`` for an unreadable file.
        """
        totals = self.splits.groupBy("path", "header").agg(
            (F.sum("lines") - 1).alias("data_rows"),
            F.sum("overlong").alias("overlong_rows"),
            F.max("fault").alias("fault"),
        )
        return self.paths.join(totals, "path", "left").select(
            "path",
            *folder_and_name_columns(),
            F.coalesce("header", F.array()).alias("header"),
            F.zeroifnull("data_rows").alias("data_rows"),
            F.zeroifnull("overlong_rows").alias("overlong_rows"),
            F.expr("if(hidden, 'hidden_name', fault) AS fault"),
        )

    def check(self, required_columns: Sequence[str]) -> DataFrame:
        """One row per file, which is ``usable`` without fault, missing column or overlong row."""
        missing_columns = _missing_columns(required_columns)
        overlong_rows = F.when(F.size(missing_columns) == 0, F.col("overlong_rows"))
        return self.files().select(
            "path",
            "folder",
            "file_name",
            "data_rows",
            F.array_join(missing_columns, ",").alias("missing_columns"),
            overlong_rows.alias("overlong_rows"),
            (overlong_rows.eqNullSafe(0) & F.isnull("fault")).alias("usable"),
            "fault",
        )

    def all_usable(self, required_columns: Sequence[str]) -> bool:
        """Return whether there are files and all of them would pass ``check``. Avoids a shuffle."""
        is_invalid = F.expr("overlong > 0 OR fault IS NOT NULL") | (
            F.size(_missing_columns(required_columns)) > 0
        )
        split_flags = self.splits.select(
            F.lit(False), F.expr("start + place_to_row = 0"), is_invalid
        )
        flags = self.paths.selectExpr(
            "true listed", "false headed", "hidden faulty"
        ).union(split_flags)
        file_count, header_count, error_count = (
            flags.coalesce(1).agg(*map(F.count_if, flags.columns)).first()
        )
        return file_count == header_count > 0 and not error_count

    def only(self, selected_files: DataFrame) -> "CsvFiles":
        """Filter to the files whose ``path`` is in ``selected_files``."""
        paths = selected_files.selectExpr("path", "false AS hidden")
        return CsvFiles(paths, self.lines, self.splits.join(paths, "path", "left_semi"))

    def rows(self, columns: Sequence[str]) -> DataFrame:
        """Return the data rows as strings, aligned by header name, with lineage columns.

        The lineage columns are ``folder``, ``file_name`` and ``row_no``, the 1-based data row
        number within the file. A cell is null if its file lacks the column or its row is too short.
        """
        positions = F.transform(
            F.lit(list(columns)), lambda name: F.array_position("header", name)
        )
        splits = self.splits.withColumn("positions", positions.cast("array<int>"))
        cell_exprs = (
            f"get(fields, positions[{i}] - 1) `{name}`"
            for i, name in enumerate(columns)
        )
        return self._records(splits).selectExpr(
            "folder", "file_name", "row_no", *cell_exprs
        )

    def cells(self) -> DataFrame:
        """Unpivot the data to one row per cell: ``file_name``, ``column_name`` and ``cell``."""
        exploded = self._records(self.splits).select(
            "file_name",
            "fields",
            F.posexplode("header").alias("position", "column_name"),
        )
        return exploded.select(
            "file_name", "column_name", F.get("fields", "position").alias("cell")
        )

    def _records(self, splits: DataFrame) -> DataFrame:
        if (
            hidden_file := self.paths.filter("hidden")
            .select(*folder_and_name_columns())
            .first()
        ):
            raise ExtractionError(
                f"{hidden_file.file_name} {_FILE_ERROR_MESSAGES['hidden_name']}"
            )
        split_metadata = splits.select("*", *folder_and_name_columns())
        if fits_broadcast(self.splits, _SPLITS_BROADCAST_BYTES):
            split_metadata = F.broadcast(split_metadata)
        # The join key is not skewed: a split is at most one input partition.
        joined = self.lines.join(split_metadata, ["path", "split"])
        numbered = joined.withColumn("row_no", F.col("place") + F.col("place_to_row"))
        return numbered.filter("row_no > 0")


def read_csv_feed(
    spark: SparkSession, folders: str | Sequence[str], pattern: str = CSV_PATTERN
) -> CsvFiles:
    """Read the matching files in one or more folders. Missing folders are treated as empty."""
    return parse_lines(*scan_lines(spark, folders, pattern))


def parse_lines(lines: DataFrame, paths: DataFrame) -> CsvFiles:
    """Derive headers and row numbers from ``with_lineage`` output, which must not be shuffled.

    Spark's file splits can change with cluster size, so the lines are parsed into fields and
    materialized once with their positions instead of being scanned twice.
    """
    line = F.col("line")
    encoding_error = F.when(~F.is_valid_utf8(line), "undecodable")
    parsed_lines = lines.filter(F.btrim(line, F.lit(" \t")) != "").select(
        "path",
        "split",
        F.monotonically_increasing_id().alias("place"),
        split_fields(line).alias("fields"),
        encoding_error.when(ends_inside_quotes(line), "unclosed_quote").alias("fault"),
    )
    parsed_lines = materialize(parsed_lines, "csv-lines")

    stats_by_width = parsed_lines.groupBy(
        "path", "split", F.size("fields").alias("width")
    ).agg(
        F.count("*").alias("lines"),
        F.min("place").alias("start"),
        F.min_by("fields", "place").alias("first_fields"),
        F.max("fault").alias("fault"),
    )
    file_window = Window.partitionBy("path").orderBy("split", "start")
    overlong_count = F.when(
        F.col("width") > F.size("header"), F.col("lines")
    ).otherwise(0)
    splits = (
        stats_by_width.withColumn("header", F.first("first_fields").over(file_window))
        .groupBy("path", "split", "header")
        .agg(
            F.sum("lines").alias("lines"),
            F.min("start").alias("start"),
            F.sum(overlong_count).alias("overlong"),
            F.max("fault").alias("fault"),
        )
        .withColumn(
            "place_to_row",
            F.sum("lines").over(file_window) - F.col("lines") - F.col("start"),
        )
    )
    return CsvFiles(paths, parsed_lines, materialize(splits, "csv-splits"))


def require_columns(
    files: CsvFiles, required_columns: Sequence[str], report: str | None = None
) -> None:
    """Raise ``ExtractionError`` if there are no files or any file fails validation.

    The message lists only the first invalid files. If a ``report`` path is given, all invalid
    files are appended to that table with the validation timestamp.
    """
    if files.all_usable(required_columns):
        return
    invalid_files = files.check(required_columns).filter("NOT usable").orderBy("path")
    errors = list(map(_format_file_error, invalid_files.take(_MAX_ERRORS_IN_MESSAGE)))
    if report is not None and errors:
        invalid_files.withColumn("checked_at", F.current_timestamp()).write.parquet(
            report, mode="append"
        )
        errors.append(f"all faulty files are listed in {report}")
    raise ExtractionError("; ".join(errors) or "no CSV files were found")


def write_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Overwrite ``path`` with UTF-8 CSV part files, globally sorted when read in name order."""
    FileSystem(df.sparkSession, path).require_replaceable(path)
    df.orderBy(*order_by).write.csv(
        path,
        mode="overwrite",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def read_csv(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read clean CSV with a known schema, e.g. from ``write_csv``. Empty strings become null."""
    return spark.read.csv(
        path, to_ddl(columns), mode="FAILFAST", enforceSchema=False, **_CSV_OPTIONS
    )


def _missing_columns(required_columns: Sequence[str]) -> Column:
    return F.array_except(F.lit(sorted(required_columns)), "header")


def _format_file_error(file: Row) -> str:
    if file.fault:
        return f"{file.file_name} {_FILE_ERROR_MESSAGES[file.fault]}"
    if file.missing_columns:
        return f"{file.file_name} lacks the columns {file.missing_columns}"
    return f"{file.file_name} has {file.overlong_rows} rows with more fields than its header"
