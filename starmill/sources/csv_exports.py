"""Ingest CSV exports from other systems, including CRLF line endings and multiline quoted fields.

Spark's multiline reader processes each file in a single task. This module reads files in parallel
splits instead: a line starts a record if and only if an even number of quotes precedes it in the
file, which requires only a running count within each split and one total per split.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.csv import split_fields
from starmill.scratch import materialize, scratch_scope
from starmill.sources.listing import (
    CSV_PATTERN,
    list_empty_or_hidden_files,
    folder_and_name_columns,
    scan_lines,
)
from starmill.sources.stores import publish_results

_SPLIT_KEY_COLUMNS = ["path", "split"]


@dataclass(frozen=True)
class IngestionResult:
    """Per-file ingestion status (``files``) and the ``records`` parsed from the readable files."""

    files: DataFrame
    records: DataFrame
    failed: bool


def ingest_csv_exports(
    spark: SparkSession, folders: str | list[str], output_folder: str
) -> IngestionResult:
    """Validate and parse raw CSV files, and write three new tables under ``output_folder``.

    ``records`` has the ``fields`` of every record in the readable files, by file and ``row_no``;
    the header is row 0. ``files`` gives each file's ``status``: ``read``, or a rejection reason
    (``hidden_name``, ``empty``, ``undecodable`` or ``unclosed_quote``). ``delivery`` has one row,
    with ``failed`` set if any file was rejected.
    """
    folders = [folders] if isinstance(folders, str) else folders

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return publish_results({name: df}, output_folder, replace=False)[name]

    with scratch_scope(spark):
        raw_lines, paths = scan_lines(spark, folders, CSV_PATTERN, separator="\n")
        lines = _count_records_per_split(raw_lines)
        splits = materialize(_compute_split_offsets(lines), "splits")
        records = write_table(
            "records",
            _records(lines.join(splits.filter("status = 'read'"), _SPLIT_KEY_COLUMNS)),
        )

        empty_or_hidden = list_empty_or_hidden_files(spark, folders, CSV_PATTERN)
        rejected_files = empty_or_hidden.selectExpr(
            "path", "if(hidden, 'hidden_name', 'empty') AS status"
        )
        known_statuses = rejected_files.unionByName(
            splits.select("path", "status").distinct()
        )
        file_statuses = paths.join(known_statuses, "path", "left").fillna(
            {"status": "read"}
        )
        files = write_table("files", _summarize_files(file_statuses, records))

    summary = files.selectExpr(
        "count(*) AS files", "count_if(status != 'read') > 0 AS failed"
    )
    return IngestionResult(
        files, records, write_table("delivery", summary).first().failed
    )


def _count_records_per_split(raw_lines: DataFrame) -> DataFrame:
    """Add running record counts per split for both start states: outside and inside quotes."""
    indexed_lines = materialize(
        raw_lines.withColumn("place", F.monotonically_increasing_id()), "lines"
    )
    running_window = Window.partitionBy(*_SPLIT_KEY_COLUMNS).orderBy("place")
    quote_count = F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"')))
    odd_quotes_before = F.col("odd_before")
    is_non_blank = ~F.col("line").rlike(r"\A[ \t]*\r?\z")
    counted = indexed_lines.withColumn("quotes", quote_count)
    counted = counted.withColumn(
        "odd_before", (F.sum("quotes").over(running_window) - quote_count) % 2 == 1
    )
    record_counts = {
        "if_outside": F.count_if(is_non_blank & ~odd_quotes_before).over(
            running_window
        ),
        "if_inside": F.count_if(is_non_blank & odd_quotes_before).over(running_window),
    }
    return materialize(
        counted.withColumns({"filled": is_non_blank, **record_counts}), "counted-lines"
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Return each split's record offset, file status and whether it starts ``inside`` quotes."""
    split_totals = lines.groupBy(*_SPLIT_KEY_COLUMNS).agg(
        F.sum("quotes").alias("quotes"),
        *(F.max(name).alias(name) for name in ("if_outside", "if_inside")),
        F.every(F.is_valid_utf8("line")).alias("decodes"),
    )
    file_window = Window.partitionBy("path")
    running_window = file_window.orderBy("split")
    record_count = F.expr("if(inside, if_inside, if_outside)")
    starts_in_quotes = (F.sum("quotes").over(running_window) - F.col("quotes")) % 2 == 1
    status = (
        F.when(~F.every("decodes").over(file_window), "undecodable")
        .when(F.sum("quotes").over(file_window) % 2 == 1, "unclosed_quote")
        .otherwise("read")
    )
    return split_totals.withColumn("inside", starts_in_quotes).select(
        *_SPLIT_KEY_COLUMNS,
        "inside",
        (F.sum(record_count).over(running_window) - record_count).alias("earlier"),
        status.alias("status"),
    )


def _records(lines: DataFrame) -> DataFrame:
    """Assemble lines into records and parse their fields. Only multiline records are shuffled."""
    numbered = lines.withColumn(
        "row_no", F.expr("earlier + if(inside, if_inside, if_outside) - 1")
    )
    is_single_line = F.expr("inside = odd_before AND quotes % 2 = 0")
    single_line_records = numbered.filter(is_single_line & F.col("filled")).select(
        "path", "row_no", "line"
    )
    sorted_lines = F.array_sort(
        F.collect_list(F.struct("split", "place", "line"))
    ).getField("line")
    multiline_groups = numbered.filter(~is_single_line).groupBy("path", "row_no")
    records = single_line_records.union(
        multiline_groups.agg(F.array_join(sorted_lines, "\n"))
    )
    fields = split_fields(F.regexp_replace("line", r"\r\z", "")).alias("fields")
    return records.select("path", *folder_and_name_columns(), "row_no", fields)


def _summarize_files(file_statuses: DataFrame, records: DataFrame) -> DataFrame:
    record_text = F.array_join("fields", "")
    metrics = {
        "records": F.count("*"),
        "multiline_records": F.count_if(record_text.contains("\n")),
        "characters": F.sum(F.length(record_text)),
    }
    rows_by_file = records.filter("row_no > 0").groupBy("path")
    totals = rows_by_file.agg(*(metric.alias(name) for name, metric in metrics.items()))
    metric_columns = (
        F.expr(f"if(status = 'read', zeroifnull({name}), NULL) {name}")
        for name in metrics
    )
    return file_statuses.join(totals, "path", "left").select(
        *folder_and_name_columns(), "status", *metric_columns
    )
