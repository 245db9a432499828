"""Tests for reading and writing CSV files. The malformed files are synthetic."""

import csv
from datetime import date
from decimal import Decimal

import pytest

from starmill.filesystem import FileSystem
from starmill.plans.customers.cleaning import CUSTOMER_COLUMNS
from starmill.plans.customers.queries import customer_files_typed
from starmill.sources import csv_profiles
from starmill.sources.csv_exports import ingest_csv_exports
from starmill.sources.csv_files import (
    ExtractionError,
    read_csv,
    read_csv_feed,
    require_columns,
    write_csv,
)
from starmill.sources.datasets import LINE_COLUMNS
from starmill.sources.line_archive import restore_files
from starmill.sources.sql import CSV_TABLES, cells
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_matches_sql,
    create_df,
    rows,
    settings,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes and reads a CSV feed in a folder whose name needs escaping."""

    def write_and_read_feed(**contents):
        folder = tmp_path / "in box+1"
        folder.mkdir()
        for name, text in contents.items():
            (folder / name.replace("_", ".")).write_bytes(text.encode())
        return read_csv_feed(spark, str(folder))

    return write_and_read_feed


def test_columns_are_aligned_by_per_file_header(deliver):
    feed = deliver(
        one_csv='\N{ZERO WIDTH NO-BREAK SPACE}\n \t\na,b\r\n1," x,""y"" "\r\n\r\na,b\r\n3',
        two_csv='"c","b","a"\n\\,5,6\n',
        three_txt="a,b\n7,8\n",
    )
    assert rows(feed.rows(["a", "b", "c"])) == [
        ("in box+1", "one.csv", 1, "1", ' x,"y" ', None),
        ("in box+1", "one.csv", 2, "a", "b", None),
        ("in box+1", "one.csv", 3, "3", None, None),
        ("in box+1", "two.csv", 1, "6", "5", "\\"),
    ]


def test_row_numbers_are_preserved_across_input_splits(spark, deliver):
    body = "".join(f"{n},x\n" + "\n" * (n % 3) for n in range(1, 2001))
    with settings(
        spark, {**LARGE_SCALE_SETTINGS, "spark.sql.files.maxPartitionBytes": "1500"}
    ):
        feed = deliver(big_csv="\n" * 4000 + "n,b\n" + body, small_csv="b,n\nx,1\n")
        numbered_rows = rows(feed.rows(["n"]).select("file_name", "row_no", "n"))
    assert feed.splits.count() > 10
    assert numbered_rows == [
        *(("big.csv", n, str(n)) for n in range(1, 2001)),
        ("small.csv", 1, "1"),
    ]


def test_validation_reports_every_invalid_file(deliver):
    feed = deliver(
        fine_csv="b,extra,a\n1\n",
        bare_csv="a,b\n",
        long_csv='a,b\n1,2,\n"1,2",3\n',
        misspelt_csv="A,b \n1,2,3\n",
        blank_csv="\n",
        zero_csv="",
    )
    assert rows(feed.check(["b", "a"]).drop("path", "folder", "fault")) == [
        ("bare.csv", 0, "", 0, True),
        ("blank.csv", 0, "a,b", None, False),
        ("fine.csv", 1, "", 0, True),
        ("long.csv", 2, "", 1, False),
        ("misspelt.csv", 1, "a,b", None, False),
        ("zero.csv", 0, "a,b", None, False),
    ]
    with pytest.raises(
        ExtractionError, match="long.csv has 1 rows.*misspelt.csv lacks .* a,b"
    ):
        require_columns(feed, ["a", "b"])


def test_invalid_files_raise_and_are_all_written_to_error_report(spark, tmp_path):
    expected_errors = {
        name: "hidden_name" for name in ("_a.csv", ".a.csv", "a_10:30.csv")
    }
    contents = dict.fromkeys(
        [*expected_errors, "fine.csv", "_notes.txt"], b'a\n5" disk\n"x""y"\n'
    )
    contents |= {"latin.csv": b"a\nPe\xf1a\n", "open.csv": b'a,b\n1,"x""\ny"\n'}
    expected_errors |= {"latin.csv": "undecodable", "open.csv": "unclosed_quote"}
    expected_errors |= {f"wrong{n}.csv": None for n in range(25)}
    (tmp_path / "in").mkdir()
    for name in {*expected_errors, *contents}:
        (tmp_path / "in" / name).write_bytes(contents.get(name, b"b\n"))

    feed = read_csv_feed(spark, str(tmp_path / "in"))
    report_path = str(tmp_path / "faults")
    with pytest.raises(
        ExtractionError, match="_a.csv must be renamed.*latin.csv is not valid"
    ):
        require_columns(feed, ["a"], report_path)
    assert (
        dict(rows(spark.read.parquet(report_path).select("file_name", "fault")))
        == expected_errors
    )
    with pytest.raises(ExtractionError, match="must be renamed"):
        csv_profiles.compute_column_coverage(feed)


def test_exports_with_multiline_fields_are_read_across_splits(spark, tmp_path):
    records = [
        ["n", "note"],
        *([str(n), f'a\n\n"{n}",\r\nñ' * (n % 4)] for n in range(400)),
    ]
    (folder := tmp_path / "in").mkdir()
    with (folder / "good.csv").open("w", newline="", encoding="utf-8-sig") as file:
        file.write(" \r\n")
        csv.writer(file).writerows(records)
    invalid_contents = {
        "empty": b"",
        "undecodable": b'a\n"\xf1\n',
        "unclosed_quote": b'a\r\n1\r\n"\r\n',
    }
    for status, content in invalid_contents.items():
        (folder / f"{status}.csv").write_bytes(content)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        result = ingest_csv_exports(spark, str(folder), str(tmp_path / "out"))
    assert result.failed
    assert rows(result.records.select("row_no", "fields")) == list(enumerate(records))
    expected = [
        (f"{status}.csv", status, None, None, None) for status in invalid_contents
    ]
    expected.append(
        ("good.csv", "read", 400, 300, sum(len("".join(row)) for row in records[1:]))
    )
    assert rows(result.files.drop("folder")) == sorted(expected)


def test_coverage_counts_missing_columns_and_placeholders_as_null(deliver):
    feed = deliver(one_csv='a,b\n" ñ,",NA\n1\n', two_csv="c,a\n22,\n", bare_csv="b\n")
    expected = [("a", 2, 3, 1, 3), ("b", 2, 3, 3, None), ("c", 1, 3, 2, 2)]
    assert rows(csv_profiles.compute_column_coverage(feed)) == expected


@pytest.mark.parametrize("folder", ["", "absent"])
def test_empty_or_missing_input_directory_raises(spark, tmp_path, folder):
    with pytest.raises(ExtractionError, match="no CSV files"):
        require_columns(read_csv_feed(spark, str(tmp_path / folder)), ["a"])


def test_schema_inference_uses_all_values(deliver):
    header = "id,big,price,comma,void"
    feed = deliver(a_csv=f'{header}\n +7 ,1,1e2,1,NA\n,9223372036854775808,.5,"1,5"\n')
    expected_types = ["bigint", "double", "double", "string", "string"]
    profile_df = csv_profiles.infer_column_types(feed).select(
        "column_name", "inferred_type"
    )
    assert dict(rows(profile_df)) == dict(zip(header.split(","), expected_types))
    typed_df = csv_profiles.read_csv_inferred(feed, header.split(",")).select(
        *header.split(",")
    )
    assert [dtype for _, dtype in typed_df.dtypes] == expected_types
    assert rows(typed_df) == [
        (None, 2.0**63, 0.5, "1,5", None),
        (7, 1.0, 100.0, "1", None),
    ]


def test_typed_customer_files_preserve_all_rows_and_values(spark, small_dir):
    typed_df = customer_files_typed(spark, small_dir)
    assert [name for name, dtype in typed_df.dtypes if dtype != "string"] == [
        "row_no",
        "id_cliente",
    ]
    query = f"""
        WITH {CSV_TABLES}
        SELECT * REPLACE (id_cliente::{dict(typed_df.dtypes)["id_cliente"]} AS id_cliente) FROM (
            SELECT file_name, row_no, {cells(CUSTOMER_COLUMNS)}
            FROM csv_rows WHERE folder = 'customers')"""
    assert_matches_sql(typed_df, query, small_dir)


def test_written_csv_is_sorted_and_round_trips(spark, tmp_path):
    columns = {
        "id": "bigint",
        "name": "string",
        "day": "date",
        "spend": "decimal(10,2)",
    }
    names = [' Páz, "Ana" \\', "Null", "None", None] * 5
    data = [
        (n, name, date(1500, 2, 1), Decimal("-0.50")) for n, name in enumerate(names)
    ]
    with settings(spark, LARGE_SCALE_SETTINGS):
        for _ in range(2):
            write_csv(
                create_df(spark, columns, data[::-1]), str(tmp_path / "out"), ["id"]
            )
    part_files = sorted((tmp_path / "out").glob("*.csv"))
    written_rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert [row["id"] for row in written_rows] == [str(n) for n in range(20)]
    assert written_rows[0] == {
        "id": "0",
        "name": names[0],
        "day": "1500-02-01",
        "spend": "-0.50",
    }
    assert rows(read_csv(spark, str(tmp_path / "out"), columns)) == data


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "delivered.csv").write_text("id\n1\n")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path), ["id"])
    assert (tmp_path / "delivered.csv").exists()


@pytest.mark.parametrize("concatenates", [True, False], ids=["disk", "object store"])
def test_restores_original_files_from_archived_lines(
    spark, tmp_path, monkeypatch, concatenates
):
    monkeypatch.setattr(FileSystem, "can_concatenate", lambda self, path: concatenates)
    lines = [
        ("in", "a=b %41.csv", 10, ""),
        ("in", "a=b %41.csv", 9, "ñ,"),
        ("out", "c", 1, " "),
    ]
    lines += [("in", "long", n, str(n)) for n in reversed(range(500))]
    restore_files(create_df(spark, LINE_COLUMNS, lines), str(tmp_path))
    assert (tmp_path / "in" / "a=b %41.csv").read_text() == "ñ,\n\n"
    assert (tmp_path / "out" / "c").read_text() == " \n"
    assert (tmp_path / "in" / "long").read_text().split() == [
        str(n) for n in range(500)
    ]
    with pytest.raises(FileExistsError):
        restore_files(create_df(spark, LINE_COLUMNS, lines), str(tmp_path))


def test_restore_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="not a plain"):
        restore_files(
            create_df(spark, LINE_COLUMNS, [("in", "../x", 1, "")]), str(tmp_path)
        )
