"""End-to-end CLI tests using synthetic input files."""

from datetime import date
from decimal import Decimal

from starmill.cli import main
from starmill.plans.customers.cleaning import CUSTOMER_COLUMNS
from starmill.plans.tickets.feed import FEED_COLUMNS
from starmill.plans.warehouse.model import FACTS
from starmill.sources.csv_files import read_csv
from starmill.sources.stores import ParquetStore
from tests.samples import make_facts, ticket, write_tickets
from tests.support import rows


def run(*args):
    return main([str(arg) for arg in args])


def test_validation_failures_return_exit_code_one(spark, tmp_path, caplog):
    input_dir = tmp_path / "in"
    warehouse_dir = tmp_path / "warehouse"
    output_dir = tmp_path / "out"
    write_tickets(input_dir / "a.csv", ticket(1), columns=FEED_COLUMNS[1:])
    assert run("check-files", input_dir, output_dir) == 1
    assert run("clean-customers", input_dir, output_dir) == 1
    assert run("load-tickets", input_dir, warehouse_dir, output_dir) == 1
    assert "phase extract: a.csv lacks the columns record_id" in caplog.text

    assert run("watch-tickets", input_dir, warehouse_dir, tmp_path / "state") == 0
    ParquetStore(spark, str(warehouse_dir)).append(FACTS, make_facts(spark, {}))
    assert run("check-warehouse", warehouse_dir) == 1


def test_clean_customers_writes_data_and_reports_and_overwrites_on_rerun(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        f"{','.join(CUSTOMER_COLUMNS)}\n\n"
        '2," o\'neil,  ana-MARÍA", f ,17/9/2024,,na,HOGAR\n'
        '1,luis,Masculino,2024-01-02,"10,01",villa  alta,hogar \n'
        '1,luis,Masculino,2024-01-02,"10,01",villa  alta,hogar \n'
        "1,otro,M,2024-01-02,500,x,hogar\n"
        "3,eva,F,31/02/2024,10.02,x,Hogar\n"
    )
    assert run("clean-customers", input_dir, output_dir) == 0
    assert run("clean-customers", input_dir, output_dir) == 0
    unknown = "No especificado"
    assert rows(read_csv(spark, str(output_dir / "customers"), CUSTOMER_COLUMNS)) == [
        (1, "Luis", unknown, date(2024, 1, 2), Decimal("10.01"), "Villa Alta", "Hogar"),
        (
            2,
            "O'Neil, Ana-María",
            "F",
            date(2024, 9, 17),
            Decimal("10.02"),
            unknown,
            "Hogar",
        ),
    ]
    reports = {
        path.name: rows(spark.read.parquet(str(path)))
        for path in output_dir.glob("reports/*")
    }
    assert reports["row_counts"] == [(5, 1, 1, 3, 1)]
    assert reports["city_by_gender"] == [(unknown, 1, 0, 0), ("Villa Alta", 0, 0, 1)]
    assert [len(reports[name]) for name in ("profile", "first_raw_rows")] == [21, 5]
