"""End-to-end pipeline tests through the CLI and its underlying entry point."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from salesmart import cli
from salesmart.clock import CUTOVER_RUN, RunClock
from salesmart.ingest.loads import LoadOptions
from salesmart.ingest.staging import Staging
from salesmart.plans import run as runs
from salesmart.sources.tables import TableStore
from salesmart.warehouse.models import WAREHOUSE_TABLES
from tests.support import rows, unreadable

FILE_PATH_COLUMN = "_metadata.file_path"


def test_full_run_retry_followed_by_three_daily_runs(
    spark, shop, tmp_path, monkeypatch
):
    root = tmp_path / "root"
    calendar_path = tmp_path / "calendar.csv"
    calendar_path.write_text(
        "date_id,date_actual,year_actual,month_actual\n20240101,2024-01-01,2024,1\n"
    )
    warehouse, reports = (
        TableStore(spark, str(root / layer)) for layer in ("warehouse", "reports")
    )

    def run_cli(mode, run_date):
        options = [
            "--extracts",
            shop.extracts().folder,
            "--root",
            str(root),
            "--calendar",
            str(calendar_path),
        ]
        return cli.main(["run", mode, "--at", f"{run_date}T17:00Z", *options])

    def get_units_sold():
        return rows(reports.read("top_products"), "total_units_sold")

    def simulate_crash(*args):
        raise OSError("stopped for the test")

    shop.order(1)
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(runs, "build_warehouse", simulate_crash)
        run_cli("full", "2024-08-31")
    landed_files = set(Path(root).rglob("*.csv"))
    assert run_cli("full", "2024-08-31") == 0
    assert set(Path(root).rglob("*.csv")) == landed_files
    assert set(warehouse.names()) == {
        *WAREHOUSE_TABLES,
        "test_results",
        "calendar_coverage",
    }
    assert (len(reports.names()), get_units_sold()) == (4, [(1,)])
    calendar_files = warehouse.read("dim_date").inputFiles()

    # A second product version duplicates the fact table's key. A data quality test fails, but nothing is rolled back.
    shop.product(1, date(2024, 9, 1), standardcost=2)
    for _ in range(2):
        assert run_cli("daily", "2024-09-01") == cli.EXIT_TESTS_FAILED
        assert get_units_sold() == [(4,)]
        versions = rows(warehouse.read("dim_product"), "standard_cost", "valid_to")
        assert versions == [(1, datetime(2024, 9, 2)), (2, None)]
    assert warehouse.read("dim_date").inputFiles() == calendar_files

    shop.order(2, date(2024, 9, 2), customerid=99)
    assert run_cli("daily", "2024-09-02") == cli.EXIT_LOAD_FAILED
    assert set(rows(warehouse.read("fact_order"), "updated_at")) == {
        (datetime(2024, 9, 2),)
    }


def test_calendar_extends_to_cover_orders_in_full_and_daily_runs(spark, shop, tmp_path):
    folders = runs.Folders.under(str(tmp_path / "root"))
    months = []
    for order_id, (mode, day) in enumerate(
        [("full", datetime(2026, 3, 5)), ("daily", datetime(2027, 1, 1))]
    ):
        shop.order(order_id, day.date(), orderdate=day, duedate=day, shipdate=day)
        result = runs.run(
            spark, shop.extracts(), mode, RunClock.closing(day.date()), folders
        )
        months.append((day.year, day.month))
        assert (
            rows(result.reports["monthly_sales_growth"], "year_actual", "month_actual")
            == months
        )
        assert result.outside_calendar.isEmpty()


def test_daily_load_reads_only_affected_partitions(spark, shop, tmp_path):
    folders = runs.Folders.under(str(tmp_path / "root"), partition_rows=20)
    day = date(2024, 9, 1)
    for order_id in range(100):
        shop.order(order_id)
    runs.ingest(spark, shop.extracts(), "full", CUTOVER_RUN, folders)
    staging = Staging.at(spark, folders.staging)
    tables = ("salesorderheader", "salesorderdetail")
    old_files = {
        f
        for name in tables
        for (f,) in rows(
            staging.read(name).filter("salesorderid < 80"), FILE_PATH_COLUMN
        )
    }
    assert len(old_files) >= 16

    for order_id in (99, 100):
        shop.order(order_id, day, status=5)
    with unreadable(old_files):
        manifest = runs.ingest(
            spark, shop.extracts(), "daily", RunClock.closing(day), folders
        )
    assert (
        rows(manifest.filter("status = 'success'"), "inserted", "updated", "table_rows")
        == [(1, 1, 101)] * 2
    )
    assert old_files < {
        f for name in tables for (f,) in rows(staging.read(name), FILE_PATH_COLUMN)
    }


def test_daily_run_requires_existing_warehouse(spark, shop, tmp_path):
    with pytest.raises(LookupError, match="full run"):
        runs.run(
            spark,
            shop.extracts(),
            "daily",
            CUTOVER_RUN,
            runs.Folders.under(str(tmp_path)),
        )


def test_connection_file_selects_live_source(spark, tmp_path, monkeypatch):
    # The URL and password are dummy values; no connection is opened.
    settings = {
        "url": "jdbc:none",
        "properties": {"password": "made-up"},
        "feed_url": "file:///none",
    }
    (tmp_path / "source.json").write_text(
        json.dumps(settings | {"tables": {"employee": "hr.staff", "person": "p"}})
    )
    columns = {"salesterritory": {"territorygroup": "group"}}
    (tmp_path / "columns.json").write_text(json.dumps(columns))
    file_args = [
        "--connection",
        str(tmp_path / "source.json"),
        "--columns",
        str(tmp_path / "columns.json"),
    ]

    def fake_run(spark, source, mode, clock, folders, **kwargs):
        assert source.tables == ("person", "employee", "currency")
        assert "made-up" not in repr(source)
        assert not kwargs["all_product_versions"]
        assert kwargs["options"] == LoadOptions(
            "accept", formats=True, carts=False, columns=columns
        )
        raise OSError("stopped for the test")

    monkeypatch.setattr(cli, "run", fake_run)
    with pytest.raises(OSError, match="stopped"):
        cli.main(
            [
                *"run full --root unused --open-versions --formats --no-carts --bad-rows accept".split(),
                *file_args,
            ]
        )


def test_cli_runs_single_job_by_name(spark, small_extracts, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    assert "dim_ship_method" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "job",
                "dim_ship_method",
                "--extracts",
                small_extracts,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert "ship_method_id" in spark.read.parquet(str(tmp_path / "out")).columns
