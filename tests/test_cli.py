"""End-to-end CLI tests, from argument parsing to exit status."""

from pathlib import Path

import pytest

from lotline.cli import main
from lotline.registry import discover_dataset_jobs
from lotline.sources.catalog import scratch_database
from lotline.sources.database import embedded_database
from lotline.sources.warehouse import Warehouse
from tests.support.datasets import sorted_values


@pytest.fixture
def lotline(spark):
    return lambda *args: main(list(map(str, args)), spark)


@pytest.fixture
def loaded(lotline, example_csv, warehouse):
    """Load the example feed and return the CLI arguments that select its warehouse."""
    warehouse_args = ["--warehouse", warehouse.root]
    assert (
        lotline(
            "load",
            "absent.csv",
            example_csv,
            *warehouse_args,
            "--run-time",
            "2025-01-01"
        )
        == 0
    )
    return warehouse_args


def count_table_rows(warehouse):
    return [df.count() for df in warehouse.current().tables]


def test_failed_loads_exit_with_1_and_leave_tables_unchanged(
    lotline, loaded, warehouse, tmp_path
):
    (tmp_path / "untitled.csv").write_text("City\nAton\n")
    (tmp_path / "oversize.csv").write_text("Property_Title,HOA\nA,1e9\n")
    for name in ("absent.csv", "untitled.csv", "oversize.csv"):
        assert lotline("load", tmp_path / name, *loaded, "--strict") == 1
    assert count_table_rows(warehouse) == [4, 3, 3, 8]


def test_sql_accepts_typed_parameters(spark, lotline, loaded, tmp_path):
    query = "SELECT DISTINCT property_id FROM property_summary"
    query += " WHERE list_price > :low AND state = :state"
    query_args = [
        "--param",
        "low=90000.5",
        "--param",
        "state=TX",
        "--output",
        tmp_path / "found",
    ]
    assert lotline("sql", query, *loaded, *query_args) == 0
    assert sorted_values(spark.read.parquet(str(tmp_path / "found"))) == [("A",)]
    assert lotline("sql", "SELECT nothing FROM properties", *loaded) == 1


def test_verify_is_read_only_and_show_prints_report(
    lotline, loaded, warehouse, tmp_path, capsys
):
    (tmp_path / "next.csv").write_text("Property_Title,List_Price\nB,6\n")
    assert lotline("append-prices", tmp_path / "next.csv", *loaded) == 0
    paths_before = set(Path(warehouse.root).rglob("*"))
    summary = "Database contains 4 properties across 3 states with 9 total valuations"
    assert lotline("verify", *loaded, "--reports", tmp_path / "reports") == 0
    assert summary in capsys.readouterr().out
    assert set(Path(warehouse.root).rglob("*")) == paths_before
    assert lotline("show", "dataset_summary", "--warehouse", tmp_path / "reports") == 0
    assert summary in capsys.readouterr().out


def test_maintenance_commands_update_tables(
    spark, lotline, loaded, warehouse, tmp_path
):
    (tmp_path / "next.csv").write_text("Property_Title,List_Price\nE,5\nB,6\n")
    with scratch_database(spark) as database:
        catalog_args = ["--catalog", database.name]
        assert lotline("upsert", tmp_path / "next.csv", *loaded) == 0
        assert lotline("append-prices", tmp_path / "next.csv", *loaded) == 0
        assert count_table_rows(warehouse) == [5, 3, 3, 10]
        assert (
            lotline("delete", "--where", "zip_code = '00501'", *loaded, *catalog_args)
            == 0
        )
        assert count_table_rows(warehouse) == [4, 1, 1, 6]
        assert database.table("valuations").count() == 6
        assert lotline("reset", *loaded, *catalog_args) == 0
        assert count_table_rows(warehouse) == [0, 0, 0, 0]


def test_obsolete_lists_paths_replaced_by_second_load(
    lotline, loaded, example_csv, capsys
):
    assert lotline("load", example_csv, *loaded) == 0
    assert lotline("obsolete", *loaded, "--keep", 1) == 0
    table_names = [line.split("/")[-2] for line in capsys.readouterr().out.splitlines()]
    assert table_names == [
        "hoa_details",
        "properties",
        "quarantine",
        "rehab_estimates",
        "valuations",
    ]


def test_export_loads_as_deliveries_or_with_field_config(
    lotline, loaded, warehouse, tmp_path
):
    assert lotline("export", tmp_path / "export", *loaded) == 0
    assert lotline("export", tmp_path / "export", *loaded) == 1
    assert lotline("load-deliveries", tmp_path / "export", *loaded) == 0
    assert count_table_rows(warehouse) == [4, 2, 2, 6]
    (tmp_path / "fields.csv").write_text(
        "table,grain,header,column,kind\nzips,row,Zip,zip,text\n"
    )
    field_args = ["--fields", tmp_path / "fields.csv"]
    assert lotline("load-fields", tmp_path / "export", *field_args, *loaded) == 0
    assert warehouse.current().table("zips").count() == 3


def test_feed_round_trips_through_database(spark, lotline, example_csv, warehouse):
    with embedded_database(spark) as database:
        assert lotline("load-database", example_csv, "--url", database.url) == 0
        assert (
            lotline("extract", "--url", database.url, "--warehouse", warehouse.root)
            == 0
        )
    assert count_table_rows(warehouse) == [4, 3, 3, 8]


def test_stream_processes_all_available_input(
    spark, lotline, loaded, warehouse, tmp_path
):
    inbox = tmp_path / "inbox"
    target = Warehouse(spark, str(tmp_path / "target"))
    warehouse.current().tables.valuations.write.parquet(str(inbox))
    path_args = [
        "--inbox",
        inbox,
        "--warehouse",
        target.root,
        "--properties",
        warehouse.root,
    ]
    assert lotline("stream", "valuation-intake", *path_args) == 0
    assert target.current().table("accepted_valuations").count() == 8


def test_jobs_lists_all_with_descriptions_and_run_executes_job(
    lotline, sample_dir, capsys
):
    assert lotline("jobs") == 0
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(discover_dataset_jobs())
    assert lotline("run", "record_counts", sample_dir) == 0
    assert "Rehab Estimates" in capsys.readouterr().out
