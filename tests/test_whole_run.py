"""Test the pipeline end to end, from workbooks to marts, through the Python API and the CLI."""

from datetime import date

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.rows import LEDGER, make_landing_row, write_dataset
from tests.support.workbooks import make_file_rows, make_files_df, make_ledger_workbook
from tillhouse.cli import main
from tillhouse.jobs.run import WholeRun
from tillhouse.schemas import WAREHOUSE_TABLES, Table


def write_workbook_dataset(directory, rows):
    return write_dataset(
        directory, workbooks=make_file_rows({"ledger.xlsx": make_ledger_workbook(rows)})
    )


def test_interrupted_run_resumes_at_unfinished_step(spark, store):
    def interrupt(clean_df):
        assert clean_df.count() == 11
        raise InterruptedError

    with pytest.raises(InterruptedError):
        WholeRun(
            make_files_df(spark, {"a.xlsx": make_ledger_workbook()}),
            store,
            after_staging=interrupt,
        ).start()
    assert not set(store.snapshot()) & set(WAREHOUSE_TABLES)
    landing_rows = collect_sorted_rows(store.read(Table.LANDING))

    # Resume without source files so completed steps cannot be rerun by accident.
    assert collect_sorted_rows(WholeRun(None, store).start(resume=True)) == [
        (1, "profile", 1, 2),
        (2, "land", 1, 23),
        (3, "build", 2, 10),
        (4, "export", 2, 10),
    ]
    assert collect_sorted_rows(store.read(Table.LANDING)) == landing_rows


def test_resuming_with_different_source_restarts_the_run(spark, store):
    def interrupt(_clean_df):
        raise InterruptedError

    for rows in (LEDGER, [make_landing_row()]):
        files_df = make_files_df(spark, {"a.xlsx": make_ledger_workbook(rows)})
        with pytest.raises(InterruptedError):
            WholeRun(files_df, store, after_staging=interrupt).start(resume=True)
    assert store.read(Table.LANDING).count() == 1


@pytest.fixture
def output_of(spark, capsys):
    """Provide a helper that runs a CLI command, asserts success and returns its stdout with spaces removed."""

    def run_command(*args) -> str:
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_standalone_commands_run_without_a_built_warehouse(output_of, tmp_path):
    input_dir = tmp_path / "inbox"
    stream_warehouse = tmp_path / "live"
    input_dir.mkdir()
    (input_dir / "a.xlsx").write_bytes(make_ledger_workbook())
    assert "|f_transactions|11|73.5003|" in output_of(
        "direct", input_dir, tmp_path / "out"
    )
    assert "|raw.invoice_rows|23|" in output_of(
        "stream", "landing", input_dir, stream_warehouse
    )
    assert ".parquet" not in output_of("unused", stream_warehouse)
    data_dir = write_dataset(tmp_path, invoice_raw=LEDGER)
    assert "|2010|3|35.5000|" in output_of("query", "monthly_revenue", data_dir)


def test_each_step_runs_individually_from_the_cli(output_of, tmp_path):
    source_file = tmp_path / "a.xlsx"
    late_file = tmp_path / "late.xlsx"
    warehouse = tmp_path / "warehouse"
    assert (
        main(["land", str(source_file), str(warehouse)])
        == main(["build", str(warehouse)])
        == 1
    )
    assert not warehouse.exists()

    source_file.write_bytes(make_ledger_workbook())
    late_file.write_bytes(make_ledger_workbook([make_landing_row(price="100")]))
    assert "|a.xlsx|S1|15|1|" in output_of("profile", source_file, warehouse)
    assert "|raw.invoice_rows|23|" in output_of("land", source_file, warehouse)
    assert "|marts.f_transactions|10|63.5003|" in output_of("build", warehouse)
    assert "|marts.f_transactions|11|163.5003|" in output_of(
        "merge", late_file, warehouse
    )
    assert "|marts.f_transactions|11|163.5003|" in output_of(
        "merge", late_file, warehouse
    )
    # Truncate the workbook to simulate a corrupt file.
    late_file.write_bytes(make_ledger_workbook()[:300])
    assert main(["run", str(late_file), str(warehouse)]) == 1
    assert "|raw.invoice_rows|24|" in output_of("tables", warehouse)
    assert "|marts.d_customers|5|" in output_of(
        "export", warehouse, "--to", tmp_path / "out"
    )
    assert "|marts.d_products|5|5|" in output_of("tables", tmp_path / "out")
    assert "|2010-03-01|35.5000|4|8.875|2|0.5|" in output_of(
        "metrics", tmp_path / "out"
    )
    assert "|1|A1|MUG|" in output_of("show", warehouse, "marts.d_products", "--rows", 1)
    statement = (
        "select d.year, sum(f.revenue) from marts.f_transactions f "
        "join marts.d_dates d using (date_id) group by 1"
    )
    assert "|2021|100.0000|" in output_of("sql", warehouse, statement)
