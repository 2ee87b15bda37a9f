"""Command-line interface: `python -m tillhouse <command> ...`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import monthly
from tillhouse.jobs.database import (
    LANDED_ROWS,
    build_from_database,
    database_marts,
    land_in_database,
)
from tillhouse.jobs.export import export_direct_star, export_marts, read_export
from tillhouse.jobs.findings import Refused
from tillhouse.jobs.landing import land_workbooks, refuse_if_unreadable
from tillhouse.jobs.merge import merge_workbooks
from tillhouse.jobs.refresh import table_totals
from tillhouse.jobs.run import WholeRun, default_export_root
from tillhouse.operators.frames import preview, table_shapes
from tillhouse.plans.star import with_dates
from tillhouse.queries.registry import all_queries
from tillhouse.schemas import RAW_SCHEMA, Table
from tillhouse.session import build_session
from tillhouse.sources.catalog import register_views
from tillhouse.sources.database import Database
from tillhouse.sources.folders import list_workbooks
from tillhouse.sources.store import MissingTable, TableStore
from tillhouse.sources.workbooks import Workbooks, read_workbooks
from tillhouse.streaming import totals
from tillhouse.streaming.rows import start_cleaning, start_folder_landing
from tillhouse.streaming.sources import read_parquet_stream

STREAMS = {
    "landing": start_folder_landing,
    "cleaning": start_cleaning,
    "daily-revenue": totals.start_daily_revenue,
    "customers": totals.start_customers,
    "monthly-metrics": totals.start_monthly_metrics,
}

log = logging.getLogger(__name__)


def run(
    spark: SparkSession, source: str, warehouse: str, to: str | None, resume: bool
) -> DataFrame:
    """Profile and land workbooks, rebuild the warehouse and export the marts."""
    return _create_pipeline_run(spark, warehouse, source, to).start(resume)


def profile(spark: SparkSession, source: str, warehouse: str) -> DataFrame:
    """Count the rows, duplicates and missing values of every sheet."""
    _create_pipeline_run(spark, warehouse, source).profile()
    return (
        TableStore(spark, warehouse)
        .read(Table.SHEET_PROFILE)
        .orderBy("file_name", "sheet_name")
    )


def land(
    spark: SparkSession, source: str, warehouse: str, database: str | None
) -> DataFrame:
    """Overwrite the landing table with the rows of all sheets."""
    store = TableStore(spark, warehouse)
    workbooks = _readable_workbooks(store, source)
    if not database:
        return table_shapes({Table.LANDING: land_workbooks(store, workbooks)})
    land_in_database(Database(spark, database), store, workbooks)
    return table_shapes({LANDED_ROWS: Database(spark, database).read(LANDED_ROWS)})


def build(spark: SparkSession, warehouse: str, database: str | None) -> DataFrame:
    """Rebuild, validate and publish the ten warehouse tables from the landing table."""
    if database:
        build_from_database(Database(spark, database), TableStore(spark, warehouse))
    else:
        _create_pipeline_run(spark, warehouse).build()
    return table_totals(TableStore(spark, warehouse).snapshot())


def export(
    spark: SparkSession, warehouse: str, to: str | None, database: str | None
) -> DataFrame:
    """Export the four marts as Snappy Parquet."""
    store = TableStore(spark, warehouse)
    if database:
        return export_marts(
            spark,
            to or default_export_root(store),
            database_marts(Database(spark, database)),
        )
    _create_pipeline_run(spark, warehouse, to=to).export()
    return store.read(Table.EXPORT_SIZES).orderBy("table_name")


def merge(spark: SparkSession, source: str, warehouse: str) -> DataFrame:
    """Load additional workbooks into the landing table and merge them into the warehouse."""
    store = TableStore(spark, warehouse)
    return table_totals(merge_workbooks(store, _readable_workbooks(store, source)))


def direct(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Export a star schema directly from workbooks, without a warehouse."""
    return export_direct_star(
        list_workbooks(spark, source), folder, require_readable=True
    )


def metrics(spark: SparkSession, warehouse: str) -> DataFrame:
    """Show revenue, ARPU, new customers and retention by month."""
    fact, dates = _read_tables(spark, warehouse, Table.FACT, Table.DATE_DIM).values()
    return monthly.metrics_by_month(with_dates(fact, dates)).orderBy("month_start")


def tables(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the stored tables with their row and column counts."""
    return table_shapes(_read_tables(spark, warehouse))


def show(spark: SparkSession, warehouse: str, table: str, rows: int) -> DataFrame:
    """Show the first rows of a stored table."""
    df = _read_tables(spark, warehouse, table)[table]
    return preview(df, df.columns, rows)


def unused(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the data files that later jobs have superseded. Nothing is removed."""
    return TableStore(spark, warehouse).unused_files()


def sql(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run Spark SQL over the stored tables, using names such as `marts.f_transactions`."""
    register_views(TableStore(spark, warehouse).snapshot())
    return spark.sql(statement)


def stream(
    spark: SparkSession, job: str, inbox: str, warehouse: str, every: str | None
) -> DataFrame:
    """Ingest new files from an inbox folder: XLSX for the landing job, otherwise Parquet landing rows."""
    source = (
        inbox if job == "landing" else read_parquet_stream(spark, inbox, RAW_SCHEMA)
    )
    STREAMS[job](source, TableStore(spark, warehouse), every).awaitTermination()
    return tables(spark, warehouse)


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a registered query on a folder of input tables."""
    return all_queries()[name](spark, data_dir)


JOBS = (run, profile, land, build, export, merge, direct, stream)
READERS = (metrics, tables, show, sql, unused, query)

# Each command's CLI arguments are derived from its function's parameter names.
ARGUMENTS = {
    "source": {"help": "an XLSX file, a folder of them, or a glob"},
    "warehouse": {"help": "the folder of the warehouse"},
    "folder": {"help": "the folder to export to"},
    "table": {"help": "a name such as marts.d_products"},
    "statement": {"help": "a SELECT statement"},
    "job": {"choices": STREAMS},
    "inbox": {"help": "the folder in which deliveries arrive"},
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {
        "help": "the folder that holds invoice_raw.parquet and the other inputs"
    },
    "--to": {"help": "the folder to export to (default: exports inside the warehouse)"},
    "--database": {
        "help": "a JDBC address, to keep the landing table and the marts there"
    },
    "--resume": {
        "action": "store_true",
        "help": "skip the steps that a stopped run has finished",
    },
    "--every": {
        "help": "keep running, and look for arrivals this often, as in '1 minute'"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print or save its result. Returns 1 if data is missing or was rejected."""
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    command = arguments["command"]
    spark = SparkSession.getActiveSession() or build_session(arguments["cores"])
    try:
        result = command(
            spark, **{name: arguments[name] for name in _get_parameter_names(command)}
        )
    except (Refused, MissingTable, FileNotFoundError, FileExistsError) as error:
        log.error("Stopped: %s", error)
        return 1
    if arguments["save"]:
        result.write.parquet(arguments["save"])
    else:
        result.show(arguments["rows"], truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in JOBS + READERS:
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--cores", type=int, help="run on this machine, with this many cores"
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="rows to print (default: 50)"
        )
        subparser.add_argument(
            "--save",
            help="write the whole result as Parquet to this new folder instead",
        )
        for name in _get_parameter_names(command):
            for arg_name in ARGUMENTS.keys() & {name, f"--{name}"}:
                subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser


def _get_parameter_names(command: Callable[..., DataFrame]) -> list[str]:
    return list(inspect.signature(command).parameters)[1:]


def _create_pipeline_run(
    spark: SparkSession,
    warehouse: str,
    source: str | None = None,
    to: str | None = None,
) -> WholeRun:
    files = list_workbooks(spark, source) if source else None
    return WholeRun(files, TableStore(spark, warehouse), to)


def _readable_workbooks(store: TableStore, source: str) -> Workbooks:
    workbooks = read_workbooks(list_workbooks(store.spark, source))
    refuse_if_unreadable(store, workbooks)
    return workbooks


def _read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Read the named tables from a warehouse or an export, or all tables if no names are given."""
    snapshot = TableStore(spark, folder).snapshot()
    stored_tables = {name: snapshot.read(name) for name in snapshot} or read_export(
        spark, folder
    )
    if not stored_tables or not stored_tables.keys() >= set(names):
        raise MissingTable(f"No {' and '.join(names) or 'tables'} in {folder}")
    return {name: stored_tables[name] for name in names or stored_tables}
