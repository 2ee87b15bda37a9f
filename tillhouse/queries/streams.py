"""Queries that replay input tables through a streaming query, with restarts, and return its output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.queries.inputs import new_store
from tillhouse.schemas import RAW_COLUMNS, Table
from tillhouse.sources.datasets import first_load, next_load, read_workbook_files
from tillhouse.sources.store import TableStore
from tillhouse.streaming import rows, totals
from tillhouse.streaming.sources import replay


def stream_workbook_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each workbook exactly once as it arrives and return the landing table."""
    store = new_store(spark)
    replay(
        [read_workbook_files(spark, data_dir)],
        "file_name",
        partial(rows.start_landing, store=store),
    )
    return store.read(Table.LANDING).select(*RAW_COLUMNS)


def stream_staging_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate rows across both loads, restarting the stream between them."""
    store = new_store(spark)
    loads = [first_load(spark, data_dir), next_load(spark, data_dir)]
    replay(
        loads,
        "_source_file",
        partial(rows.start_cleaning, store=store),
        deliveries=1,
        plain_scans=True,
    )
    return store.read(Table.STREAMED_ROWS)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate revenue by day and country and return the final totals."""
    return _replay_first_load(spark, data_dir, totals.start_daily_revenue).read(
        Table.LIVE_DAILY_REVENUE
    )


def stream_customer_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update and return each customer's primary country and first and last sale."""
    return _replay_first_load(spark, data_dir, totals.start_customers).read(
        Table.LIVE_CUSTOMERS
    )


def stream_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the four monthly metrics and return the final report."""
    store = _replay_first_load(spark, data_dir, totals.start_monthly_metrics)
    return store.read(Table.LIVE_MONTHS).drop("active_customers")


def _replay_first_load(
    spark: SparkSession, data_dir: str, start: Callable[..., StreamingQuery]
) -> TableStore:
    store = new_store(spark)
    replay(
        [first_load(spark, data_dir)],
        "_source_file",
        partial(start, store=store),
        plain_scans=True,
    )
    return store
