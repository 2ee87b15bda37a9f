"""Queries over the source XLSX files."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.landing import land_workbooks, profile_source, report_unreadable
from tillhouse.plans import landing
from tillhouse.queries.inputs import new_store
from tillhouse.schemas import RAW_COLUMNS
from tillhouse.sources.datasets import read_workbook_files
from tillhouse.sources.workbooks import Workbooks, read_workbooks


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text and position of each non-empty cell under a header, and report unreadable files."""
    workbooks = _workbooks(spark, data_dir)
    with new_store(spark).transaction() as txn:
        report_unreadable(txn, workbooks)
    return landing.sheet_cells(workbooks)


def workbook_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sheet rows in a typed schema, with file, sheet and row number for lineage."""
    return landing.typed_sheet_rows(_workbooks(spark, data_dir))


def sheet_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unreadable files, and sheets with missing, extra or reordered headers."""
    return landing.audit_headers(_workbooks(spark, data_dir))


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sheet: row count, duplicates, missing customers and descriptions, and date range."""
    return profile_source(new_store(spark), _workbooks(spark, data_dir))


def raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all sheets as strings with lineage columns and return the landing table."""
    return land_workbooks(new_store(spark), _workbooks(spark, data_dir)).select(
        *RAW_COLUMNS
    )


def _workbooks(spark: SparkSession, data_dir: str) -> Workbooks:
    return read_workbooks(read_workbook_files(spark, data_dir))
