"""Queries that clean landed rows and report on the effects of cleaning."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.refresh import refresh_staging
from tillhouse.plans import cleaning, load_reports
from tillhouse.queries import inputs
from tillhouse.schemas import Table
from tillhouse.sources.datasets import read_both_loads, first_load, next_load


def typed_rows(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse the next load into typed columns, flagging malformed rows as `fatal` or failing if `strict`."""
    return cleaning.parse_rows(next_load(spark, data_dir), strict)


def staging_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, validate and deduplicate the landed rows into the staging table, and return it."""
    return refresh_staging(inputs.new_store(spark), first_load(spark, data_dir))


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid rows from both loads and return them with their rejection reasons."""
    rejected_df = cleaning.rejected_rows(read_both_loads(spark, data_dir))
    return (
        inputs.new_store(spark)
        .publish({Table.REJECTED_ROWS: rejected_df})
        .read(Table.REJECTED_ROWS)
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows duplicated within a sheet, before any cleaning."""
    return load_reports.find_duplicate_rows(first_load(spark, data_dir))


def landed_sheet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each landed sheet for comparison with the source profile."""
    return load_reports.profile_landed_sheets(first_load(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning rule, per source file."""
    return load_reports.rule_funnel(first_load(spark, data_dir))


def sheet_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of sheets that share sales rows, with the time range of the overlap."""
    return load_reports.overlapping_sheets(inputs.load_valid_rows(spark, data_dir))
