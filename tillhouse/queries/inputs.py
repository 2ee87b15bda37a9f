"""Shared inputs for the query modules."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import utc_now
from tillhouse.plans import cleaning, normalised, sales, star
from tillhouse.scratch import materialize, new_folder
from tillhouse.sources.datasets import first_load
from tillhouse.sources.store import TableStore


def new_store(spark: SparkSession) -> TableStore:
    """Return an empty table store in the shared checkpoint directory."""
    return TableStore(spark, new_folder(spark, "warehouse"))


def load_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows from the first load, including duplicates."""
    return cleaning.valid_rows(first_load(spark, data_dir))


def load_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated rows from the first load."""
    return cleaning.clean_rows(first_load(spark, data_dir))


def build_marts(
    spark: SparkSession, data_dir: str, read_load: Callable[..., DataFrame] = first_load
) -> dict[str, DataFrame]:
    """Build the four marts from a load's landed rows, keyed by table name."""
    return star.build_star(
        materialize(cleaning.clean_rows(read_load(spark, data_dir))), utc_now()
    )


def invoice_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first load's sales at invoice grain."""
    return sales.invoice_sales(load_valid_rows(spark, data_dir))


def line_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first load's sales at line grain."""
    return sales.line_sales(load_valid_rows(spark, data_dir))


def basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct products per invoice in the first load's sales."""
    return sales.basket_items(load_valid_rows(spark, data_dir))


def main_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's primary country as `customer_id, country_name`."""
    country_stats = normalised.customer_countries(load_clean_rows(spark, data_dir))
    return normalised.primary_countries(country_stats).selectExpr(
        "customer_id", "country AS country_name"
    )
