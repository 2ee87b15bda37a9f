"""Readers for the input tables, each stored as `<name>.parquet` in the same directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import LINEAGE_SCHEMA, RAW_SCHEMA, WORKBOOK_SCHEMA

LEGACY_SCHEMAS = {
    "legacy_countries": "country_id bigint, country_name string",
    "legacy_customers": "customer_id bigint, country_id bigint",
    "legacy_products": "product_id bigint, stock_code string, product_description string",
    "legacy_invoices": "invoice_no string, customer_id bigint, invoice_ts timestamp_ntz",
    "legacy_invoice_lines": (
        "invoice_line_id bigint, invoice_no string, product_id bigint, quantity int, "
        "unit_price decimal(12,4)"
    ),
}


def read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source XLSX files, one per row."""
    return _read(spark, data_dir, "workbooks", WORKBOOK_SCHEMA)


def first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of the initial load."""
    return _read(spark, data_dir, "invoice_raw", RAW_SCHEMA)


def next_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of the incremental load that follows `first_load`."""
    return _read(spark, data_dir, "invoice_raw_next", RAW_SCHEMA)


def read_both_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both loads, including duplicates."""
    return first_load(spark, data_dir).unionByName(next_load(spark, data_dir))


def read_legacy_layer(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five legacy normalised tables, keyed by name. No constraints were enforced on them."""
    return {
        name: _read(spark, data_dir, name, f"{columns}, {LINEAGE_SCHEMA}")
        for name, columns in LEGACY_SCHEMAS.items()
    }


def _read(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
