"""Queries that each build one table of the normalised layer, the marts or the direct build."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import utc_now
from tillhouse.jobs.findings import log_bad_rows
from tillhouse.plans import direct, normalised, star
from tillhouse.queries import inputs
from tillhouse.schemas import LINEAGE_COLUMNS, Table
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently


def ods_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct countries in the clean rows, with dense surrogate keys."""
    return normalised.build_countries(inputs.load_clean_rows(spark, data_dir))


def customer_country_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's countries by the rule that selects the primary country."""
    customer_countries = normalised.customer_countries(
        inputs.load_clean_rows(spark, data_dir)
    )
    return normalised.rank_countries(customer_countries.drop(*LINEAGE_COLUMNS))


def ods_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer with the key and name of their primary country."""
    customer_countries = materialize(
        normalised.customer_countries(inputs.load_clean_rows(spark, data_dir))
    )
    countries = normalised.build_countries(customer_countries)
    return normalised.with_country_names(
        normalised.build_customers(customer_countries, countries), countries
    )


def ods_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock code with a dense surrogate key and the description from its latest sale."""
    return normalised.build_products(inputs.load_valid_rows(spark, data_dir))


def ods_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one header per invoice; invoices with conflicting customers are reported and excluded."""
    summaries = materialize(
        normalised.summarise_invoices(inputs.load_clean_rows(spark, data_dir))
    )
    with inputs.new_store(spark).transaction() as txn:
        conflicts = txn.replace(
            Table.DISPUTED_INVOICES, normalised.conflicting_invoices(summaries)
        )
        log_bad_rows(txn, Table.DISPUTED_INVOICES, conflicts)
    return normalised.valid_invoices(summaries)


def ods_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated invoice lines with a dense surrogate key, product key and amount."""
    clean_df = materialize(inputs.load_clean_rows(spark, data_dir))
    lines, products = run_concurrently(
        spark,
        lambda: normalised.number_lines(clean_df),
        lambda: normalised.build_products(clean_df),
    )
    return normalised.build_invoice_lines(lines, products)


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, covering every day from the first to the last invoice."""
    return star.build_date_dim(
        normalised.build_invoices(inputs.load_valid_rows(spark, data_dir)), utc_now()
    )


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, with each customer's primary country and first purchase date."""
    customer_countries = normalised.customer_countries(
        inputs.load_clean_rows(spark, data_dir)
    )
    # Duplicate rows cannot change an invoice's timestamp or customer, so deduplication is unnecessary.
    invoices = normalised.build_invoices(inputs.load_valid_rows(spark, data_dir))
    return star.build_customer_dim(
        normalised.primary_countries(customer_countries), invoices
    )


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, which has the same rows and keys as the normalised products table."""
    return ods_products(spark, data_dir)


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table: one row per invoice line, using the invoice's date."""
    return inputs.build_marts(spark, data_dir)[Table.FACT]


def direct_dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct build's date dimension, covering the date range of the clean rows."""
    return star.build_date_dim(inputs.load_valid_rows(spark, data_dir), utc_now())


def direct_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct build's customer dimension, with one row per customer and country."""
    return direct.build_direct_customers(inputs.load_clean_rows(spark, data_dir))


def direct_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct build's product dimension, with keys assigned in order of latest sale."""
    return direct.build_direct_products(inputs.load_valid_rows(spark, data_dir))


def direct_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct build's fact table: every clean row, dated by its own timestamp."""
    return direct.build_direct_star(inputs.load_clean_rows(spark, data_dir), utc_now())[
        Table.FACT
    ]
