"""Queries that store the first load, then update the tables incrementally from the next load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.analytics.monthly import monthly_restatement
from tillhouse.jobs import build, merge, refresh
from tillhouse.jobs.corrections import apply_fact_corrections
from tillhouse.jobs.landing import reload_files
from tillhouse.plans.cleaning import sorted_clean_rows, valid_rows
from tillhouse.plans.sales import sales_before_and_after
from tillhouse.queries import inputs
from tillhouse.schemas import LINEAGE_COLUMNS, Table
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.datasets import first_load, next_load
from tillhouse.sources.store import Transaction


def landing_file_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the next load, replacing the rows of redelivered files, and return each file's outcome."""
    store = inputs.new_store(spark)
    store.publish({Table.LANDING: first_load(spark, data_dir)})
    return reload_files(store, next_load(spark, data_dir))


def staging_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next load into the staging table and return it with inserted rows flagged `is_new`."""
    store = inputs.new_store(spark)
    with store.transaction() as txn:
        build.write_clean_rows(txn, first_load(spark, data_dir))
    with store.transaction() as txn:
        staged_df = merge.merge_staging(txn, next_load(spark, data_dir))
    return staged_df.withColumn("is_new", col("action") == "inserted").drop("action")


def product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next load into the product dimension, keeping existing keys and appending new ones."""
    store = inputs.new_store(spark)
    with store.transaction() as txn:
        build.write_product_dim(txn, inputs.load_valid_rows(spark, data_dir))
    with store.transaction() as txn:
        products = merge.merge_product_dim(txn, valid_rows(next_load(spark, data_dir)))
    return products.drop(*LINEAGE_COLUMNS)


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next load into the customer dimension; late-arriving rows can change existing records."""
    store = inputs.new_store(spark)
    with store.transaction() as txn:
        clean_df = build.write_clean_rows(txn, first_load(spark, data_dir))
        build.write_invoices(txn, clean_df)
        build.write_customer_dim(txn, clean_df)
    with store.transaction() as txn:
        staged_df = merge.merge_staging(txn, next_load(spark, data_dir))
        customers = merge.merge_customer_dim(
            txn, staged_df, merge.merge_invoices(txn, staged_df)
        )
    return customers.drop(*LINEAGE_COLUMNS)


def fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next load into the fact table (inserts, date updates and deletes), keeping existing keys."""
    store = inputs.new_store(spark)
    with store.transaction() as txn:
        _write_fact(txn, build.write_clean_rows(txn, first_load(spark, data_dir)))
    with store.transaction() as txn:
        staged_df = merge.merge_staging(txn, next_load(spark, data_dir))
        invoices, _ = run_concurrently(
            spark,
            lambda: merge.merge_invoices(txn, staged_df),
            lambda: merge.merge_product_dim(txn, merge.filter_changed_rows(staged_df)),
        )
        fact = merge.merge_fact(txn, invoices)
    return fact.drop(*LINEAGE_COLUMNS)


def fact_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that change when the next load's files replace earlier files of the same name."""
    store = inputs.new_store(spark)
    with store.transaction() as txn:
        run_concurrently(
            spark,
            lambda: txn.replace(Table.LANDING, first_load(spark, data_dir)),
            lambda: _write_fact(
                txn, materialize(sorted_clean_rows(first_load(spark, data_dir)))
            ),
        )
    return apply_fact_corrections(store, next_load(spark, data_dir))


def warehouse_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both loads in order into all ten tables, and return the resulting row counts and total amounts."""
    store = inputs.new_store(spark)
    merge.merge_load(store, first_load(spark, data_dir))
    return refresh.table_totals(merge.merge_load(store, next_load(spark, data_dir)))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported months that the next load restates, with the size of each change."""
    incoming_df = valid_rows(next_load(spark, data_dir))
    return monthly_restatement(
        sales_before_and_after(inputs.load_valid_rows(spark, data_dir), incoming_df)
    )


def product_description_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each description's validity periods, corrected for late-arriving rows in the next load."""
    store = inputs.new_store(spark)
    for read_load in (first_load, next_load):
        with store.transaction() as txn:
            merge.merge_description_history(txn, valid_rows(read_load(spark, data_dir)))
    return store.read(Table.DESCRIPTION_HISTORY)


def _write_fact(txn: Transaction, clean_df: DataFrame) -> None:
    build.write_summaries(txn, clean_df)
    build.write_fact(txn, clean_df)
