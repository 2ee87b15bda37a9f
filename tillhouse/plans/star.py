"""Star schema marts: a sales fact table and its date, customer and product dimensions.

The product dimension is the normalised product table, unchanged.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dayofmonth,
    isnotnull,
    lit,
    month,
    quarter,
    struct,
    to_date,
    weekofyear,
    when,
    year,
)

from tillhouse.functions.dates import date_key, local_time
from tillhouse.functions.money import line_amount
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.groups import min_of_each
from tillhouse.operators.joins import lookup_join, range_partitioned_lookup_join
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.sizing import assign_range_ids, partitions_and_hot_keys
from tillhouse.operators.spines import date_spine
from tillhouse.plans import normalised
from tillhouse.schemas import FACT_COLUMNS, LINE_KEY, LINEAGE_COLUMNS, Table
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently

CALENDAR_PARTS = {
    "year": year,
    "quarter": quarter,
    "month": month,
    "day": dayofmonth,
    "week": weekofyear,
}


def build_date_dim(invoices: DataFrame, loaded_at: datetime) -> DataFrame:
    """Build the date dimension, with one row per day from the first to the last `invoice_ts`.

    `week` is the ISO week while `year` is the calendar year, so 2021-01-01 is week 53 of 2021.
    """
    return date_spine(invoices, "invoice_ts", "full_date").select(
        date_key("full_date").alias("date_id"),
        "full_date",
        *(
            extract_part("full_date").cast("smallint").alias(name)
            for name, extract_part in CALENDAR_PARTS.items()
        ),
        local_time(loaded_at).alias("_loaded_at"),
        lit("calendar").alias("_source_file"),
    )


def first_purchases(invoices: DataFrame) -> DataFrame:
    """Return each customer's first purchase date as `customer_id, first_invoice_date`."""
    first_invoice_date = to_date(F.min("invoice_ts")).alias("first_invoice_date")
    return invoices.groupBy("customer_id").agg(first_invoice_date)


def build_customer_dim(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add the first purchase date to `customer_id, country` rows, dropping customers with no invoice."""
    return customers.join(first_purchases(invoices), "customer_id").select(
        "customer_id",
        col("country").alias("country_name"),
        "first_invoice_date",
        *LINEAGE_COLUMNS,
    )


def build_fact(invoice_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Build the fact table by joining lines to their invoice's customer and date, dropping unmatched lines."""
    headers = invoices.select("invoice_no", "customer_id", "invoice_ts")
    return to_fact_rows(
        lookup_join(invoice_lines, headers, ["invoice_no"]), "invoice_line_id"
    )


def build_sorted_fact(
    clean_df: DataFrame, products: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Build the fact table from clean rows and return it as a scan of files sorted by invoice.

    `clean_df` should be materialized, and `invoices` is its `build_invoices` output. A single shuffle covers
    deduplicating lines, adding the product key and the invoice's customer and timestamp, and assigning IDs.
    Lines of multi-customer invoices are dropped after IDs are assigned, so the keys match `build_fact`.
    """
    num_partitions, hot_keys = partitions_and_hot_keys(clean_df, "invoice_no")
    sales, partition_cols = (
        (_split_hot_invoices(clean_df, invoices, hot_keys), ["_range", "piece"])
        if hot_keys
        else (clean_df, ["_range"])
    )
    # A hot invoice must be the last key in its range, since its splits sort after all unsplit invoices there.
    ranged_df = assign_range_ids(
        sales, "_range", "invoice_no", num_partitions, ends=hot_keys
    )
    sort_keys = [*partition_cols, *LINE_KEY]
    invoice_window = Window.partitionBy(*partition_cols, "invoice_no")
    lines = (
        range_partitioned_lookup_join(
            ranged_df,
            products.select("stock_code", "product_id"),
            ["stock_code"],
            partition_cols,
            num_partitions,
        )
        .groupBy(*sort_keys)
        .agg(
            *normalised.invoice_header_aggregates(),
            *min_of_each(["product_id", *LINEAGE_COLUMNS]),
        )
    )
    min_customer = F.min("customer_id").over(invoice_window)
    max_customer = F.max("greatest_customer_id").over(invoice_window)
    header_cols = {
        "customer_id": when(min_customer == max_customer, min_customer),
        "invoice_ts": F.min("invoice_ts").over(invoice_window),
    }
    numbered_lines = number_rows(
        lines.withColumns(header_cols).drop("greatest_customer_id"),
        "invoice_line_id",
        sort_keys,
    )
    return to_fact_rows(
        numbered_lines.filter(isnotnull("customer_id")), "invoice_line_id"
    )


def build_star(clean_df: DataFrame, loaded_at: datetime) -> dict[str, DataFrame]:
    """Build the four marts, keyed by table name, without a warehouse. `clean_df` should be materialized."""
    lines, products, invoices = run_concurrently(
        clean_df.sparkSession,
        lambda: normalised.number_lines(clean_df),
        lambda: normalised.build_products(clean_df),
        lambda: materialize(normalised.build_invoices(clean_df).drop(*LINEAGE_COLUMNS)),
    )
    customers = normalised.primary_countries(normalised.customer_countries(clean_df))
    return {
        Table.DATE_DIM: build_date_dim(invoices, loaded_at),
        Table.CUSTOMER_DIM: build_customer_dim(customers, invoices),
        Table.PRODUCT_DIM: products,
        Table.FACT: build_fact(
            normalised.build_invoice_lines(lines, products), invoices
        ),
    }


def to_fact_rows(df: DataFrame, key_col: str) -> DataFrame:
    """Project rows to the fact schema, deriving `date_id` and `revenue` and using `key_col` as `transaction_id`."""
    derived_cols = {
        "transaction_id": col(key_col),
        "date_id": date_key("invoice_ts"),
        "revenue": line_amount(),
    }
    return df.withColumns(derived_cols).select(*FACT_COLUMNS)


def fact_to_invoice_lines(fact: DataFrame) -> DataFrame:
    """Convert fact rows back to normalised invoice lines."""
    lines = fact.select(*FACT_COLUMNS).drop("customer_id", "date_id")
    return lines.withColumnsRenamed(
        {"transaction_id": "invoice_line_id", "revenue": "line_amount"}
    )


def with_dates(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Add `full_date` from the date dimension to fact rows."""
    # Safe to broadcast: four-digit years from 2000 span under three million days, regardless of fact table size.
    return fact.join(broadcast(date_dim.select("date_id", "full_date")), "date_id")


def flatten(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalise the fact table by joining its date, customer and product dimensions."""
    fact_with_dates = with_dates(marts[Table.FACT], marts[Table.DATE_DIM])
    fact_with_customers = fact_with_dates.join(
        marts[Table.CUSTOMER_DIM].drop(*LINEAGE_COLUMNS), "customer_id"
    )
    return fact_with_customers.join(
        marts[Table.PRODUCT_DIM].drop(*LINEAGE_COLUMNS), "product_id"
    )


def _split_hot_invoices(
    clean_df: DataFrame, invoices: DataFrame, hot_keys: list[str]
) -> DataFrame:
    """Split the invoices in `hot_keys` into one `piece` per line, joined to its header. Others are unchanged."""
    is_hot = col("invoice_no").isin(hot_keys)
    headers = invoices.filter(is_hot).select("invoice_no", "customer_id", "invoice_ts")
    hot_lines = normalised.deduplicate_lines(clean_df.filter(is_hot)).join(
        broadcast(headers), "invoice_no", "left"
    )
    return union_by_name(
        [clean_df.filter(~is_hot), hot_lines.withColumn("piece", struct(*LINE_KEY[1:]))]
    )
