"""The operational data store: clean rows in third normal form.

Every table is an aggregate of the clean rows, so partial aggregation reduces a hot customer,
product, country or invoice key to one row per task before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, when

from tillhouse.functions.dates import descending_time_key
from tillhouse.functions.money import line_amount, total
from tillhouse.operators.groups import first_per_key, min_of_each, min_per_key
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.numbering import number_rows
from tillhouse.schemas import LINE_KEY, LINEAGE_COLUMNS, PRODUCT_COLUMNS, TYPED_FIELDS
from tillhouse.scratch import materialize


def country_names(df: DataFrame) -> DataFrame:
    """Return the distinct countries, with lineage, from clean rows or `customer_countries` output."""
    return min_per_key(df, ["country"], LINEAGE_COLUMNS).withColumnRenamed(
        "country", "country_name"
    )


def build_countries(df: DataFrame) -> DataFrame:
    """Build the countries table, assigning surrogate keys in name order."""
    return number_rows(country_names(df), "country_id", ["country_name"])


def customer_countries(clean_df: DataFrame) -> DataFrame:
    """Return the row count, latest invoice timestamp and lineage per customer and country."""
    return clean_df.groupBy("customer_id", "country").agg(
        count("*").alias("row_count"),
        F.max("invoice_ts").alias("last_invoice_ts"),
        *min_of_each(LINEAGE_COLUMNS),
    )


def merge_customer_countries(country_stats: DataFrame) -> DataFrame:
    """Merge `customer_countries` aggregates computed from disjoint sets of clean rows."""
    return country_stats.groupBy("customer_id", "country").agg(
        F.sum("row_count").alias("row_count"),
        F.max("last_invoice_ts").alias("last_invoice_ts"),
        *min_of_each(LINEAGE_COLUMNS),
    )


def primary_countries(country_stats: DataFrame) -> DataFrame:
    """Keep each customer's top `customer_countries` row: by most rows, then latest sale, then name."""
    return first_per_key(country_stats, ["customer_id"], country_order())


def rank_countries(country_stats: DataFrame) -> DataFrame:
    """Add `country_rank` to `customer_countries` output; rank 1 is the primary country."""
    window = Window.partitionBy("customer_id").orderBy(*country_order())
    return country_stats.withColumn("country_rank", row_number().over(window))


def country_order() -> list[Column]:
    """Return the ascending sort keys that rank a customer's primary country first."""
    return [-col("row_count"), descending_time_key("last_invoice_ts"), col("country")]


def build_customers(country_stats: DataFrame, countries: DataFrame) -> DataFrame:
    """Return each customer in `customer_countries` output with their primary country's key."""
    country_keys = countries.select(col("country_name").alias("country"), "country_id")
    return lookup_join(
        primary_countries(country_stats), country_keys, ["country"]
    ).select("customer_id", "country_id", *LINEAGE_COLUMNS)


def with_country_names(customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Add `country_name` to customers, dropping those with no matching country."""
    joined_df = lookup_join(
        customers, countries.select("country_id", "country_name"), ["country_id"]
    )
    return joined_df.select(
        "customer_id", "country_id", "country_name", *LINEAGE_COLUMNS
    )


def latest_sales(df: DataFrame) -> DataFrame:
    """Return the description, timestamp and lineage of each stock code's latest sale.

    Duplicates do not affect the result, so the input can be valid rows, clean rows, or a union of
    previous results and new rows.
    """
    sales = df.select(
        "stock_code", "product_description", "invoice_ts", *LINEAGE_COLUMNS
    )
    sort_keys = [
        descending_time_key("invoice_ts"),
        "product_description",
        *LINEAGE_COLUMNS,
    ]
    return first_per_key(sales, ["stock_code"], sort_keys)


def number_products(latest_sales_df: DataFrame) -> DataFrame:
    """Convert `latest_sales` output to products, assigning surrogate keys in stock code order."""
    return number_rows(latest_sales_df, "product_id", ["stock_code"]).select(
        *PRODUCT_COLUMNS
    )


def build_products(df: DataFrame) -> DataFrame:
    """Build the products table, with a surrogate key and the latest description per stock code."""
    return number_products(latest_sales(df))


def invoice_header_aggregates(only: Column | None = None) -> list[Column]:
    """Return aggregates for the earliest timestamp and min/max customer ID, optionally filtered by `only`."""
    invoice_ts = col("invoice_ts")
    customer_id = col("customer_id")
    if only is not None:
        invoice_ts = when(only, invoice_ts)
        customer_id = when(only, customer_id)
    return [
        F.min(invoice_ts).alias("invoice_ts"),
        F.min(customer_id).alias("customer_id"),
        F.max(customer_id).alias("greatest_customer_id"),
    ]


def has_one_customer() -> Column:
    """Check that an aggregated invoice header has one customer. Multiple customers would fan out its lines."""
    return col("customer_id") == col("greatest_customer_id")


def summarise_invoices(clean_df: DataFrame) -> DataFrame:
    """Return the header aggregates and lineage of every invoice, including those with customer conflicts."""
    return clean_df.groupBy("invoice_no").agg(
        *invoice_header_aggregates(), *min_of_each(LINEAGE_COLUMNS)
    )


def valid_invoices(summaries: DataFrame) -> DataFrame:
    """Return the headers of single-customer invoices from `summarise_invoices` output."""
    valid_summaries = summaries.filter(has_one_customer())
    return valid_summaries.select(
        "invoice_no", "customer_id", "invoice_ts", *LINEAGE_COLUMNS
    )


def conflicting_invoices(summaries: DataFrame) -> DataFrame:
    """Filter `summarise_invoices` output to invoices with multiple customers."""
    return summaries.filter(~has_one_customer())


def build_invoices(clean_df: DataFrame) -> DataFrame:
    """Return one header per single-customer invoice, using its earliest timestamp."""
    return valid_invoices(summarise_invoices(clean_df))


def invoice_conflicts(df: DataFrame, summaries: DataFrame | None = None) -> DataFrame:
    """Break down each multi-customer invoice by customer, counting duplicate valid rows once.

    Pass `summaries` to reuse a precomputed `summarise_invoices(df)`.
    """
    summaries = summarise_invoices(df) if summaries is None else summaries
    conflict_keys = materialize(conflicting_invoices(summaries).select("invoice_no"))
    conflict_rows = (
        lookup_join(df, conflict_keys, ["invoice_no"], "left_semi")
        .select(*TYPED_FIELDS)
        .distinct()
    )
    customer_totals = conflict_rows.groupBy("invoice_no", "customer_id").agg(
        F.min("invoice_ts").alias("invoice_ts"),
        count("*").alias("clean_rows"),
        total(line_amount()).alias("amount"),
    )
    customer_counts = customer_totals.groupBy("invoice_no").agg(
        count("*").alias("customers")
    )
    return lookup_join(customer_totals, customer_counts, ["invoice_no"])


def deduplicate_lines(clean_df: DataFrame) -> DataFrame:
    """Deduplicate clean rows on `LINE_KEY`. Duplicates are the same sale, so quantities are not summed."""
    return min_per_key(clean_df, LINE_KEY, LINEAGE_COLUMNS)


def number_lines(clean_df: DataFrame) -> DataFrame:
    """Deduplicate lines and add `invoice_line_id`; IDs are consecutive within an invoice."""
    return number_rows(deduplicate_lines(clean_df), "invoice_line_id", LINE_KEY)


def build_invoice_lines(numbered_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Replace each numbered line's stock code with the product key, and add `line_amount`."""
    joined_df = lookup_join(
        numbered_lines, products.select("stock_code", "product_id"), ["stock_code"]
    )
    return joined_df.select(
        "invoice_line_id",
        "invoice_no",
        "product_id",
        "quantity",
        "unit_price",
        line_amount().alias("line_amount"),
        *LINEAGE_COLUMNS,
    )
