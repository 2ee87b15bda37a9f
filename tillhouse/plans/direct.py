"""Direct build: a star schema built straight from clean rows, for previewing a data delivery.

It skips the normalised layer, so its grain differs from the warehouse's: lines are not merged, each
line is dated by its own timestamp, and a customer has one row per country.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from tillhouse.operators.groups import min_per_key
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.numbering import number_rows
from tillhouse.plans.normalised import latest_sales
from tillhouse.plans.star import to_fact_rows, build_date_dim
from tillhouse.schemas import LINEAGE_COLUMNS, PRODUCT_COLUMNS, Table


def assign_transaction_ids(clean_df: DataFrame) -> DataFrame:
    """Materialize the clean rows with a `transaction_id`. Nothing references the ID, so no sort is needed."""
    return number_rows(clean_df, "transaction_id", order_by=[])


def build_direct_customers(clean_df: DataFrame) -> DataFrame:
    """Return one row per customer and country, with the first purchase date for that pair."""
    customer_countries = min_per_key(
        clean_df, ["customer_id", "country"], ["invoice_ts", *LINEAGE_COLUMNS]
    )
    return customer_countries.select(
        "customer_id",
        col("country").alias("country_name"),
        to_date("invoice_ts").alias("first_invoice_date"),
        *LINEAGE_COLUMNS,
    )


def build_direct_products(sales: DataFrame) -> DataFrame:
    """Assign a `product_id` to each stock code in valid or clean rows, ordered by its latest sale."""
    products = number_rows(
        latest_sales(sales), "product_id", ["invoice_ts", "stock_code"]
    )
    return products.select(*PRODUCT_COLUMNS)


def build_direct_fact(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return one fact row per row returned by `assign_transaction_ids`."""
    joined = lookup_join(
        sales, products.select("stock_code", "product_id"), ["stock_code"]
    )
    return to_fact_rows(joined, "transaction_id")


def build_direct_star(clean_df: DataFrame, loaded_at: datetime) -> dict[str, DataFrame]:
    """Return the four marts, keyed by table name."""
    sales = assign_transaction_ids(clean_df)
    products = build_direct_products(sales)
    return {
        Table.DATE_DIM: build_date_dim(sales, loaded_at),
        Table.CUSTOMER_DIM: build_direct_customers(sales),
        Table.PRODUCT_DIM: products,
        Table.FACT: build_direct_fact(sales, products),
    }
