"""Product analytics: best sellers, market basket analysis, stock code clustering and description history."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, size

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import safe_divide, total
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import count_frequent_pairs
from tillhouse.operators.groups import min_per_key, top_n_per_key
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.periods import build_validity_periods
from tillhouse.scratch import materialize


def best_sellers(
    line_sales: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's `top_n` products by revenue, with descriptions from `products`."""
    monthly_sales = materialize(
        line_sales.groupBy(
            month_start("full_date").alias("month_start"), "stock_code"
        ).agg(F.sum("quantity").alias("units"), total("revenue").alias("revenue"))
    )
    order_by = [desc("revenue"), "stock_code"]
    top_products = top_n_per_key(
        monthly_sales, ["month_start"], order_by, top_n, "revenue_rank"
    )
    monthly_totals = monthly_sales.groupBy("month_start").agg(
        total("revenue").alias("month_revenue")
    )
    return (
        top_products.join(monthly_totals, "month_start")
        .join(products.select("stock_code", "product_description"), "stock_code")
        .select(
            "month_start",
            "revenue_rank",
            "stock_code",
            "product_description",
            "units",
            "revenue",
            safe_divide("revenue", "month_revenue").alias("revenue_share"),
        )
    )


def frequent_item_pairs(items: DataFrame, min_invoices: int = 5) -> DataFrame:
    """Return `basket_items` pairs that co-occur on at least `min_invoices` invoices, with confidence and lift."""
    basket_items, basket_count = _materialize_baskets(items)
    pairs = count_frequent_pairs(basket_items, min_invoices).toDF(
        "code_a", "code_b", "pair_invoices", "invoices_a", "invoices_b"
    )
    lift_denominator = col("invoices_a").cast("double") * col("invoices_b")
    return pairs.select(
        "*",
        safe_divide("pair_invoices", "invoices_a").alias("confidence_a"),
        safe_divide("pair_invoices", "invoices_b").alias("confidence_b"),
        safe_divide(col("pair_invoices") * float(basket_count), lift_denominator).alias(
            "lift"
        ),
    )


def common_baskets(
    items: DataFrame, min_support: float = 0.005, min_invoices: int = 10
) -> DataFrame:
    """Return frequent itemsets of two or more `basket_items` that meet both `min_support` and `min_invoices`."""
    basket_items, basket_count = _materialize_baskets(items)
    min_count = max(min_invoices, math.ceil(Fraction(str(min_support)) * basket_count))
    return find_frequent_itemsets(basket_items, min_count).select(
        col("items").alias("stock_codes"),
        size("items").alias("set_size"),
        col("baskets").alias("invoices"),
        safe_divide("baskets", lit(basket_count)).alias("support"),
    )


def cluster_stock_codes(valid_rows: DataFrame) -> DataFrame:
    """Cluster the stock codes of valid rows into connected components linked by shared descriptions."""
    descriptions = materialize(
        valid_rows.select("stock_code", "product_description").distinct()
    )
    # Linking each code to the minimum code for its description connects them without generating all pairs.
    min_codes = descriptions.groupBy("product_description").agg(
        F.min("stock_code").alias("anchor")
    )
    edges = lookup_join(descriptions, min_codes, ["product_description"]).select(
        "stock_code", "anchor"
    )
    roots = connected_components(edges).withColumnRenamed("node", "stock_code")
    member_counts = roots.groupBy(col("root").alias("family_code")).agg(
        count("*").alias("others")
    )
    clustered_codes = (
        descriptions.select("stock_code")
        .distinct()
        .join(roots, "stock_code", "left")
        .select("stock_code", coalesce("root", "stock_code").alias("family_code"))
    )
    return lookup_join(clustered_codes, member_counts, ["family_code"], "left").select(
        "stock_code",
        "family_code",
        (coalesce("others", lit(0)) + 1).alias("family_size"),
    )


def description_observations(df: DataFrame) -> DataFrame:
    """Return the lexicographically smallest description per stock code and invoice timestamp."""
    return min_per_key(df, ["stock_code", "invoice_ts"], ["product_description"])


def description_versions(observations: DataFrame) -> DataFrame:
    """Return the validity periods of each description in `description_observations`."""
    return build_validity_periods(
        observations, ["stock_code"], "invoice_ts", "product_description"
    )


def _materialize_baskets(items: DataFrame) -> tuple[DataFrame, int]:
    basket_items = materialize(
        items.select("invoice_no", "stock_code").toDF("basket", "item")
    )
    return basket_items, basket_items.select("basket").distinct().count()
