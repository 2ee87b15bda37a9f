"""Business reports on the sales derived from the landed rows."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers, monthly, products, returns, timeline
from tillhouse.plans import cleaning, normalised, star
from tillhouse.queries import inputs
from tillhouse.sources.datasets import first_load


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar month."""
    return monthly.revenue_by_month(inputs.invoice_sales(spark, data_dir))


def monthly_arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average revenue per active customer, by month."""
    return monthly.arpu_by_month(inputs.invoice_sales(spark, data_dir))


def monthly_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by month of first purchase."""
    invoices = normalised.build_invoices(inputs.load_valid_rows(spark, data_dir))
    return monthly.new_customers_by_month(star.first_purchases(invoices))


def monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each month's active customers whose first purchase was in an earlier month."""
    return monthly.retention_by_month(inputs.invoice_sales(spark, data_dir))


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per customer and active month, with the first purchase month used for retention."""
    return monthly.with_first_month(
        monthly.monthly_customer_activity(inputs.invoice_sales(spark, data_dir))
    )


def country_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four monthly metrics by the customer's primary country."""
    sales = inputs.invoice_sales(spark, data_dir)
    return monthly.metrics_by_country(sales, inputs.main_countries(spark, data_dir))


def revenue_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, invoices, customers and ARPU at each calendar level, from week to grand total."""
    return timeline.calendar_rollup(inputs.invoice_sales(spark, data_dir))


def daily_trailing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and trailing 30-day revenue and customer counts."""
    return timeline.trailing_metrics(inputs.invoice_sales(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly acquisition cohort's active customers and revenue in subsequent months."""
    return customers.cohorts(inputs.invoice_sales(spark, data_dir))


def monthly_customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, reactivated and lapsed customers per month."""
    return customers.customer_lifecycle_counts(inputs.invoice_sales(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's recency, frequency and revenue from 1 to 5."""
    return customers.rfm_scores(
        customers.rfm_measures(inputs.invoice_sales(spark, data_dir))
    )


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each month."""
    descriptions = normalised.latest_sales(inputs.load_valid_rows(spark, data_dir))
    return products.best_sellers(inputs.line_sales(spark, data_dir), descriptions)


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur on at least five invoices, with confidence and lift."""
    return products.frequent_item_pairs(inputs.basket_items(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of any size that appear on at least 0.5% of invoices and no fewer than ten."""
    return products.common_baskets(inputs.basket_items(spark, data_dir))


def stock_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reissued and misspelled stock codes by their shared descriptions."""
    return products.cluster_stock_codes(inputs.load_valid_rows(spark, data_dir))


def monthly_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue net of the returns that cleaning filters out."""
    returns_df = cleaning.returned_item_rows(first_load(spark, data_dir))
    return returns.net_revenue(inputs.invoice_sales(spark, data_dir), returns_df)


def return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's most recent prior purchase of that product."""
    returns_df = cleaning.returned_item_rows(first_load(spark, data_dir))
    return returns.match_returns(inputs.load_valid_rows(spark, data_dir), returns_df)
