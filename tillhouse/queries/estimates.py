"""Queries that return estimates: sketch-based reports and machine learning models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.analytics import estimates
from tillhouse.analytics.customers import rfm_measures
from tillhouse.models.forecast import backtest_forecast
from tillhouse.models.recommendations import backtest_recommendations
from tillhouse.models.repeat_purchase import score_repeat_purchases
from tillhouse.models.segments import segment_customers
from tillhouse.operators.profiling import frequent_values, profile_columns
from tillhouse.queries import inputs
from tillhouse.schemas import RAW_FIELDS, Table
from tillhouse.sources.datasets import first_load


def approx_period_arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate the customer count and ARPU per period."""
    daily_sketches = estimates.build_daily_sketches(
        inputs.invoice_sales(spark, data_dir)
    )
    snapshot = inputs.new_store(spark).publish({Table.DAILY_SUMMARIES: daily_sketches})
    return estimates.estimate_period_arpu(snapshot.read(Table.DAILY_SUMMARIES))


def approx_invoice_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of invoice value per month."""
    return estimates.invoice_value_quantiles(inputs.invoice_sales(spark, data_dir))


def approx_landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank and approximate distinct counts for each business column, per load."""
    return profile_columns(first_load(spark, data_dir), ["_loaded_at"], RAW_FIELDS)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, products and countries that appear in roughly 1% or more of the landed rows."""
    columns = ["customer_id", "stock_code", "country"]
    return frequent_values(
        first_load(spark, data_dir), columns, share=0.01, error=0.0015
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and revenue."""
    return segment_customers(rfm_measures(inputs.invoice_sales(spark, data_dir)))


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's 90-day repeat purchase probability, holding out 20% of customers for testing."""
    is_test = col("customer_id") % 5 == 0
    return score_repeat_purchases(inputs.invoice_sales(spark, data_dir), is_test)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer as of 90 days ago, and flag those later purchased."""
    return backtest_recommendations(inputs.basket_items(spark, data_dir))


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's actual revenue for the last 28 days alongside a forecast from earlier data."""
    sales = inputs.invoice_sales(spark, data_dir)
    return backtest_forecast(sales, inputs.main_countries(spark, data_dir))
