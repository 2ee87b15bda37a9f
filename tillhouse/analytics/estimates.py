"""Approximate reports that use bounded-size sketches at the cost of a small, known error."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import hll_sketch_estimate, hll_union_agg, inline

from tillhouse.analytics.timeline import invoice_totals
from tillhouse.functions.dates import month_start, periods_of
from tillhouse.functions.money import safe_divide, total
from tillhouse.operators.profiling import distinct_sketch
from tillhouse.operators.quantiles import estimate_quantiles


def build_daily_sketches(sales: DataFrame) -> DataFrame:
    """Return each day's exact revenue and an HLL sketch of its distinct customers."""
    return sales.groupBy("full_date").agg(
        total("revenue").alias("revenue"),
        distinct_sketch("customer_id").alias("customers"),
    )


def estimate_period_arpu(daily_sketches: DataFrame) -> DataFrame:
    """Estimate active customers and ARPU per month, quarter, year and in total from daily sketches."""
    periods = periods_of("full_date", ["month", "quarter", "year", "total"])
    return (
        daily_sketches.select("*", inline(periods))
        .groupBy("grain", "period_name")
        .agg(
            total("revenue").alias("revenue"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("active_customers"),
        )
        .withColumn("arpu", safe_divide("revenue", "active_customers"))
    )


def invoice_value_quantiles(sales: DataFrame) -> DataFrame:
    """Count each month's invoices and estimate the median, 90th and 99th percentile of their value."""
    invoices = invoice_totals(sales).withColumn("month_start", month_start("full_date"))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = estimate_quantiles(
        invoices, ["month_start"], "revenue", quantiles, rank_error=0.0005
    )
    return estimates.withColumnRenamed("row_count", "invoices")
