"""Customer analytics: cohort retention, lifecycle counts and RFM scoring."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, count_if, datediff, lag

from tillhouse.analytics.monthly import monthly_customer_activity, with_first_month
from tillhouse.analytics.timeline import get_lookback_date, invoice_totals
from tillhouse.functions.dates import calendar_months_between
from tillhouse.functions.money import safe_divide, total
from tillhouse.operators.quantiles import with_quantile_scores
from tillhouse.operators.spines import date_spine
from tillhouse.scratch import materialize


def cohorts(sales: DataFrame) -> DataFrame:
    """Return retention and revenue per monthly acquisition cohort, for each month in which it has sales."""
    cohort_activity = (
        with_first_month(monthly_customer_activity(sales))
        .groupBy(
            col("first_month").alias("cohort_month"),
            calendar_months_between("month_start", "first_month").alias("months_since"),
        )
        .agg(count("*").alias("active_customers"), total("revenue").alias("revenue"))
    )
    # The whole cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "revenue",
    ).withColumn("retention", safe_divide("active_customers", "cohort_size"))


def customer_lifecycle_counts(sales: DataFrame) -> DataFrame:
    """Count each calendar month's new, continuing, reactivated and lapsed customers."""
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    gap = col("gap")
    monthly_counts = materialize(
        monthly_customer_activity(sales)
        .withColumn("previous", lag("month_start").over(customer_window))
        .withColumn("gap", calendar_months_between("month_start", "previous"))
        .groupBy("month_start")
        .agg(
            count("*").alias("active_customers"),
            count_if(gap.isNull()).alias("new_customers"),
            count_if(gap == 1).alias("continuing_customers"),
            count_if(gap > 1).alias("reactivated_customers"),
        )
    )
    previous_month_counts = monthly_counts.select(
        add_months("month_start", 1).alias("month_start"),
        col("active_customers").alias("active_before"),
    )
    return (
        date_spine(monthly_counts, "month_start", "month_start", step="1 month")
        .join(monthly_counts, "month_start", "left")
        .join(previous_month_counts, "month_start", "left")
        .fillna(0)
        .withColumn(
            "lapsed_customers", col("active_before") - col("continuing_customers")
        )
        .drop("active_before")
    )


def rfm_measures(sales: DataFrame) -> DataFrame:
    """Return `customer_id, recency_days, invoices, revenue`, as of the last day with sales."""
    customers = materialize(
        invoice_totals(sales)
        .groupBy("customer_id")
        .agg(
            F.max("full_date").alias("full_date"),
            count("*").alias("invoices"),
            total("revenue").alias("revenue"),
        )
    )
    recency = datediff(get_lookback_date(customers, 0), "full_date")
    return customers.select(
        "customer_id", recency.alias("recency_days"), "invoices", "revenue"
    )


def rfm_scores(measures: DataFrame) -> DataFrame:
    """Assign each of the `rfm_measures` a quintile score (1 to 5) by the share of customers ranked lower."""
    ranking_exprs = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("invoices"),
        "revenue_score": col("revenue"),
    }
    return with_quantile_scores(measures, "customer_id", ranking_exprs, levels=5)
