"""Revenue and customer time series: calendar rollups and daily trailing metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tillhouse.functions.dates import periods_of
from tillhouse.functions.money import coalesce_amount, safe_divide, total
from tillhouse.operators.spines import date_spine
from tillhouse.scratch import materialize


def invoice_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales to one row per invoice. On `invoice_sales` this needs no shuffle."""
    by_invoice = sales.groupBy("invoice_no", "customer_id", "full_date")
    return by_invoice.agg(total("revenue").alias("revenue"))


def daily_customer_activity(sales: DataFrame) -> DataFrame:
    """Return `customer_id, full_date, revenue, invoices` for each day on which a customer made a purchase.

    An invoice has one customer and one date, so these invoice counts are additive.
    """
    by_customer_day = invoice_totals(sales).groupBy("customer_id", "full_date")
    return by_customer_day.agg(
        total("revenue").alias("revenue"), count("*").alias("invoices")
    )


def get_lookback_date(sales: DataFrame, days: int) -> Column:
    """Compute the latest `full_date` minus `days` and return it as a literal."""
    lookback_date = sales.agg(
        date_sub(F.max("full_date"), days).cast("string")
    ).first()[0]
    return lit(lookback_date).cast("date")


def calendar_rollup(sales: DataFrame) -> DataFrame:
    """Return revenue, invoices, customers and ARPU per week, month, quarter, year and in total."""
    sum_exprs = total("revenue").alias("revenue"), F.sum("invoices").alias("invoices")
    return (
        daily_customer_activity(sales)
        .select("*", inline(periods_of("full_date")))
        .groupBy("grain", "period_name", "customer_id")
        .agg(*sum_exprs)
        .groupBy("grain", "period_name")
        .agg(*sum_exprs, count("*").alias("active_customers"))
        .withColumn("arpu", safe_divide("revenue", "active_customers"))
    )


def trailing_metrics(sales: DataFrame, days: int = 30) -> DataFrame:
    """Return revenue and active customers for every calendar day and its trailing window of `days`.

    A customer counts as active from one purchase until the next, capped at `days`, so a customer's
    spans never overlap and need no distinct count. Purchases are pre-aggregated by date and span
    before being exploded across the window, so the exploded row count is bounded regardless of
    the number of customers.
    """
    next_purchase = lead("full_date").over(
        Window.partitionBy("customer_id").orderBy("full_date")
    )
    spans = materialize(
        daily_customer_activity(sales)
        .withColumn("span", least(datediff(next_purchase, "full_date"), lit(days)))
        .groupBy("full_date", "span")
        .agg(total("revenue").alias("revenue"), count("*").alias("customers"))
    )

    def sum_if(condition: Column, name: str) -> Column:
        return F.sum(when(condition, col(name)))

    age_days = col("age")
    revenue_col = f"revenue_{days}d"
    customers_col = f"active_customers_{days}d"
    daily_metrics = (
        spans.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("full_date", age_days).alias("full_date"))
        .agg(
            sum_if(age_days == 0, "revenue").alias("revenue"),
            sum_if(age_days == 0, "customers").alias("active_customers"),
            F.sum("revenue").alias(revenue_col),
            sum_if(age_days < col("span"), "customers").alias(customers_col),
        )
    )
    return (
        date_spine(spans, "full_date", "full_date")
        .join(daily_metrics, "full_date", "left")
        .withColumns({name: coalesce_amount(name) for name in ("revenue", revenue_col)})
        .fillna(0, ["active_customers", customers_col])
        .withColumn(f"arpu_{days}d", safe_divide(revenue_col, customers_col))
    )
