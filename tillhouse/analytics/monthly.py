"""The four monthly metrics: revenue, revenue per customer, new customers and retention.

A month without sales has no row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, month, when, year

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import TOTAL_TYPE, safe_divide, total


def revenue_by_month(sales: DataFrame) -> DataFrame:
    """Return `year, month, revenue` in calendar order."""
    by_month = sales.groupBy(*_year_and_month("full_date", "smallint"))
    return by_month.agg(total("revenue").alias("revenue")).orderBy("year", "month")


def arpu_by_month(sales: DataFrame) -> DataFrame:
    """Return `year, month, arpu`, the revenue per distinct active customer, in calendar order."""
    by_month = monthly_customer_activity(sales).groupBy(
        *_year_and_month("month_start", "smallint")
    )
    return by_month.agg(
        safe_divide(total("revenue"), count("*")).alias("arpu")
    ).orderBy("year", "month")


def new_customers_by_month(customers: DataFrame) -> DataFrame:
    """Count the customers by the `year, month` of their `first_invoice_date`, in calendar order."""
    by_month = customers.groupBy(*_year_and_month("first_invoice_date", "int"))
    return by_month.agg(count("*").alias("new_customers")).orderBy("year", "month")


def retention_by_month(sales: DataFrame) -> DataFrame:
    """Return the share of each month's active customers whose first purchase was in any earlier month."""
    return (
        metrics_by_month(sales)
        .select("month_start", "retention")
        .orderBy("month_start")
    )


def metrics_by_month(sales: DataFrame) -> DataFrame:
    """Return all four metrics and the active customer count, by `month_start`."""
    return with_arpu_and_retention(
        aggregate_monthly_activity(with_first_month(monthly_customer_activity(sales)))
    )


def metrics_by_country(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return `metrics_by_month` per `country_name` of the customer dimension."""
    countries = customers.select("customer_id", "country_name")
    activity = with_first_month(monthly_customer_activity(sales)).join(
        countries, "customer_id"
    )
    return with_arpu_and_retention(
        aggregate_monthly_activity(activity, by=["country_name"])
    )


def monthly_restatement(sales: DataFrame) -> DataFrame:
    """Compare monthly revenue and customer counts between the two sides of `sales_before_and_after`."""
    is_before = col("side") == "before"
    revenue = col("revenue")
    revenue_before = total(when(is_before, revenue))
    revenue_after = total(when(~is_before, revenue))
    customers_before = count_if(is_before)
    customers_after = count_if(~is_before)
    status = (
        when(customers_before == 0, "new")
        .when(
            (revenue_before != revenue_after) | (customers_before != customers_after),
            "restated",
        )
        .otherwise("unchanged")
    )
    by_month = monthly_customer_activity(sales, by=["side"]).groupBy("month_start")
    return by_month.agg(
        revenue_before.alias("revenue_before"),
        revenue_after.alias("revenue_after"),
        (revenue_after - revenue_before).cast(TOTAL_TYPE).alias("revenue_change"),
        customers_before.alias("customers_before"),
        customers_after.alias("customers_after"),
        status.alias("status"),
    )


def monthly_customer_activity(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `customer_id, month_start, revenue` for each month in which a customer is active."""
    by_customer_month = sales.groupBy(
        *by, "customer_id", month_start("full_date").alias("month_start")
    )
    return by_customer_month.agg(total("revenue").alias("revenue"))


def with_first_month(activity: DataFrame) -> DataFrame:
    """Add `first_month` to `monthly_customer_activity`. One row per customer and month limits skew."""
    first_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    return activity.withColumn("first_month", first_month)


def aggregate_monthly_activity(
    activity: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the output of `with_first_month` into measures that are additive across customers."""
    return activity.groupBy(*by, "month_start").agg(
        total("revenue").alias("revenue"),
        count("*").alias("active_customers"),
        count_if(col("month_start") == col("first_month")).alias("new_customers"),
    )


def with_arpu_and_retention(monthly_totals: DataFrame) -> DataFrame:
    """Add `arpu` and `retention` to the output of `aggregate_monthly_activity`."""
    returning_customers = col("active_customers") - col("new_customers")
    return monthly_totals.select(
        *monthly_totals.drop("new_customers").columns,
        safe_divide("revenue", "active_customers").alias("arpu"),
        "new_customers",
        safe_divide(returning_customers, "active_customers").alias("retention"),
    )


def _year_and_month(date_col: str, data_type: str) -> list[Column]:
    return [
        year(date_col).cast(data_type).alias("year"),
        month(date_col).cast(data_type).alias("month"),
    ]
