"""Forecast daily revenue per country from historical revenue on the same weekday."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, explode, sequence, weekday

from tillhouse.analytics.timeline import daily_customer_activity, get_lookback_date
from tillhouse.functions.money import coalesce_amount, total
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize


def daily_revenue_by_country(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return `country_name, full_date, revenue`, attributing sales to each customer's primary country."""
    countries = customers.select("customer_id", "country_name")
    return (
        lookup_join(daily_customer_activity(sales), countries, ["customer_id"])
        .groupBy("country_name", "full_date")
        .agg(total("revenue").alias("revenue"))
    )


def forecast_revenue(
    daily_revenue: DataFrame,
    origin: Column,
    horizon_days: int = 28,
    half_life_days: float = 42,
) -> DataFrame:
    """Forecast revenue after `origin` from `daily_revenue_by_country` rows on or before that date.

    Each forecast is the weighted median revenue for that weekday since the country's first sale.
    Weights decay exponentially with a half-life of `half_life_days`, and days without sales count
    as 0. The median minimizes absolute error and is robust to outlier invoices.
    """
    history = daily_revenue.filter(col("full_date") <= origin)
    countries = history.groupBy("country_name").agg(
        F.min("full_date").alias("first_day")
    )

    def build_date_spine(start: Column, end: Column) -> DataFrame:
        spine = countries.select(
            "country_name", explode(sequence(start, end)).alias("full_date")
        )
        return spine.withColumn("weekday", weekday("full_date"))

    # Window partition size is bounded by the date range.
    weekday_window = Window.partitionBy("country_name", "weekday")
    cumulative_window = weekday_window.orderBy("revenue", "full_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    medians = (
        build_date_spine(col("first_day"), origin)
        .withColumn(
            "weight", F.pow(0.5, datediff(origin, "full_date") / half_life_days)
        )
        .join(history, ["country_name", "full_date"], "left")
        .withColumn("revenue", coalesce_amount("revenue"))
        .withColumn("weight_so_far", F.sum("weight").over(cumulative_window))
        .withColumn(
            "is_upper_half",
            col("weight_so_far") * 2 >= F.max("weight_so_far").over(weekday_window),
        )
        .filter("is_upper_half")
        .groupBy("country_name", "weekday")
        .agg(F.min("revenue").cast("double").alias("forecast_revenue"))
    )
    return (
        build_date_spine(date_add(origin, 1), date_add(origin, horizon_days))
        .join(medians, ["country_name", "weekday"], "left")
        .select("country_name", "full_date", "forecast_revenue")
        .fillna(0)
    )


def backtest_forecast(
    sales: DataFrame, customers: DataFrame, horizon_days: int = 28
) -> DataFrame:
    """Hold out the last `horizon_days` and return actual and forecast revenue for that period."""
    daily_revenue = materialize(daily_revenue_by_country(sales, customers))
    forecast = forecast_revenue(
        daily_revenue, get_lookback_date(daily_revenue, horizon_days), horizon_days
    )
    return forecast.join(daily_revenue, ["country_name", "full_date"], "left").select(
        "country_name",
        "full_date",
        coalesce_amount("revenue").alias("actual_revenue"),
        "forecast_revenue",
    )
