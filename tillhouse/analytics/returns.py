"""Net revenue and return-to-sale matching, using the returns that cleaning filters out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, to_date

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import TOTAL_TYPE, line_amount, safe_divide, total
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import as_of_join, salted_lookup_join
from tillhouse.scratch import materialize

_PURCHASE_JOIN_KEYS = ["customer_id", "stock_code"]


def net_revenue(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute gross revenue, returned amount, net revenue and return rate per month."""
    amounts = [
        sales.select(month_start("full_date").alias("month_start"), "revenue"),
        returns.select(
            month_start("invoice_ts").alias("month_start"),
            line_amount().alias("returned"),
        ),
    ]
    by_month = union_by_name(amounts).groupBy("month_start")
    net_amount = col("revenue") - col("returned_amount")
    return by_month.agg(
        total("revenue").alias("revenue"), total("returned").alias("returned_amount")
    ).select(
        "*",
        net_amount.cast(TOTAL_TYPE).alias("net_revenue"),
        safe_divide("returned_amount", "revenue").alias("return_rate"),
    )


def match_returns(valid_rows: DataFrame, returns: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of that product at or before the return time."""
    return_totals = materialize(
        returns.groupBy("invoice_no", *_PURCHASE_JOIN_KEYS, "invoice_ts").agg(
            F.sum("quantity").alias("returned_units")
        )
    )
    # Most purchases have no matching return, so filter them out before the as-of join.
    sales = valid_rows.select(
        *_PURCHASE_JOIN_KEYS, "invoice_no", "invoice_ts"
    ).distinct()
    return_keys = return_totals.select(*_PURCHASE_JOIN_KEYS).distinct()
    candidate_sales = salted_lookup_join(
        sales,
        return_keys,
        _PURCHASE_JOIN_KEYS,
        ["invoice_no", "invoice_ts"],
        "left_semi",
    )
    return as_of_join(
        return_totals, materialize(candidate_sales), _PURCHASE_JOIN_KEYS, "invoice_ts"
    ).select(
        *return_totals.columns,
        col("match.invoice_no").alias("sale_invoice_no"),
        col("match.invoice_ts").alias("sale_ts"),
        datediff(to_date("invoice_ts"), to_date("match.invoice_ts")).alias(
            "days_since_sale"
        ),
    )
