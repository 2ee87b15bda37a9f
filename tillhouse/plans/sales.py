"""Sales DataFrames used as input to reports and models.

A sales DataFrame has `invoice_no, customer_id, full_date, revenue`, plus `stock_code` and `quantity`
at line grain. `star.with_dates` and `star.flatten` derive one from the published marts. The
functions here compute the same values directly from valid rows, skipping the surrogate keys,
lineage and staging shuffle, which reports do not need.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, to_date

from tillhouse.functions.money import line_amount
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.normalised import has_one_customer, invoice_header_aggregates
from tillhouse.schemas import LINE_KEY


def invoice_sales(valid_df: DataFrame) -> DataFrame:
    """Return sales at invoice grain, using two aggregations and no join."""
    return _invoice_totals(_aggregate_lines(valid_df), ["invoice_no"])


def sales_before_and_after(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return `invoice_sales` before and after adding incoming valid rows to the existing ones.

    The `side` column is `before` or `after`. Each row is read and deduplicated only once.
    """
    combined_df = union_by_name(
        [existing_df.withColumn("is_earlier", lit(True)), incoming_df]
    )
    header_versions = array(
        struct(
            lit("before").alias("side"),
            *invoice_header_aggregates(only=col("is_earlier"))
        ),
        struct(lit("after").alias("side"), *invoice_header_aggregates()),
    )
    lines = (
        combined_df.groupBy(*LINE_KEY)
        .agg(header_versions.alias("sides"))
        .select(*LINE_KEY, inline("sides"))
    )
    return _invoice_totals(lines.dropna(subset=["invoice_ts"]), ["invoice_no", "side"])


def line_sales(valid_df: DataFrame) -> DataFrame:
    """Return sales at line grain, matching the fact table."""
    return _with_invoice_date(_aggregate_lines(valid_df)).select(
        "invoice_no",
        "customer_id",
        "full_date",
        line_amount().alias("revenue"),
        "stock_code",
        "quantity",
    )


def basket_items(valid_df: DataFrame) -> DataFrame:
    """Return the distinct `invoice_no, customer_id, full_date, stock_code` combinations in the sales."""
    items = valid_df.groupBy("invoice_no", "stock_code").agg(
        *invoice_header_aggregates()
    )
    return _with_invoice_date(items).select(
        "invoice_no", "customer_id", "full_date", "stock_code"
    )


def _aggregate_lines(valid_df: DataFrame) -> DataFrame:
    return valid_df.groupBy(*LINE_KEY).agg(*invoice_header_aggregates())


def _invoice_totals(lines: DataFrame, group_keys: list[str]) -> DataFrame:
    invoices = _roll_up(lines, group_keys, F.sum(line_amount()).alias("revenue"))
    return invoices.filter(has_one_customer()).select(
        *group_keys, "customer_id", to_date("invoice_ts").alias("full_date"), "revenue"
    )


def _with_invoice_date(lines: DataFrame) -> DataFrame:
    """Add the invoice's `full_date` to each line, and drop lines of multi-customer invoices.

    Nearly every line already has its invoice's date and customer, so only invoices with multiple
    dates or customers are joined back.
    """
    spans_days = to_date("invoice_ts") != to_date("last_ts")
    inconsistent_invoices = (
        _roll_up(lines, ["invoice_no"], F.max("invoice_ts").alias("last_ts"))
        .filter(~has_one_customer() | spans_days)
        .select(
            "invoice_no",
            col("invoice_ts").alias("opened_ts"),
            has_one_customer().alias("sound"),
        )
    )
    return (
        lookup_join(
            lines.filter(has_one_customer()),
            inconsistent_invoices,
            ["invoice_no"],
            "left",
        )
        .filter(coalesce("sound", lit(True)))
        .withColumn("full_date", to_date(coalesce("opened_ts", "invoice_ts")))
    )


def _roll_up(lines: DataFrame, group_keys: list[str], measure: Column) -> DataFrame:
    return lines.groupBy(*group_keys).agg(
        F.min("invoice_ts").alias("invoice_ts"),
        F.min("customer_id").alias("customer_id"),
        F.max("greatest_customer_id").alias("greatest_customer_id"),
        measure,
    )
