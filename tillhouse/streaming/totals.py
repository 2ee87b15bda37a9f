"""Streams that maintain aggregates incrementally. Each produces the same results as a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, to_date
from pyspark.sql.streaming import StreamingQuery

from tillhouse.analytics.monthly import (
    aggregate_monthly_activity,
    with_first_month,
    with_arpu_and_retention,
)
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import TOTAL_TYPE, line_amount, total
from tillhouse.operators.frames import union_by_name
from tillhouse.plans.cleaning import valid_rows
from tillhouse.plans.normalised import (
    country_order,
    has_one_customer,
    invoice_header_aggregates,
)
from tillhouse.schemas import LINE_KEY, Table
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.store import Transaction, TableStore
from tillhouse.streaming.distinct import deduplicate_stream
from tillhouse.streaming.rows import clean_stream
from tillhouse.streaming.sink import start_stream

_CUSTOMERS_SCHEMA = (
    "customer_id bigint, country_name string, countries bigint, clean_rows bigint, "
    "first_ts timestamp_ntz, last_ts timestamp_ntz"
)
_CUSTOMER_MONTHS_SCHEMA = (
    f"customer_id bigint, month_start date, revenue {TOTAL_TYPE}, invoices bigint"
)
_MONTHS_SCHEMA = (
    f"month_start date, revenue {TOTAL_TYPE}, active_customers bigint, arpu double, "
    "new_customers bigint, retention double"
)


def start_daily_revenue(
    raw: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain clean row counts, units and revenue per day and country, using each row's own date."""
    totals_df = (
        clean_stream(raw)
        .groupBy(to_date("invoice_ts").alias("full_date"), "country")
        .agg(
            count("*").alias("clean_rows"),
            F.sum("quantity").alias("units"),
            total(line_amount()).alias("revenue"),
        )
    )

    def upsert(draft: Transaction, updates: DataFrame) -> None:
        draft.upsert(Table.LIVE_DAILY_REVENUE, updates, ["full_date", "country"])

    schemas = {Table.LIVE_DAILY_REVENUE: totals_df.schema}
    return start_stream(totals_df, store, "daily_revenue", schemas, upsert, interval)


def start_customers(
    raw: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain each customer's primary country, country and row counts, and first and last sale timestamps."""
    stats_df = (
        clean_stream(raw)
        .groupBy("customer_id", "country")
        .agg(
            count("*").alias("row_count"),
            F.min("invoice_ts").alias("first_invoice_ts"),
            F.max("invoice_ts").alias("last_invoice_ts"),
        )
    )

    def upsert(draft: Transaction, updates: DataFrame) -> None:
        updated_df = draft.upsert(
            Table.LIVE_CUSTOMER_COUNTRIES,
            materialize(updates),
            ["customer_id", "country"],
        )
        customers_df = (
            draft.matching(
                Table.LIVE_CUSTOMER_COUNTRIES,
                updated_df.select("customer_id").distinct(),
            )
            .groupBy("customer_id")
            .agg(
                min_by("country", struct(*country_order())).alias("country_name"),
                count("*").alias("countries"),
                F.sum("row_count").alias("clean_rows"),
                F.min("first_invoice_ts").alias("first_ts"),
                F.max("last_invoice_ts").alias("last_ts"),
            )
        )
        draft.upsert(Table.LIVE_CUSTOMERS, customers_df, ["customer_id"])

    schemas = {
        Table.LIVE_CUSTOMER_COUNTRIES: stats_df.schema,
        Table.LIVE_CUSTOMERS: _CUSTOMERS_SCHEMA,
    }
    return start_stream(
        stats_df,
        store,
        "customers",
        schemas,
        upsert,
        interval,
        dict.fromkeys(schemas, "customer_id"),
    )


def start_monthly_metrics(
    raw: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain the four monthly metrics incrementally.

    Streaming state is keyed by invoice. When a late row changes an invoice, its old values are subtracted
    from the customer's monthly totals and its new values are added. The report is then updated the same
    way for the affected customers. Unaffected invoices and customers are never re-aggregated.
    """
    valid_df = valid_rows(raw).select(*LINE_KEY, "customer_id", "invoice_ts")
    # Any row can change its invoice's date or add a conflicting customer, but each line's revenue counts only once.
    invoices_df = (
        deduplicate_stream(
            valid_df, parts=[LINE_KEY, ("invoice_no", "customer_id", "invoice_ts")]
        )
        .groupBy("invoice_no")
        .agg(*invoice_header_aggregates(), total(line_amount()).alias("revenue"))
    )
    schemas = {
        Table.LIVE_INVOICES: invoices_df.schema,
        Table.LIVE_CUSTOMER_MONTHS: _CUSTOMER_MONTHS_SCHEMA,
        Table.LIVE_MONTHS: _MONTHS_SCHEMA,
    }
    keys = {
        Table.LIVE_INVOICES: "invoice_no",
        Table.LIVE_CUSTOMER_MONTHS: "customer_id",
    }
    return start_stream(
        invoices_df,
        store,
        "monthly_metrics",
        schemas,
        _update_monthly_totals,
        interval,
        keys,
    )


def _update_monthly_totals(draft: Transaction, updates: DataFrame) -> None:
    def to_monthly_contributions(invoices_df: DataFrame) -> DataFrame:
        month = month_start("invoice_ts")
        return invoices_df.filter(has_one_customer()).withColumns(
            {"month_start": month, "invoices": lit(1)}
        )

    new_invoices_df = materialize(updates)
    old_invoices_df = draft.matching(
        Table.LIVE_INVOICES, new_invoices_df.select("invoice_no")
    )

    customer_ids_df = materialize(
        union_by_name([old_invoices_df, new_invoices_df])
        .select("customer_id")
        .distinct()
    )
    old_months_df = draft.matching(Table.LIVE_CUSTOMER_MONTHS, customer_ids_df)
    new_months_df = materialize(
        _apply_deltas(
            old_months_df,
            old=to_monthly_contributions(old_invoices_df),
            new=to_monthly_contributions(new_invoices_df),
            keys=["customer_id", "month_start"],
            counts=["invoices"],
        )
    )
    report_df = _apply_deltas(
        draft.read(Table.LIVE_MONTHS),
        old=aggregate_monthly_activity(with_first_month(old_months_df)),
        new=aggregate_monthly_activity(with_first_month(new_months_df)),
        keys=["month_start"],
        counts=["active_customers", "new_customers"],
    )

    def replace_customer_months() -> None:
        draft.delete(Table.LIVE_CUSTOMER_MONTHS, customer_ids_df)
        draft.append(Table.LIVE_CUSTOMER_MONTHS, new_months_df)

    run_concurrently(
        draft.spark,
        replace_customer_months,
        lambda: draft.upsert(Table.LIVE_INVOICES, new_invoices_df, ["invoice_no"]),
        lambda: draft.replace(Table.LIVE_MONTHS, with_arpu_and_retention(report_df)),
    )


def _apply_deltas(
    totals_df: DataFrame,
    old: DataFrame,
    new: DataFrame,
    keys: list[str],
    counts: list[str],
) -> DataFrame:
    """Subtract `old` from the totals and add `new`, dropping keys whose first count column falls to 0."""
    signed_df = union_by_name(
        df.withColumn("sign", lit(sign))
        for df, sign in [(totals_df, 1), (old, -1), (new, 1)]
    )
    sign = col("sign")
    sums = [F.sum(sign * col(name)).alias(name) for name in counts]
    updated_df = signed_df.groupBy(*keys).agg(
        total(sign * col("revenue")).alias("revenue"), *sums
    )
    return updated_df.filter(col(counts[0]) > 0)
