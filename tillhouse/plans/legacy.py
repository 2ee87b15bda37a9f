"""Marts built from a legacy normalised layer stored as plain files with no enforced constraints."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillhouse.functions.money import AMOUNT_LIMIT
from tillhouse.operators.constraints import TableRules
from tillhouse.operators.filters import all_positive, at_or_after
from tillhouse.operators.groups import min_of_each, min_per_key
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.normalised import with_country_names
from tillhouse.plans.rules import (
    STORED_LINE_KEY,
    positive_checks,
    date_floor_check,
    unique,
)
from tillhouse.plans.star import build_customer_dim
from tillhouse.schemas import DATE_FLOOR, LINEAGE_COLUMNS

LEGACY_RULES = {
    "legacy_countries": TableRules(
        row_key="country_id", keys=unique("country_id", "country_name")
    ),
    "legacy_customers": TableRules(
        row_key="customer_id",
        keys=unique("customer_id"),
        parents={"country_id": "legacy_countries"},
    ),
    "legacy_products": TableRules(
        row_key="product_id", keys=unique("product_id", "stock_code")
    ),
    "legacy_invoices": TableRules(
        row_key="invoice_no",
        keys=unique("invoice_no"),
        parents={"customer_id": "legacy_customers"},
        checks=date_floor_check("invoice_ts"),
    ),
    "legacy_invoice_lines": TableRules(
        row_key="invoice_line_id",
        keys=unique("invoice_line_id") | {"line_key": STORED_LINE_KEY},
        parents={"invoice_no": "legacy_invoices", "product_id": "legacy_products"},
        checks=positive_checks("quantity", "unit_price")
        | {"line_amount_positive": "quantity * unit_price > 0"},
    ),
}


def validate_lines(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct line with its invoice's customer and timestamp, and a rejection `reason`.

    `reason` is the first fact table constraint the line would violate, or null if it is valid. Each
    parent table is first deduplicated by key, so duplicate keys cannot cause join fan-out.
    """

    def build_key_lookup(table: str, key: str, flag_col: str) -> DataFrame:
        return tables[table].select(key).distinct().withColumn(flag_col, lit(True))

    headers = (
        tables["legacy_invoices"]
        .distinct()
        .groupBy("invoice_no")
        .agg(count("*").alias("headers"), *min_of_each(["customer_id", "invoice_ts"]))
    )
    customers = build_key_lookup("legacy_customers", "customer_id", "has_customer")
    products = build_key_lookup("legacy_products", "product_id", "has_product")
    headers = lookup_join(headers, customers, ["customer_id"], "left")
    lines = lookup_join(
        tables["legacy_invoice_lines"].distinct(), products, ["product_id"], "left"
    )

    constraints = {
        "quantity_not_positive": all_positive(["quantity"]),
        "price_not_positive": all_positive(["unit_price"]),
        "amount_too_large": col("quantity") * col("unit_price") < AMOUNT_LIMIT,
        "unknown_product": col("has_product"),
        "unknown_invoice": col("headers") > 0,
        "ambiguous_invoice": col("headers") == 1,
        "unknown_customer": col("has_customer"),
        "invoice_time_out_of_range": at_or_after("invoice_ts", DATE_FLOOR),
    }
    violations = [
        when(~condition.eqNullSafe(True), reason)
        for reason, condition in constraints.items()
    ]
    return lookup_join(lines, headers, ["invoice_no"], "left").select(
        *tables["legacy_invoice_lines"].columns,
        "customer_id",
        "invoice_ts",
        coalesce(*violations).alias("reason"),
    )


def legacy_customers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the customer dimension; a customer stored under two country names has two rows."""
    customers = with_country_names(
        tables["legacy_customers"], tables["legacy_countries"]
    )
    customers = customers.withColumnRenamed("country_name", "country").dropna(
        subset=["country"]
    )
    return build_customer_dim(
        min_per_key(customers, ["customer_id", "country"], LINEAGE_COLUMNS),
        tables["legacy_invoices"].filter(at_or_after("invoice_ts", DATE_FLOOR)),
    )
