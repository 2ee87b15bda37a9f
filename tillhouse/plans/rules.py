"""The constraints that a warehouse must meet before it is published."""

from tillhouse.operators.constraints import TableRules
from tillhouse.schemas import DATE_FLOOR, Table

STORED_LINE_KEY = ("invoice_no", "product_id", "quantity", "unit_price")


def unique(*columns: str) -> dict[str, list[str]]:
    """Return a separate unique key constraint for each column."""
    return {name: [name] for name in columns}


def positive_checks(*columns: str) -> dict[str, str]:
    """Return check constraints requiring each column to be greater than 0."""
    return {f"{name}_positive": f"{name} > 0" for name in columns}


def date_floor_check(column: str) -> dict[str, str]:
    """Return a check constraint requiring a date or timestamp column to be on or after `DATE_FLOOR`."""
    return {f"{column}_range": f"CAST({column} AS DATE) >= DATE '{DATE_FLOOR}'"}


WAREHOUSE_RULES = {
    Table.STAGING: TableRules(
        row_key="invoice_no",
        checks=positive_checks("quantity", "unit_price")
        | date_floor_check("invoice_ts"),
        optional=["source_sheet"],
    ),
    Table.COUNTRIES: TableRules(
        row_key="country_id", keys=unique("country_id", "country_name")
    ),
    Table.CUSTOMERS: TableRules(
        row_key="customer_id",
        keys=unique("customer_id"),
        parents={"country_id": Table.COUNTRIES},
    ),
    Table.PRODUCTS: TableRules(
        row_key="product_id", keys=unique("product_id", "stock_code")
    ),
    Table.INVOICES: TableRules(
        row_key="invoice_no",
        keys=unique("invoice_no"),
        parents={"customer_id": Table.CUSTOMERS},
        checks=date_floor_check("invoice_ts"),
    ),
    Table.INVOICE_LINES: TableRules(
        row_key="invoice_line_id",
        keys=unique("invoice_line_id") | {"line_key": STORED_LINE_KEY},
        parents={"invoice_no": Table.INVOICES, "product_id": Table.PRODUCTS},
        checks=positive_checks("quantity", "unit_price", "line_amount"),
    ),
    Table.DATE_DIM: TableRules(
        row_key="date_id",
        keys=unique("date_id", "full_date"),
        checks=date_floor_check("full_date"),
    ),
    Table.CUSTOMER_DIM: TableRules(
        row_key="customer_id",
        keys=unique("customer_id"),
        checks=date_floor_check("first_invoice_date"),
    ),
    Table.PRODUCT_DIM: TableRules(
        row_key="product_id", keys=unique("product_id", "stock_code")
    ),
    Table.FACT: TableRules(
        row_key="transaction_id",
        keys=unique("transaction_id"),
        parents={
            "customer_id": Table.CUSTOMER_DIM,
            "product_id": Table.PRODUCT_DIM,
            "date_id": Table.DATE_DIM,
        },
        checks=positive_checks("quantity", "unit_price", "revenue"),
    ),
}
