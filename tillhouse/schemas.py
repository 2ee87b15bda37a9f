"""Column names, schemas and table names shared across jobs."""

# Invoice sheet headers in their expected order, mapped to landing column names.
HEADERS = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}

# Sales before this date are data entry errors.
DATE_FLOOR = "2000-01-01"

LINEAGE_COLUMNS = ("_loaded_at", "_source_file")
ORIGIN_COLUMNS = ("source_sheet", *LINEAGE_COLUMNS)

RAW_FIELDS = tuple(HEADERS.values())
RAW_COLUMNS = (*RAW_FIELDS, *ORIGIN_COLUMNS)

TYPED_FIELDS = (
    "invoice_no",
    "stock_code",
    "product_description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
)
CLEAN_COLUMNS = (*TYPED_FIELDS, *ORIGIN_COLUMNS)

# Deduplication key: clean rows that match on these columns are duplicates of the same invoice line.
LINE_KEY = ("invoice_no", "stock_code", "quantity", "unit_price")

PRODUCT_COLUMNS = ("product_id", "stock_code", "product_description", *LINEAGE_COLUMNS)
FACT_COLUMNS = (
    "transaction_id",
    "invoice_no",
    "customer_id",
    "product_id",
    "date_id",
    "quantity",
    "unit_price",
    "revenue",
    *LINEAGE_COLUMNS,
)

LINEAGE_SCHEMA = "_loaded_at timestamp_ntz, _source_file string"
RAW_SCHEMA = ", ".join(
    [*(f"{name} string" for name in (*RAW_FIELDS, "source_sheet")), LINEAGE_SCHEMA]
)
LANDING_SCHEMA = f"{RAW_SCHEMA}, other_columns array<struct<column_no:int,header:string,text:string>>"
WORKBOOK_SCHEMA = "file_name string, modified_at timestamp_ntz, file_bytes binary"


class Table:
    """Names of the stored tables, as `schema.table`."""

    LANDING = "raw.invoice_rows"
    SEEN_FILES = "raw.seen_files"

    STAGING = "staging.clean_rows"

    COUNTRIES = "ods.countries"
    CUSTOMERS = "ods.customers"
    PRODUCTS = "ods.products"
    INVOICES = "ods.invoices"
    INVOICE_LINES = "ods.invoice_lines"

    DATE_DIM = "marts.d_dates"
    CUSTOMER_DIM = "marts.d_customers"
    PRODUCT_DIM = "marts.d_products"
    FACT = "marts.f_transactions"
    DESCRIPTION_HISTORY = "marts.product_descriptions"

    # Aggregate state used to merge incremental loads without re-aggregating the full history.
    CUSTOMER_COUNTRIES = "state.customer_countries"
    LATEST_SALES = "state.latest_sales"
    DESCRIPTION_SIGHTINGS = "state.description_sightings"
    DAILY_SUMMARIES = "state.daily_summaries"

    REJECTED_ROWS = "quarantine.rejected_rows"
    FAULTY_ROWS = "quarantine.faulty_rows"
    INVOICE_CONFLICTS = "quarantine.invoice_conflicts"
    REJECTED_LINES = "quarantine.rejected_lines"

    SHEET_PROFILE = "reports.sheet_profile"
    UNREADABLE_FILES = "reports.unreadable_files"
    DISPUTED_INVOICES = "reports.disputed_invoices"
    AUDIT = "reports.audit"
    REFUSALS = "reports.refusals"
    EXPORT_SIZES = "reports.export_sizes"

    # Maintained by streaming queries.
    STREAMED_ROWS = "staging.streamed_rows"
    STREAMED_REJECTS = "quarantine.streamed_rejects"
    LIVE_DAILY_REVENUE = "live.daily_revenue"
    LIVE_CUSTOMER_COUNTRIES = "live.customer_countries"
    LIVE_CUSTOMERS = "live.customers"
    LIVE_INVOICES = "live.invoices"
    LIVE_CUSTOMER_MONTHS = "live.customer_months"
    LIVE_MONTHS = "live.monthly_metrics"


ODS_TABLES = (
    Table.COUNTRIES,
    Table.CUSTOMERS,
    Table.PRODUCTS,
    Table.INVOICES,
    Table.INVOICE_LINES,
)
MART_TABLES = (Table.DATE_DIM, Table.CUSTOMER_DIM, Table.PRODUCT_DIM, Table.FACT)
WAREHOUSE_TABLES = (Table.STAGING, *ODS_TABLES, *MART_TABLES)

# Warehouse tables that grow with sales volume. Their files are range-partitioned by the first column,
# and the store tracks per-file min/max statistics for all listed columns.
LAYOUTS = {
    Table.STAGING: ("invoice_no",),
    Table.INVOICES: ("invoice_no", "invoice_ts"),
    Table.INVOICE_LINES: ("invoice_no",),
    Table.FACT: ("invoice_no", "transaction_id"),
}
