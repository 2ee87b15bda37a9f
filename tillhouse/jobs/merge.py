"""Incrementally merge a batch into existing tables, matching a full rebuild but with stable keys.

Merges are idempotent, and earlier batches are never cleaned again. Reads of large tables are pruned
to the files that may contain the batch's invoices. Unlike a refresh, a merge does not fail on bad rows
or invoices with conflicting customers: it quarantines them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tillhouse.analytics.products import description_observations, description_versions
from tillhouse.functions.dates import date_key, utc_now
from tillhouse.functions.money import line_amount
from tillhouse.jobs import build
from tillhouse.jobs.changes import merge_table, write_changes
from tillhouse.jobs.findings import log_bad_rows
from tillhouse.jobs.landing import append_workbooks
from tillhouse.jobs.refresh import name_tables, validate
from tillhouse.operators.frames import small_frame, union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.plans import cleaning, normalised, star
from tillhouse.plans.rules import STORED_LINE_KEY
from tillhouse.schemas import LINEAGE_COLUMNS, TYPED_FIELDS, Table
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import run_concurrently
from tillhouse.sources.store import Transaction, Snapshot, TableStore
from tillhouse.sources.workbooks import Workbooks


@dataclass(frozen=True)
class AffectedInvoices:
    """Invoices for which a batch inserted or updated at least one clean row."""

    numbers: DataFrame
    """Distinct `invoice_no` values."""

    rows: DataFrame
    """All clean rows for these invoices, both existing and new."""

    headers: DataFrame
    """Rebuilt headers, excluding invoices with conflicting customers."""


def merge_load(store: TableStore, raw: DataFrame) -> Snapshot:
    """Merge landing rows into the ten warehouse tables, validate them and publish them atomically.

    The initial load creates the tables.
    """
    with scratch_scope(store.spark), store.transaction() as txn:
        merge_rows(txn, raw)
    return name_tables(store)


def merge_workbooks(store: TableStore, workbooks: Workbooks) -> Snapshot:
    """Ingest new or modified workbooks and merge their rows in a single transaction."""
    with scratch_scope(store.spark), store.transaction() as txn:
        seen_files = (
            txn.read(Table.SEEN_FILES)
            if Table.SEEN_FILES in txn
            else workbooks.files.limit(0)
        )
        landed = append_workbooks(txn, workbooks.without(seen_files))
        merge_rows(txn, landed if Table.STAGING in txn else txn.read(Table.LANDING))
    return name_tables(store)


def merge_rows(txn: Transaction, raw: DataFrame) -> None:
    """Merge landing rows into the ten warehouse tables in an open transaction and validate them."""
    if Table.STAGING in txn:
        _merge_layers(txn, merge_staging(txn, raw))
    else:
        cleaned = build.write_staging(txn, raw)
        build.write_summaries(txn, cleaned)
        build.write_layers(txn, cleaned)
    validate(txn)
    for table in txn:
        txn.compact(table)


def filter_changed_rows(merged: DataFrame) -> DataFrame:
    """Return the rows inserted or updated by a merge."""
    return merged.filter(col("action") != "unchanged")


def merge_staging(txn: Transaction, raw: DataFrame) -> DataFrame:
    """Upsert the batch's clean rows into staging and return the full table with an `action` column.

    An existing row is `updated` only if the incoming duplicate's lineage sorts first.
    """
    batch, bad_rows = run_concurrently(
        txn.spark,
        lambda: materialize(cleaning.clean_rows(raw)),
        lambda: txn.upsert(
            Table.FAULTY_ROWS, cleaning.fatal_rows(raw), on=LINEAGE_COLUMNS
        ),
    )
    log_bad_rows(txn, Table.FAULTY_ROWS, bad_rows)

    lineage = struct(*cleaning.DEDUP_ORDER)
    existing = txn.matching(Table.STAGING, batch.select("invoice_no").distinct())
    joined = batch.join(
        existing.select(*TYPED_FIELDS, lineage.alias("old")), list(TYPED_FIELDS), "left"
    )

    is_new = col("old").isNull()
    changes = materialize(joined.filter(is_new | (lineage < col("old"))))
    rows_by_action = {
        "inserted": changes.filter(is_new),
        "updated": changes.filter(~is_new),
    }
    return write_changes(
        txn,
        Table.STAGING,
        rows_by_action["updated"].select(*TYPED_FIELDS),
        rows_by_action,
    )


def merge_invoices(txn: Transaction, staged: DataFrame) -> AffectedInvoices:
    """Rebuild the headers of the invoices affected by `merge_staging`.

    A late-arriving row may move an invoice's timestamp earlier or add a second customer.
    """
    invoice_numbers = materialize(
        filter_changed_rows(staged).select("invoice_no").distinct()
    )
    return rebuild_invoices(
        txn, invoice_numbers, materialize(txn.matching(Table.STAGING, invoice_numbers))
    )


def rebuild_invoices(
    txn: Transaction, invoice_numbers: DataFrame, rows: DataFrame
) -> AffectedInvoices:
    """Replace the headers and conflict records of the given invoices, using all their clean rows."""
    summaries = materialize(normalised.summarise_invoices(rows))

    def replace_rows(table: str, new_rows: DataFrame) -> DataFrame:
        txn.delete(table, invoice_numbers)
        return txn.append(table, new_rows)

    headers, conflicts = run_concurrently(
        txn.spark,
        lambda: replace_rows(Table.INVOICES, normalised.valid_invoices(summaries)),
        lambda: replace_rows(
            Table.INVOICE_CONFLICTS, normalised.invoice_conflicts(rows, summaries)
        ),
    )
    log_bad_rows(txn, Table.INVOICE_CONFLICTS, conflicts)
    return AffectedInvoices(invoice_numbers, rows, headers)


def merge_product_dim(txn: Transaction, rows: DataFrame) -> DataFrame:
    """Merge new valid or clean rows into the product dimension and return it with an `action` column."""
    latest_sales = normalised.latest_sales(
        union_by_name([txn.read(Table.LATEST_SALES), rows])
    )
    return merge_table(
        txn,
        Table.PRODUCT_DIM,
        wanted=txn.replace(Table.LATEST_SALES, latest_sales).drop("invoice_ts"),
        on=["stock_code"],
        watched=["product_description"],
        surrogate_key="product_id",
    )


def merge_customer_dim(
    txn: Transaction, staged: DataFrame, invoices: AffectedInvoices
) -> DataFrame:
    """Recompute the customers on affected invoices and return the dimension with an `action` column."""
    customers = materialize(invoices.rows.select("customer_id").distinct())
    new_pairs = normalised.customer_countries(
        staged.filter(col("action") == "inserted")
    )
    existing_pairs = txn.matching(Table.CUSTOMER_COUNTRIES, customers)
    merged_pairs = normalised.merge_customer_countries(
        union_by_name([existing_pairs, new_pairs])
    )

    # A replaced lineage value cannot be retracted from a min aggregate, so recompute these few customers.
    updated_ids = (
        staged.filter(col("action") == "updated").select("customer_id").distinct()
    )
    recomputed_pairs = normalised.customer_countries(
        _lookup_customer_history(staged, updated_ids)
    )
    pairs = union_by_name(
        [merged_pairs.join(updated_ids, "customer_id", "left_anti"), recomputed_pairs]
    )

    # Late-arriving rows can only move a first purchase earlier, unless they cause an invoice conflict.
    conflicting_ids = (
        txn.fresh(Table.INVOICE_CONFLICTS).select("customer_id").distinct()
    )
    conflict_free = txn.matching(Table.CUSTOMER_DIM, customers).join(
        conflicting_ids, "customer_id", "left_anti"
    )
    purchases = [
        conflict_free.select(
            "customer_id",
            col("first_invoice_date").cast("timestamp_ntz").alias("invoice_ts"),
        ),
        _lookup_customer_history(txn.read(Table.INVOICES), conflicting_ids),
        invoices.headers,
    ]

    countries = normalised.primary_countries(
        txn.upsert(Table.CUSTOMER_COUNTRIES, pairs, ["customer_id"])
    )
    return merge_table(
        txn,
        Table.CUSTOMER_DIM,
        wanted=star.build_customer_dim(countries, union_by_name(purchases)),
        on=["customer_id"],
        watched=["country_name", "first_invoice_date"],
        scope=customers,
    )


def merge_fact(txn: Transaction, invoices: AffectedInvoices) -> DataFrame:
    """Recompute fact rows for affected invoices and return the full table with an `action` column.

    The product dimension must be merged first.
    """
    products = txn.read(Table.PRODUCT_DIM).select("stock_code", "product_id")
    headers = invoices.headers.select(
        "invoice_no", "customer_id", date_key("invoice_ts").alias("date_id")
    )
    lines = lookup_join(
        normalised.deduplicate_lines(invoices.rows), products, ["stock_code"]
    ).drop("stock_code")
    return merge_table(
        txn,
        Table.FACT,
        wanted=lookup_join(lines, headers, ["invoice_no"]).withColumn(
            "revenue", line_amount()
        ),
        on=STORED_LINE_KEY,
        watched=["date_id"],
        scope=invoices.numbers,
        surrogate_key="transaction_id",
        verb="redated",
    )


def merge_description_history(txn: Transaction, rows: DataFrame) -> DataFrame:
    """Create or update the product description history from valid rows and return it.

    A late-arriving row can split a version in two, so every observation is retained. Each stock code's
    history is recomputed from its earliest new observation onwards. Before that cutoff, the existing
    versions are used in place of the observations.
    """
    observations = description_observations(rows)
    if Table.DESCRIPTION_SIGHTINGS not in txn:
        txn.clear(
            Table.DESCRIPTION_SIGHTINGS, observations.schema, layout=["invoice_ts"]
        )
    observations = txn.append(Table.DESCRIPTION_SIGHTINGS, observations)
    if Table.DESCRIPTION_HISTORY in txn:
        cutoffs = materialize(
            observations.groupBy("stock_code").agg(F.min("invoice_ts").alias("cut"))
        )
        versions = txn.read(Table.DESCRIPTION_HISTORY).withColumnRenamed(
            "valid_from", "invoice_ts"
        )
        is_before_cutoff = col("invoice_ts") < col("cut")
        prior_versions = lookup_join(versions, cutoffs, ["stock_code"]).filter(
            is_before_cutoff
        )
        # Observations are clustered by time, so the scan skips those before the earliest cutoff.
        (min_cutoff,) = cutoffs.agg(F.min("cut").cast("string")).first()
        is_recent = col("invoice_ts") >= lit(min_cutoff).cast("timestamp_ntz")
        recent = txn.read(Table.DESCRIPTION_SIGHTINGS).filter(is_recent)
        to_reprocess = lookup_join(recent, cutoffs, ["stock_code"]).filter(
            ~is_before_cutoff
        )
        observations = description_observations(
            union_by_name([prior_versions, to_reprocess])
        )
    txn.upsert(
        Table.DESCRIPTION_HISTORY, description_versions(observations), ["stock_code"]
    )
    return txn.read(Table.DESCRIPTION_HISTORY)


def _merge_layers(txn: Transaction, staged: DataFrame) -> None:
    invoices, _ = run_concurrently(
        txn.spark,
        lambda: merge_invoices(txn, staged),
        lambda: merge_product_dim(txn, filter_changed_rows(staged)),
    )
    ts_bounds = [
        (str(bound),) for bound in txn.extent(Table.INVOICES, "invoice_ts") if bound
    ]
    date_dim = star.build_date_dim(
        small_frame(txn.spark, ts_bounds, "invoice_ts string"), utc_now()
    )
    run_concurrently(
        txn.spark,
        lambda: _merge_customer_tables(txn, staged, invoices),
        lambda: _merge_line_tables(txn, invoices),
        lambda: txn.replace(Table.PRODUCTS, txn.read(Table.PRODUCT_DIM)),
        lambda: txn.replace(Table.DATE_DIM, date_dim),
    )


def _merge_customer_tables(
    txn: Transaction, staged: DataFrame, invoices: AffectedInvoices
) -> None:
    merge_customer_dim(txn, staged, invoices)
    countries = merge_table(
        txn,
        Table.COUNTRIES,
        wanted=normalised.country_names(txn.read(Table.CUSTOMER_COUNTRIES)),
        on=["country_name"],
        watched=LINEAGE_COLUMNS,
        surrogate_key="country_id",
    )
    build.write_customers(txn, countries)


def _merge_line_tables(txn: Transaction, invoices: AffectedInvoices) -> None:
    run_concurrently(
        txn.spark,
        lambda: merge_fact(txn, invoices),
        lambda: txn.delete(Table.INVOICE_LINES, invoices.numbers),
    )
    txn.append(
        Table.INVOICE_LINES,
        star.fact_to_invoice_lines(txn.matching(Table.FACT, invoices.numbers)),
    )


def _lookup_customer_history(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Filter a table clustered by invoice to the given customers, skipping the scan if there are none."""
    if customers.isEmpty():
        return df.limit(0)
    # Materializing the customers provides size statistics. If they can be broadcast, no shuffle is needed.
    return lookup_join(df, materialize(customers), ["customer_id"], "left_semi")
