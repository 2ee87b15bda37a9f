"""Apply corrected source files to the fact table, deleting sales that they no longer contain."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tillhouse.functions.money import AMOUNT_TYPE
from tillhouse.functions.parsing import blank_to_null
from tillhouse.jobs import merge
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.positions import semi_join, with_row_positions
from tillhouse.plans.cleaning import clean_rows
from tillhouse.plans.rules import STORED_LINE_KEY
from tillhouse.schemas import LINE_KEY, Table
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.store import TableStore


def apply_fact_corrections(store: TableStore, batch: DataFrame) -> DataFrame:
    """Replace the landing rows of each source file in `batch` and update the fact table to match.

    Only invoices referenced by a replaced or new row are recomputed. A sale is retained as long as any
    file contains it, retained lines keep their keys, and all tables are updated atomically.

    Returns one row per changed line: its `action`, its customer and date before and after, and its
    `revenue_change`. Reapplying the same batch is idempotent.
    """
    invoice_no = blank_to_null("invoice").alias("invoice_no")
    with store.transaction() as txn:
        replaced_rows = txn.matching(
            Table.LANDING, batch.select("_source_file").distinct()
        )
        upserted_rows = txn.upsert(Table.LANDING, batch, on=["_source_file"])
        invoice_keys = materialize(
            union_by_name([replaced_rows, upserted_rows])
            .select(invoice_no)
            .dropna()
            .distinct()
        )
        landing_rows = semi_join(
            with_row_positions(txn.read(Table.LANDING)).select("*", invoice_no),
            invoice_keys,
        )
        cleaned_rows = materialize(clean_rows(landing_rows))
        before = txn.matching(Table.FACT, invoice_keys)
        invoices, products = run_concurrently(
            store.spark,
            lambda: merge.rebuild_invoices(txn, invoice_keys, cleaned_rows),
            lambda: merge.merge_product_dim(txn, cleaned_rows),
        )
        merge.merge_fact(txn, invoices)
    return _diff_fact_lines(before, txn.matching(Table.FACT, invoice_keys), products)


def _diff_fact_lines(
    before: DataFrame, after: DataFrame, products: DataFrame
) -> DataFrame:
    def select_diff_columns(facts: DataFrame, alias: str) -> DataFrame:
        header = struct("customer_id", "date_id").alias(alias)
        return facts.select(*STORED_LINE_KEY, "revenue", header)

    old, new = col("old"), col("new")
    joined = select_diff_columns(before, "old").join(
        select_diff_columns(after, "new"), [*STORED_LINE_KEY, "revenue"], "full"
    )
    changed = lookup_join(
        joined.filter(~old.eqNullSafe(new)),
        products.select("product_id", "stock_code"),
        ["product_id"],
    )
    sign = new.isNotNull().cast("int") - old.isNotNull().cast("int")
    return changed.select(
        *LINE_KEY,
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
        .alias("action"),
        old["customer_id"].alias("customer_before"),
        old["date_id"].alias("date_id_before"),
        new["customer_id"].alias("customer_after"),
        new["date_id"].alias("date_id_after"),
        (col("revenue") * sign).cast(AMOUNT_TYPE).alias("revenue_change"),
    )
