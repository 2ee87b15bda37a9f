"""Tests for the refresh, merge, reload and export jobs."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support.compare import expected_rows, sort_rows, collect_sorted_rows
from tests.support.rows import (
    LEDGER,
    make_df,
    make_landing_row,
    random_invalid_legacy_layer,
    write_dataset,
)
from tillhouse.jobs import merge
from tillhouse.jobs.corrections import apply_fact_corrections
from tillhouse.jobs.legacy import import_legacy_fact
from tillhouse.plans import normalised
from tillhouse.queries import increments, inputs
from tillhouse.schemas import LINE_KEY, WAREHOUSE_TABLES, Table
from tillhouse.sources.datasets import read_legacy_layer
from tillhouse.sources.store import TableStore


def published_files(store: TableStore) -> dict[str, list[str]]:
    return {name: sorted(store.read(name).inputFiles()) for name in WAREHOUSE_TABLES}


def without_surrogate_keys(snapshot) -> dict[str, list[tuple]]:
    customers_df = normalised.with_country_names(
        snapshot.read(Table.CUSTOMERS), snapshot.read(Table.COUNTRIES)
    )
    stock_codes_df = snapshot.read(Table.PRODUCTS).select("product_id", "stock_code")
    tables = {name: snapshot.read(name) for name in WAREHOUSE_TABLES} | {
        Table.CUSTOMERS: customers_df
    }
    tables[Table.DATE_DIM] = tables[Table.DATE_DIM].drop("_loaded_at")
    tables |= {
        name: tables[name].join(stock_codes_df, "product_id")
        for name in (Table.FACT, Table.INVOICE_LINES)
    }
    surrogate_keys = "country_id", "product_id", "invoice_line_id", "transaction_id"
    return {
        name: collect_sorted_rows(df.drop(*surrogate_keys))
        for name, df in tables.items()
    }


def test_stored_fact_keys_match_star_schema_despite_invoice_conflicts(
    spark, store, tmp_path
):
    rows = [*LEDGER, make_landing_row(invoice="1001")]
    fact_df = merge.merge_load(store, make_df(spark, rows)).read(Table.FACT)
    assert collect_sorted_rows(fact_df) == collect_sorted_rows(
        inputs.build_marts(spark, write_dataset(tmp_path, invoice_raw=rows))[Table.FACT]
    )
    assert collect_sorted_rows(fact_df, "transaction_id")[0] > (1,)


def test_corrected_files_delete_update_and_insert_facts(spark, store):
    initial_rows = [
        make_landing_row(invoice="1"),
        make_landing_row(invoice="2"),
        make_landing_row(invoice="3", invoice_date="2021-02-01"),
    ]
    initial_rows += [
        make_landing_row(invoice="4", customer_id="8"),
        *(make_landing_row(invoice=n, _source_file="b.xlsx") for n in "234"),
    ]
    store.publish({Table.LANDING: make_df(spark, initial_rows)})
    original_keys = collect_sorted_rows(
        merge.merge_load(store, make_df(spark, initial_rows)).read(Table.FACT),
        "invoice_no",
        "transaction_id",
    )

    corrected_df = make_df(spark, [make_landing_row(invoice="1", quantity="2")])
    price = Decimal("2.5")
    assert collect_sorted_rows(apply_fact_corrections(store, corrected_df)) == [
        ("1", "A1", 1, price, "deleted", 7, 20210301, None, None, -price),
        ("1", "A1", 2, price, "inserted", None, None, 7, 20210301, 2 * price),
        ("3", "A1", 1, price, "updated", 7, 20210201, 7, 20210301, 0),
        ("4", "A1", 1, price, "inserted", None, None, 7, 20210301, price),
    ]
    fact_df = store.read(Table.FACT)
    assert (
        collect_sorted_rows(fact_df, "invoice_no", "transaction_id")[1:3]
        == original_keys[1:]
    )
    assert collect_sorted_rows(fact_df, "_source_file") == [
        ("a.xlsx",),
        *[("b.xlsx",)] * 3,
    ]
    assert (
        store.read(Table.INVOICE_CONFLICTS).isEmpty()
        and apply_fact_corrections(store, corrected_df).isEmpty()
    )


def test_corrections_match_diff_between_full_builds(spark, data_root, tmp_path):
    def load_expected_facts(folder) -> dict:
        return {
            tuple(row[name] for name in LINE_KEY): (
                row["customer_id"],
                int(f"{row['full_date']:%Y%m%d}"),
            )
            for row in expected_rows(folder, "sales")
        }

    source_dir = data_root / "sf0.01"
    initial_rows, incoming_rows = (
        list(zip(*pq.read_table(source_dir / f"{name}.parquet").to_pydict().values()))
        for name in ("invoice_raw", "invoice_raw_next")
    )
    replaced_files = {row[-1] for row in incoming_rows}
    reloaded_dir = write_dataset(
        tmp_path,
        invoice_raw=[row for row in initial_rows if row[-1] not in replaced_files]
        + incoming_rows,
    )
    before = load_expected_facts(source_dir)
    after = load_expected_facts(reloaded_dir)
    missing = (None, None)
    lines = (
        (*key, *before.get(key, missing), *after.get(key, missing))
        for key in before.keys() | after.keys()
    )
    actual_df = increments.fact_corrections(spark, source_dir).drop(
        "action", "revenue_change"
    )
    assert collect_sorted_rows(actual_df) == sort_rows(
        line for line in lines if line[4:6] != line[6:]
    )


def test_every_legacy_line_is_imported_or_quarantined(spark, store, tmp_path):
    layer = read_legacy_layer(
        spark, write_dataset(tmp_path, **random_invalid_legacy_layer(3))
    )
    fact_ids = collect_sorted_rows(import_legacy_fact(store, layer), "transaction_id")
    rejected_df = store.read(Table.REJECTED_LINES)
    assert fact_ids and sorted(
        fact_ids + collect_sorted_rows(rejected_df, "invoice_line_id")
    ) == list(zip(range(900)))
    assert len(set(collect_sorted_rows(rejected_df, "reason"))) == 8
