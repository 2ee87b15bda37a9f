"""Test building the fact table with a single sort."""

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.plans import (
    NO_BROADCASTS,
    capture_parquet_writes,
    count_column_shuffles,
)
from tests.support.rows import LEDGER, LOADED_AT, make_df, random_landing_rows
from tillhouse.operators import sizing
from tillhouse.plans import cleaning, normalised, star
from tillhouse.schemas import Table
from tillhouse.scratch import materialize
from tillhouse.session import session_settings


@pytest.fixture(scope="module")
def tables(spark):
    clean_df = materialize(
        cleaning.clean_rows(
            make_df(spark, LEDGER + random_landing_rows(1, range(60), faulty=True))
        )
    )
    return (
        clean_df,
        materialize(normalised.build_products(clean_df)),
        materialize(normalised.build_invoices(clean_df)),
    )


def test_line_items_are_shuffled_once(tables, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 20)
    written_dfs = capture_parquet_writes(monkeypatch)
    star.build_sorted_fact(*tables)
    assert count_column_shuffles("unit_price", written_dfs) == 1


def test_line_items_are_shuffled_once_when_products_cannot_be_broadcast(
    spark, tables, monkeypatch
):
    expected = collect_sorted_rows(star.build_star(tables[0], LOADED_AT)[Table.FACT])
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 20)
    written_dfs = capture_parquet_writes(monkeypatch)
    with session_settings(spark, NO_BROADCASTS):
        assert collect_sorted_rows(star.build_sorted_fact(*tables)) == expected
    assert count_column_shuffles("unit_price", written_dfs) == 1


@pytest.mark.parametrize("hot_rows", [0, 3, sizing.HOT_KEY_ROWS])
def test_fact_rows_and_keys_are_independent_of_hot_key_threshold(
    tables, monkeypatch, hot_rows
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(sizing, "HOT_KEY_ROWS", hot_rows)
    assert collect_sorted_rows(star.build_sorted_fact(*tables)) == collect_sorted_rows(
        star.build_star(tables[0], LOADED_AT)[Table.FACT]
    )
