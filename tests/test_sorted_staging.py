"""Test cleaning and sorting the staging table with a single shuffle."""

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.rows import LEDGER, make_df, random_landing_rows
from tillhouse.operators import sizing
from tillhouse.plans.cleaning import clean_rows, sorted_clean_rows


@pytest.mark.parametrize("hot_rows", [0, 4, sizing.HOT_KEY_ROWS])
def test_sorted_rows_match_clean_rows_regardless_of_hot_key_threshold(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(sizing, "HOT_KEY_ROWS", hot_rows)
    raw_df = make_df(spark, LEDGER + random_landing_rows(2, range(60), faulty=True))
    sorted_df = sorted_clean_rows(raw_df)
    assert collect_sorted_rows(sorted_df) == collect_sorted_rows(clean_rows(raw_df))
    partition_invoice_pairs = sorted_df.selectExpr(
        "spark_partition_id()", "invoice_no"
    ).collect()
    assert partition_invoice_pairs == sorted(partition_invoice_pairs)
