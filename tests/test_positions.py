"""Test finding and deleting stored rows without shuffling them."""

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.plans import (
    NO_BROADCASTS,
    capture_parquet_writes,
    count_column_shuffles,
)
from tillhouse.operators import positions
from tillhouse.session import one_file_per_task, session_settings


@pytest.mark.parametrize("layout", [(), ["key"]])
@pytest.mark.parametrize("on", [["key"], ["key", "id"]])
def test_only_keys_are_shuffled_to_find_and_delete_rows(
    spark, store, monkeypatch, layout, on
):
    monkeypatch.setattr(positions, "FEW_ROWS", 0)
    df = spark.range(6000, numPartitions=2).selectExpr(
        "nullif(id DIV 5, 7) AS key", "id", "string(id) AS payload"
    )
    keys_df = df.filter("key % 3 = 0 OR key IS NULL").select(*on)
    with session_settings(spark, NO_BROADCASTS), store.transaction() as txn:
        txn.replace("a.one", df, layout)
        matched_df = txn.matching("a.one", keys_df)
        written_dfs = capture_parquet_writes(monkeypatch)
        txn.delete("a.one", keys_df)
        assert count_column_shuffles("payload", [matched_df, *written_dfs]) == 0
    assert collect_sorted_rows(matched_df, "id") == [
        (n,) for n in range(6000) if n // 5 % 3 == 0
    ]
    assert collect_sorted_rows(store.read("a.one"), "id") == [
        (n,) for n in range(6000) if n // 5 % 3
    ]


def test_match_and_delete_are_correct_when_row_positions_exceed_broadcast_limit(
    spark, store, monkeypatch
):
    monkeypatch.setattr(positions, "FEW_ROWS", 0)
    monkeypatch.setattr(positions, "BROADCAST_BLOCKS", 4)
    with store.transaction() as txn:
        txn.replace("a.one", spark.range(6000, numPartitions=3))
        assert txn.matching("a.one", spark.range(0, 6000, 2)).count() == 3000
        txn.delete("a.one", spark.range(0, 6000, 2))
    assert len(txn.paths("a.one")) == 2
    assert collect_sorted_rows(store.read("a.one")) == list(zip(range(1, 6000, 2)))


def test_one_file_per_task_stays_active_until_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.files.openCostInBytes"
    original_conf = spark.conf.getAll
    first_context = one_file_per_task(spark)
    second_context = one_file_per_task(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        )
    assert spark.conf.getAll == original_conf
