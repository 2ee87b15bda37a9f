"""Tests for the shuffle cost of table merges and for min/max file statistics."""

from tests.support.compare import collect_sorted_rows
from tests.support.plans import capture_parquet_writes, count_column_shuffles
from tillhouse.jobs.changes import merge_table


def test_merge_key_is_shuffled_once_per_side(spark, store, monkeypatch):
    with store.transaction() as txn:
        txn.replace(
            "a.one", spark.range(3).selectExpr("string(id) AS code", "0L AS size")
        )
        source_df = spark.range(1, 4).selectExpr("string(id) AS code", "id - 1 AS size")
        written_dfs = capture_parquet_writes(monkeypatch)
        merged_df = merge_table(txn, "a.one", source_df, on=["code"], watched=["size"])
    assert count_column_shuffles("code", written_dfs[:1]) == 2
    assert collect_sorted_rows(merged_df) == [
        ("1", 0, "unchanged"),
        ("2", 1, "updated"),
        ("3", 2, "inserted"),
    ]


def test_min_max_stats_are_computed_separately_for_string_and_numeric_columns(
    spark, store
):
    df = spark.range(30).selectExpr(
        "nullif(string(id % 12), '0') AS code", "nullif(id, 29) AS size"
    )
    with store.transaction() as txn:
        txn.replace("a.one", df, layout=["code", "size"])
    assert [store.snapshot().extent("a.one", name) for name in df.columns] == [
        ("1", "9"),
        (0, 28),
    ]
