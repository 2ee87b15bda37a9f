"""Tests for JDBC table reads and writes, using an embedded in-process database."""

from datetime import datetime
from types import SimpleNamespace

import pytest

from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.rows import LEDGER, make_df, make_landing_row
from tillhouse.session import session_settings
from tillhouse.sources.database import ROW_ID, URL_SETTING, Database


@pytest.fixture
def database(spark) -> Database:
    return Database.from_session(spark)


def test_replace_and_append_preserve_all_values(spark, database):
    edge_cases = [
        make_landing_row(
            invoice=None,
            stock_code="",
            description="\U0001f381 'x'\n" * 9000,
            country=" é ",
        ),
        make_landing_row(_loaded_at=datetime(2020, 9, 27, 2, 30, 0, 999_999)),
        *(
            make_landing_row(_loaded_at=datetime(2021, 4, day, hour, 30))
            for day, hour in [(3, 13), (3, 14), (4, 2)]
        ),
    ]
    database.replace("kept", make_df(spark, LEDGER))
    database.replace("kept", make_df(spark, edge_cases))
    database.append("kept", make_df(spark, edge_cases + LEDGER))
    assert collect_sorted_rows(database.read("kept")) == sort_rows(
        edge_cases + edge_cases + LEDGER
    )
    assert database.read("kept").rdd.getNumPartitions() == database.connections


def test_external_table_without_numeric_columns_is_read_in_partitions(database):
    database._execute("CREATE TABLE theirs (name VARCHAR(9), seen TIMESTAMP)")
    database._execute(
        "INSERT INTO theirs VALUES ('a', '2021-01-02 03:04:05.000006'), ('bc', NULL), (NULL, NULL)"
    )
    df = database.read("theirs")
    assert collect_sorted_rows(df) == [
        (None, None),
        ("a", datetime(2021, 1, 2, 3, 4, 5, 6)),
        ("bc", None),
    ]
    assert df.selectExpr("spark_partition_id()").distinct().count() == 2


def test_task_retry_does_not_duplicate_committed_rows(spark, database, monkeypatch):
    original_insert = database._insert

    def insert_with_simulated_retry(table, df):
        monkeypatch.undo()
        original_insert(table, df.filter(f"{ROW_ID} <= 5"))
        original_insert(table, df)

    monkeypatch.setattr(database, "_insert", insert_with_simulated_retry)
    database.replace("retried", make_df(spark, LEDGER).coalesce(1))
    assert collect_sorted_rows(database.read("retried")) == sort_rows(LEDGER)


def test_jdbc_url_is_configurable_and_required_on_a_cluster(spark):
    with session_settings(spark, {URL_SETTING: "jdbc:derby:memory:elsewhere"}):
        assert Database.from_session(spark).url == "jdbc:derby:memory:elsewhere"
    with pytest.raises(RuntimeError, match=URL_SETTING):
        Database.from_session(
            SimpleNamespace(conf={}, sparkContext=SimpleNamespace(master="yarn"))
        )
