"""Test the table store and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pytest

from tests.support.compare import collect_sorted_rows
from tillhouse.scratch import materialize, scratch_scope, shared_root
from tillhouse.session import session_settings
from tillhouse.sources.store import WRITES_PER_COMPACTION, MissingTable, TableStore


def numbers(spark, start, end, label="old", files=1):
    return spark.range(start, end, numPartitions=files).selectExpr(
        "id", f"'{label}' AS label"
    )


def local_files(df) -> set[Path]:
    return {Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()}


def test_changes_are_invisible_until_all_are_committed(spark, store):
    store.publish({"a.one": numbers(spark, 0, 1)})
    original_df = store.read("a.one")
    with store.transaction() as txn:
        txn.replace("a.one", numbers(spark, 0, 2))
        txn.replace("b.two", numbers(spark, 0, 3))
        assert (list(store.snapshot()), store.read("a.one").count()) == (["a.one"], 1)
    reopened_store = TableStore(spark, store.root)
    assert [
        reopened_store.read(name).count() for name in reopened_store.snapshot()
    ] == [2, 3]
    assert original_df.count() == 1


def test_failed_transaction_removes_only_its_own_files(spark, store):
    store.publish({"a.one": numbers(spark, 0, 4)})
    original_files = set(Path(store.root).rglob("*.parquet"))
    with pytest.raises(ZeroDivisionError), store.transaction() as txn:
        txn.upsert("a.one", numbers(spark, 2, 6, "new"), ["id"])
        raise ZeroDivisionError
    assert set(Path(store.root).rglob("*.parquet")) == original_files
    assert collect_sorted_rows(store.read("a.one")) == [(n, "old") for n in range(4)]


def test_transaction_fails_on_concurrent_commit(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as slow_txn:
        slow_txn.replace("a.one", numbers(spark, 0, 1, "slow"))
        store.publish({"a.one": numbers(spark, 0, 1, "fast")})
    assert collect_sorted_rows(store.read("a.one")) == [(0, "fast")]


def test_only_files_with_a_matching_row_are_rewritten(spark, store):
    original_files = local_files(
        store.publish({"a.one": numbers(spark, 0, 40, files=4)}).read("a.one")
    )
    with store.transaction() as txn:
        txn.upsert("a.one", numbers(spark, 38, 42, "new"), ["id"])
    assert len(original_files & local_files(store.read("a.one"))) == 3
    with store.transaction() as txn:
        txn.delete("a.one", spark.range(0, 12))
    assert len(original_files & local_files(store.read("a.one"))) == 1
    assert collect_sorted_rows(store.read("a.one")) == [
        (n, "old" if n < 38 else "new") for n in range(12, 42)
    ]
    all_files = set(Path(store.root).rglob("*.parquet"))
    unused_files = {
        Path(urlparse(row.path).path) for row in store.unused_files().collect()
    }
    assert original_files <= all_files and unused_files == all_files - local_files(
        store.read("a.one")
    )


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_key_lookup_on_clustered_table_prunes_files(spark, store, kind):
    df = spark.range(100, 200).selectExpr(f"CAST(id AS {kind}) AS key")
    with session_settings(
        spark, {"spark.sql.files.maxRecordsPerFile": "10"}
    ), store.transaction() as txn:
        txn.replace("a.one", df.repartition(3), layout=["key"])
    keys_df = (
        spark.range(300)
        .filter("id IN (7, 100, 139, 140, 145, 250)")
        .selectExpr(f"CAST(id AS {kind}) AS key")
    )
    matched_df = store.snapshot().matching("a.one", keys_df)
    assert [int(key) for (key,) in collect_sorted_rows(matched_df)] == [
        100,
        139,
        140,
        145,
    ] and len(matched_df.inputFiles()) == 3
    assert [int(bound) for bound in store.snapshot().extent("a.one", "key")] == [
        100,
        199,
    ]


def test_table_derived_from_clustered_table_keeps_narrow_file_key_ranges(spark, store):
    with store.transaction() as txn:
        with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
            source_df = txn.replace("a.one", numbers(spark, 0, 400), layout=["id"])
        txn.clear("a.two", source_df.schema, layout=["id"])
        txn.append("a.two", source_df, laid_out=True)
    matched_df = store.snapshot().matching("a.two", spark.range(205, 206))
    assert collect_sorted_rows(
        spark.read.parquet(*map(str, local_files(matched_df))), "id"
    ) == list(zip(range(200, 210)))


def test_key_ranges_reflect_every_write_in_a_transaction(spark, store):
    with store.transaction() as txn:
        txn.replace("a.one", numbers(spark, 500, 600), layout=["id"])
        txn.replace("a.one", numbers(spark, 0, 10), layout=["id"])
        assert txn.extent("a.one", "id") == (0, 9)
        txn.append("a.one", numbers(spark, 10, 20))
        txn.delete("a.one", spark.range(15, 20))
        txn.append("a.one", numbers(spark, -5, 0))
    assert store.snapshot().extent("a.one", "id") == (-5, 14)
    assert collect_sorted_rows(
        store.snapshot().matching("a.one", spark.range(-9, 600, 4)), "id"
    ) == list(zip(range(-5, 15, 4)))


def test_compaction_limits_path_count_across_many_small_writes(spark, store):
    for i in range(2 * WRITES_PER_COMPACTION + 4):
        with store.transaction() as txn:
            txn.append("a.one", numbers(spark, i, i + 1))
            txn.compact("a.one")
        assert len(txn.paths("a.one")) <= WRITES_PER_COMPACTION + 1
    assert collect_sorted_rows(store.read("a.one"), "id") == list(zip(range(i + 1)))


def test_snapshot_returns_latest_commit(store):
    for version in range(1, 21):
        with store.transaction() as txn:
            txn.notes["number"] = version
        assert (store.snapshot().version, store.snapshot().notes) == (
            version,
            {"number": version},
        )


def test_missing_table_invalid_name_and_schema_mismatch_raise_errors(spark, store):
    with pytest.raises(MissingTable):
        store.read("a.absent")
    for name in ("plain", "a.b.c", "a./../b"):
        with pytest.raises(ValueError, match="schema.table"):
            store.publish({name: spark.range(1)})
    with pytest.raises(ValueError, match="columns"), store.transaction() as txn:
        txn.clear("a.one", "id string")
        txn.append("a.one", spark.range(1))


def test_scratch_tables_use_shared_root_and_are_deleted_on_scope_exit(spark):
    (unscoped_file,) = local_files(materialize(numbers(spark, 0, 1)))
    with scratch_scope(spark):
        (scoped_file,) = local_files(materialize(numbers(spark, 0, 1)))
        assert scoped_file.exists() and scoped_file.is_relative_to(
            urlparse(shared_root(spark)).path
        )
    assert unscoped_file.exists() and not scoped_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_never_falls_back_to_local_directory_on_a_cluster(master):
    mock_sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=mock_sc, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=mock_sc, conf={}))
