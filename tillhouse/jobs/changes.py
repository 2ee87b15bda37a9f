"""SQL MERGE-style inserts, updates and deletes on a stored table."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tillhouse.operators.filters import all_of
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.numbering import number_rows
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.store import Transaction


def merge_table(
    txn: Transaction,
    table: str,
    wanted: DataFrame,
    on: Sequence[str],
    watched: Sequence[str],
    scope: DataFrame | None = None,
    surrogate_key: str | None = None,
    verb: str = "updated",
) -> DataFrame:
    """Upsert `wanted` into the table and delete target rows that are missing from it.

    If `scope` is given, only target rows matching it are considered. Rows are matched on the `on`
    keys, and only changed rows are written. A matched row keeps its `surrogate_key`; new rows get
    sequential keys, ordered by `on`, starting after the highest key ever stored.

    Returns the full table with an `action` column: `inserted`, the value of `verb` if a `watched`
    column has changed, or `unchanged`.
    """
    target = txn.read(table)
    scoped_target = target if scope is None else txn.matching(table, scope)

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        non_key_cols = (
            col(name).alias(f"{prefix}_{name}") for name in df.columns if name not in on
        )
        return df.select(*on, lit(True).alias(prefix), *non_key_cols)

    def has_changed(columns: Sequence[str]) -> Column:
        equality_checks = (
            col(f"new_{name}").eqNullSafe(col(f"old_{name}"))
            for name in columns
            if name not in on
        )
        return ~all_of([lit(True), *equality_checks])

    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "removed")
        .when(has_changed(watched), verb)
        .when(has_changed(wanted.columns), "unchanged")
    )
    value_cols = [
        col(f"old_{name}" if name == surrogate_key else f"new_{name}").alias(name)
        for name in target.columns
        if name not in on
    ]
    joined = prefix_columns(wanted, "new").join(
        prefix_columns(scoped_target, "old"), list(on), "full"
    )
    classified = joined.select(*on, *value_cols, action.alias("action"))
    changes = materialize(classified.dropna(subset=["action"]))

    rows_by_action = {
        name: changes.filter(col("action") == name).drop("action")
        for name in ("inserted", verb, "unchanged")
    }
    if surrogate_key:
        # Persist a high-water mark so the highest key is not reused after its row is deleted.
        metadata_key = f"{table}.highest_key"
        txn.notes[metadata_key] = max(
            txn.notes.get(metadata_key, 0), txn.extent(table, surrogate_key)[1] or 0
        )
        new_rows = rows_by_action["inserted"].drop(surrogate_key)
        rows_by_action["inserted"] = number_rows(
            new_rows, surrogate_key, on, start=txn.notes[metadata_key] + 1
        )
    delete_keys = changes.filter(col("action") != "inserted").select(*on)
    return write_changes(txn, table, delete_keys, rows_by_action)


def write_changes(
    txn: Transaction,
    table: str,
    delete_keys: DataFrame,
    rows_by_action: Mapping[str, DataFrame],
) -> DataFrame:
    """Delete rows matching `delete_keys`, append `rows_by_action`, and return the table with `action`.

    Each action's rows are written to separate files, so labelling the full table needs no join.
    """
    if not delete_keys.isEmpty():
        txn.delete(table, delete_keys)
    unchanged_rows = txn.read(table)

    def append_rows(df: DataFrame) -> DataFrame:
        return (
            unchanged_rows.limit(0)
            if df.isEmpty()
            else txn.append(table, df.select(*unchanged_rows.columns))
        )

    appended = run_concurrently(
        txn.spark, *(partial(append_rows, df) for df in rows_by_action.values())
    )
    labelled_dfs = [("unchanged", unchanged_rows), *zip(rows_by_action, appended)]
    return union_by_name(
        df.withColumn("action", lit(action)) for action, df in labelled_dfs
    )
