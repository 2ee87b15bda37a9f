"""Exactly-once streaming sink that commits each micro-batch to a table store."""

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.scratch import scratch_scope
from tillhouse.session import is_local, session_settings
from tillhouse.sources.store import Transaction, TableStore

# There is no watermark, so state is never evicted and must be able to grow beyond the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config at startup, so queries must not start concurrently.
_start_lock = threading.Lock()


def start_stream(
    stream: DataFrame,
    store: TableStore,
    name: str,
    schemas: Mapping[str, StructType | str],
    apply_batch: Callable[[Transaction, DataFrame], object],
    interval: str | None,
    cluster_keys: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that passes new and updated rows to `apply_batch`, one transaction per micro-batch.

    Missing tables in `schemas` are created empty. The batch ID is committed atomically with the data,
    so a batch that is replayed after a crash is not applied twice. With a trigger `interval` such as
    `1 minute` the query keeps running; otherwise it processes all available data and stops.

    A table in `cluster_keys` is clustered by the given column, so a batch reads only the files for its keys.
    Small files written by the batches are compacted periodically.
    """
    last_batch_key = f"{name}.last_batch"
    if not set(schemas) <= set(store.snapshot()):
        with store.transaction() as txn:
            for table in set(schemas) - set(txn):
                txn.clear(
                    table,
                    schemas[table],
                    (
                        [cluster_keys[table]]
                        if cluster_keys and table in cluster_keys
                        else ()
                    ),
                )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets the batch IDs and also assigns a new query ID.
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_query_id, last_batch_id = store.snapshot().notes.get(
            last_batch_key, (query_id, -1)
        )
        if query_id != last_query_id or batch_id - last_batch_id not in (0, 1):
            raise RuntimeError(
                f"The checkpoint of stream {name} does not belong to its tables"
            )
        if batch_id == last_batch_id:
            # Already committed, but Spark's state store advances only if the batch is evaluated.
            batch_df.write.save(format="noop", mode="append")
            return
        with scratch_scope(store.spark), store.transaction() as txn:
            apply_batch(txn, batch_df)
            for table in schemas:
                txn.compact(table)
            txn.notes[last_batch_key] = (query_id, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    with _start_lock, session_settings(store.spark, _state_settings(store.spark)):
        return writer.start(checkpointLocation=f"{store.root}/_streams/{name}")


def _state_settings(spark: SparkSession) -> dict[str, str]:
    if not is_local(spark):
        return _STATE_SETTINGS
    # Each partition commits its own RocksDB instance in every batch; one per core is enough in local mode.
    return _STATE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
