"""Append-only streams that ingest workbooks into the landing table and clean the raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs.landing import append_workbooks
from tillhouse.operators.frames import small_frame, union_by_name
from tillhouse.plans.cleaning import rejected_rows, valid_rows
from tillhouse.schemas import LANDING_SCHEMA, TYPED_FIELDS, Table
from tillhouse.sources.folders import find_workbooks, load_workbooks
from tillhouse.sources.store import Transaction, TableStore
from tillhouse.sources.workbooks import read_workbooks
from tillhouse.streaming.distinct import deduplicate_stream
from tillhouse.streaming.sink import start_stream

_LANDING_TABLES = {
    Table.LANDING: LANDING_SCHEMA,
    Table.SEEN_FILES: "file_name string, size_bytes bigint, sha256 string",
    Table.UNREADABLE_FILES: "file_name string, error string",
}


def clean_stream(raw: DataFrame) -> DataFrame:
    """Return the eight typed columns of valid rows, dropping duplicates no matter how late they arrive."""
    return deduplicate_stream(valid_rows(raw).select(*TYPED_FIELDS))


def start_landing(
    files: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append the sheet rows of incoming XLSX files to the landing table and record unreadable files."""

    def ingest_batch(txn: Transaction, batch_df: DataFrame) -> None:
        append_workbooks(txn, read_workbooks(batch_df))

    return start_stream(
        files, store, "landing", _LANDING_TABLES, ingest_batch, interval
    )


def start_folder_landing(
    inbox: str, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Ingest each new XLSX file found recursively under `inbox`, or record it as unreadable.

    File discovery matches the batch landing job, which Spark's file source cannot do. The stream is only
    a polling trigger: each micro-batch ingests the paths the store has not seen and commits them as seen.
    """
    spark = store.spark

    def ingest_new_files(txn: Transaction, _trigger_df: DataFrame) -> None:
        workbooks = {entry.name: entry for entry in find_workbooks(spark, inbox)}
        file_names_df = small_frame(spark, zip(workbooks), "file_name string")
        if new_files := file_names_df.join(
            txn.read(Table.SEEN_FILES), "file_name", "left_anti"
        ).collect():
            append_workbooks(
                txn,
                read_workbooks(
                    load_workbooks(spark, [workbooks[name] for (name,) in new_files])
                ),
            )

    trigger_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return start_stream(
        trigger_stream,
        store,
        "folder_landing",
        _LANDING_TABLES,
        ingest_new_files,
        interval,
    )


def start_cleaning(
    raw: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Clean incoming landing rows, appending valid and rejected rows to separate tables."""
    outputs = {
        Table.STREAMED_ROWS: clean_stream(raw),
        Table.STREAMED_REJECTS: rejected_rows(raw),
    }
    # Union both outputs into one stream, each in its own struct column, so that they commit atomically.
    columns = {table: table.replace(".", "_") for table in outputs}
    combined_df = union_by_name(
        df.select(struct("*").alias(columns[table])) for table, df in outputs.items()
    )

    def append_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_df.persist()
        try:
            for table, column in columns.items():
                txn.append(
                    table,
                    batch_df.filter(col(column).isNotNull()).select(f"{column}.*"),
                )
        finally:
            batch_df.unpersist()

    schemas = {table: df.schema for table, df in outputs.items()}
    return start_stream(combined_df, store, "cleaning", schemas, append_batch, interval)
