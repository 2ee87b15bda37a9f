"""Helpers for mapping Python functions over partitions and materializing expensive intermediate results."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.scratch import materialize
from tillhouse.session import session_settings

BATCH_ROWS = 1024
BATCH_BYTES = 4 << 20

Rows = Iterable[tuple]


def map_rows(df: DataFrame, func: Callable[[Rows], Rows], schema: str) -> DataFrame:
    """Stream each partition's rows, as tuples, through `func`.

    Rows are transferred in bounded Arrow batches, so task memory grows only with what `func` retains.
    """
    pa_schema = arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: rows_to_batches(func(batches_to_rows(batches)), pa_schema),
        schema,
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema. Requires a session, so call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(schema))


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting up to `BATCH_ROWS` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, BATCH_ROWS).columns
                )
            )


def rows_to_batches(rows: Rows, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Buffer rows into Arrow batches, flushing when `BATCH_ROWS` or `BATCH_BYTES` is reached."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(
            len(value) for value in row if isinstance(value, (bytes, str, list))
        )
        if len(buffer) == BATCH_ROWS or buffered_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def rows_to_table(rows: Rows, schema: pa.Schema) -> pa.Table:
    """Collect one group's rows into an Arrow table. The group must fit in memory."""
    return pa.Table.from_batches(rows_to_batches(rows, schema), schema)


def materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared scratch directory and clean up its intermediate shuffle files."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)
