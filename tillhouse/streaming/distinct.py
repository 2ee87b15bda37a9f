"""Streaming deduplication that tolerates skew from heavily duplicated rows."""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.session import register_pickle_by_value


def deduplicate_stream(
    stream: DataFrame, parts: Sequence[Sequence[str]] = ()
) -> DataFrame:
    """Emit each distinct row once, no matter how late its duplicates arrive.

    Unlike the batch operator, streaming `dropDuplicates` has no partial aggregation before its shuffle,
    and would send all duplicates of a row to one task. Rows are therefore deduplicated map-side first.

    With `parts`, each row is first expanded into one row per column group, with the other columns null.
    Unlike a union of projections, this evaluates the stream only once.
    """
    return stream.mapInArrow(
        partial(_deduplicate_batches, parts or [stream.columns]), stream.schema
    ).dropDuplicates()


def _deduplicate_batches(
    parts: Sequence[Sequence[str]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for subset in parts:
            rows = (
                pa.table(batch).group_by(list(subset), use_threads=False).aggregate([])
            )
            columns = [
                (
                    rows[field.name]
                    if field.name in subset
                    else pa.nulls(len(rows), field.type)
                )
                for field in batch.schema
            ]
            yield from pa.table(columns, batch.column_names).to_batches()


register_pickle_by_value(__name__)
