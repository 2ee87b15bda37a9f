"""Exact and approximate data profiling."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from tillhouse.operators.sizing import choose_partition_count
from tillhouse.session import register_pickle_by_value

# HyperLogLog sketches with 2^14 registers: at most 16 KB each, with a standard error of 0.8%.
SKETCH_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch of bounded size."""
    # Hash first to support any data type and to count empty strings, which the sketch would skip.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, SKETCH_BITS)


def distinct_rows_with_counts(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`. Nulls compare as equal.

    All-string rows take many times their on-disk size in memory, too much to aggregate a whole input split.
    They are pre-aggregated per Arrow batch, then shuffled to a number of partitions based on the row count.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "copies"}
            ).to_batches()

    grouped = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    if any(field.dataType != StringType() for field in df.schema):
        return grouped
    partial_counts = df.mapInArrow(pre_aggregate, grouped.schema).repartition(
        choose_partition_count(df.sparkSession, df.count()), *df.columns
    )
    return partial_counts.groupBy(*df.columns).agg(F.sum("copies").alias("copies"))


def profile(
    df: DataFrame,
    group_by: Sequence[str],
    null_check_cols: Sequence[str],
    date_expr: Column,
) -> DataFrame:
    """Return `row_count, duplicates, missing_<column>..., date_min, date_max` for each group.

    `duplicates` counts rows that are identical in all columns, excluding the first occurrence.
    """
    occurrences = col("copies")
    null_counts = [
        F.sum(when(col(name).isNull(), occurrences).otherwise(0)).alias(
            f"missing_{name}"
        )
        for name in null_check_cols
    ]
    return (
        distinct_rows_with_counts(df)
        .groupBy(*group_by)
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(occurrences - 1).alias("duplicates"),
            *null_counts,
            F.min(date_expr).alias("date_min"),
            F.max(date_expr).alias("date_max"),
        )
    )


def profile_columns(
    df: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return exact null and blank counts and an approximate distinct count per group and string column.

    Runs in a single pass and shuffles only sketches.
    """
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            count_if(trim(name) == "").alias("blank_count"),
            hll_sketch_estimate(distinct_sketch(name)).alias("distinct_values"),
        )
        for name in columns
    ]
    per_group = df.groupBy(*group_by).agg(array(*summaries).alias("summaries"))
    return per_group.select(*group_by, inline("summaries"))


def frequent_values(
    df: DataFrame, columns: Sequence[str], share: float, error: float
) -> DataFrame:
    """Return `column_name, cell_text, estimated_rows` for the heavy hitters in string columns.

    Given n rows, all values with at least `share * n` occurrences are reported, and none below `(share - error) * n`.
    Tasks count one batch at a time and emit only values whose share of the batch exceeds `error`. Regardless
    of row order, estimates therefore undercount by at most `error * n`, and rare values are never shuffled.
    """

    def count_heavy_hitters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column_names:
                values, counts = pc.value_counts(batch[name].drop_null()).flatten()
                names = pa.repeat(pa.scalar(name, values.type), len(values))
                value_counts = pa.record_batch(
                    {"column_name": names, "cell_text": values, "rows": counts}
                )
                yield value_counts.filter(pc.greater(counts, error * batch.num_rows))

    return (
        df.select(*columns)
        .mapInArrow(
            count_heavy_hitters, "column_name string, cell_text string, rows bigint"
        )
        .groupBy("column_name", "cell_text")
        .agg(F.sum("rows").alias("estimated_rows"))
        .filter(col("estimated_rows") >= (share - error) * df.count())
    )


register_pickle_by_value(__name__)
