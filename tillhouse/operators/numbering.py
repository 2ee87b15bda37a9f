"""Consecutive, repeatable row numbering without moving all rows to a single partition."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillhouse.scratch import materialize


def number_rows(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str], start: int = 1
) -> DataFrame:
    """Prepend a `bigint` column that numbers the rows from `start` in the given order.

    Rows are sorted globally and materialized with their position in their partition; each partition
    is then offset by the sizes of the preceding ones. Materializing fixes the sampled partition
    bounds, so retries and repeated reads agree. If the order has no ties, the numbering is
    deterministic. An empty `order_by` skips the sort and assigns numbers in arbitrary order.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    indexed = materialize(
        ordered.withColumns(
            {"_part": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    # Collects only one row per partition, regardless of the input size.
    partition_stats = sorted(
        indexed.groupBy("_part").agg(F.min("_place"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = start - first_position
        start += row_count
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col("_part")]
    return indexed.select((col("_place") + offset).alias(output_col), *df.columns)
