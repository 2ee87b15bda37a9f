"""Per-file min/max statistics and key-based file pruning."""

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    from_json,
    get,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StringType

Range = Sequence[int | str]


def compute_file_ranges(
    df: DataFrame, file: Column, columns: Sequence[str]
) -> dict[str, dict[str, Range]]:
    """Return the min and max of each column per file. Non-integer values are cast to strings."""
    str_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    ]
    min_max = [
        array(
            *([name, name] if name in str_cols else [F.min(name), F.max(name)])
        ).alias(name)
        for name in columns
    ]
    # Spark sorts all rows to compute a string min/max, so pre-aggregate to each file's distinct strings.
    # The count stops the optimizer from removing this aggregation as redundant.
    agg_df = df.groupBy(file.alias("_file"), *str_cols).agg(
        when(count("*") > 0, struct(*min_max)).alias("_ends")
    )
    bounds = col("_ends")
    ranges = [
        array(F.min(bounds[name][0]), F.max(bounds[name][1])).cast(
            f"array<{_range_bound_type(df, name)}>"
        )
        for name in columns
    ]
    return {
        path: dict(zip(columns, stats))
        for path, *stats in agg_df.groupBy("_file").agg(*ranges).collect()
    }


def files_with_keys(
    ranges: Mapping[str, Range], keys_df: DataFrame, column: str
) -> list[str]:
    """Return the files whose min/max range contains at least one value of `keys_df[column]`.

    Executors bucket the keys by binary search over the file bounds. Any range that contains a key also
    contains the maximum key of some bucket, so only those maxima (about two per file at most) are collected.
    """
    ranges = {path: min_max for path, min_max in ranges.items() if None not in min_max}
    bounds = sorted({bound for min_max in ranges.values() for bound in min_max})
    if not bounds:
        return []
    key_type = _range_bound_type(keys_df, column)
    key = col(column).cast(key_type)
    splits = from_json(lit(json.dumps(bounds)), f"array<{key_type}>")
    steps = lit([1 << power for power in reversed(range(len(bounds).bit_length()))])
    bucket = aggregate(
        steps,
        lit(0),
        lambda acc, x: when(get(splits, acc + x - 1) < key, acc + x).otherwise(acc),
    )
    probe_keys = sorted(
        row[1]
        for row in keys_df.filter(key.isNotNull())
        .groupBy(bucket)
        .agg(F.max(key))
        .collect()
    )

    def contains_probe_key(low: int | str, high: int | str) -> bool:
        index = bisect_left(probe_keys, low)
        return index < len(probe_keys) and probe_keys[index] <= high

    return sorted(
        path for path, min_max in ranges.items() if contains_probe_key(*min_max)
    )


def _range_bound_type(df: DataFrame, column: str) -> str:
    return (
        "bigint" if isinstance(df.schema[column].dataType, IntegralType) else "string"
    )
