"""Shuffle partition sizing by row count, since compressed Parquet size is a poor proxy for memory use."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, get, lit, when

from tillhouse.session import shuffle_partitions

ROWS_PER_TASK = 500_000

# A key with more rows than this is hot and must be spread across tasks.
HOT_KEY_ROWS = 100_000

# Smaller partitions are not worth the task overhead, even if a core is idle.
_MIN_ROWS_PER_PARTITION = 25_000

# ROWS_PER_TASK times this factor is still fewer rows than a full input split of string data.
_MAX_SCALE_FACTOR = 8

# With this many samples per range, range sizes vary by about 10%.
_SAMPLES_PER_RANGE = 100


def choose_partition_count(spark: SparkSession, rows: int) -> int:
    """Return a partition count that keeps the cores busy and targets at most `ROWS_PER_TASK` rows on average.

    Up to the bypass merge threshold, Spark writes shuffle output directly to files. Above it, each map task
    first buffers its input split in memory. Partitions may therefore exceed the target when that uses less memory.
    """
    parallelism = min(
        shuffle_partitions(spark),
        spark.sparkContext.defaultParallelism,
        rows // _MIN_ROWS_PER_PARTITION,
    )
    required = rows // ROWS_PER_TASK + 1
    bypass_threshold = int(
        spark.sparkContext.getConf().get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    )
    return max(
        parallelism,
        (
            min(required, bypass_threshold)
            if required <= _MAX_SCALE_FACTOR * bypass_threshold
            else required
        ),
    )


def partitions_and_hot_keys(df: DataFrame, key: str) -> tuple[int, list]:
    """Return `choose_partition_count` for `df` and the hot values of `key` (at most one per `HOT_KEY_ROWS` rows)."""
    hot_key = when(col("count") > HOT_KEY_ROWS, col(key))
    row_counts = dict(df.groupBy(key).count().groupBy(hot_key).sum("count").collect())
    return choose_partition_count(df.sparkSession, sum(row_counts.values())), sorted(
        row_counts.keys() - {None}
    )


def assign_range_ids(
    df: DataFrame, name: str, key: str, ranges: int, ends: Iterable[str] = ()
) -> DataFrame:
    """Add an ID column that buckets a string key into about `ranges` ordered ranges of similar row count.

    Each value in `ends` is the inclusive upper bound of a range. Bounds are sampled once and inlined as a
    literal, so a key gets the same range ID on every read of the result.
    """
    fraction = (
        min(1.0, _SAMPLES_PER_RANGE * ranges / max(df.count(), 1)) if ranges > 1 else 0
    )
    sample = (
        sorted(
            row[0] for row in df.select(key).dropna().sample(fraction, seed=0).collect()
        )
        if fraction
        else []
    )
    bounds = sorted(
        {
            *ends,
            *(sample[len(sample) * n // ranges] for n in range(1, ranges) if sample),
        }
    )
    bounds_array = from_json(lit(json.dumps(bounds)), "array<string>")
    range_id = col(name)
    result = df.withColumn(name, lit(0))
    for step in (1 << power for power in reversed(range(len(bounds).bit_length()))):
        exceeds_bound = get(bounds_array, range_id + step - 1) < col(key)
        result = result.withColumn(
            name, range_id + when(exceeds_bound, step).otherwise(0)
        )
    return result
