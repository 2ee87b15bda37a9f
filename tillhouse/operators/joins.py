"""Joins that tolerate heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    desc_nulls_last,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    last,
    lit,
    pmod,
    struct,
    to_date,
    when,
    xxhash64,
)

from tillhouse.functions.dates import descending_time_key
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.groups import first_per_key
from tillhouse.session import shuffle_partitions

# Salts are hash-partitioned, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 16


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have hot keys, to a `lookup_df` that has few rows per key.

    Spark broadcasts the lookup table if its runtime size allows, and otherwise splits the skewed
    partitions of `df`. However, it skips the split when the join shares a shuffle with an upstream
    or downstream aggregate. Hiding the partitioning of the lookup table and the result from the
    planner gives the join its own shuffles. It also blocks predicate pushdown on the join key, so
    use plain joins for DataFrames that users will filter.
    """
    # Both expressions are no-ops on the key but opaque to the planner. The generator also keeps
    # inferred filters from being pushed into `lookup_df`, so it can share a stage with `df`.
    join_key = on[0]
    joined = df.join(
        lookup_df.withColumn(join_key, explode(array(join_key))), list(on), how
    )
    return joined.withColumn(join_key, greatest(join_key, join_key))


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Like `lookup_join`, but always spread a hot key across all tasks, regardless of its size in bytes.

    Rows are salted by the `salt_by` columns, which should vary within a key. Each row of `lookup_df`
    is replicated only for the salts that occur with its key, which avoids fanning out rare keys. `df`
    is read twice.
    """
    num_salts = SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    salt = pmod(xxhash64(*salt_by), lit(num_salts))
    salted = df.withColumn("_salt", salt)
    salted_key = [*on, "_salt"]
    replicated_lookup = salted.select(*salted_key).distinct().join(lookup_df, list(on))
    return salted.join(replicated_lookup, salted_key, how).drop("_salt")


def range_partitioned_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    range_by: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    """Like an inner `lookup_join` followed by `repartitionByRange`, but shuffle `df` only once.

    Regardless of its size, `lookup_df` is replicated to the `range_by` groups that reference its keys. Groups
    should be large but fit in one task. `lookup_df` must have one row per key. `df` is read several times.
    """
    value_cols = [name for name in lookup_df.columns if name not in on]
    entries = lookup_join(
        df.select(*range_by, *on).distinct(),
        lookup_df.select(*on, struct(*value_cols).alias("_entry")),
        on,
    )
    combined = union_by_name([df, entries]).repartitionByRange(
        num_partitions, *range_by
    )
    entry = first("_entry", ignorenulls=True).over(Window.partitionBy(*range_by, *on))
    matched = combined.withColumn("_entry", when(isnull("_entry"), entry)).filter(
        isnotnull("_entry")
    )
    return matched.select(*df.columns, "_entry.*")


def as_of_join(
    df: DataFrame, events: DataFrame, keys: Sequence[str], ts_col: str
) -> DataFrame:
    """Join each row to the latest event for its key at or before its timestamp, as the struct `match`.

    `match` contains the event's non-key columns, or is null if there is no such event. Timestamp ties
    are broken by those columns in ascending order. Keys and timestamps must be non-null. Both inputs
    are read more than once, so materialize expensive ones first.

    No window processes a key's full history: one runs over the key's days to find the start-of-day
    state, and another over the distinct timestamps within a single day.
    """
    payload_cols = [name for name in events.columns if name not in keys]
    day = to_date(ts_col).alias("_day")
    day_keys = [*keys, "_day"]
    dated_events = events.select(
        *keys, day, ts_col, struct(*payload_cols).alias("match")
    )
    query_times = df.select(*keys, day, ts_col).distinct()
    query_days = query_times.select(*day_keys).distinct()

    end_of_day = first_per_key(
        dated_events, day_keys, [descending_time_key(ts_col), "match"]
    ).drop(ts_col)
    start_of_day = _forward_fill_matches(
        query_days, end_of_day, keys, ["_day", desc_nulls_last("_asked")]
    )
    intraday = first_per_key(
        lookup_join(dated_events, query_days, day_keys, "left_semi"),
        [*day_keys, ts_col],
        ["match"],
    )
    # A start-of-day row has a null timestamp, so it sorts before that day's events.
    matches = _forward_fill_matches(
        query_times,
        union_by_name([start_of_day, intraday]),
        day_keys,
        [ts_col, "_asked"],
    )
    return lookup_join(df, matches.drop("_day"), [*keys, ts_col]).select(
        *df.columns, "match"
    )


def _forward_fill_matches(
    queries: DataFrame, events: DataFrame, keys: Sequence[str], order_by: list
) -> DataFrame:
    """Fill each row of `queries` with the last non-null `match` of the `events` that sort before it."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_by_name([queries.withColumn("_asked", lit(True)), events])
        .withColumn("match", last("match", ignorenulls=True).over(running_window))
        .filter("_asked")
        .drop("_asked")
    )
