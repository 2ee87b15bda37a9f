"""Per-key row selection. Each operator reduces groups map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct


def min_of_each(columns: Sequence[str]) -> list[Column]:
    """Return a `min` aggregate for each column, aliased to the column's name."""
    return [F.min(name).alias(name) for name in columns]


def min_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key with the minimum of each column, computed independently."""
    return df.groupBy(*keys).agg(*min_of_each(columns))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep each key's first row in ascending order of `order_by`.

    For descending order, negate a number or use `descending_time_key` on a timestamp. This uses an
    aggregate rather than a window, so even a key with billions of rows shuffles only one row per task.
    """
    value_cols = [name for name in df.columns if name not in keys]
    # If the sort key consists of all non-key columns, it already contains the row, so avoid shuffling it twice.
    covers_row = set(value_cols) <= {
        name for name in order_by if isinstance(name, str)
    } and len(value_cols) == len(order_by)
    first_row = (
        F.min(struct(*order_by))
        if covers_row
        else min_by(struct(*value_cols), struct(*order_by))
    )
    return (
        df.groupBy(*keys)
        .agg(first_row.alias("_winner"))
        .select(*keys, "_winner.*")
        .select(*df.columns)
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Keep each key's first `n` rows, numbered from 1 in `rank_col`.

    For `n` up to 1,000, Spark also applies the limit in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
