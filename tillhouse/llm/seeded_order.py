"""Per-source running totals over rows in a seeded pseudorandom order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct, xxhash64

from tillhouse.llm.corpus import DOC_KEY, ROW_KEY
from tillhouse.session import shuffle_partitions


def with_seeded_running_total(
    df: DataFrame, sources: DataFrame, amount: Column, seed: int
) -> DataFrame:
    """Add `before`: the exclusive running sum of `amount` within each source, in seeded order.

    `df` must have `source` and the `ROW_KEY` columns, and is scanned twice. `sources` has one row per
    source, and its columns are joined to the result. The order depends only on the rows and the seed.

    To avoid processing a whole source in one task, the hash range is split into as many slices as
    there are shuffle partitions. One window runs within each slice, and another over each source's
    slice totals.
    """
    sort_hash = xxhash64(lit(seed), *DOC_KEY)
    num_slices = shuffle_partitions(df.sparkSession)
    slice_id = shiftright(shiftright(sort_hash, 32) * num_slices, 32)
    sliced_df = df.withColumn("_slice", struct("source", slice_id.alias("number")))

    slice_totals = sliced_df.groupBy("_slice").agg(F.sum(amount).alias("_amount"))
    slice_offset = _exclusive_running_sum(
        col("_amount"), "_slice.source", "_slice.number"
    )
    offsets_df = slice_totals.select("_slice", slice_offset.alias("_start"))
    offsets_df = offsets_df.join(
        sources, col("_slice.source").eqNullSafe(col("source"))
    ).drop("source")

    running_total = col("_start") + _exclusive_running_sum(
        amount, "_slice", sort_hash, *ROW_KEY
    )
    return (
        sliced_df.join(offsets_df, "_slice")
        .withColumn("before", running_total)
        .drop("_slice", "_start")
    )


def _exclusive_running_sum(
    amount: Column, partition_col: str, *order_cols: Column | str
) -> Column:
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(amount).over(window) - amount
