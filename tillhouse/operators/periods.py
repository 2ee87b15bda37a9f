"""Validity periods (SCD Type 2) built from timestamped observations of a value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    to_date,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize


def build_validity_periods(
    observations: DataFrame, keys: Sequence[str], ts_col: str, value_col: str
) -> DataFrame:
    """Return `keys, version_no, value_col, valid_from, valid_to` for each run of consecutive equal values.

    `observations` must have one non-null value per key and timestamp. Reverting to an earlier value
    starts a new version, and the latest version's `valid_to` is null.

    Runs are detected within each day and then merged across days using one summary row per day, so a
    hot key is still spread across as many tasks as it has days.
    """
    day_keys = [*keys, "_day"]
    intraday_window = Window.partitionBy(*day_keys).orderBy(ts_col)
    runs = materialize(
        observations.select(*keys, ts_col, value_col, to_date(ts_col).alias("_day"))
        .withColumn("_before", lag(value_col).over(intraday_window))
        .filter(~col(value_col).eqNullSafe(col("_before")))
        .withColumns(
            {
                "_run": row_number().over(intraday_window),
                "_until": lead(ts_col).over(intraday_window),
            }
        )
        .drop("_before")
    )

    is_first_run = col("_run") == 1
    daily_summary = runs.groupBy(*day_keys).agg(
        count("*").alias("_runs"),
        min_by(value_col, "_run").alias("_opening"),
        max_by(value_col, "_run").alias("_closing"),
        F.min(ts_col).alias("_first_start"),
        F.min("_until").alias("_second_start"),
    )
    daily_window = Window.partitionBy(*keys).orderBy("_day")
    later_days_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = col("_continues")
    first_change = when(is_continuation, col("_second_start")).otherwise(
        col("_first_start")
    )
    cumulative_versions = F.sum(col("_runs") - is_continuation.cast("int")).over(
        daily_window
    )
    day_boundaries = daily_summary.withColumn(
        "_continues", col("_opening").eqNullSafe(lag("_closing").over(daily_window))
    ).select(
        *day_keys,
        is_continuation,
        (cumulative_versions - col("_runs")).alias("_offset"),
        F.min(first_change).over(later_days_window).alias("_next_change"),
    )

    return (
        lookup_join(runs, day_boundaries, day_keys)
        .filter(~(is_first_run & is_continuation))
        .select(
            *keys,
            (col("_offset") + col("_run")).cast("int").alias("version_no"),
            value_col,
            col(ts_col).alias("valid_from"),
            coalesce("_until", "_next_change").alias("valid_to"),
        )
    )
