"""Gap-free date spines and integer sequences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, least, lit, sequence, to_date

_BLOCK_SIZE = 10_000


def date_spine(
    df: DataFrame, date_col: str, output_col: str, step: str = "1 day"
) -> DataFrame:
    """Return one date per `step` from the minimum to the maximum of `date_col`, or no rows if `df` is empty."""
    dates = sequence(
        to_date(F.min(date_col)), to_date(F.max(date_col)), expr(f"interval {step}")
    )
    return df.agg(dates.alias("_dates")).select(explode("_dates").alias(output_col))


def explode_sequence(df: DataFrame, stop: Column, output_col: str) -> DataFrame:
    """Repeat each row for every integer from 1 to `stop` inclusive, spreading long sequences across tasks."""
    blocks = (
        df.withColumn("_last", stop.cast("bigint"))
        .filter(col("_last") >= 1)
        .withColumn("_first", explode(sequence(lit(1), "_last", lit(_BLOCK_SIZE))))
        .repartition(*df.columns, "_first")
    )
    numbers = sequence("_first", least(col("_first") + _BLOCK_SIZE - 1, "_last"))
    return blocks.select(*df.columns, explode(numbers).alias(output_col))
