"""Exact and approximate quantiles without ranking all rows in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.numbering import number_rows


def with_quantile_scores(
    df: DataFrame, key: str, metrics: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add a quantile score from 1 to `levels` for each numeric metric, in a column named after it.

    The score is `1 + floor(levels * w / n)`, where w of the n rows have a lower value, so ties get
    the same score. There are only `levels - 1` cutoffs, which a distributed sort finds exactly; the
    unique `key` lets that sort split a long run of equal values across partitions. `df` is read more
    than once.
    """
    row_count = df.count()
    values = df.select(
        key, posexplode(array(*metrics.values())).alias("merit", "value")
    )
    ranked = number_rows(values, "place", ["merit", "value", key])
    cutoff_ranks = {
        name: [
            index * row_count + -(-level * row_count // levels)
            for level in range(1, levels)
            if row_count
        ]
        for index, name in enumerate(metrics)
    }
    all_cutoff_ranks = [rank for ranks in cutoff_ranks.values() for rank in ranks]
    cutoffs = dict(
        ranked.filter(col("place").isin(all_cutoff_ranks))
        .select("place", "value")
        .collect()
    )
    scores = {
        name: sum(
            ((metrics[name] > cutoffs[rank]).cast("int") for rank in ranks), lit(1)
        )
        for name, ranks in cutoff_ranks.items()
    }
    return df.withColumns(scores)


def estimate_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Return each group's `row_count` and an estimate of each named quantile of `value_col`.

    Each estimate is an actual value from the group, with a relative rank error of at most `rank_error`.
    The sketch uses doubles, which lose precision on large decimals, so a second pass recovers the exact value.
    """
    double_value = col(value_col).cast("double")
    sketch = percentile_approx(
        double_value, list(quantiles.values()), int(1 / rank_error)
    )
    estimates = df.groupBy(*group_by).agg(sketch.alias("_estimates"))
    exact_values = [
        F.min(when(double_value == col("_estimates")[index], col(value_col))).alias(
            name
        )
        for index, name in enumerate(quantiles)
    ]
    return (
        lookup_join(df, estimates, group_by)
        .groupBy(*group_by)
        .agg(count("*").alias("row_count"), *exact_values)
    )
