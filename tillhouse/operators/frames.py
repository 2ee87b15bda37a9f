"""Helpers for creating, combining and inspecting DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins with it are optimized away."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*columns).limit(0)


def small_frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).coalesce(1)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prepend_literal_columns(df: DataFrame, **literals: object) -> DataFrame:
    """Add literal columns before the existing columns of `df`."""
    return df.select(*(lit(value).alias(name) for name, value in literals.items()), "*")


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive column expressions in a generator so each is evaluated once per row.

    Predicate pushdown inlines a regular column's expression into every filter that references it,
    but does not inline generator output.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def preview(
    df: DataFrame, order_by: Sequence[Column | str], num_rows: int = 5
) -> DataFrame:
    """Return the first `num_rows` rows in the given order. Each task retains only its local top rows."""
    return df.orderBy(*order_by).limit(num_rows)


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name, row_count, column_count` for each table."""
    return union_by_name(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    )
