"""Helpers for inspecting the physical plans of DataFrames and of a job's writes."""

import re

from pyspark.sql import DataFrame, DataFrameWriter

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df: DataFrame) -> list[dict[str, str]]:
    """Return the column names and types of each shuffle exchange. `df` must not have been executed yet."""
    schemas = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName() == "Exchange":
            schemas.append(
                {
                    field.name(): field.dataType().catalogString()
                    for field in node.schema().fields()
                }
            )
        children = node.children()
        nodes += [children.apply(n) for n in range(children.size())]
    return schemas


def count_column_shuffles(column: str, dfs: list[DataFrame]) -> int:
    """Count how many times a column is shuffled, either at the top level or as a struct field."""
    return sum(
        len(re.findall(rf"\b{column}\b", str(shuffled_columns(df)))) for df in dfs
    )


def capture_parquet_writes(monkeypatch) -> list[DataFrame]:
    """Return a list that records each DataFrame later written as Parquet, with its plan as of write time."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **options):
        physical_plan(writer._df)
        written_dfs.append(writer._df)
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs
