"""Synthetic documents and shared test helpers."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.operators.frames import small_frame

CONFLICTING_COLUMNS = (
    "size",
    "row",
    "_key",
    "_salt",
    "text_hash",
    "kept",
    "score",
    "copies",
    "shard",
    "carry",
    "rank",
)


def random_words(num_words: int, seed: int, vocabulary: int = 10**6) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def random_text(num_words: int, seed: int) -> str:
    return " ".join(random_words(num_words, seed))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n", None),
    (4, "Ünï 😀   <|endoftext|>", None),
    (5, random_text(60_000, 0), "b"),
    (6, "twice the same row", "b"),
    (6, "twice the same row", "b"),
    (7, "one id", "c"),
    (7, "with two texts", "c"),
    (None, "no id at all", "c"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_partitioned_df(spark, rows, schema: str, num_partitions: int = 3) -> DataFrame:
    """Build a repartitioned DataFrame with extra columns whose names collide with those the operators use."""
    return with_conflicting_columns(
        small_frame(spark, rows, schema).repartition(num_partitions)
    )


def make_documents_df(spark, rows, num_partitions: int = 3) -> DataFrame:
    rows_with_source = [(*row, "web")[:3] for row in rows]
    return make_partitioned_df(
        spark,
        rows_with_source,
        "doc_id long, text string, source string",
        num_partitions,
    )


def read_parquet_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
