"""Sharding by proportional stratified interleaving. No Python code runs on the executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, count, lit

from tillhouse.llm.corpus import ROW_KEY, rest_hash, select_texts, join_source_rows
from tillhouse.llm.seeded_order import with_seeded_running_total
from tillhouse.operators.numbering import number_rows
from tillhouse.scratch import materialize


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    carry: Column | None = None,
) -> DataFrame:
    """Return `doc_id, shard, slot, source, text_hash, rest_hash` for every row, plus `carry` if provided.

    Rows are ranked within each source in a seeded order, and rank r of n is normalised to
    (r + 1/2) / n. Sorting all rows by this relative rank interleaves the sources evenly, so any
    contiguous range has the source distribution of the corpus. Ties are broken by source. The sorted
    rows are split into `num_shards` ranges whose sizes differ by at most one; `slot` is the zero-based
    row index within a shard.

    A null source forms its own stratum, and rows with null ids or text are assigned normally.
    Duplicate rows each get a slot. With fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    carry_cols = {} if carry is None else {"carry": carry}
    df = select_texts(
        docs,
        id_col,
        text_col,
        rest_hash=rest_hash(text_col),
        source=docs[source_col],
        **carry_cols
    )
    df = materialize(df.drop("text"))
    source_counts = df.groupBy("source").agg(count("*").alias("source_rows"))
    ranked_df = with_seeded_running_total(df, source_counts, lit(1), seed)
    relative_rank = (col("before") + 0.5) / col("source_rows")
    interleaved_df = number_rows(
        ranked_df, "position", [relative_rank, "source", "before"], start=0
    )

    total_rows = lit(max(df.count(), 1))
    shard = call_function("div", col("position") * num_shards, total_rows)
    shard_start = call_function(
        "div", shard * total_rows + (num_shards - 1), lit(num_shards)
    )
    slot = col("position") - shard_start
    return interleaved_df.select(
        "doc_id",
        shard.cast("int").alias("shard"),
        slot.alias("slot"),
        "source",
        "text_hash",
        "rest_hash",
        *carry_cols
    )


def write_shards(
    docs: DataFrame,
    assignments: DataFrame,
    output_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write `slot` and the full `row` to `output_dir/shard=N`, using the output of `assign_shards`.

    `output_dir` must not already exist. A large shard is written by multiple tasks; reading its files
    in filename order yields its rows in slot order.
    """
    df = join_source_rows(
        docs, assignments.select(*ROW_KEY, "shard", "slot"), id_col, text_col
    )
    df.select("shard", "slot", "row").orderBy("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)
