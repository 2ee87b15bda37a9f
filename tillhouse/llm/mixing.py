"""Source mixing to target weights using capped water-filling. No Python code runs on executors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    try_divide,
    when,
)

from tillhouse.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    select_matching_rows,
    rest_hash,
    select_texts,
)
from tillhouse.llm.seeded_order import with_seeded_running_total
from tillhouse.scratch import materialize


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return `doc_id, size, source_size, target, taken, copies, source, text_hash, rest_hash` for every row.

    Sizes are word counts. A total of `budget` times the corpus size is allocated across sources
    according to `weights`, a table of `source, weight`. Each source's `target` is capped at
    `max_epochs` times its size. Any excess is redistributed by weight among the uncapped sources, or
    dropped once all are capped.

    Every document is sampled once per full epoch of its source. For the remaining partial epoch,
    documents are sampled in a seeded order, which brings the source to within half a document of its
    target. `copies` is the number of times a document is sampled and `taken` is their total word count.

    Null text has size 0, and a null source is treated as its own group. Sources with no words or no
    positive weight are not sampled. Multiple weights for one source are summed. Duplicate rows count as
    separate documents. Empty input produces an empty result.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("The budget and the epochs cannot be negative")
    word_count = regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("size")
    rows = select_texts(
        docs, id_col, text_col, rest_hash=rest_hash(text_col), source=docs[source_col]
    )
    rows = materialize(rows.select(*ROW_KEY, "source", word_count))
    sources = _weighted_sources(rows, weights, max_epochs)
    target = least("cap", col("weight") * _solve_water_level(sources, budget))
    targets = sources.select("source", "source_size", target.alias("target"))

    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remaining_words = col("target") - full_epochs * col("source_size")
    copies = full_epochs + (col("before") + col("size") / 2 < remaining_words).cast(
        "long"
    )
    return with_seeded_running_total(rows, targets, col("size"), seed).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
        "text_hash",
        "rest_hash",
    )


def resample_documents(
    docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Repeat each row of `docs` according to its `copies` in `mix`, the output of `mix_sources`."""
    repeated_keys = mix.select(
        *ROW_KEY, explode(array_repeat(lit(0), col("copies").cast("int")))
    )
    return select_matching_rows(docs, repeated_keys, id_col, text_col)


def _weighted_sources(
    doc_sizes: DataFrame, weights: DataFrame, max_epochs: float
) -> DataFrame:
    size_rows = doc_sizes.select("source", "size", lit(0.0).alias("weight"))
    clipped_weight = greatest(
        nanvl(weights["weight"].cast("double"), lit(0.0)), lit(0.0)
    )
    weight_rows = weights.select(
        "source", lit(0).alias("size"), clipped_weight.alias("weight")
    )
    sources = (
        size_rows.union(weight_rows)
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
    )
    return materialize(
        sources.withColumn("cap", col("source_size") * float(max_epochs))
    )


def _solve_water_level(sources: DataFrame, budget: float) -> float:
    """Return the water level in words per unit of weight. Each iteration clamps the sources that reach their cap."""
    level, prev_n_clamped = 0.0, None
    while True:
        is_clamped = col("cap") <= col("weight") * level
        total_words, n_clamped, clamped_words, unclamped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_clamped),
            F.sum(when(is_clamped, col("cap")).otherwise(0.0)),
            F.sum(when(~is_clamped, col("weight"))),
        ).first()
        if n_clamped == prev_n_clamped or not unclamped_weight:
            return level
        level = max(level, (budget * total_words - clamped_words) / unclamped_weight)
        prev_n_clamped = n_clamped
