"""Bitmap-based semi and anti joins on Parquet scans that avoid shuffling full rows.

Only the keys are joined, producing a bitmap with one bit per stored row. The bitmap can be broadcast
even when the keys are far too large to broadcast, so the wide rows are neither shuffled nor reordered.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, expr, lit

from tillhouse.operators.frames import evaluate_once
from tillhouse.operators.joins import lookup_join

_WORDS_PER_BLOCK = 16
BLOCK_ROWS = 64 * _WORDS_PER_BLOCK

# A block's bitmap and file path take about 350 bytes, so a broadcast stays under 100 MB.
BROADCAST_BLOCKS = 250_000

# Below this row count, a shuffle is cheaper than scanning twice.
FEW_ROWS = 500_000


def with_row_positions(scan: DataFrame) -> DataFrame:
    """Add each row's file path (`_file`) and index within that file (`_row`) to a Parquet scan."""
    return scan.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )


def build_match_bitmaps(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return `_file, _block, _marks` for each block with a key match. `df` must come from `with_row_positions`."""
    key_masks = df.groupBy(*keys.columns, "_file", _block(), _word()).agg(
        bit_or(_row_bitmask()).alias("_bits")
    )
    words_sql = ", ".join(
        f"bit_or(if(_word = {n}, _bits, 0))" for n in range(_WORDS_PER_BLOCK)
    )
    # The generator prevents Spark from pushing the join below the aggregate.
    opaque_keys = evaluate_once(**{name: col(name) for name in keys.columns})
    matches = lookup_join(
        key_masks.select(opaque_keys, "_file", "_block", "_word", "_bits"),
        keys,
        keys.columns,
        "left_semi",
    )
    return matches.groupBy("_file", "_block").agg(expr(f"array({words_sql}) AS _marks"))


def filter_by_bitmaps(
    df: DataFrame, bitmaps: DataFrame, marked: bool = True
) -> DataFrame:
    """Keep the rows whose bit equals `marked`. `bitmaps` should have at most `BROADCAST_BLOCKS` rows."""
    joined = df.select("*", _block()).join(
        broadcast(bitmaps), ["_file", "_block"], "left"
    )
    is_bit_set = (
        coalesce(col("_marks")[_word()], lit(0)).bitwiseAND(_row_bitmask()) != 0
    )
    return joined.filter(is_bit_set == marked).select(*df.columns)


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join the output of `with_row_positions` to `keys`, using bitmaps if its row count is in range."""
    if FEW_ROWS <= df.count() <= BROADCAST_BLOCKS * BLOCK_ROWS:
        return filter_by_bitmaps(df, build_match_bitmaps(df, keys))
    return lookup_join(df, keys, keys.columns, "left_semi").select(*df.columns)


def _block() -> Column:
    return expr(f"_row DIV {BLOCK_ROWS}").alias("_block")


def _word() -> Column:
    return expr(f"int(_row % {BLOCK_ROWS} DIV 64)").alias("_word")


def _row_bitmask() -> Column:
    return expr("shiftleft(1L, int(_row % 64))")
