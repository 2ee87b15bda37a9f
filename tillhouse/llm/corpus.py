"""Helpers for reading document tables and joining operator results back to them.

An operator selects only the specified columns, so other input columns never collide with its own.
It returns one narrow row per input row, keyed by `doc_id` and `text_hash`. The hash distinguishes rows
with null or duplicate ids. Operators that may treat duplicates of a document differently also add
`rest_hash`, a hash of the remaining columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, to_json, xxhash64

from tillhouse.operators.groups import top_n_per_key

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_KEY = ("doc_id", "text_hash")
ROW_KEY = (*DOC_KEY, "rest_hash")


def coalesce_text(text: Column) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(text.cast("string"), lit(""))


def encode_utf8(col_name: str) -> Column:
    """Cast a text column to UTF-8 bytes, keeping its name."""
    return col(col_name).cast("binary").alias(col_name)


def select_texts(
    docs: DataFrame, id_col: str, text_col: str, **extra_cols: Column
) -> DataFrame:
    """Return `doc_id, text_hash, text` and `extra_cols`. Null text becomes the empty string."""
    text = coalesce_text(docs[text_col])
    return docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def rest_hash(text_col: str) -> Column:
    """Hash all columns except `text_col`."""
    return xxhash64(_non_text_json(struct("*"), text_col))


def select_matching_rows(
    docs: DataFrame, results: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the full source row from `docs` for each row in an operator's `results`."""
    return join_source_rows(docs, results, id_col, text_col).select("row.*")


def join_source_rows(
    docs: DataFrame, results: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Join each row of `results` to its source row in `docs`, added as the struct column `row`.

    Unless `results` has `rest_hash`, source rows are deduplicated by id and text, keeping the first
    when ordered by the remaining columns.
    """
    row_hash = (
        xxhash64("text_hash", "rest_hash")
        if "rest_hash" in results.columns
        else col("text_hash")
    )
    # Plain, non-null key columns let the window and the join share a single shuffle.
    join_keys = {
        "_id": coalesce("doc_id", lit(0)),
        "_unnamed": isnull("doc_id"),
        "_hash": row_hash,
    }
    rows = select_texts(
        docs, id_col, text_col, rest_hash=rest_hash(text_col), row=struct("*")
    )
    keyed = rows.withColumns(join_keys).select(*join_keys, "row")
    deduped = top_n_per_key(
        keyed, list(join_keys), [_non_text_json(col("row"), text_col)], 1, "_copy"
    )
    return deduped.join(
        results.withColumns(join_keys).hint("merge"), list(join_keys)
    ).select(*results.columns, "row")


def _non_text_json(row: Column, text_col: str) -> Column:
    """Serialize the non-text fields to JSON so they can be hashed and sorted regardless of type."""
    return to_json(row.dropFields(f"`{text_col}`"))
