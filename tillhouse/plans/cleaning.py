"""Parsing, validation and deduplication of raw landing rows.

A *typed* row has had its raw strings parsed. It is *valid* if it describes a real sale. *Clean* rows
are the deduplicated valid rows, and all downstream tables are built from them.

The larger constant expressions are cached, as building one takes hundreds of calls into the JVM.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    length,
    lit,
    struct,
    to_json,
    trim,
    try_subtract,
    when,
)

from tillhouse.functions import parsing
from tillhouse.functions.money import AMOUNT_LIMIT
from tillhouse.functions.parsing import blank_to_null, matches_pattern
from tillhouse.operators.filters import all_of, all_not_null, all_positive, at_or_after
from tillhouse.operators.frames import evaluate_once, union_by_name
from tillhouse.operators.groups import first_per_key
from tillhouse.operators.sizing import partitions_and_hot_keys
from tillhouse.schemas import (
    CLEAN_COLUMNS,
    DATE_FLOOR,
    LINEAGE_COLUMNS,
    ORIGIN_COLUMNS,
    RAW_FIELDS,
    TYPED_FIELDS,
)

# Deduplication keeps the row that sorts first by these columns.
DEDUP_ORDER = (*LINEAGE_COLUMNS, "source_sheet")

# These rejection reasons indicate a corrupt load rather than an ordinary return or guest sale.
FATAL_REASONS = ("fatal_cell", "amount_too_large")


def parsed_values() -> dict[str, Column]:
    """Return expressions that parse the numeric and timestamp fields, keyed by typed column name."""
    return {
        "quantity": parsing.parse_int("quantity"),
        "invoice_ts": parsing.parse_timestamp("invoice_date"),
        "unit_price": parsing.parse_decimal("price"),
        "customer_id": parsing.parse_id("customer_id"),
    }


def is_complete() -> Column:
    """Whether all eight fields of a typed row are non-null."""
    return all_not_null(TYPED_FIELDS)


def is_positive() -> Column:
    """Whether quantity and unit price are positive, indicating a sale rather than a return or correction."""
    return all_positive(["quantity", "unit_price"])


@cache
def is_valid() -> Column:
    """Whether a typed row passes every validation rule."""
    return (
        is_complete()
        & is_positive()
        & at_or_after("invoice_ts", DATE_FLOOR)
        & _amount_fits()
    )


def parse_rows(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse landing rows into typed columns; unparseable values become null.

    `fatal` flags rows with an unparseable date or a number that overflows its type. With `strict`,
    such a row fails the query instead, with an error that identifies the row.
    """
    typed_df = _parse_with_raw_text(raw_df).withColumn("fatal", _is_fatal())
    if strict:
        message = concat(
            lit("Fatal cell in "), to_json(struct("text", *ORIGIN_COLUMNS))
        )
        typed_df = typed_df.filter(assert_true(~col("fatal"), message).isNull())
    return typed_df.select(*CLEAN_COLUMNS, "fatal")


def valid_rows(raw_df: DataFrame) -> DataFrame:
    """Return the typed rows that pass validation, including duplicates."""
    # Filter nulls first so the predicate is pushed down to the scan and those rows are never parsed.
    return (
        _parse_with_raw_text(raw_df.filter(all_not_null(RAW_FIELDS)))
        .filter(is_valid())
        .select(*CLEAN_COLUMNS)
    )


def deduplicate_rows(typed_df: DataFrame) -> DataFrame:
    """Deduplicate on the eight typed fields, keeping the earliest loaded row."""
    return first_per_key(typed_df, TYPED_FIELDS, DEDUP_ORDER)


def clean_rows(raw_df: DataFrame) -> DataFrame:
    """Parse, validate and deduplicate landing rows."""
    return deduplicate_rows(valid_rows(raw_df))


def sorted_clean_rows(raw_df: DataFrame) -> DataFrame:
    """Return `clean_rows`, range-partitioned and sorted within partitions by invoice. Reads `raw_df` several times.

    Duplicates share an invoice number, so one shuffle serves both sorting and deduplication. Parsing runs
    after the shuffle to keep range sampling cheap. Hot invoices are cleaned separately.
    """
    non_null_df = (
        raw_df.filter(all_not_null(RAW_FIELDS))
        .withColumn("invoice_no", _invoice_no())
        .dropna(subset=["invoice_no"])
    )
    num_partitions, hot_keys = partitions_and_hot_keys(non_null_df, "invoice_no")
    is_hot = col("invoice_no").isin(hot_keys)
    typed_df = (
        non_null_df.filter(~is_hot)
        .repartitionByRange(num_partitions, "invoice_no")
        .select("invoice_no", *_typed_columns())
    )
    clean_dfs = [deduplicate_rows(typed_df.filter(is_valid()).select(*CLEAN_COLUMNS))]
    if hot_keys:
        clean_dfs.append(
            clean_rows(non_null_df.filter(is_hot)).repartitionByRange(*TYPED_FIELDS)
        )
    return union_by_name(df.sortWithinPartitions("invoice_no") for df in clean_dfs)


def rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the invalid landing rows unchanged, with the first applicable rejection `reason`."""
    invalid_df = _parse_with_raw_text(raw_df).filter(~is_valid())
    return invalid_df.select(
        "text.*", *ORIGIN_COLUMNS, _rejection_reason().alias("reason")
    )


def fatal_rows(raw_df: DataFrame) -> DataFrame:
    """Return the rejected rows that block a warehouse refresh."""
    # Shorter numbers cannot overflow their types or exceed the amount limit, so skip parsing them.
    quantity_len, price_len, customer_id_len = (
        coalesce(length(name), lit(0)) for name in ("quantity", "price", "customer_id")
    )
    has_long_number = (
        (quantity_len + price_len >= 10) | (price_len >= 9) | (customer_id_len >= 19)
    )
    candidates = raw_df.filter(
        has_long_number | parsing.parse_timestamp("invoice_date").isNull()
    )
    return rejected_rows(candidates).filter(col("reason").isin(*FATAL_REASONS))


def returned_item_rows(raw_df: DataFrame) -> DataFrame:
    """Return the distinct typed rows that have a negative quantity but are otherwise valid.

    The output `quantity` is the positive number of units returned.
    """
    # A cheap string filter eliminates nearly all rows before parsing.
    candidates = raw_df.filter(col("quantity").contains("-"))
    negated_df = _parse_with_raw_text(candidates).withColumn(
        "quantity", try_subtract(lit(0), "quantity")
    )
    return negated_df.filter(is_valid()).select(*TYPED_FIELDS).distinct()


def _parse_with_raw_text(raw_df: DataFrame) -> DataFrame:
    """Return the typed columns, the origin columns, and a `text` struct of the raw business columns."""
    return raw_df.select(_invoice_no().alias("invoice_no"), *_typed_columns())


def _invoice_no() -> Column:
    return blank_to_null("invoice")


@cache
def _typed_columns() -> tuple[Column | str, ...]:
    return (
        blank_to_null("stock_code").alias("stock_code"),
        blank_to_null("description").alias("product_description"),
        blank_to_null("country").alias("country"),
        evaluate_once(**parsed_values()),
        *ORIGIN_COLUMNS,
        struct(*RAW_FIELDS).alias("text"),
    )


@cache
def _rejection_reason() -> Column:
    has_all_fields = all_of(
        blank_to_null(f"text.{name}").isNotNull() for name in RAW_FIELDS
    )
    return (
        when(_is_fatal(), "fatal_cell")
        .when(~has_all_fields, "missing_field")
        .when(~is_complete(), "bad_number")
        .when(~all_positive(["quantity"]), "quantity_not_positive")
        .when(~all_positive(["unit_price"]), "price_not_positive")
        .when(~at_or_after("invoice_ts", DATE_FLOOR), "before_2000")
        .otherwise("amount_too_large")
    )


@cache
def _is_fatal() -> Column:
    should_parse = {
        "quantity": matches_pattern("text.quantity", parsing.INTEGER_PATTERN),
        "invoice_ts": trim("text.invoice_date") != "",
        "unit_price": matches_pattern("text.price", parsing.DECIMAL_PATTERN),
        "customer_id": matches_pattern("text.customer_id", parsing.IDENTIFIER_PATTERN),
    }
    parsed_as_expected = all_of(
        col(name).isNotNull() | ~condition for name, condition in should_parse.items()
    )
    return parsed_as_expected.eqNullSafe(False)


def _amount_fits() -> Column:
    return col("quantity") * col("unit_price") < AMOUNT_LIMIT
