"""Audit reports that show how cleaning and modelling affect a load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import line_amount, total
from tillhouse.functions.parsing import parse_timestamp
from tillhouse.operators.profiling import distinct_rows_with_counts, profile
from tillhouse.plans import cleaning
from tillhouse.plans.sales import invoice_sales
from tillhouse.schemas import RAW_FIELDS, TYPED_FIELDS
from tillhouse.session import shuffle_partitions

SHEET_BLOCKS = 64


def find_duplicate_rows(raw_df: DataFrame) -> DataFrame:
    """Return the rows that have exact duplicates within a sheet, with the number of extra copies."""
    row_counts = distinct_rows_with_counts(
        raw_df.select("_source_file", "source_sheet", *RAW_FIELDS)
    )
    extra_copies = col("copies") - 1
    return (
        row_counts.filter(extra_copies > 0)
        .withColumn("extra_copies", extra_copies)
        .drop("copies")
    )


def profile_landed_sheets(raw_df: DataFrame) -> DataFrame:
    """Count each landed sheet's rows, duplicates and missing values, and find its date range."""
    sheet_key = ["_source_file", "source_sheet"]
    rows = raw_df.select(*sheet_key, *RAW_FIELDS)
    return profile(
        rows, sheet_key, ["customer_id", "description"], parse_timestamp("invoice_date")
    )


def rule_funnel(raw_df: DataFrame) -> DataFrame:
    """Count the rows remaining after each cleaning rule, per source file."""
    typed_df = cleaning.parse_rows(raw_df)
    rule_counts = typed_df.groupBy("_source_file").agg(
        count("*").alias("raw_rows"),
        count_if(cleaning.is_complete()).alias("complete_rows"),
        count_if(cleaning.is_complete() & cleaning.is_positive()).alias(
            "positive_rows"
        ),
        count_if(cleaning.is_valid()).alias("valid_rows"),
    )
    clean_counts = (
        cleaning.clean_rows(raw_df)
        .groupBy("_source_file")
        .agg(count("*").alias("clean_rows"))
    )
    return rule_counts.join(clean_counts, "_source_file", "left").fillna(
        0, ["clean_rows"]
    )


def overlapping_sheets(valid_df: DataFrame) -> DataFrame:
    """Return each pair of sheets that share rows, with the count and time range of those rows."""
    return (
        count_sheet_overlaps(valid_df)
        .groupBy(
            col("a.file").alias("file_a"),
            col("a.sheet").alias("sheet_a"),
            col("b.file").alias("file_b"),
            col("b.sheet").alias("sheet_b"),
        )
        .agg(
            F.sum("shared_rows").alias("shared_rows"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def count_sheet_overlaps(valid_df: DataFrame) -> DataFrame:
    """Return partial aggregates `a, b, shared_rows, first_ts, last_ts`, possibly several per sheet pair.

    Each row's sheets are hashed into blocks, which are paired by a self-join. Rows are counted per block
    pair, and the block pairs are repartitioned before being exploded into sheet pairs. This avoids skew:
    no single task has to collect or explode a row that appears on thousands of sheets.
    """
    sheet = struct(
        col("_source_file").alias("file"), col("source_sheet").alias("sheet")
    )
    block_id = pmod(F.hash(sheet), lit(SHEET_BLOCKS))
    blocks = valid_df.groupBy(*TYPED_FIELDS, block_id).agg(
        sort_array(collect_set(sheet))
    )
    left_df = blocks.toDF(*TYPED_FIELDS, "block", "ones")
    right_df = blocks.toDF(*TYPED_FIELDS, "later", "others")
    is_same_block = col("block") == col("later")
    block_pairs = (
        left_df.join(right_df, list(TYPED_FIELDS))
        .filter((col("block") < col("later")) | (is_same_block & (size("ones") > 1)))
        .groupBy("ones", "others", is_same_block.alias("is_within"))
        .agg(
            count("*").alias("shared_rows"),
            F.min("invoice_ts").alias("first_ts"),
            F.max("invoice_ts").alias("last_ts"),
        )
    )
    return (
        block_pairs.repartition(shuffle_partitions(valid_df.sparkSession))
        .withColumn("one", explode("ones"))
        .withColumn("other", explode("others"))
        .filter(~col("is_within") | (col("one") < col("other")))
        .withColumns({"a": least("one", "other"), "b": greatest("one", "other")})
        .select("a", "b", "shared_rows", "first_ts", "last_ts")
    )


def reconcile_builds(valid_df: DataFrame) -> DataFrame:
    """Reconcile monthly revenue between the direct build and the warehouse.

    The warehouse excludes invoices with multiple customers, assigns lines to their invoice's month
    and merges lines with duplicate keys: warehouse = direct - conflict + shifted - merged.
    """
    invoices = invoice_sales(valid_df).withColumn(
        "invoice_month", month_start("full_date")
    )
    invoice_subtotals = (
        valid_df.select(*TYPED_FIELDS)
        .distinct()
        .groupBy("invoice_no", month_start("invoice_ts").alias("own_month"))
        .agg(total(line_amount()).alias("amount"))
    )
    # Exactly one subtotal per invoice falls in the invoice month, so its revenue is counted once.
    is_invoice_month = col("own_month") == col("invoice_month")
    month_pair_totals = (
        invoice_subtotals.join(invoices, "invoice_no", "left")
        .groupBy("invoice_month", "own_month")
        .agg(
            total("amount").alias("every_row"),
            total(when(is_invoice_month, col("revenue"))).alias("once_per_line"),
        )
    )

    is_row_month = col("side") == 0
    is_valid_invoice = col("invoice_month").isNotNull()
    direct_amount = col("every_row")
    deduped_amount = col("once_per_line")

    def sum_if(condition: Column, amount: Column) -> Column:
        return total(when(condition, amount))

    exploded_months = posexplode(array("own_month", "invoice_month")).alias(
        "side", "month_start"
    )
    shifted_amount = when(is_row_month, -direct_amount).otherwise(direct_amount)
    return (
        month_pair_totals.select("*", exploded_months)
        .dropna(subset=["month_start"])
        .groupBy("month_start")
        .agg(
            sum_if(is_row_month, direct_amount).alias("direct_revenue"),
            sum_if(is_row_month & ~is_valid_invoice, direct_amount).alias(
                "conflict_revenue"
            ),
            sum_if(is_valid_invoice, shifted_amount).alias("shifted_revenue"),
            sum_if(~is_row_month, direct_amount - deduped_amount).alias(
                "merged_revenue"
            ),
            sum_if(~is_row_month, deduped_amount).alias("warehouse_revenue"),
        )
    )
